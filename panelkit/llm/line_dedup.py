"""Remove passages of several lines that other documents hold too.

A hash rolls over the hashes of neighbouring lines. Where it repeats anywhere
in the corpus, both places hold the same lines, whatever stands before them; a
repeated chunk begins and ends where the rolling hash stops repeating, so its
boundaries follow the content and not the offset. Bytes are compared before
anything goes, but not the white space after a line. Of every two neighbouring
lines the first occurrence, by document id and place, stays. Lines are cut at sentence ends, and long sentences
further at words that their neighbours choose, so that a passage is found
wherever it begins. Everything runs in built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.documents import read_documents, saved

#: Up to a line break or tab, or to sentence marks and white space. Possessive, so long texts take linear time and no stack.
#: Nothing is lost: the pieces joined are the text.
LINE = r"(?s)(?=.)(?:[^\t\n\x0B\f\r.!?]++|[.!?]++(?=\S))*+[.!?]*+\s*+"
#: Lines of more words are cut further: of every so many neighbouring words, the one with the smallest hash begins a piece.
#: Of 50 repeated words, at least LEAST_WORDS are then in pieces that don't depend on the text around them.
MOST_WORDS, NEIGHBOURS = 12, 7
WHITE_SPACE = " \t\n\x0b\f\r"
#: Repeated chunks of fewer words stay: license notes, headings, greetings.
LEAST_WORDS = 25
#: Every executor gets a bit set that tells which hashes may be repeated: at least so many bits for each, but at most 64 MB.
BITS_EACH, MOST_BITS = 16, 2**29
#: Bits in one row of the bit set: 2**10 words of 2**6 bits.
ROW_BITS = 2**16
#: Up to this many repeated chunks (some 50 bytes each) are sent to every executor; more are joined by a shuffle.
MOST_CHUNKS = 1_000_000


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pairwise_least(step: int) -> Callable[[Column], Column]:
    """The smaller of each number and the one ``step`` places on."""
    return lambda h: F.zip_with(F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h)), lambda a, b: F.least(a, b))


def pieces_of(words: Column, after: Column) -> Column:
    """A long line, cut before the words with the smallest hash among their neighbours. ``after`` is the white space at its end."""
    # The place in the low bits tells which word the smallest hash belongs to.
    hashes = F.transform(words, lambda word, i: F.shiftleft(F.xxhash64(word), 31) + i)
    smallest, span = hashes, 1
    while span < NEIGHBOURS:  # the smallest of so many neighbours, from the smallest of fewer
        step = min(span, NEIGHBOURS - span)
        smallest = with_value(smallest, pairwise_least(step))
        span += step
    chosen = F.transform(F.array_distinct(smallest), lambda h: h.bitwiseAND(F.lit(2**31 - 1)).cast("int"))
    begins = F.array_union(F.array(F.lit(0)), chosen)
    piece = lambda begin, end: F.concat(
        F.array_join(F.slice(words, begin + 1, F.coalesce(end, F.size(words)) - begin), " "), F.when(end.isNull(), after).otherwise(" "))
    return with_value(begins, lambda b: F.zip_with(b, F.slice(b, 2, F.size(b)), piece))


def lines_of(text: Column) -> Column:
    """The lines and sentences of a text, long ones in pieces."""
    def cut(line: Column) -> Column:
        visible = bare(line)
        after = F.substring(line, F.length(visible) + 1, F.length(line))
        return with_value(F.split(visible, " ", -1), lambda words: F.when(F.size(words) > MOST_WORDS, pieces_of(words, after)).otherwise(F.array(line)))

    # A line of so few bytes cannot hold more words.
    short = lambda line: F.octet_length(line) <= 2 * MOST_WORDS
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(LINE), F.lit(0)), lambda line: F.when(short(line), F.array(line)).otherwise(cut(line))))


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents in lines, written once: document, row (the other columns), lines, and the number of words of each line."""
    def count_words(line: Column) -> Column:
        spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
        return F.when(line.contains("  ") | line.startswith(" "), F.size(F.split(F.trim(line), " +"))).otherwise(spaces + 1)

    document = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cut = docs.select(document, row, lines_of(F.col("text")).alias("lines"))
    return saved(cut.select("*", F.transform("lines", lambda line: with_value(bare(line), count_words)).alias("words")), "lines")


def bare(line: Column) -> Column:
    """A line without the white space after it."""
    return F.rtrim(line, F.lit(WHITE_SPACE))


def line_pairs(cut: DataFrame, texts: bool = False) -> DataFrame:
    """A row for each pair of neighbouring lines: document, at (from 0), words, last_words (of both lines), rolled (hash over both hashes), on demand line, next_line."""
    measures = F.zip_with("lines", "words", lambda line, words: F.struct(
        F.xxhash64(bare(line)).alias("hash"), words.alias("words"), *([line.alias("line")] if texts else [])))
    pair = lambda a, b: F.struct(
        F.xxhash64(a["hash"], b["hash"]).alias("rolled"), a["words"].alias("words"), b["words"].alias("last_words"),
        *([a["line"].alias("line"), b["line"].alias("next_line")] if texts else []))
    pairs = with_value(measures, lambda m: F.zip_with(F.slice(m, 1, F.greatest(F.size(m) - 1, F.lit(0))), F.slice(m, 2, F.size(m)), pair))
    return cut.select("document", F.posexplode(pairs).alias("at", "pair")).select("document", "at", "pair.*")


def bit_set(hashes: DataFrame, column: str) -> tuple[DataFrame, int]:
    """A table of bits in which each hash has set one, and their number. It takes a fraction of the hashes' memory, on the driver as well."""
    bits = ROW_BITS
    while bits < min(MOST_BITS, BITS_EACH * hashes.count()):
        bits *= 2
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    # A row for every word of 64 bits, so that none is missing in the arrays.
    blank = hashes.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("ones"))
    words = hashes.select(F.shiftright(place, 6).alias("word"), one.alias("ones")).unionByName(blank).groupBy("word").agg(F.bit_or("ones").alias("ones"))
    rows = words.groupBy(F.shiftright("word", 10).alias("bits_row")).agg(F.sort_array(F.collect_list(F.struct("word", "ones")))["ones"].alias("bits"))
    return saved(rows, "repeated-bits"), bits


def maybe_among(rows: DataFrame, column: str, table: DataFrame, bits: int) -> DataFrame:
    """The rows whose hash is in the set, and a few others that share a bit with one."""
    place = F.col(column).bitwiseAND(F.lit(bits - 1))
    found = rows.withColumn("bits_row", F.shiftright(place, 16)).join(F.broadcast(table), "bits_row")
    word = F.get("bits", F.shiftright(place, 6).bitwiseAND(F.lit(2**10 - 1)).cast("int"))
    return found.where(F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1).drop("bits_row", "bits")


def repeated_chunks(cut: DataFrame) -> DataFrame:
    """The lines that an earlier place has: document, first, last (from 0).

    A chunk is a run of pairs that all occurred before. A line at its end that
    also belongs to a pair first seen here is kept. Pairs of equal hash but
    different bytes don't count as repeated.
    """
    repeated = saved(line_pairs(cut).groupBy("rolled").count().where("count > 1").select("rolled"), "repeated-line-pairs")
    table, bits = bit_set(repeated, "rolled")
    both = F.concat_ws("\n", bare(F.col("line")), bare(F.col("next_line")))
    first = maybe_among(line_pairs(cut, texts=True), "rolled", table, bits).withColumn("bytes", both).groupBy("rolled").agg(
        F.min(F.struct("document", "at")).alias("origin"), F.count("*").alias("places"), (F.min("bytes") != F.max("bytes")).alias("differs"))
    # 1: the first of several places, 2: the only one, which merely shares a bit with others.
    first = saved(first.select("origin.*", F.when(F.col("places") > 1, 1).otherwise(2).alias("seen"), F.when(F.col("differs"), F.col("rolled")).alias("rolled")), "first-line-pairs")
    differing = first.where("rolled is not null").select("rolled")
    found = maybe_among(line_pairs(cut), "rolled", table, bits).join(F.broadcast(differing), "rolled", "left_anti")
    marks = first.where("rolled is null").select("document", "at", F.lit(0).alias("words"), F.lit(0).alias("last_words"), "seen")
    placed = (
        found.select("document", "at", "words", "last_words", F.lit(0).alias("seen")).unionByName(marks).repartition("document")
        .groupBy("document", "at").agg(*(F.max(c).alias(c) for c in ("words", "last_words", "seen"))).where("seen < 2").withColumn("later", F.col("seen") == 0))
    in_order = Window.partitionBy("document").orderBy("at")
    beside = lambda side, step: F.coalesce((side("at").over(in_order) == F.col("at") + step) & ~side("later").over(in_order), F.lit(False))
    chunks = (
        placed.select("*", (F.col("at") - F.sum(F.col("later").cast("int")).over(in_order)).alias("chunk"),
                      beside(F.lag, -1).cast("int").alias("keep_first"), beside(F.lead, 1).cast("int").alias("keep_last")).where("later")
        .groupBy("document", "chunk").agg(
            (F.min("at") + F.max("keep_first")).alias("first"), (F.max("at") + 1 - F.max("keep_last")).alias("last"),
            (F.sum("words") + F.max(F.struct("at", "last_words"))["last_words"]).alias("words")))
    return saved(chunks.where((F.col("words") >= LEAST_WORDS) & (F.col("first") <= F.col("last"))).select("document", "first", "last"), "repeated-chunks")


def without_repeated_chunks(docs: DataFrame, removed_lines: str = "removed_lines") -> DataFrame:
    """Cut repeated chunks from ``text`` and add how many lines went (sentences and pieces count as lines). Every row stays.

    A null text stays null, a text that consists of repeated chunks becomes
    empty. Rows equal in doc_id and text count as one document. An existing
    column named ``removed_lines`` is replaced.
    """
    docs = docs.drop(removed_lines)
    cut = cut_documents(docs)
    chunks = repeated_chunks(cut)
    few = chunks.count() <= MOST_CHUNKS
    chunks = chunks.groupBy("document").agg(F.collect_list(F.struct("first", "last")).alias("chunks"))
    kept = F.filter("lines", lambda line, i: ~F.exists("chunks", lambda c: i.between(c["first"], c["last"])))
    text = F.array_join(F.when(F.col("chunks").isNull(), F.col("lines")).otherwise(kept), "")
    removed = F.aggregate("chunks", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    return cut.join(F.broadcast(chunks) if few else chunks, "document", "left").select(
        *(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), F.coalesce(removed, F.lit(0)).alias(removed_lines))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the chunks that an earlier one holds: doc_id, text, removed_lines."""
    return without_repeated_chunks(read_documents(spark, root).select("doc_id", "text"))
