"""Find the phrases whose words stand together more often than their parts do apart.

Phrases are counted level by level, by their number of words. The frequent
phrases of one level form a double-array trie that every task receives. Numpy
holds the trie's state at every place of the text and advances them all at
once. A longer phrase can only be frequent where both the phrase without its
last word and the one without its first word are, so only such places are
counted. Each task sums its own counts before they are shuffled.

The corpus is read as text twice, once to count words and once to number them.
Later levels read those numbers. No table of phrases is broadcast whole: a trie
holds at most ``MOST_PHRASES``, and more phrases take several, one after the other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.documents import read_documents, saved
from panelkit.llm.double_array import DoubleArrayTrie

MOST_PHRASES = 2_000_000
#: Characters of text, and places in it, that a task handles at a time.
CHARACTERS, PLACES = 1_000_000, 1_000_000
#: Letters A-Z become small, a tab a space, and marks that end a piece line breaks.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 9 * b"\n")
NO_LANGUAGE = "und"


def words_of(texts: Iterable[str]) -> list[bytes]:
    """The words of ``texts`` in order, with a line break between pieces. Empty strings among them mean nothing."""
    return "\n".join(texts).encode().translate(PLAIN).replace(b"\n", b" \n ").split(b" ")


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, few at once, because working on them takes several times their size."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, about ``CHARACTERS`` together."""
    held: dict[str, list[str]] = defaultdict(list)
    size: Counter[str] = Counter()
    for batch in in_slices(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            held[lang].append(text)
            size[lang] += len(text)
            if size.total() >= CHARACTERS:
                yield from held.items()
                held.clear()
                size.clear()
    yield from held.items()


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each language has each word: lang, phrase, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in by_language(batches):
            found = Counter(words_of(some))
            del found[b""], found[b"\n"]
            words = pa.array(found.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), words, pa.array(found.values(), pa.int64())], names=["lang", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def numbered(phrases: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Add ``id``, gapless from 1, and say how many there are. Rows are numbered where they lie; only a count per part is summed in one place."""
    at = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    rows = saved(phrases.select("*", F.spark_partition_id().alias("_part"), at.alias("_at")), label)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(parts), "_part").withColumn("id", F.col("_first") + F.col("_at") + 1).drop("_part", "_at", "_first"), rows.count()


def in_blocks(phrases: DataFrame, total: int, *columns: str) -> Iterator[pa.Table]:
    """``phrases`` in tables of at most ``MOST_PHRASES``; one empty table if there are none."""
    for start in range(1, max(total, 1) + 1, MOST_PHRASES):
        yield phrases.where(F.col("id").between(start, start + MOST_PHRASES - 1)).select("id", *columns).toArrow()


def word_numbers(texts: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Each text as an array of word ids (little-endian 32-bit integers): numbers. Rare words and the ends of pieces and of the text are 0."""
    texts = texts.withColumn("numbers", F.lit(b""))
    for block in in_blocks(words, total, "lang", "phrase"):
        shared = texts.sparkSession.sparkContext.broadcast(block)
        more = block.num_rows == MOST_PHRASES  # words may follow, and need the texts
        schema = texts.schema if more else texts.select("numbers").schema

        def encode(batches: Iterator[pa.RecordBatch], shared=shared, more=more) -> Iterator[pa.RecordBatch]:
            ids: dict[str, dict[bytes, int]] = defaultdict(lambda: {b"": -1})
            for lang, word, i in zip(*(shared.value.column(c).to_pylist() for c in ("lang", "phrase", "id")), strict=True):
                ids[lang][word.encode()] = i
            for batch in in_slices(batches):
                out = []
                for lang, text, earlier in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    known, found = ids[lang], words_of([text, ""])
                    numbers = np.fromiter((known.get(word, 0) for word in found), np.int32, len(found))
                    numbers = numbers[numbers >= 0]
                    out.append((np.maximum(numbers, np.frombuffer(earlier, np.int32)) if earlier else numbers).tobytes())
                numbers = pa.array(out, pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], numbers] if more else [numbers], names=["lang", "text", "numbers"] if more else ["numbers"])

        texts = saved(texts.mapInArrow(encode, schema), "word-numbers")
    return texts.select("numbers")


def flat(column: pa.BinaryArray) -> np.ndarray:
    """The 32-bit integers of all rows in a row."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(np.int32)


def like(column: pa.BinaryArray, values: np.ndarray, kept: np.ndarray | None = None) -> pa.BinaryArray:
    """``values`` dealt over rows as those of ``column`` are. With ``kept``, only the values it marks, and no rows without any."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends - ends[0]
    if kept is not None:
        values = values[kept]
        ends = np.unique(4 * np.append(0, np.cumsum(kept))[ends // 4]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())])


def longer_phrases(places: DataFrame, length: int) -> DataFrame:
    """Count the phrases of ``length`` words whose two parts of one word less are frequent: parent (the first part), word, n.

    ``places`` has numbers and states; while phrases are single words, these are the same and numbers stand alone.
    Both ids travel as one number, which halves what most rows of the shuffle hold.
    """
    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.empty(0, np.int64)], 0

        def counts() -> pa.RecordBatch:
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

        for batch in in_slices(batches):
            numbers, states = flat(batch.column(0)), flat(batch.column(batch.num_columns - 1))
            safe = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            held.append(states[safe].astype(np.int64) << 32 | numbers[safe + length - 1])
            size += len(safe)
            if size >= PLACES:
                yield counts()
                held, size = held[:1], 0
        yield counts()

    found = places.mapInArrow(reach, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return found.select(F.shiftright("cell", 32).cast("int").alias("parent"), F.col("cell").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("word"), "n")


def advanced(places: DataFrame, phrases: DataFrame, total: int, length: int) -> DataFrame:
    """Advance every place's state by one word, to the frequent phrase of ``length`` words that begins there.

    Places outside all such phrases are dropped, as no longer phrase can hold
    them; a 0 stays between the rest. Each text keeps a row of its own, so that
    a task never holds more places at once than there are in a few texts.
    """
    places = places.withColumn("reached", F.lit(b""))
    for number, block in enumerate(in_blocks(phrases, total, "parent", "word"), 1):
        trie = DoubleArrayTrie(*(block.column(c).to_numpy() for c in ("parent", "word", "id")))
        shared = places.sparkSession.sparkContext.broadcast(trie)
        more = number * MOST_PHRASES < total  # phrases follow, and need all places

        def step(batches: Iterator[pa.RecordBatch], shared=shared, more=more) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                *_, states, reached = columns = [flat(column) for column in batch.columns]
                numbers, rows = columns[0], batch.column(0)
                following = shared.value.advance(states, np.concatenate([numbers[length - 1 :], np.zeros(length - 1, np.int32)])[: len(states)])
                if len(reached):  # by an earlier block of phrases
                    following = np.maximum(following, reached)
                if more:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], like(rows, following)], names=batch.schema.names)
                    continue
                inside = following > 0
                for i in range(1, length):
                    inside[i:] |= following[: len(following) - i] > 0
                kept = inside | np.concatenate([[False], inside[:-1]])
                yield pa.RecordBatch.from_arrays([like(rows, np.where(inside, numbers, 0), kept), like(rows, following, kept)], names=["numbers", "states"])

        places = saved(places.mapInArrow(step, places.schema if more else "numbers binary, states binary"), "phrase-places")
    return places


def frequent_phrases(docs: DataFrame, least: int = 30, most_words: int = 4) -> DataFrame:
    """All phrases of up to ``most_words`` words that a language has at least ``least`` times.

    One row each: lang, phrase (joined by spaces), a (its occurrences, overlaps
    included) and n (all words of the language). Phrases do not reach over the
    ends of pieces. A null text has no words; a null lang is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = saved(word_counts(texts), "word-counts")
    level, total = numbered(counts.where(F.col("n") >= least), "frequent-words")
    words = level.select(F.col("id").alias("word"), F.col("phrase").alias("last"))
    places = word_numbers(texts, level, total)
    found = level.select("lang", "phrase", F.col("n").alias("a"))
    for length in range(2, most_words + 1):
        cells = longer_phrases(places, length).where(F.col("n") >= least)
        shorter = level.select(F.col("id").alias("parent"), "lang", "phrase")
        named = cells.join(shorter, "parent").join(words, "word").withColumn("phrase", F.concat_ws(" ", "phrase", "last")).drop("last")
        level, total = numbered(named, "frequent-phrases")
        found = found.unionByName(level.select("lang", "phrase", F.col("n").alias("a")))
        if length < most_words:
            places = advanced(places, level, total, length)
    return found.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang")


def scored(phrases: DataFrame, covered: int = 80) -> DataFrame:
    """Score phrases of two words and more by how much of their parts' occurrences they make up.

    A cut into a first part (l occurrences) and the rest (r) gives the score
    2,000,000 * a / (l + r), rounded down; the lowest cut counts, the earliest
    of equals. A phrase inside a longer one that has at least ``covered``
    percent as many occurrences is left out.
    """
    words = F.split("phrase", " ", -1)
    longer = phrases.where(F.size(words) > 1).withColumn("words", words)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "n", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words")).alias("rest"))
    counts = lambda part, count: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(count))
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    lowest = (
        cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")))
    inner = longer.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    return lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)"))
    ).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, most_words: int = 4) -> DataFrame:
    """Each language's ``top`` phrases by score, then occurrences, then the phrase itself: lang, rank, phrase, a, l, r, n, score.

    Reads the columns lang and text; others may be there under any name.
    """
    phrases = saved(frequent_phrases(docs, least, most_words), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of the ``documents`` table, per language."""
    return collocations(read_documents(spark, root))
