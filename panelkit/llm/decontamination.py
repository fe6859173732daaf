"""Find benchmark questions in a corpus, also with other numbers, names or units in them.

Texts become templates: numbers, names and units are replaced by a placeholder
of their type. Windows of eight template words, or of a whole
shorter question, are matched by hash. A document
then holds a question if one occurrence has enough of the question's windows and
its slots are filled consistently: a value that the question repeats is one value
in the document too. Different values may become equal there. Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.documents import read_documents, saved
from panelkit.sources.io import dataset_path

WINDOW = 8
#: The share of a question's windows that a document must hold.
LEAST_SHARE = 0.2
#: Up to this many question windows are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000

# Placeholders are letters that texts don't use. What they replace is never part of a longer word, so each is a word by itself.
NUMBER, UNIT, NAME = "ꟼ", "ꟻ", "ꟷ"
UNITS = "%|€|\\$|°C|km|cm|mm|kg|mg|ml|m|g|l|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|euros?|dollars?"
# Each pattern tries its first character before it looks behind, which keeps the scan of ordinary text fast.
A_NUMBER = r"[0-9](?<![\p{L}\p{N}].)[0-9]*+(?:[.,][0-9]++)*+(?![\p{L}\p{N}])"
A_UNIT = rf"(?<={NUMBER})\x20?(?:{UNITS})(?![\p{{L}}\p{{N}}])"
A_NAME = r"\p{Lu}(?<=[\p{Ll},;]\x20.)\p{L}++(?!\p{N})"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def template(text: Column) -> Column:
    """The words of a text in lower case, with typed placeholders."""
    numbers = F.regexp_replace(F.regexp_replace(text, A_NAME, NAME), A_NUMBER, NUMBER)
    units = F.when(text.rlike("[0-9]"), F.regexp_replace(numbers, A_UNIT, f" {UNIT}")).otherwise(numbers)
    return F.filter(F.split(F.lower(units), BETWEEN_WORDS, -1), lambda word: word != "")


def slots(text: Column, words: Column) -> Column:
    """The values that a template replaced, each with its word's place: array of (at, value)."""
    named = F.regexp_replace(text, A_NAME, NAME)
    numbered = F.regexp_replace(named, A_NUMBER, NUMBER)
    place = lambda mark: F.filter(F.transform(words, lambda w, i: F.when(w == mark, i)), lambda i: i.isNotNull())
    pair = lambda at, value: F.struct(at.alias("at"), value.alias("value"))
    found = [(NAME, text, A_NAME), (NUMBER, named, A_NUMBER), (UNIT, numbered, A_UNIT)]
    return F.concat(*(F.zip_with(place(mark), F.regexp_extract_all(source, F.lit(pattern), F.lit(0)), pair) for mark, source, pattern in found))


def windows(words: Column, length: Column) -> Column:
    """Every ``length`` words in a row: array of (at, window), at from 0, window a hash. A shorter or empty text has none."""
    window = lambda i: F.struct((i - 1).alias("at"), F.xxhash64(F.slice(words, i, length)).alias("window"))
    found = F.when((length > 0) & (F.size(words) >= length), F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), window))
    return F.coalesce(found, F.array().cast("array<struct<at:int,window:bigint>>"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The questions that documents hold.

    One row per document and question: doc_id, item_id, share (of the
    question's windows) and changed_slots (placeholders with another value
    than in the question). Null and empty texts hold nothing and are held by
    nothing.
    """
    items = saved(
        benchmark.where(F.col("text").isNotNull()).select("item_id", "text", template(F.col("text")).alias("words")), "benchmark-templates")
    length = F.least(F.size("words"), F.lit(WINDOW))  # a shorter question is one window
    wanted = items.select("item_id", F.inline(windows(F.col("words"), length)).alias("item_at", "window"))
    lengths = sorted({WINDOW} | {r.length for r in items.select(length.alias("length")).distinct().collect() if r.length})
    wanted = F.broadcast(wanted) if wanted.count() <= MOST_BROADCAST else wanted
    document = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document")
    templates = docs.where(F.col("text").isNotNull()).select(document, template(F.col("text")).alias("words"))
    places = templates.select("document", F.inline(F.concat(*(windows(F.col("words"), F.lit(n)) for n in lengths))).alias("at", "window"))
    sizes = items.select("item_id", (F.size("words") - length + 1).alias("windows"))
    matched = places.join(wanted, "window").groupBy("document", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("held"))
    found = (
        occurrences(matched).groupBy("document", "item_id", "occurrence")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"), F.collect_set("shift").alias("shifts"))
        .join(sizes, "item_id").withColumn("share", F.col("held") / F.col("windows")).where(F.col("share") >= LEAST_SHARE))
    found = saved(found, "benchmark-matches")
    return consistent(found, docs, items)


def occurrences(matched: DataFrame) -> DataFrame:
    """Add ``occurrence``: where a question may stand in a document.

    Windows of an exact copy all have one shift between question and document.
    Added or missing words make it several near ones, longer insertions any.
    A row is therefore repeated for its shift, its run of near shifts and the
    whole document, and each of these is looked at by itself.
    """
    in_order = Window.partitionBy("document", "item_id").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(in_order) > WINDOW, F.lit(False)).cast("int")
    runs = matched.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order).cast("int"))
    places = [F.struct(F.lit(kind).alias("kind"), place.cast("int").alias("place")) for kind, place in enumerate((F.col("shift"), F.col("run"), F.lit(0)))]
    return runs.select("document", "item_id", "shift", "held", F.explode(F.array(*places)).alias("occurrence"))


def consistent(found: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The questions with an occurrence where each value has one counterpart; the fullest and least changed one counts.

    A question's slot faces the document's slot at the same distance from the
    matched windows. Only texts with a match and a placeholder are looked at.
    """
    key = ["item_id", "document", "occurrence"]
    asked = items.select("item_id", F.explode(slots(F.col("text"), F.col("words"))).alias("asked"))
    open_slots = found.select(*key, F.explode("shifts").alias("shift")).join(asked, "item_id")
    texts = docs.where(F.col("text").rlike(r"[0-9]|\p{Lu}(?<=[\p{Ll},;]\x20.)")).select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document"), "text")
    texts = texts.join(open_slots.select("document").distinct(), "document").distinct()
    given = texts.withColumn("words", template(F.col("text"))).select("document", F.explode(slots(F.col("text"), F.col("words"))).alias("given"))
    facing = open_slots.join(given, "document").where(F.col("given.at") == F.col("asked.at") + F.col("shift"))
    filled = facing.select(*key, F.col("asked.value").alias("a"), F.col("given.value").alias("b"), F.col("asked.at").alias("at")).distinct()
    checked = filled.groupBy(*key).agg(
        F.count_distinct("a", "b").alias("pairs"), F.count_distinct("a").alias("from"),
        F.count_distinct(F.when(F.col("a") != F.col("b"), F.col("at"))).alias("changed_slots"))
    return (
        found.join(checked, key, "left").where("pairs is null or pairs = from")
        .groupBy("document", "item_id").agg(F.max(F.struct("share", (-F.coalesce("changed_slots", F.lit(0))).alias("kept"))).alias("best"))
        .select("document.doc_id", "item_id", "best.share", (-F.col("best.kept")).alias("changed_slots")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark questions that documents hold: doc_id, item_id, share, changed_slots."""
    return contaminated(read_documents(spark, root).select("doc_id", "text"), spark.read.parquet(dataset_path(root, "benchmark")))
