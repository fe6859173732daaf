"""Find credentials: by their known forms, and by how random a long string looks.

Two character models score a string: one learnt from samples of random strings,
one from samples of ordinary words and identifiers. A long string that the first
explains much better is reported too. Everything runs in built-in functions;
the models are two small tables of character pairs.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.documents import read_documents
from panelkit.llm.spans import find, listed, no_spans, sha256

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Strings that the models judge. Shorter ones of the same characters are the ordinary words and identifiers to learn from.
LEAST_LENGTH = 20
LONG_STRING = f"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}+"
IDENTIFIER = "[A-Za-z0-9+/_=-]{6,}+"
#: What keys and tokens are usually made of.
ALPHABETS = (
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
#: A string is reported from this mean log-likelihood ratio for each pair of characters (natural logarithm).
LEAST_RATIO = 0.7
#: Character pairs are numbered by code: 95 printable characters, squared.
WIDTH = 95
#: How many times each character counts as seen before the samples are read, in the shares of the characters after it.
PRIOR = 20


def known_forms(text: Column) -> Column:
    """Spans of assignments with a value of 8 characters or more, access key ids and long hexadecimal strings."""
    value = lambda span: F.regexp_extract(span["value"], ASSIGN, 1)
    return F.concat(
        F.when(text.contains("=") | text.contains(":"), F.filter(find(text, ASSIGN, 0), lambda s: F.length(value(s)) >= 8)).otherwise(no_spans()),
        F.when(text.contains("AKIA"), find(text, ACCESS, 1)).otherwise(no_spans()),
        F.when(text.rlike("[0-9a-f]{32}"), find(text, HEX, 2)).otherwise(no_spans()),
    )


def pair_codes(value: Column) -> Column:
    """The number of each pair of neighbouring characters; characters outside printable ASCII count as spaces."""
    code = lambda i: F.greatest(F.least(F.ascii(F.substring(value, i, F.lit(1))) - 32, F.lit(WIDTH - 1)), F.lit(0))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * WIDTH + code(i + 1))


def generated_strings(spark: SparkSession, each: int = 5_000, length: int = 32) -> DataFrame:
    """Random strings over the usual alphabets, the same in every run: value."""
    def drawn(alphabet: str) -> Column:
        place = lambda i: (F.pmod(F.xxhash64("id", i, F.lit(alphabet)), F.lit(len(alphabet))) + 1).cast("int")
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.substring(F.lit(alphabet), place(i), F.lit(1))), "")

    return spark.range(each).select(F.explode(F.array(*map(drawn, ALPHABETS))).alias("value"))


def ordinary_strings(docs: DataFrame) -> DataFrame:
    """The distinct words and identifiers of all texts that are too short to be judged: value."""
    runs = F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))
    return docs.select(F.explode(F.array_distinct(F.filter(runs, lambda run: F.length(run) < LEAST_LENGTH))).alias("value")).distinct()


def pair_shares(counts: dict[int, int]) -> list[float]:
    """The share of each pair among those with its first character, drawn towards the share of its second character anywhere."""
    first, second = [0] * WIDTH, [1] * WIDTH
    for pair, count in counts.items():
        first[pair // WIDTH] += count
        second[pair % WIDTH] += count
    total = sum(second)
    return [(counts.get(p, 0) + PRIOR * second[p % WIDTH] / total) / (first[p // WIDTH] + PRIOR) for p in range(WIDTH**2)]


def learn_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """For each character pair, the log of its share in random strings over that in ordinary ones. Both inputs hold strings in ``value``."""
    seen: list[dict[int, int]] = [{}, {}]
    both = random.select("value", F.lit(0).alias("model")).unionByName(ordinary.select("value", F.lit(1).alias("model")))
    pairs = both.where(F.length("value") > 1).select("model", F.explode(pair_codes(F.col("value"))).alias("pair"))
    for row in pairs.groupBy("model", "pair").count().collect():  # at most twice WIDTH squared rows
        seen[row["model"]][row["pair"]] = row["count"]
    return [math.log(a / b) for a, b in zip(*map(pair_shares, seen), strict=True)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs: above 0 it looks random, below 0 ordinary.

    A pair that comes again adds nothing, so that rows of one character don't look random.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(F.array_distinct(pair_codes(value)), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(value) - 1)


def with_secrets(docs: DataFrame, random: DataFrame | None = None, ordinary: DataFrame | None = None) -> DataFrame:
    """Add ``known`` and ``random``, arrays of spans of the text; the second never overlaps the first.

    ``random`` and ``ordinary`` are labelled samples with a column ``value``:
    strings that look like keys, and strings that don't. By default these are
    generated strings and the shorter words and identifiers of ``docs``. A null
    or empty text has no spans. Existing columns of the two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = learn_ratios(random or generated_strings(docs.sparkSession), ordinary or ordinary_strings(docs))
    outside = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    judged = F.filter(find(text, LONG_STRING, 3), lambda s: outside(s) & (randomness(s["value"], ratios) >= LEAST_RATIO))
    return docs.withColumn("known", known_forms(text)).withColumn("random", F.when(text.rlike(LONG_STRING), judged).otherwise(no_spans()))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document.

    One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 (of
    the known forms' spans) and spans (all of them, as kind:start:end).
    """
    found = with_secrets(read_documents(spark, root).select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        sha256(listed(F.col("known"), KINDS)).alias("base_sha256"),
        listed(F.concat("known", "random"), KINDS).alias("spans"))
