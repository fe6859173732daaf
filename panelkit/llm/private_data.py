"""Find personal data, and the words that would give it away.

Addresses and numbers are found by their form. Removing them is not enough
where other words stand for them: if a word hardly ever occurs in the corpus
without a certain address, reading the word reveals the address. The share of
an address's information that a word carries is measured from co-occurrence
over all whole documents, and words above a threshold are reported for removal
wherever they stand.
Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.documents import read_documents, saved
from panelkit.llm.spans import find, listed, no_spans, sha256

KINDS = ("email", "ip", "card", "phone", "term")
# A match can only begin where its first run of characters does, or where the match before ended; saying so keeps long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALUE = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?){3}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}][\p{L}\p{N}'-]*+"

#: A word must accompany a value in this many documents, and carry this share of the value's information.
LEAST_DOCUMENTS, LEAST_DISCLOSURE = 3, 0.9
#: Up to this many disclosing words are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of card numbers: from the right, every second digit doubled, its digits added."""
    places = F.transform(
        F.sequence(F.lit(1), F.length(number)),
        lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return F.aggregate(places, F.lit(0), lambda total, n: total + F.when(n > 9, n - 9).otherwise(n)) % 10 == 0


def personal_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, card numbers and international phone numbers."""
    long_number = lambda s: F.length(digits(s["value"])).between(14, 19)
    return F.concat(
        F.when(text.contains("@"), find(text, EMAIL, 0)).otherwise(no_spans()),
        F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(find(text, IP, 1), lambda s: s["value"].rlike(IP_VALUE))).otherwise(no_spans()),
        F.when(text.rlike(r"[0-9][\x200-9-]{12}"), F.filter(find(text, CARD, 2), lambda s: F.when(long_number(s), passes_luhn(digits(s["value"]))).otherwise(False))).otherwise(no_spans()),
        F.when(text.contains("+"), F.filter(find(text, PHONE, 3), lambda s: F.length(digits(s["value"])).between(10, 15))).otherwise(no_spans()),
    )


def words_of(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def by_documents(carriers: DataFrame, column: str) -> DataFrame:
    """Each value of an array column with the set of documents that hold it, as a struct of their number and two hashes over them: value, documents.

    Only sets of LEAST_DOCUMENTS or more.
    """
    held = carriers.select(F.xxhash64("document").alias("a"), F.xxhash64("document", F.lit(1)).alias("b"), F.explode(column).alias("value"))
    sets = held.groupBy("value").agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    return sets.where(F.col("n") >= LEAST_DOCUMENTS).select("value", F.struct("n", "a", "b").alias("documents"))


def disclosing_words(docs: DataFrame, carriers: DataFrame) -> DataFrame:
    """The words that carry at least LEAST_DISCLOSURE of some protected value's information.

    ``carriers`` has a row for each document with protected values: values and
    words, without repetition. The information that word w gives about value v
    is log(P(v|w)/P(v)), all of it is -log P(v); documents are what is counted.
    Values that stand in exactly the same documents behave alike, and so do
    words. One of each such class is therefore compared, so that copies of a
    long list of addresses cost no more than copies of a short one.
    """
    values, words = (saved(by_documents(carriers, column), f"{column}-by-documents") for column in ("values", "words"))

    def classes(column: str, sets: DataFrame, name: str) -> DataFrame:
        held = carriers.select("document", F.explode(column).alias("value"))
        return held.join(sets, "value").select("document", F.col("documents").alias(name)).distinct()

    together = (
        classes("values", values, "of_value").join(classes("words", words, "of_word"), "document")
        .groupBy("of_value", "of_word").agg(F.count("*").alias("both")).where(F.col("both") >= LEAST_DOCUMENTS))
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("value")).groupBy("value").agg(F.count("*").alias("with_word"))
    total = docs.count()
    everything = -F.log(F.col("of_value.n") / total)
    # A word in more documents than this tells too little about any value of its class; the rest is decided for each word.
    best = together.where(everything > 0).groupBy("of_word").agg(
        F.max(F.log("both") + (1 - LEAST_DISCLOSURE) * everything).alias("most"))
    return (
        words.join(best, F.col("documents") == F.col("of_word")).join(counts, "value")
        .where(F.log("with_word") <= F.col("most")).select(F.col("value").alias("word")))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal`` and ``disclosing``, arrays of spans of doc_id's text. A null or empty text has none.

    ``disclosing`` holds every mention, in any document, of words that would
    reveal personal data of the corpus.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document")
    found = docs.withColumn("personal", personal_spans(F.coalesce("text", F.lit(""))))
    carriers = saved(
        found.where(F.size("personal") > 0)
        .select(document, F.array_distinct("personal.value").alias("values"), words_of(F.col("text")).alias("words"))
        .dropDuplicates(["document"]), "documents-with-personal-data")
    disclosing = saved(disclosing_words(docs, carriers), "disclosing-words")
    disclosing = F.broadcast(disclosing) if disclosing.count() <= MOST_BROADCAST else disclosing
    terms = docs.select(document, F.explode(words_of(F.col("text"))).alias("word")).join(disclosing, "word")
    terms = terms.groupBy("document").agg(F.collect_set("word").alias("_words")).select(
        F.col("document.doc_id").alias("_id"), F.col("document.text").alias("_text"), "_words")
    mentions = find(F.col("text"), WORD, 4, keep=lambda word: F.array_contains("_words", F.lower(word)))
    outside = lambda s: ~F.exists("personal", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"]))
    return (
        found.join(terms, found["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(found["text"]) == F.col("_text")), "left")
        .withColumn("disclosing", F.when(F.col("_words").isNotNull(), F.filter(mentions, outside)).otherwise(no_spans()))
        .drop("_id", "_text", "_words", "text")
    )


def without_spans(text: Column, spans: Column, generalise: bool = True) -> Column:
    """``text`` with each span replaced by its kind, as in [email], or removed. Overlapping spans count as one, of the first one's kind."""
    label = lambda s: F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), s["rank"]), F.lit("]")) if generalise else F.lit("")

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        cleaned = F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], before, label(s)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), cleaned.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(F.array_sort(spans), start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def without_personal_data(docs: DataFrame, generalise: bool = True) -> DataFrame:
    """``docs`` with personal data and disclosing words generalised to their kind, or removed. A null text stays null."""
    found = with_personal_data(docs.withColumn("_given", F.col("text")))
    cleaned = without_spans(F.col("_given"), F.concat("personal", "disclosing"), generalise)
    return found.select(*(cleaned.alias(c) if c == "text" else F.col(c) for c in docs.columns))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document.

    One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256
    (of the spans found by form) and spans (all, as kind:start:end).
    """
    found = with_personal_data(read_documents(spark, root).select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("personal", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])),
        sha256(listed(F.col("personal"), KINDS)).alias("base_sha256"),
        listed(F.concat("personal", "disclosing"), KINDS).alias("spans"))
