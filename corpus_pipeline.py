"""Prepare the ``documents`` table for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last adds token ids. Between stages the
documents are written as Parquet, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, decontamination, line_dedup, ngram_join, toxicity
from panelkit.llm.documents import read_documents, saved, unused_name
from panelkit.sources.io import dataset_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, learnt from ``labels``, calls toxic."""
    score = unused_name(docs, "score")
    return toxicity.fit(docs, spark.read.parquet(dataset_path(root, "labels"))).score(docs, score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds. Every document stays, if need be with an empty text."""
    removed = unused_name(docs, "removed_lines")
    cut = line_dedup.without_repeated_chunks(docs, removed)
    return cut.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).drop(removed)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest id.

    A row without an id counts as the last of its class, and of a row that
    arrived more than once one stays. Texts without words are no duplicates.
    """
    row = row_hash(docs)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("number"), row.alias("row"))
    classes = ngram_join.similar_documents(docs.select(place.alias("doc_id"), "text")).where("n_shingles > 0")
    other = unused_name(docs, "other")
    others = saved(classes.where("doc_id.number <> component_id.number").select(
        F.col("doc_id.row").alias(other), (F.col("doc_id.row") == F.col("component_id.row")).alias("again")).distinct(), "near-duplicates")
    first = docs.join(others.select(other), row == F.col(other), "left_anti")
    arrived_again = docs.join(others.where("again").select(other), row == F.col(other), "left_semi")
    return first.unionByName(arrived_again.dropDuplicates())


def row_hash(docs: DataFrame) -> Column:
    """A number for each row, equal for equal rows. It finds rows again without a copy of their texts."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold questions of ``benchmark``, also those without an id."""
    row = F.xxhash64("doc_id", "text")
    leaks = decontamination.contaminated(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(dataset_path(root, "benchmark")))
    leaks = saved(leaks.select(F.col("doc_id").alias("leak")).distinct(), "benchmark-leaks")
    return docs.join(leaks, row == F.col("leak"), "left_anti")


def add_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add token_ids (little-endian 32-bit integers), n_tokens, and whether they decode to the text."""
    return bpe.with_tokens(docs, decoded="decodes", compare=True).select(
        *docs.columns, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_tokens", add_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
