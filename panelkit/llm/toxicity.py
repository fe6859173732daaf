"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

An n-gram's weight starts from how much oftener toxic texts hold it than clean
ones; a logistic regression then learns how far to trust each scaled n-gram.
Character n-grams also catch new endings of a known stem. Learning uses a
bounded number of labelled texts; scoring reads every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.llm.documents import read_documents, saved
from panelkit.sources.io import dataset_path

GRAMS = (4, 5)
BUCKETS = 1 << 21
#: At most this many labelled texts of each class are learnt from, chosen by a hash of their id.
MOST_PER_CLASS = 6_000
#: At most this many n-grams get a weight: those whose share differs most clearly between the classes.
MOST_GRAMS = 20_000


def gram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of every n-gram of a text, with repeats; letter case is ignored."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    found = []
    for n in GRAMS:
        if len(points) < n:
            continue
        end = len(points) - n + 1
        mixed = np.full(end, n, np.uint32)
        for i in range(n):
            mixed = (mixed ^ points[i : i + end]) * np.uint32(0x01000193)
            mixed ^= mixed >> np.uint32(15)
        found.append(mixed % np.uint32(BUCKETS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


@dataclass
class ToxicityModel:
    """Weights by bucket, and the log-odds of a text that has none of them."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add the probability that a text is toxic; an existing column of that name is replaced.

        Null and empty texts get that of a text without evidence.
        """
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.weights
        shared, intercept = docs.sparkSession.sparkContext.broadcast(table), self.intercept
        docs = docs.drop(column)
        schema = StructType([*docs.schema.fields]).add(column, "double")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight = shared.value
            for batch in batches:
                odds = []
                for text in batch.column("text"):
                    grams = gram_buckets(text.as_py())
                    odds.append(intercept + float(weight[np.unique(grams[weight[grams] != 0])].sum()))
                scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

        return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` labelled texts of each class: text, toxic, weight. The weights restore the classes' real shares."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [
        known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        .withColumn("weight", F.lit(size / min(size, most)))
        for toxic, size in sizes.items()
    ] or [known.withColumn("weight", F.lit(1.0))]
    ids = chosen[0] if len(chosen) == 1 else chosen[0].unionByName(chosen[1])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic", "weight")


def fit(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> ToxicityModel:
    """Learn from documents labelled 0 or 1 in ``labels.toxic`` that are not held out.

    Without examples of both classes every text gets the same score, which lies
    below one half unless toxic examples prevail.
    """
    sample = saved(labelled_sample(docs, labels, most_per_class), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic, np.unique(gram_buckets(text.as_py()))] += 1
        used = np.flatnonzero(counts.any(axis=0))
        for at in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c[at]) for c in counts)], names=["gram", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log((toxic + 1) / (clean + 2))))
    share_toxic, share_clean = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    pooled = (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    strongest = (
        sample.select("text", "toxic").mapInArrow(count, "gram long, clean long, toxic long")
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("gram", F.log(share_toxic / share_clean).alias("ratio"),
                (F.abs(share_toxic - share_clean) / F.sqrt(pooled * (1 / toxic + 1 / clean))).alias("clarity"))
        .where("clarity > 2.5").orderBy(F.desc("clarity"), "gram").limit(MOST_GRAMS).toPandas()
    )
    grams, ratios = strongest["gram"].to_numpy(np.int64), strongest["ratio"].to_numpy(float)
    order = np.argsort(grams)
    grams, ratios = grams[order], ratios[order]
    if not len(grams):
        return ToxicityModel(grams, ratios, float(np.log((toxic + 1) / (clean + 2))))

    @F.udf(VectorUDT())
    def scaled(text):
        at = np.flatnonzero(np.isin(grams, gram_buckets(text)))
        return Vectors.sparse(len(grams), at, ratios[at])

    rows = saved(sample.select(F.col("toxic").alias("label"), "weight", scaled("text").alias("features")), "toxicity-features")
    learnt = LogisticRegression(weightCol="weight", regParam=0.002, standardization=False, maxIter=60).fit(rows)
    return ToxicityModel(grams, learnt.coefficients.toArray() * ratios, float(learnt.intercept))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learnt from the labels that are not held out.

    One row per document: doc_id, held_out, score, predicted (1 from a score of one half).
    """
    docs = read_documents(spark, root)
    model = fit(docs, spark.read.parquet(dataset_path(root, "labels")))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
