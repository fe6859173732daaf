"""Spread rows over shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone: there is no
ring table to keep, any job can recompute it, and appending a shard moves only
the share of rows that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.documents import read_documents, saved

SHARDS = 24


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: follow the key's pseudo-random jumps until one leaves the range."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    reached = np.zeros(len(state), np.int64)
    while len(moving):
        shard[moving] = reached
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        reached = ((reached + 1) * (2.0**31 / ((state >> np.uint64(33)) + np.uint64(1)).astype(float))).astype(np.int64)
        inside = reached < shards
        moving, state, reached = moving[inside], state[inside], reached[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key of any type. Equal keys share a shard; a null key is a key too."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(), shards))

    return place(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered within small blocks, and each block starts where the
    counts of the earlier blocks of its shard end, so no shard is sorted or
    counted in one task.
    """
    rows = saved(rows.withColumn("_block", F.spark_partition_id()), "sharded-rows")
    in_order = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "_block").agg(F.count("*").alias("_rows")).select(
        shard, "_block", F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_block").orderBy("_row")
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()).join(starts, [shard, "_block"])
    return numbered.withColumn(slot, F.col("_start") + F.row_number().over(within) - 1).drop("_block", "_row", "_start")


def write_shards(rows: DataFrame, path: str, key: str, shards: int = SHARDS) -> None:
    """Write rows as Parquet folders ``shard=0``, ``shard=1`` and so on."""
    rows.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, keyed by doc_id.

    One row per document: doc_id, size (UTF-8 bytes of the text plus 8),
    text_crc32, law (``key``), shard, slot (place within the shard) and
    grown_shard (the shard if one more were appended). A null text has no
    bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
