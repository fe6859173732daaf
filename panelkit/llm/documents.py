"""Shared readers and small helpers for the corpus operations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import checkpoint_root
from panelkit.sources.io import dataset_path


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(dataset_path(root, "documents"))


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run under the checkpoint folder that all executors share."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read files that outlive a lost executor.
    """
    spark = df.sparkSession
    path = shared_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scan_partitions(df: DataFrame) -> int:
    """How many tasks read ``df``; it grows with the input and needs no job."""
    return max(1, df.rdd.getNumPartitions())
