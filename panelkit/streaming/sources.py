"""Stream sources over landed tables and the helpers that run and store streams."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from panelkit.sources.io import dataset_path, write_dataset
from panelkit.sources.schemas import SCHEMAS


#: A file is read however old its time stamp is; Spark would else skip files a week older than the newest one seen.
MAX_FILE_AGE = "36500d"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` under ``root`` as a stream of new files.

    The declared schema is used, so no file is sampled. A table stored as
    one file is watched through its folder with a file-name filter. With
    ``max_files_per_trigger`` each micro-batch reads at most that many new
    files, which bounds the work and memory of every batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = dataset_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start a stream with a checkpoint; with ``available_now`` run until caught up.

    ``available_now`` processes every file present at start (in as many
    micro-batches as the source limits allow) and stops, which suits
    scheduled runs; otherwise the stream keeps running on ``interval``.
    Progress is in the checkpoint, so a restarted run resumes after the
    last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


BATCH = "batch"


def append_changes(root: str, prepare: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to a change log.

    Batch ``b`` is written to ``<root>/batch=<b>``, replacing only that
    folder, so a batch replayed after a failure rewrites its own rows instead
    of adding a second copy. Writes cost the batch's size, never the size of
    the table; the table is reduced from the log when it is read.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}")

    return apply


def read_changes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a change log with the ``batch`` number that wrote them."""
    logged = StructType(schema.fields + [StructField(BATCH, LongType())])
    if not _exists(spark, root):
        return spark.createDataFrame([], logged)
    return spark.read.schema(logged).parquet(root)


def latest_by_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row written by the latest batch for each key (keys compared NULL-safely).

    Streams in update mode emit the full current value of every key they
    change, so the latest batch's row is the current one. One aggregation
    with a partial step, so a key updated by many batches is reduced on the
    map side.
    """
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    picked = changes.groupBy(*keys).agg(F.max_by(payload, F.col(BATCH)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folded_state(table_root: str, batch_id: int, name: str, schema: StructType | str, rows: DataFrame,
                 fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold a batch's rows into a small stored table and return its new content.

    ``fold`` reduces stored and new rows, which share ``schema``, to the new
    table. A batch reads what the batch before it left in one folder and writes
    to the other, so a repeated batch starts from the same state and nothing
    piles up.
    """
    spark = rows.sparkSession
    before, now = (f"{table_root.rstrip('/')}/state-{(batch_id + i) % 2}/{name}" for i in (1, 2))
    stored = spark.read.schema(schema).parquet(before) if batch_id else spark.createDataFrame([], schema)
    write_dataset(fold(stored.unionByName(rows.select(*stored.columns))).select(*stored.columns), now)
    return spark.read.schema(schema).parquet(now)


def batch_partitioned_sink(
    root: str,
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each output under ``<root>/<name>/batch=<id>``.

    Every output is written from the batch's files, through ``prepare`` (for
    example parsing): prepared rows take many times the space of their files,
    so none are kept in between. Each batch overwrites only its own folders, so
    a replayed batch replaces its earlier attempt instead of appending a second
    copy. Reading ``<root>/<name>`` gives every batch's rows (drop the
    ``batch`` column).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        for name, df in outputs(prepare(batch) if prepare is not None else batch).items():
            df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/{BATCH}={batch_id}")

    return apply
