"""Join events with the version of a record that was valid when they happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_known(events: DataFrame, versions: DataFrame, event_keys: Sequence[str], version_keys: Sequence[str], event_time: str, version_time: str,
             order: str, values: Sequence[str]) -> DataFrame:
    """Add ``values`` of the latest version published at or before each event.

    ``order`` decides between versions of one time, the largest standing; copies
    of a version count once. Every event stays, with NULLs if its key has no
    version by then. Each version is valid until the next one of its key, so an
    event meets one version at most, however many there are or however long they
    last; events are never multiplied. Only versions are sorted by key: a key
    that holds much of the events is split by Spark like any skewed join.
    """
    given = versions.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(version_keys)], F.col(version_time).alias("_from"), F.col(order).alias("_order"), *values)
    keys = [f"_k{i}" for i in range(len(version_keys))]
    # Of versions published together only the last is ever known.
    last = given.groupBy(*keys, "_from").agg(F.max_by(F.struct(*values), "_order").alias("_values"))
    until = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    valid = last.withColumn("_until", until)
    same = [F.col(e) == F.col(k) for e, k in zip(event_keys, keys, strict=True)]
    then = (F.col(event_time) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(event_time) < F.col("_until")))
    joined = events.join(valid, [*same, then], "left")
    return joined.select(*events.columns, *[F.col("_values")[v].alias(v) for v in values])
