"""As-of join: attach the latest right-side row at or before each left row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    right_key: str,
    right_time: str,
    right_values: list[str],
    time_out: str,
) -> DataFrame:
    """For each left row, the right row with the greatest time <= the left time.

    Both sides are stacked into one frame, partitioned by key and ordered by
    time with right rows first on equal times; a running ``last`` that skips
    NULLs then carries the latest right row forward. This needs one shuffle
    and no range join, and every left row survives (NULLs when no right row
    qualifies). Right rows must have a non-NULL time and values that are
    NULL only together. Partitions hold one key's rows; with annual data that
    is bounded by the calendar.
    """
    left_cols = left.columns
    tagged_left = left.select(
        *[F.col(c) for c in left_cols],
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("int").alias("_rt"),
        *[F.lit(None).cast(right.schema[v].dataType).alias(f"_rv_{v}") for v in right_values],
    )
    tagged_right = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
        F.col(right_key).alias("_k"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(right_time).cast("int").alias("_rt"),
        *[F.col(v).alias(f"_rv_{v}") for v in right_values],
    )
    stacked = tagged_left.unionByName(tagged_right)
    w = Window.partitionBy("_k").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = stacked.select(
        *left_cols,
        "_side",
        F.last("_rt", ignorenulls=True).over(w).alias(time_out),
        *[F.last(f"_rv_{v}", ignorenulls=True).over(w).alias(v) for v in right_values],
    )
    return carried.filter(F.col("_side") == 1).drop("_side")
