"""Gap filling over entity-by-time panels with value-based (RANGE) frames.

Frames compare times by value, not by row position: with reach 3, year 2020
can borrow from 2017..2019 only, even if the previous row is 2016. Both
frames share one partitioning and ordering, so Spark plans one exchange and
one sort for all of them. A partition holds one entity's distinct times,
which is bounded by the span of the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_time(entity: str, time: str):
    return Window.partitionBy(entity).orderBy(time)


def latest_before(value: Column | str, entity: str, time: str, reach: int) -> Column:
    """The entity's latest non-NULL ``value`` with time in [t - reach, t - 1]."""
    v = F.col(value) if isinstance(value, str) else value
    return F.last(v, ignorenulls=True).over(_by_time(entity, time).rangeBetween(-reach, -1))


def earliest_after(value: Column | str, entity: str, time: str, reach: int) -> Column:
    """The entity's earliest non-NULL ``value`` with time in [t + 1, t + reach]."""
    v = F.col(value) if isinstance(value, str) else value
    return F.first(v, ignorenulls=True).over(_by_time(entity, time).rangeBetween(1, reach))


def forward_fill(df: DataFrame, value: str, entity: str, time: str, reach: int = 3, out: str = "filled") -> DataFrame:
    """Fill NULLs from the latest known value within ``reach`` earlier times.

    Donors are original values, never filled ones. Expects one row per
    (entity, time).
    """
    return df.withColumn(out, F.coalesce(F.col(value), latest_before(value, entity, time, reach)))


def backward_fill(df: DataFrame, value: str, entity: str, time: str, reach: int = 3, out: str = "filled") -> DataFrame:
    """Fill NULLs from the earliest known value within ``reach`` later times."""
    return df.withColumn(out, F.coalesce(F.col(value), earliest_after(value, entity, time, reach)))


def impute_flagged(
    df: DataFrame,
    value: str,
    flag: Column,
    entity: str,
    time: str,
    back: int = 3,
    ahead: int = 3,
    out: str | None = None,
) -> DataFrame:
    """Replace flagged values with the nearest trusted neighbour.

    A flagged row takes the latest non-NULL value within ``back`` earlier
    times, else the earliest within ``ahead`` later times, else NULL; never
    its own value. Flagged values are masked before the frames are
    evaluated, so they are never donors. Rows with a false or NULL flag keep
    their value. Expects one row per (entity, time).
    """
    target = out or value
    masked = F.when(flag, F.lit(None)).otherwise(F.col(value))
    staged = df.withColumn("_flag", flag).withColumn("_donor", masked)
    replacement = F.coalesce(
        latest_before("_donor", entity, time, back),
        earliest_after("_donor", entity, time, ahead),
    )
    return staged.withColumn(
        target, F.when(F.col("_flag"), replacement).otherwise(F.col(value))
    ).drop("_flag", "_donor")


def complete_series(df: DataFrame, entity: str, time: str) -> DataFrame:
    """One row per entity and every integer time between its first and last.

    Returns (entity, time) pairs; join the panel back to it to expose gaps.
    The span per entity is bounded by the calendar, so the explode is small.
    """
    bounds = df.filter(F.col(time).isNotNull()).groupBy(entity).agg(
        F.min(time).alias("_lo"), F.max(time).alias("_hi")
    )
    return bounds.select(entity, F.explode(F.sequence("_lo", "_hi")).alias(time))
