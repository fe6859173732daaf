"""Reshaping between long and wide layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def widen(
    df: DataFrame,
    index: str,
    column: str,
    values: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot ``measures`` into one column per listed ``column`` value.

    Output: ``index``, then ``<value>_<measure>`` for each value in order and
    each measure in order; spaces are dropped from the value part of the
    name. Every index of the input appears, even one without any listed
    value. When a (index, value) pair repeats, the cells all come from one
    row: the one with the lowest measures (NULLs last), so the pick is
    deterministic. Only rows with a listed value enter the pivot; the others
    just add their index.
    """
    ordered = F.struct(*[e for m in measures for e in (F.col(m).isNull().alias(f"no_{m}"), F.col(m).alias(m))])
    listed = df.filter(F.col(column).isin(list(values))).groupBy(F.col(index).alias("_index")).agg(
        *[F.min(F.when(F.col(column) == value, ordered)).alias(f"_pick_{i}") for i, value in enumerate(values)])
    everyone = df.select(index).distinct()
    cells = [
        F.col(f"_pick_{i}")[m].alias(f"{value.replace(' ', '')}_{m}") for i, value in enumerate(values) for m in measures]
    return everyone.join(listed, F.col(index).eqNullSafe(F.col("_index")), "left").select(index, *cells)


def melt_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """One row per id row and measure holding a non-NULL value.

    Uses Spark's built-in unpivot, so each input row expands in place with no
    shuffle; NULL cells produce no row.
    """
    long = df.unpivot(list(ids), list(measures), name, value)
    return long.filter(F.col(value).isNotNull())
