"""Panel operators: leaving out members, narrowing numbers and key alignment.

A panel is a long table keyed by (entity, time). These operators are lazy
DataFrame transformations; filters stay simple predicates so Catalyst pushes
them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_members(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` is NULL or exactly one of ``values``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(list(values)))


def narrow(col: Column | str) -> Column:
    """Narrow a number to a 32-bit float."""
    return (F.col(col) if isinstance(col, str) else col).cast("float")


def align(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on same-named keys; output is keys, left columns, right columns.

    No join hint is given: the optimiser broadcasts a side only when its
    measured size is under the broadcast threshold, and adaptive execution
    re-plans with run-time sizes.
    """
    return left.join(right, list(keys), "inner")
