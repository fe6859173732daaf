"""Ranking and top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: Sequence[str], order_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank (1 + rows strictly ahead) is at most ``k``.

    Ties share a rank and the next rank is skipped, so a group can give more
    than ``k`` rows. A ``rank() <= k`` filter lets Spark insert a per-group
    limit before the shuffle, so each task ships only its local top rows.
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc())
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
