"""Pair names that differ by a few typing errors, without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column, errors: int) -> Column:
    """``name`` itself and everything that removing up to ``errors`` characters leaves."""
    found = F.array(name)
    for _ in range(errors):
        shorter = lambda text: F.when(F.length(text) > 0, F.transform(
            F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        ).otherwise(F.array().cast("array<string>"))
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


def near_names(left: DataFrame, right: DataFrame, left_name: str, right_name: str, errors: int = 2) -> DataFrame:
    """All pairs of names at an edit distance of 1 to ``errors``, with the distance as ``errors``.

    Two names so close share a text that both become by removing characters, at
    most one for each error. Names are therefore joined on those texts, and only
    such pairs are measured. Characters are Unicode code points. Names must be
    distinct on each side; NULL pairs with nothing.
    """
    shared = lambda names, name: names.select(F.col(name), F.explode(shortened(F.col(name), errors)).alias("_shared"))
    pairs = shared(left, left_name).join(shared(right, right_name), "_shared").select(left_name, right_name).distinct()
    measured = pairs.withColumn("errors", F.levenshtein(left_name, right_name))
    return measured.where(F.col("errors").between(1, errors))
