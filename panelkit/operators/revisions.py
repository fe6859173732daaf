"""Merging dated corrections into a keyed table, and their version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPSERT, DELETE = "upsert", "delete"


def one_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key, the one with the largest values (non-NULL first) standing.

    All values come from the same row. A single aggregate with partial
    combining, so a hot key is reduced before the shuffle.
    """
    order = F.struct(*[e for v in values for e in (F.col(v).isNotNull(), F.col(v))])
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    picked = df.groupBy(*keys).agg(F.max_by(payload, order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def latest_revisions(
    revisions: DataFrame, keys: Sequence[str], values: Sequence[str], id_col: str, time_col: str, op_col: str
) -> DataFrame:
    """The winning correction per key: latest ``time_col``, then largest ``id_col``.

    Re-delivered copies of a correction share its id and its place in the
    order, so they cannot change the winner; the result is the same for
    any order or batching of the input.
    """
    known = revisions.filter(F.col(op_col).isin(UPSERT, DELETE))
    payload = F.struct(
        F.col(op_col).alias(op_col), F.col(id_col).alias(id_col), F.col(time_col).alias(time_col),
        *[F.col(v).alias(v) for v in values],
    )
    picked = known.groupBy(*keys).agg(F.max_by(payload, F.struct(F.col(time_col), F.col(id_col))).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (op_col, id_col, time_col, *values)])


def merge_winners(
    base: DataFrame,
    winners: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    op_col: str = "op",
) -> DataFrame:
    """Apply winning corrections to a keyed base table.

    A winning delete removes the key; a winning upsert replaces all values
    (NULLs included) or adds a new key; unrevised keys keep their values.
    Adds ``source``: 'revision' or 'base'. Keys are matched exactly.
    """
    b = base.select(*keys, *[F.col(v).alias(f"_b_{v}") for v in values], F.lit(True).alias("_in_base"))
    w = winners.select(*keys, F.col(op_col).alias("_op"), *[F.col(v).alias(f"_r_{v}") for v in values])
    joined = b.join(w, list(keys), "full_outer")
    joined = joined.filter(~F.coalesce(F.col("_op") == DELETE, F.lit(False)))
    revised = F.col("_op") == UPSERT
    out = [F.col(k) for k in keys]
    for v in values:
        out.append(F.when(revised, F.col(f"_r_{v}")).otherwise(F.col(f"_b_{v}")).alias(v))
    out.append(F.when(revised, F.lit("revision")).otherwise(F.lit("base")).alias("source"))
    return joined.select(*out)


def version_history(
    base: DataFrame,
    revisions: DataFrame,
    keys: Sequence[str],
    value: str,
    id_col: str,
    time_col: str,
    op_col: str,
) -> DataFrame:
    """Every version of each corrected key with the period it was current.

    Version 1 is the base row when the key exists in the base (no id, no
    op, open start); then each distinct correction by time, then id.
    ``valid_to`` is the next version's start; ``current`` marks the last.
    A partition holds one key's versions, a handful of rows.
    """
    revised_keys = revisions.select(*keys).distinct()
    base_versions = base.join(revised_keys, list(keys), "left_semi").select(
        *keys,
        F.lit(None).cast("long").alias("revision_id"),
        F.lit(None).cast("string").alias("op"),
        F.col(value).alias("value"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(0).alias("_base_first"),
    )
    rev_versions = revisions.select(
        *keys,
        F.col(id_col).cast("long").alias("revision_id"),
        F.col(op_col).alias("op"),
        F.when(F.col(op_col) == DELETE, F.lit(None).cast("double")).otherwise(F.col(value)).alias("value"),
        F.col(time_col).alias("valid_from"),
        F.lit(1).alias("_base_first"),
    )
    versions = base_versions.unionByName(rev_versions)
    w = Window.partitionBy(*keys).orderBy("_base_first", "valid_from", "revision_id")
    numbered = versions.select(
        "*",
        F.row_number().over(w).cast("int").alias("version"),
        F.lead("valid_from").over(w).alias("valid_to"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_versions"),
    )
    return numbered.select(
        *keys, "version", "revision_id", "op", "value", "valid_from", "valid_to",
        (F.col("version") == F.col("_versions")).alias("current"),
    )
