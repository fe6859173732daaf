"""Find pattern matches with their positions, in built-in column functions only.

A span has ``start``, ``rank`` (its kind's place in a list of kinds), ``end``
(exclusive) and ``value``; positions count characters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find(text: Column, pattern: str, rank: int, offset: Column | int = 0, keep: Callable[[Column], Column] | None = None) -> Column:
    """All matches of a Java regular expression, leftmost first and not overlapping. It must not match nothing.

    With ``keep``, only the matches whose value it accepts.
    """
    offset = F.lit(offset) if isinstance(offset, int) else offset
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["value"].alias("value"))
        spans = F.concat(done["spans"], F.array(span))
        return F.struct(end.alias("at"), (F.when(keep(pair["value"]), spans).otherwise(done["spans"]) if keep else spans).alias("spans"))

    return F.aggregate(
        F.zip_with(between, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        F.struct(offset.cast("int").alias("at"), no_spans().alias("spans")),
        step,
        lambda done: done["spans"],
    )


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)
