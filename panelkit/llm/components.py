"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.documents import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, root. Roots themselves are left out.

    ``links`` has long columns a and b. Every pass hangs neighbours on the
    smallest node around, so the number of passes grows with the logarithm of
    the longest chain. No node's neighbours are gathered in one place.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(below, "a")
        links = saved(
            joined.select("a", F.col("low").alias("b")).unionByName(joined.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a <> b").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
