"""Providers' corrections to the emissions panel: the merged panel and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelkit.operators.revisions import latest_revisions, merge_winners, one_per_key, version_history
from panelkit.session import fresh_work_dir
from panelkit.sources import versioned
from panelkit.sources.io import read_table

KEYS = ["Entity", "Year"]
VALUES = ["Annual_CO2_emissions", "Per_capita_CO2_emissions", "Share_of_global_CO2_emissions"]

# A winning correction per key, as stored between deliveries.
WINNERS_SCHEMA = StructType(
    [StructField("Entity", StringType()), StructField("Year", IntegerType())]
    + [StructField("op", StringType()), StructField("revision_id", LongType()), StructField("published_at", TimestampNTZType())]
    + [StructField(v, DoubleType()) for v in VALUES]
)


def base_panel(emissions: DataFrame) -> DataFrame:
    """One row per (Entity, Year) with the three revisable values from one row."""
    keyed = emissions.filter(F.col("Entity").isNotNull() & F.col("Year").isNotNull())
    return one_per_key(keyed, KEYS, VALUES)


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Corrections with re-delivered copies (same ``revision_id``) counted once."""
    return revisions.dropDuplicates(["revision_id"])


def winning_revisions(revisions: DataFrame) -> DataFrame:
    return latest_revisions(revisions, KEYS, VALUES, "revision_id", "published_at", "op")


def merged_panel(emissions: DataFrame, revisions: DataFrame) -> DataFrame:
    """The panel with every key's latest correction applied."""
    return merge_winners(base_panel(emissions), winning_revisions(revisions), KEYS, VALUES)


def apply_emission_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Emissions panel with providers' upserts and deletes merged in, latest winning; written as a table and read back."""
    table = fresh_work_dir(spark, "revised-panel")
    apply_revisions_to_table(spark, read_table(spark, root, "emissions"), read_table(spark, root, "emission_revisions"), table)
    return read_merged_table(spark, table)


def apply_revisions_to_table(spark: SparkSession, emissions: DataFrame, revisions: DataFrame, table_root: str) -> int:
    """Merge a delivery of corrections into a versioned panel table; returns the current version.

    The winning correction per key is kept under ``<table_root>/winners``
    (itself versioned): the winner over all deliveries is the winner among
    the stored winners and the new delivery, so deliveries can come in any
    order or batching. A delivery that changes no winner, such as one applied
    twice, writes nothing. Otherwise the
    merged panel is then committed as the next version under
    ``<table_root>/panel``; readers always see the latest committed one.
    """
    winners_root = f"{table_root.rstrip('/')}/winners"
    panel_root = f"{table_root.rstrip('/')}/panel"
    current = versioned.current_version(spark, winners_root)
    fresh = winning_revisions(revisions).select(*WINNERS_SCHEMA.fieldNames())
    if current is not None:
        stored = versioned.read_current(spark, winners_root, WINNERS_SCHEMA)
        fresh = latest_revisions(stored.unionByName(fresh), KEYS, VALUES, "revision_id", "published_at", "op")
        settled = versioned.current_version(spark, panel_root) == current
        if settled and fresh.join(stored, [*KEYS, "revision_id"], "left_anti").isEmpty():
            return current
    version = (current or 0) + 1
    versioned.write_version(fresh.select(*WINNERS_SCHEMA.fieldNames()), winners_root, version)
    winners = versioned.read_current(spark, winners_root, WINNERS_SCHEMA)
    versioned.write_version(merge_winners(base_panel(emissions), winners, KEYS, VALUES), panel_root, version)
    return version


def read_merged_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest committed merged panel of :func:`apply_revisions_to_table`."""
    return versioned.read_current(spark, f"{table_root.rstrip('/')}/panel", merged_schema())


def merged_schema() -> StructType:
    """Schema of the merged panel table."""
    return StructType(
        [StructField("Entity", StringType()), StructField("Year", IntegerType())]
        + [StructField(v, DoubleType()) for v in VALUES]
        + [StructField("source", StringType())]
    )


APPLY_EMISSION_REVISIONS_SQL = """
WITH base AS (
    SELECT Entity, Year, Annual_CO2_emissions AS a, Per_capita_CO2_emissions AS p, Share_of_global_CO2_emissions AS s
    FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Year ORDER BY Annual_CO2_emissions DESC NULLS LAST,
              Per_capita_CO2_emissions DESC NULLS LAST, Share_of_global_CO2_emissions DESC NULLS LAST) AS rn
          FROM emissions WHERE Entity IS NOT NULL AND Year IS NOT NULL) WHERE rn = 1
), rev AS (
    SELECT DISTINCT * FROM emission_revisions WHERE op IN ('upsert', 'delete')
), win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Year
                       ORDER BY published_at DESC, revision_id DESC) AS rn FROM rev) WHERE rn = 1
)
SELECT coalesce(b.Entity, w.Entity) AS Entity, coalesce(b.Year, w.Year) AS Year,
       CASE WHEN w.op = 'upsert' THEN w.Annual_CO2_emissions ELSE b.a END AS Annual_CO2_emissions,
       CASE WHEN w.op = 'upsert' THEN w.Per_capita_CO2_emissions ELSE b.p END AS Per_capita_CO2_emissions,
       CASE WHEN w.op = 'upsert' THEN w.Share_of_global_CO2_emissions ELSE b.s END AS Share_of_global_CO2_emissions,
       CASE WHEN w.op = 'upsert' THEN 'revision' ELSE 'base' END AS source
FROM base b FULL OUTER JOIN win w ON b.Entity = w.Entity AND b.Year = w.Year
WHERE w.op IS NULL OR w.op <> 'delete'
"""


def revision_history(emissions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Full version history of every corrected entity-year."""
    base = base_panel(emissions)
    return version_history(base, distinct_revisions(revisions), KEYS, "Annual_CO2_emissions", "revision_id", "published_at", "op")


def emission_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each corrected entity-year with its validity period."""
    return revision_history(read_table(spark, root, "emissions"), read_table(spark, root, "emission_revisions"))


EMISSION_REVISION_HISTORY_SQL = """
WITH base AS (
    SELECT Entity, Year, Annual_CO2_emissions AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Year ORDER BY Annual_CO2_emissions DESC NULLS LAST,
              Per_capita_CO2_emissions DESC NULLS LAST, Share_of_global_CO2_emissions DESC NULLS LAST) AS rn
          FROM emissions WHERE Entity IS NOT NULL AND Year IS NOT NULL) WHERE rn = 1
), rev AS (SELECT DISTINCT * FROM emission_revisions),
keys AS (SELECT DISTINCT Entity, Year FROM rev),
v AS (
    SELECT b.Entity, b.Year, NULL::BIGINT AS revision_id, NULL::VARCHAR AS op, b.value,
           NULL::TIMESTAMP AS valid_from, 0 AS base_first
    FROM base b JOIN keys k ON b.Entity = k.Entity AND b.Year = k.Year
    UNION ALL
    SELECT Entity, Year, revision_id, op, CASE WHEN op = 'delete' THEN NULL ELSE Annual_CO2_emissions END,
           published_at, 1 FROM rev
), n AS (
    SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to,
           count(*) OVER (PARTITION BY Entity, Year) AS versions
    FROM v WINDOW w AS (PARTITION BY Entity, Year ORDER BY base_first, valid_from, revision_id)
)
SELECT Entity, Year, version::INTEGER AS version, revision_id, op, value, valid_from, valid_to,
       version = versions AS current
FROM n
"""


def revision_effects(emissions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per entity: how the winning corrections changed its annual emissions.

    Compares the merged panel with the base panel key by key: keys upserted,
    deleted and added, and the net change of the summed annual emissions
    (a deleted key subtracts its base value, an added key adds its value).
    """
    base = base_panel(emissions).select(*KEYS, F.col("Annual_CO2_emissions").alias("_base"))
    winners = winning_revisions(revisions).select(*KEYS, "op", F.col("Annual_CO2_emissions").alias("_new"))
    joined = winners.join(base, KEYS, "left")
    return joined.groupBy("Entity").agg(
        F.sum(F.when(F.col("op") == "upsert", 1).otherwise(0)).cast("long").alias("upserts"),
        F.sum(F.when(F.col("op") == "delete", 1).otherwise(0)).cast("long").alias("deletes"),
        F.count(F.lit(1)).alias("keys_revised"),
        F.sum(
            F.when(F.col("op") == "delete", -F.coalesce(F.col("_base"), F.lit(0.0)))
            .otherwise(F.coalesce(F.col("_new"), F.lit(0.0)) - F.coalesce(F.col("_base"), F.lit(0.0)))
        ).alias("net_change"),
    )


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much providers' corrections change each entity's annual emissions."""
    return revision_effects(read_table(spark, root, "emissions"), read_table(spark, root, "emission_revisions"))


REVISION_IMPACT_SQL = """
WITH base AS (
    SELECT Entity, Year, Annual_CO2_emissions AS b
    FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Year ORDER BY Annual_CO2_emissions DESC NULLS LAST,
              Per_capita_CO2_emissions DESC NULLS LAST, Share_of_global_CO2_emissions DESC NULLS LAST) AS rn
          FROM emissions WHERE Entity IS NOT NULL AND Year IS NOT NULL) WHERE rn = 1
), rev AS (SELECT DISTINCT * FROM emission_revisions WHERE op IN ('upsert', 'delete')),
win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Year
                       ORDER BY published_at DESC, revision_id DESC) AS rn FROM rev) WHERE rn = 1
)
SELECT w.Entity,
       count(*) FILTER (WHERE w.op = 'upsert') AS upserts,
       count(*) FILTER (WHERE w.op = 'delete') AS deletes,
       count(*) AS keys_revised,
       sum(CASE WHEN w.op = 'delete' THEN -coalesce(b.b, 0.0)
                ELSE coalesce(w.Annual_CO2_emissions, 0.0) - coalesce(b.b, 0.0) END) AS net_change
FROM win w LEFT JOIN base b ON b.Entity = w.Entity AND b.Year = w.Year
GROUP BY w.Entity
"""
