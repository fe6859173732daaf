"""Readings beside the emissions as they were known when the reading came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import clean_label, parse_month
from panelkit.operators.intervals import as_known
from panelkit.operators.revisions import DELETE, UPSERT
from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.revisions import KEYS
from panelkit.sources.io import read_table


def with_emissions_as_known(arrivals: DataFrame, emissions: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per arriving reading: received_at, country, year, emissions and revision_id.

    The latest correction published by ``received_at`` decides, with the largest
    id of equals; a deleted year has no emissions. Without a correction the
    panel's own value stands, the lowest if the key repeats, and revision_id is
    NULL. Later corrections never show, so the result can be reproduced at any time.
    """
    events = arrivals.select("received_at", clean_label("Country").alias("country"), F.year(parse_month("Date")).alias("year"))
    value = F.when(F.col("op") == UPSERT, F.col("Annual_CO2_emissions"))
    versions = revisions.where(F.col("op").isin(UPSERT, DELETE)).select(*KEYS, "published_at", "revision_id", value.alias("_revised"))
    known = as_known(events, versions.withColumn("_id", F.col("revision_id")), ["country", "year"], KEYS, "received_at", "published_at", "_id", ["revision_id", "_revised"])
    panel = emissions.groupBy(*KEYS).agg(F.min("Annual_CO2_emissions").alias("_first"))
    joined = known.join(panel, (F.col("country") == F.col("Entity")) & (known["year"] == panel["Year"]), "left")
    return joined.select("received_at", "country", known["year"], F.when(F.col("revision_id").isNotNull(), F.col("_revised")).otherwise(F.col("_first")).alias("emissions"), "revision_id")


def readings_with_emissions_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every arriving reading with its country's emissions of that year as known on arrival."""
    return with_emissions_as_known(*(read_table(spark, root, name) for name in ("reading_arrivals", "emissions", "emission_revisions")))


READINGS_WITH_EMISSIONS_AS_KNOWN_SQL = f"""
WITH events AS (
    SELECT row_number() OVER () AS event, received_at, {sqlf.CLEAN_COUNTRY} AS country, CAST(year({sqlf.PARSED_MONTH}) AS INTEGER) AS year
    FROM reading_arrivals
), known AS (
    SELECT event, revision_id, CASE WHEN op = 'upsert' THEN Annual_CO2_emissions END AS revised,
           row_number() OVER (PARTITION BY event ORDER BY published_at DESC, revision_id DESC) AS place
    FROM events JOIN emission_revisions r ON r.Entity = country AND r.Year = events.year AND published_at <= received_at AND op IN ('upsert', 'delete')
), panel AS (SELECT Entity, Year, min(Annual_CO2_emissions) AS first FROM emissions GROUP BY 1, 2)
SELECT e.received_at, e.country, e.year, CASE WHEN k.event IS NULL THEN p.first ELSE k.revised END AS emissions, k.revision_id
FROM events e LEFT JOIN known k ON k.event = e.event AND k.place = 1
LEFT JOIN panel p ON p.Entity = e.country AND p.Year = e.year
"""
