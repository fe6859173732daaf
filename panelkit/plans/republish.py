"""Republish the climate outputs after providers' corrections, and report what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.revisions import UPSERT
from panelkit.plans import climate
from panelkit.plans.jobs import OUTPUTS, build_outputs
from panelkit.plans.revisions import KEYS, VALUES, winning_revisions
from panelkit.session import fresh_work_dir
from panelkit.sources.io import read_table, write_dataset


def corrected_rows(emissions: DataFrame, winners: DataFrame) -> DataFrame:
    """The panel's keys and revisable values with every corrected key settled.

    A winning upsert puts one row in place of all rows of its key, or adds
    it; a winning delete removes them all. Other rows stay as they are,
    repeats and rows without a key included.
    """
    untouched = emissions.select(*KEYS, *VALUES).join(winners.select(*KEYS), KEYS, "left_anti")
    return untouched.unionByName(winners.filter(F.col("op") == UPSERT).select(*KEYS, *VALUES))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per Year: rows of ``before`` without a counterpart (removed) and rows of ``after`` without one (added).

    Whole rows are compared, repeats counted and NULLs equal. Years without a
    difference give no row.
    """
    both = before.withColumn("_more", F.lit(1)).unionByName(after.withColumn("_more", F.lit(-1)))
    surplus = both.groupBy(*before.columns).agg(F.sum("_more").alias("_more")).filter(F.col("_more") != 0)
    return surplus.groupBy("Year").agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("removed"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("added"))


def republish(spark: SparkSession, landed_root: str, revisions: DataFrame, out_root: str, files: int | None = 1) -> DataFrame:
    """Put corrected datasets in place of the published ones under ``out_root``.

    Returns dataset, Year, removed and added. All four are first built
    elsewhere and compared, so a failure up to then leaves the published ones
    as they were; each is then replaced, ascending by Year.
    """
    emissions = corrected_rows(read_table(spark, landed_root, "emissions"), winning_revisions(revisions))
    readings, global_series = (read_table(spark, landed_root, name) for name in ("country_temperatures", "global_temperatures"))
    work = fresh_work_dir(spark, "republish")
    published, staged = ({name: f"{root.rstrip('/')}/{name}" for name in OUTPUTS} for root in (out_root, work))
    reports = []
    for name, build in OUTPUTS.items():
        write_dataset(build(emissions, readings, global_series), staged[name])
        changes = changed_rows(spark.read.parquet(published[name]), spark.read.parquet(staged[name]))
        reports.append(changes.select(F.lit(name).alias("dataset"), "Year", "removed", "added"))
    write_dataset(reduce(DataFrame.unionByName, reports), f"{work}/report")
    for name in OUTPUTS:
        write_dataset(spark.read.parquet(staged[name]), published[name], sort_by=["Year"], files=files)
    return spark.read.parquet(f"{work}/report")


def republish_revised_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Publish the outputs, apply all corrections, and count the published rows that changed per dataset and year."""
    out = fresh_work_dir(spark, "published")
    build_outputs(spark, root, out)
    return republish(spark, root, read_table(spark, root, "emission_revisions"), out)


# The corrected panel as ``corrected``, for SQL over the same tables.
CORRECTED_CTE = """winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Year ORDER BY published_at DESC, revision_id DESC) AS rn
                   FROM emission_revisions WHERE op IN ('upsert', 'delete')) WHERE rn = 1
), corrected AS (
    SELECT Entity, Year, Annual_CO2_emissions, Per_capita_CO2_emissions, Share_of_global_CO2_emissions FROM emissions e
    WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.Entity = e.Entity AND w.Year = e.Year)
    UNION ALL
    SELECT Entity, Year, Annual_CO2_emissions, Per_capita_CO2_emissions, Share_of_global_CO2_emissions
    FROM winners WHERE op = 'upsert'
)"""


def over_corrected(sql: str) -> str:
    """The same SQL, reading the corrected panel."""
    return sql.replace("FROM emissions", "FROM corrected")


def _difference_sql(name: str, sql: str) -> str:
    old, new = f"SELECT * FROM ({sql})", f"SELECT * FROM ({over_corrected(sql)})"
    return f"""
    SELECT '{name}' AS dataset, Year, 1 AS removed, 0 AS added FROM ({old} EXCEPT ALL {new})
    UNION ALL SELECT '{name}', Year, 0, 1 FROM ({new} EXCEPT ALL {old})"""


REPUBLISH_REVISED_OUTPUTS_SQL = f"""
WITH {CORRECTED_CTE}
SELECT dataset, Year, sum(removed)::BIGINT AS removed, sum(added)::BIGINT AS added FROM (
    {_difference_sql("GlobalEmissionsVsTemperatures", climate.GLOBAL_CLIMATE_SQL)}
    UNION ALL {_difference_sql("CountryEmissionsVsTemperatures", climate.COUNTRY_CLIMATE_SQL)}
    UNION ALL {_difference_sql("EuropeBigThreeEmissions", climate.EUROPE_BIG_THREE_SQL)}
    UNION ALL {_difference_sql("OceaniaEmissionsEdited", climate.OCEANIA_LEAP_YEAR_CORRECTION_SQL)}
) GROUP BY dataset, Year
"""
