"""Warm spells: months in a row that are far warmer than the season usually is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.readings import typed_readings
from panelkit.plans.temperature import BASELINE_FIRST, BASELINE_LAST
from panelkit.sources.io import read_table


def spells(readings: DataFrame, share: float = 0.9, least_months: int = 3) -> DataFrame:
    """Longest runs of at least ``least_months`` warm months per cleaned country.

    A month is warm if its mean exceeds the ``share`` percentile (interpolated)
    of the same calendar month in the baseline years. Readings are averaged
    per month before any window runs, so a window holds one country's months.
    """
    monthly = typed_readings(readings).groupBy(F.col("clean_country").alias("country"), "year", "month").agg(
        F.avg("valid_temperature").alias("value")).filter(F.col("value").isNotNull())
    usual = monthly.filter(F.col("year").between(BASELINE_FIRST, BASELINE_LAST)).groupBy("country", "month").agg(
        F.percentile("value", F.lit(share)).alias("threshold"))
    warm = monthly.join(usual, ["country", "month"]).filter(F.col("value") > F.col("threshold")).select(
        "country", (F.col("year") * 12 + F.col("month") - 1).alias("at"), (F.col("value") - F.col("threshold")).alias("excess"))
    # Consecutive months grow in step with their row number, so the difference names the run.
    run = F.col("at") - F.row_number().over(Window.partitionBy("country").orderBy("at"))
    found = warm.withColumn("run", run).groupBy("country", "run").agg(
        F.min("at").alias("start"), F.count("*").cast("int").alias("months"), F.avg("excess").alias("mean_excess"))
    return found.filter(F.col("months") >= least_months).select(
        "country", F.floor(F.col("start") / 12).cast("int").alias("start_year"),
        (F.pmod("start", F.lit(12)) + 1).cast("int").alias("start_month"), "months", "mean_excess")


def warm_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each country's spells of three or more months far warmer than usual for the season."""
    return spells(read_table(spark, root, "country_temperatures"))


WARM_SPELLS_SQL = f"""
WITH {sqlf.READINGS_CTE},
m AS (
    SELECT clean_country AS country, year(month_date) AS y, month(month_date) AS mo, avg(CAST(reading AS DOUBLE)) AS v
    FROM readings WHERE month_date IS NOT NULL AND reading IS NOT NULL GROUP BY 1, 2, 3
),
t AS (SELECT country, mo, quantile_cont(v, 0.9) AS threshold FROM m WHERE y BETWEEN 1951 AND 1980 GROUP BY 1, 2),
w AS (
    SELECT m.country, y * 12 + m.mo - 1 AS i, v - threshold AS excess,
           y * 12 + m.mo - row_number() OVER (PARTITION BY m.country ORDER BY y, m.mo) AS run
    FROM m JOIN t ON m.country = t.country AND m.mo = t.mo WHERE v > threshold
)
SELECT country, (min(i) // 12)::INTEGER AS start_year, (min(i) % 12 + 1)::INTEGER AS start_month,
       count(*)::INTEGER AS months, avg(excess) AS mean_excess
FROM w GROUP BY country, run HAVING count(*) >= 3
"""
