"""Analyses of the annual emissions panel per entity.

They all start from :func:`entity_panel`: one row per (Entity, Year) of the
country rows, the largest annual value standing for a key that repeats with
different values. Windows partition by entity and order by year, so a
partition holds one entity's distinct years: its size is bounded by the
calendar, whatever the volume of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import decade, is_leap_year
from panelkit.operators.fill import (
    backward_fill,
    complete_series,
    earliest_after,
    forward_fill,
    impute_flagged,
    latest_before,
)
from panelkit.operators.rank import top_k_with_ties
from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.climate import ROLLUP_TOTAL
from panelkit.sources.io import read_table

VALUE = "Annual_CO2_emissions"
FUELS = ("coal", "oil", "gas", "cement", "flaring", "other_industry")


def country_panel_rows(emissions: DataFrame) -> DataFrame:
    """Rows with an entity and a year, other than the World total."""
    return emissions.filter(
        F.col("Entity").isNotNull() & F.col("Year").isNotNull() & (F.col("Entity") != F.lit(ROLLUP_TOTAL))
    )


def entity_panel(emissions: DataFrame) -> DataFrame:
    """(Entity, Year, value): one row per key, the largest value standing for repeats."""
    return country_panel_rows(emissions).groupBy("Entity", "Year").agg(F.max(VALUE).alias("value"))


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return entity_panel(read_table(spark, root, "emissions"))


def _by_entity() -> Window:
    return Window.partitionBy("Entity").orderBy("Year")


# ----------------------------------------------------------------- fills

def forward_fill_emissions(spark: SparkSession, root: str, reach: int = 3) -> DataFrame:
    """Missing annual emissions filled from the latest known value within ``reach`` earlier years."""
    return forward_fill(_panel(spark, root), "value", "Entity", "Year", reach).select(
        "Entity", "Year", "value", "filled"
    )


FORWARD_FILL_EMISSIONS_SQL = f"""
WITH {sqlf.PANEL_CTE}
SELECT p.Entity, p.Year, p.value,
       coalesce(p.value, (SELECT q.value FROM panel q WHERE q.Entity = p.Entity
            AND q.Year BETWEEN p.Year - 3 AND p.Year - 1 AND q.value IS NOT NULL
            ORDER BY q.Year DESC LIMIT 1)) AS filled
FROM panel p
"""


def backward_fill_emissions(spark: SparkSession, root: str, reach: int = 3) -> DataFrame:
    """Missing annual emissions filled from the earliest known value within ``reach`` later years."""
    return backward_fill(_panel(spark, root), "value", "Entity", "Year", reach).select(
        "Entity", "Year", "value", "filled"
    )


BACKWARD_FILL_EMISSIONS_SQL = f"""
WITH {sqlf.PANEL_CTE}
SELECT p.Entity, p.Year, p.value,
       coalesce(p.value, (SELECT q.value FROM panel q WHERE q.Entity = p.Entity
            AND q.Year BETWEEN p.Year + 1 AND p.Year + 3 AND q.value IS NOT NULL
            ORDER BY q.Year ASC LIMIT 1)) AS filled
FROM panel p
"""


def impute_leap_years_all(spark: SparkSession, root: str) -> DataFrame:
    """Every entity's leap-year emissions replaced by the nearest value within three years."""
    panel = _panel(spark, root)
    return impute_flagged(panel, "value", is_leap_year("Year"), "Entity", "Year", 3, 3, out="corrected").select(
        "Entity", "Year", "value", "corrected"
    )


IMPUTE_LEAP_YEARS_ALL_SQL = f"""
WITH {sqlf.PANEL_CTE}
SELECT p.Entity, p.Year, p.value,
       CASE WHEN p.Year % 4 = 0 AND (p.Year % 100 <> 0 OR p.Year % 400 = 0) THEN coalesce(
            (SELECT q.value FROM panel q WHERE q.Entity = p.Entity AND q.Year BETWEEN p.Year - 3 AND p.Year - 1
                AND q.value IS NOT NULL ORDER BY q.Year DESC LIMIT 1),
            (SELECT q.value FROM panel q WHERE q.Entity = p.Entity AND q.Year BETWEEN p.Year + 1 AND p.Year + 3
                AND q.value IS NOT NULL ORDER BY q.Year ASC LIMIT 1))
       ELSE p.value END AS corrected
FROM panel p
"""


def completed_series(panel: DataFrame, reach: int = 3) -> DataFrame:
    """Every year between an entity's first and last, with the value's origin.

    ``total`` is the own value ('own'), else the latest within ``reach``
    earlier years ('past'), else the earliest within ``reach`` later years
    ('future'), else NULL ('none'). Donors are own values only.
    """
    grid = complete_series(panel, "Entity", "Year")
    full = grid.join(panel, ["Entity", "Year"], "left")
    past = latest_before("value", "Entity", "Year", reach)
    future = earliest_after("value", "Entity", "Year", reach)
    staged = full.select("Entity", "Year", "value", past.alias("_past"), future.alias("_future"))
    total = F.coalesce("value", "_past", "_future")
    source = (
        F.when(F.col("value").isNotNull(), "own")
        .when(F.col("_past").isNotNull(), "past")
        .when(F.col("_future").isNotNull(), "future")
        .otherwise("none")
    )
    return staged.select("Entity", "Year", total.alias("total"), source.alias("source"))


def impute_missing_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's complete annual series, gaps filled from nearby years."""
    return completed_series(_panel(spark, root))


IMPUTE_MISSING_EMISSIONS_SQL = f"""
WITH {sqlf.PANEL_CTE},
grid AS (
    SELECT Entity, unnest(range(min(Year), max(Year) + 1)) AS Year FROM panel GROUP BY Entity
),
full_panel AS (
    SELECT g.Entity, g.Year::INTEGER AS Year, p.value FROM grid g LEFT JOIN panel p USING (Entity, Year)
),
filled AS (
    SELECT f.Entity, f.Year, f.value,
        (SELECT q.value FROM panel q WHERE q.Entity = f.Entity AND q.Year BETWEEN f.Year - 3 AND f.Year - 1
            AND q.value IS NOT NULL ORDER BY q.Year DESC LIMIT 1) AS past,
        (SELECT q.value FROM panel q WHERE q.Entity = f.Entity AND q.Year BETWEEN f.Year + 1 AND f.Year + 3
            AND q.value IS NOT NULL ORDER BY q.Year ASC LIMIT 1) AS future
    FROM full_panel f
)
SELECT Entity, Year, coalesce(value, past, future) AS total,
       CASE WHEN value IS NOT NULL THEN 'own' WHEN past IS NOT NULL THEN 'past'
            WHEN future IS NOT NULL THEN 'future' ELSE 'none' END AS source
FROM filled
"""


# ------------------------------------------------------------ running sums

def cumulative_check(emissions: DataFrame) -> DataFrame:
    """Running sum of each entity's annual values against its reported cumulative figure.

    For a repeated key, one row stands: the one with the largest annual
    value, then the largest reported figure (non-NULL first), so both
    numbers come from the same row.
    """
    rows = country_panel_rows(emissions)
    value, reported = F.col(VALUE), F.col("Cumulative_CO2_emissions")
    picked = rows.groupBy("Entity", "Year").agg(
        F.max_by(
            F.struct(value.alias("value"), reported.alias("reported")),
            F.struct(value.isNotNull(), value, reported.isNotNull(), reported),
        ).alias("_row")
    )
    running = F.sum("_row.value").over(_by_entity().rangeBetween(Window.unboundedPreceding, 0))
    staged = picked.select("Entity", "Year", running.alias("running"), F.col("_row.reported").alias("reported"))
    return staged.withColumn("difference", F.col("reported") - F.col("running"))


def cumulative_emissions_check(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed cumulative emissions compared with the reported figure."""
    return cumulative_check(read_table(spark, root, "emissions"))


CUMULATIVE_EMISSIONS_CHECK_SQL = f"""
WITH ranked AS (
    SELECT Entity, Year, Annual_CO2_emissions AS value, Cumulative_CO2_emissions AS reported,
           row_number() OVER (PARTITION BY Entity, Year
               ORDER BY Annual_CO2_emissions DESC NULLS LAST, Cumulative_CO2_emissions DESC NULLS LAST) AS rn
    FROM emissions WHERE {sqlf.COUNTRY_ROWS} AND Year IS NOT NULL
), picked AS (SELECT * FROM ranked WHERE rn = 1)
SELECT Entity, Year,
       sum(value) OVER (PARTITION BY Entity ORDER BY Year RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running,
       reported,
       reported - sum(value) OVER (PARTITION BY Entity ORDER BY Year
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS difference
FROM picked
"""


def year_on_year(panel: DataFrame) -> DataFrame:
    """Change against the previous calendar year of the same entity, if present."""
    previous = F.first("value").over(_by_entity().rangeBetween(-1, -1))
    staged = panel.select("Entity", "Year", "value", previous.alias("previous"))
    change = F.col("value") - F.col("previous")
    growth = F.when(F.col("previous") != 0, F.lit(100.0) * change / F.col("previous"))
    return staged.select("Entity", "Year", "value", "previous", change.alias("change"), growth.alias("growth_pct"))


def emissions_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of each entity's emissions, across consecutive years only."""
    return year_on_year(_panel(spark, root))


EMISSIONS_YOY_GROWTH_SQL = f"""
WITH {sqlf.PANEL_CTE}
SELECT p.Entity, p.Year, p.value, q.value AS previous, p.value - q.value AS change,
       CASE WHEN q.value <> 0 THEN 100.0 * (p.value - q.value) / q.value END AS growth_pct
FROM panel p LEFT JOIN panel q ON q.Entity = p.Entity AND q.Year = p.Year - 1
"""


def emission_rank_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` entities by annual emissions in each year, ties included."""
    panel = _panel(spark, root).filter(F.col("value").isNotNull())
    ranked = top_k_with_ties(panel, ["Year"], "value", k)
    return ranked.select("Year", F.col("rank").cast("int").alias("rank"), "Entity", "value")


EMISSION_RANK_BY_YEAR_SQL = f"""
WITH {sqlf.PANEL_CTE}
SELECT Year, rank::INTEGER AS rank, Entity, value FROM (
    SELECT Year, Entity, value, rank() OVER (PARTITION BY Year ORDER BY value DESC) AS rank
    FROM panel WHERE value IS NOT NULL
) WHERE rank <= 10
"""


def peaks(panel: DataFrame) -> DataFrame:
    """Each entity's peak year and value, and how far its latest value is below it."""
    known = panel.filter(F.col("value").isNotNull())
    agg = known.groupBy("Entity").agg(
        F.max_by(F.struct("Year", "value"), F.struct(F.col("value"), -F.col("Year"))).alias("_peak"),
        F.max_by(F.struct("Year", "value"), F.col("Year")).alias("_last"),
    )
    peak = F.col("_peak.value")
    below = F.when(peak != 0, F.lit(100.0) * (peak - F.col("_last.value")) / peak)
    return agg.select(
        "Entity",
        F.col("_peak.Year").alias("peak_year"),
        peak.alias("peak"),
        F.col("_last.Year").alias("last_year"),
        below.alias("below_peak_pct"),
    )


def emission_peak_year(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's peak emissions year and value."""
    return peaks(_panel(spark, root))


EMISSION_PEAK_YEAR_SQL = f"""
WITH {sqlf.PANEL_CTE},
known AS (SELECT * FROM panel WHERE value IS NOT NULL),
pk AS (SELECT Entity, Year AS peak_year, value AS peak,
              row_number() OVER (PARTITION BY Entity ORDER BY value DESC, Year ASC) AS rn FROM known),
lst AS (SELECT Entity, Year AS last_year, value AS last_value,
               row_number() OVER (PARTITION BY Entity ORDER BY Year DESC) AS rn FROM known)
SELECT pk.Entity, peak_year, peak, last_year,
       CASE WHEN peak <> 0 THEN 100.0 * (peak - last_value) / peak END AS below_peak_pct
FROM pk JOIN lst ON pk.Entity = lst.Entity AND lst.rn = 1 WHERE pk.rn = 1
"""


def growth_streaks(panel: DataFrame) -> DataFrame:
    """Each entity's longest run of consecutive rising years.

    A rise year has values for itself and the year before, and a larger
    value than the year before. Runs are found with the gaps-and-islands
    trick (year minus its rank among rise years is constant within a run).
    Ties go to the earliest run; an entity without rises gets length 0.
    """
    previous = F.first("value").over(_by_entity().rangeBetween(-1, -1))
    flagged = panel.select("Entity", "Year", "value", previous.alias("_prev"))
    rises = flagged.filter(F.col("_prev").isNotNull() & F.col("value").isNotNull() & (F.col("value") > F.col("_prev")))
    island = F.col("Year") - F.row_number().over(_by_entity())
    runs = (
        rises.select("Entity", "Year", island.alias("_island"))
        .groupBy("Entity", "_island")
        .agg(F.count(F.lit(1)).cast("int").alias("length"), F.min("Year").alias("first_year"), F.max("Year").alias("last_year"))
    )
    best = runs.groupBy("Entity").agg(
        F.max_by(F.struct("length", "first_year", "last_year"), F.struct(F.col("length"), -F.col("first_year"))).alias("_b")
    )
    entities = panel.select("Entity").distinct()
    joined = entities.join(best, "Entity", "left")
    return joined.select(
        "Entity",
        F.coalesce(F.col("_b.length"), F.lit(0)).alias("length"),
        F.col("_b.first_year").alias("first_year"),
        F.col("_b.last_year").alias("last_year"),
    )


def emission_growth_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's longest run of consecutive years with rising emissions."""
    return growth_streaks(_panel(spark, root))


EMISSION_GROWTH_STREAKS_SQL = f"""
WITH {sqlf.PANEL_CTE},
rises AS (
    SELECT p.Entity, p.Year FROM panel p JOIN panel q ON q.Entity = p.Entity AND q.Year = p.Year - 1
    WHERE p.value IS NOT NULL AND q.value IS NOT NULL AND p.value > q.value
),
islands AS (
    SELECT Entity, Year, Year - row_number() OVER (PARTITION BY Entity ORDER BY Year) AS island FROM rises
),
runs AS (
    SELECT Entity, count(*)::INTEGER AS length, min(Year) AS first_year, max(Year) AS last_year
    FROM islands GROUP BY Entity, island
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY Entity ORDER BY length DESC, first_year ASC) AS rn FROM runs
)
SELECT e.Entity, coalesce(b.length, 0) AS length, b.first_year, b.last_year
FROM (SELECT DISTINCT Entity FROM panel) e LEFT JOIN best b ON b.Entity = e.Entity AND b.rn = 1
"""


# ------------------------------------------------------------ row-wise

def fuel_shares(emissions: DataFrame) -> DataFrame:
    """Per row: total of the six source measures and each one's percentage share."""
    cols = [F.col(f"CO2_emissions_from_{f}") for f in FUELS]
    any_known = cols[0].isNotNull()
    for c in cols[1:]:
        any_known = any_known | c.isNotNull()
    total: Column = F.coalesce(cols[0], F.lit(0.0))
    for c in cols[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
    fuels = F.when(any_known, total)
    staged = emissions.select("Entity", "Year", *cols, fuels.alias("fuels"))
    shares = []
    for f in FUELS:
        share_name = "share_other" if f == "other_industry" else f"share_{f}"
        x = F.col(f"CO2_emissions_from_{f}")
        shares.append(F.when(F.col("fuels") != 0, F.lit(100.0) * x / F.col("fuels")).alias(share_name))
    return staged.select("Entity", "Year", "fuels", *shares)


def fuel_mix_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each row's fossil and industrial emissions split into shares by source."""
    return fuel_shares(read_table(spark, root, "emissions"))


FUEL_MIX_SHARES_SQL = (
    "WITH t AS (SELECT Entity, Year, "
    + ", ".join(f"CO2_emissions_from_{f} AS {f}" for f in FUELS)
    + ", CASE WHEN "
    + " OR ".join(f"CO2_emissions_from_{f} IS NOT NULL" for f in FUELS)
    + " THEN "
    + " + ".join(f"coalesce(CO2_emissions_from_{f}, 0.0)" for f in FUELS)
    + " END AS fuels FROM emissions) SELECT Entity, Year, fuels, "
    + ", ".join(
        f"CASE WHEN fuels <> 0 THEN 100.0 * {f} / fuels END AS share_{'other' if f == 'other_industry' else f}"
        for f in FUELS
    )
    + " FROM t"
)


def decade_totals(emissions: DataFrame) -> DataFrame:
    """Per entity and decade: total, reported years and mean annual emissions."""
    rows = country_panel_rows(emissions)
    agg = rows.groupBy("Entity", decade("Year").alias("decade")).agg(
        F.sum(VALUE).alias("total"), F.count(VALUE).alias("reported")
    )
    mean = F.when(F.col("reported") > 0, F.col("total") / F.col("reported"))
    return agg.select("Entity", "decade", "total", "reported", mean.alias("mean"))


def decadal_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's emissions totalled and averaged by decade."""
    return decade_totals(read_table(spark, root, "emissions"))


DECADAL_EMISSIONS_SQL = f"""
SELECT Entity, (Year - Year % 10)::INTEGER AS decade, sum(Annual_CO2_emissions) AS total,
       count(Annual_CO2_emissions) AS reported,
       CASE WHEN count(Annual_CO2_emissions) > 0
            THEN sum(Annual_CO2_emissions) / count(Annual_CO2_emissions) END AS mean
FROM emissions WHERE {sqlf.COUNTRY_ROWS} AND Year IS NOT NULL
GROUP BY 1, 2
"""
