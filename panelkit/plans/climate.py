"""The four published climate outputs and the steps that build them.

* GlobalEmissionsVsTemperatures: yearly global emissions beside yearly global
  temperatures (``global_climate``).
* CountryEmissionsVsTemperatures: each country's yearly emissions beside its
  yearly mean temperature (``country_climate``).
* EuropeBigThreeEmissions: France, Germany and the United Kingdom side by
  side from 1900 (``europe_big_three``).
* OceaniaEmissionsEdited: Australia's and New Zealand's series with the
  untrusted leap-year values replaced from neighbouring years
  (``oceania_leap_year_correction``).

Each step exists twice: a DataFrame function for composition, and a function
of ``(spark, root)`` that reads the landed tables under ``root``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import clean_label, is_leap_year, loose_key, parse_month, parse_reading
from panelkit.operators.fill import impute_flagged
from panelkit.operators.panel import align, exclude_members, narrow
from panelkit.operators.reshape import widen
from panelkit.plans import sql_fragments as sqlf
from panelkit.sources.io import read_table

ROLLUP_TOTAL = "World"
BIG_THREE = ("France", "Germany", "United Kingdom")
OCEANIA = ("Australia", "New Zealand")
MODERN_ERA = 1900


# ---------------------------------------------------------------- emissions

def select_country_emissions(emissions: DataFrame, exclude: Sequence[str] = (ROLLUP_TOTAL,)) -> DataFrame:
    """Country rows of the panel with the three headline measures as floats.

    Drops NULL entities and the exact ``exclude`` labels (the World total by
    default); other roll-ups stay. Repeats are kept.
    """
    return exclude_members(emissions, "Entity", exclude).select(
        F.col("Year"),
        F.col("Entity").alias("Country"),
        narrow("Annual_CO2_emissions").alias("TotalEmissions"),
        narrow("Per_capita_CO2_emissions").alias("PerCapitaEmissions"),
        narrow("Share_of_global_CO2_emissions").alias("ShareOfGlobalEmissions"),
    )


def total_by_year(country_emissions: DataFrame) -> DataFrame:
    """Sum of the country rows' emissions per year, as a 32-bit float."""
    return country_emissions.groupBy("Year").agg(narrow(F.sum("TotalEmissions")).alias("TotalEmissions"))


def country_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Per-country annual emissions, per-capita and share, without the World total."""
    return select_country_emissions(read_table(spark, root, "emissions"))


def global_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Global annual emissions: the sum of the country rows per year."""
    return total_by_year(country_emissions(spark, root))


COUNTRY_EMISSIONS_SQL = f"""
SELECT Year, Entity AS Country,
       CAST(Annual_CO2_emissions AS FLOAT) AS TotalEmissions,
       CAST(Per_capita_CO2_emissions AS FLOAT) AS PerCapitaEmissions,
       CAST(Share_of_global_CO2_emissions AS FLOAT) AS ShareOfGlobalEmissions
FROM emissions WHERE {sqlf.COUNTRY_ROWS}
"""

GLOBAL_EMISSIONS_SQL = f"""
SELECT Year, CAST(sum(CAST(Annual_CO2_emissions AS FLOAT)) AS FLOAT) AS TotalEmissions
FROM emissions WHERE {sqlf.COUNTRY_ROWS}
GROUP BY Year
"""


# ------------------------------------------------------ global temperatures

def yearly_global_temperatures(global_monthly: DataFrame) -> DataFrame:
    """Roll the monthly global series up to calendar years.

    Mean land, hottest maximum, coldest minimum and mean land-and-ocean, not
    weighted by month length; uncertainties ignored; a NULL date forms a
    NULL-year group. Results are 32-bit floats.
    """
    return global_monthly.groupBy(F.year("Date").alias("Year")).agg(
        narrow(F.avg("LandAverageTemperature")).alias("LandAverageTemperature"),
        narrow(F.max("LandMaxTemperature")).alias("LandMaxTemperature"),
        narrow(F.min("LandMinTemperature")).alias("LandMinTemperature"),
        narrow(F.avg("LandAndOceanAverageTemperature")).alias("LandAndOceanAverageTemperature"),
    )


def annual_global_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Yearly global temperatures from the monthly global series."""
    return yearly_global_temperatures(read_table(spark, root, "global_temperatures"))


ANNUAL_GLOBAL_TEMPERATURES_SQL = """
SELECT year(Date) AS Year,
       CAST(avg(LandAverageTemperature) AS FLOAT) AS LandAverageTemperature,
       CAST(max(LandMaxTemperature) AS FLOAT) AS LandMaxTemperature,
       CAST(min(LandMinTemperature) AS FLOAT) AS LandMinTemperature,
       CAST(avg(LandAndOceanAverageTemperature) AS FLOAT) AS LandAndOceanAverageTemperature
FROM global_temperatures
GROUP BY 1
"""


def join_global(global_emissions_df: DataFrame, global_temperatures_df: DataFrame) -> DataFrame:
    """Years present on both sides: emissions columns, then temperature columns.

    Both inputs hold at most one row per calendar year, so whichever side the
    optimiser broadcasts is bounded by the calendar, not by the data.
    """
    return align(global_emissions_df, global_temperatures_df, ["Year"])


def global_climate(spark: SparkSession, root: str) -> DataFrame:
    """Global emissions beside global temperatures, for years in both."""
    return join_global(global_emissions(spark, root), annual_global_temperatures(spark, root))


GLOBAL_CLIMATE_SQL = f"""
WITH e AS ({GLOBAL_EMISSIONS_SQL}), t AS ({ANNUAL_GLOBAL_TEMPERATURES_SQL})
SELECT e.Year, e.TotalEmissions, t.LandAverageTemperature, t.LandMaxTemperature,
       t.LandMinTemperature, t.LandAndOceanAverageTemperature
FROM e JOIN t ON e.Year = t.Year
"""


# ----------------------------------------------------- country temperatures

def yearly_country_temperatures(readings: DataFrame) -> DataFrame:
    """Mean cleaned reading per (year, cleaned country), as a 32-bit float.

    Dates, names and marker-wrapped numbers are cleaned first; groups with a
    NULL year stay; a group without any reading has a NULL mean.
    """
    month_date = parse_month("Date")
    monthly = readings.select(
        F.year(month_date).alias("Year"),
        clean_label("Country").alias("Country"),
        parse_reading("AverageTemperature").alias("AverageTemperature"),
    )
    return monthly.groupBy("Year", "Country").agg(narrow(F.avg("AverageTemperature")).alias("AverageTemperature"))


def annual_country_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned monthly country readings averaged per country and year."""
    return yearly_country_temperatures(read_table(spark, root, "country_temperatures"))


ANNUAL_COUNTRY_TEMPERATURES_SQL = f"""
WITH {sqlf.READINGS_CTE}
SELECT year(month_date) AS Year, clean_country AS Country,
       CAST(avg(reading) AS FLOAT) AS AverageTemperature
FROM readings GROUP BY 1, 2
"""


def join_country(country_emissions_df: DataFrame, country_temperatures_df: DataFrame) -> DataFrame:
    """Country rows matched to annual temperatures on exact (Year, Country)."""
    return align(country_emissions_df, country_temperatures_df, ["Year", "Country"])


def country_climate(spark: SparkSession, root: str) -> DataFrame:
    """Each country's annual emissions beside its annual mean temperature."""
    return join_country(country_emissions(spark, root), annual_country_temperatures(spark, root))


COUNTRY_CLIMATE_SQL = f"""
WITH e AS ({COUNTRY_EMISSIONS_SQL}), t AS ({ANNUAL_COUNTRY_TEMPERATURES_SQL})
SELECT e.Year, e.Country, e.TotalEmissions, e.PerCapitaEmissions, e.ShareOfGlobalEmissions,
       t.AverageTemperature
FROM e JOIN t ON e.Year = t.Year AND e.Country = t.Country
"""


# ------------------------------------------------------------ comparisons

def big_three_table(
    country_emissions_df: DataFrame,
    countries: Sequence[str] = BIG_THREE,
    first_year: int = MODERN_ERA,
) -> DataFrame:
    """One row per year since ``first_year``; total and per-capita per country.

    Every year of the country rows appears, even one without any of the
    listed countries (its cells are NULL). Column names drop the spaces of
    the labels: ``UnitedKingdom_TotalEmissions``.
    """
    modern = country_emissions_df.filter(F.col("Year") >= F.lit(first_year))
    return widen(modern, "Year", "Country", countries, ["TotalEmissions", "PerCapitaEmissions"])


def europe_big_three(spark: SparkSession, root: str) -> DataFrame:
    """France, Germany and the United Kingdom side by side since 1900."""
    return big_three_table(country_emissions(spark, root))


EUROPE_BIG_THREE_SQL = f"""
WITH base AS (
    SELECT Year, Entity AS Country,
           CAST(Annual_CO2_emissions AS FLOAT) AS T, CAST(Per_capita_CO2_emissions AS FLOAT) AS P
    FROM emissions WHERE {sqlf.COUNTRY_ROWS} AND Year >= 1900
), pick AS (
    SELECT *, row_number() OVER (PARTITION BY Year, Country ORDER BY T NULLS LAST, P NULLS LAST) AS rn
    FROM base WHERE Country IN ('France', 'Germany', 'United Kingdom')
), years AS (SELECT DISTINCT Year FROM base)
SELECT y.Year,
       f.T AS France_TotalEmissions, f.P AS France_PerCapitaEmissions,
       g.T AS Germany_TotalEmissions, g.P AS Germany_PerCapitaEmissions,
       u.T AS UnitedKingdom_TotalEmissions, u.P AS UnitedKingdom_PerCapitaEmissions
FROM years y
LEFT JOIN pick f ON f.Year = y.Year AND f.Country = 'France' AND f.rn = 1
LEFT JOIN pick g ON g.Year = y.Year AND g.Country = 'Germany' AND g.rn = 1
LEFT JOIN pick u ON u.Year = y.Year AND u.Country = 'United Kingdom' AND u.rn = 1
"""


def leap_year_corrected(
    country_emissions_df: DataFrame,
    countries: Sequence[str] = OCEANIA,
    back: int = 3,
    ahead: int = 3,
) -> DataFrame:
    """Replace the listed countries' leap-year emissions from nearby years.

    Every row of the listed countries is kept. A leap year takes the
    country's latest non-NULL value within ``back`` earlier years, else the
    earliest within ``ahead`` later years, else NULL; never its own value.
    Donors come from one row per (country, year), the lowest value standing
    for a repeated year, so the result does not depend on row order.
    """
    rows = country_emissions_df.filter(F.col("Country").isin(list(countries))).select(
        "Year", "Country", "TotalEmissions"
    )
    panel = (
        rows.filter(F.col("Year").isNotNull())
        .groupBy("Country", "Year")
        .agg(F.min("TotalEmissions").alias("_v"))
    )
    donors = impute_flagged(panel, "_v", is_leap_year("Year"), "Country", "Year", back, ahead, out="_fixed")
    joined = rows.join(donors.select("Country", "Year", "_fixed"), ["Country", "Year"], "left")
    corrected = F.when(is_leap_year("Year"), F.col("_fixed")).otherwise(F.col("TotalEmissions"))
    return joined.select("Year", "Country", narrow(corrected).alias("TotalEmissions"))


def oceania_leap_year_correction(spark: SparkSession, root: str) -> DataFrame:
    """Australia's and New Zealand's series with leap years replaced from neighbours."""
    return leap_year_corrected(country_emissions(spark, root))


OCEANIA_LEAP_YEAR_CORRECTION_SQL = f"""
WITH rows AS (
    SELECT Year, Entity AS Country, CAST(Annual_CO2_emissions AS FLOAT) AS v
    FROM emissions WHERE Entity IN ('Australia', 'New Zealand')
), panel AS (
    SELECT Country, Year, min(v) AS v FROM rows WHERE Year IS NOT NULL GROUP BY 1, 2
), leap AS (
    SELECT Country, Year,
           (Year % 4 = 0 AND (Year % 100 <> 0 OR Year % 400 = 0)) AS is_leap
    FROM panel
), donors AS (
    SELECT l.Country, l.Year,
        coalesce(
            (SELECT p.v FROM panel p WHERE p.Country = l.Country AND p.Year BETWEEN l.Year - 3 AND l.Year - 1
                AND p.v IS NOT NULL ORDER BY p.Year DESC LIMIT 1),
            (SELECT p.v FROM panel p WHERE p.Country = l.Country AND p.Year BETWEEN l.Year + 1 AND l.Year + 3
                AND p.v IS NOT NULL ORDER BY p.Year ASC LIMIT 1)) AS fixed
    FROM leap l WHERE l.is_leap
)
SELECT r.Year, r.Country,
       CASE WHEN r.Year % 4 = 0 AND (r.Year % 100 <> 0 OR r.Year % 400 = 0) THEN d.fixed ELSE r.v END
           AS TotalEmissions
FROM rows r LEFT JOIN donors d ON d.Country = r.Country AND d.Year = r.Year
"""


def join_country_loosely(country_emissions_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Country rows matched to the annual mean of raw readings on Year and a loose name key.

    Like :func:`join_country`, but names are compared trimmed, lower-cased and
    with white space collapsed, so spellings that title-casing cannot restore
    ('Kelamo-Vaal' against 'Kelamo-vaal') still meet. All spellings of
    a name share one mean. Country keeps the emissions spelling.
    """
    left = country_emissions_df.withColumn("_key", loose_key("Country"))
    right = readings.groupBy(F.year(parse_month("Date")).alias("Year"), loose_key("Country").alias("_key")).agg(
        narrow(F.avg(parse_reading("AverageTemperature"))).alias("AverageTemperature"))
    joined = left.join(right, ["Year", "_key"])
    return joined.select("Year", "Country", "TotalEmissions", "PerCapitaEmissions", "ShareOfGlobalEmissions",
                         "AverageTemperature")


def country_climate_repaired(spark: SparkSession, root: str) -> DataFrame:
    """Country emissions beside annual temperatures with loosely matched names."""
    return join_country_loosely(country_emissions(spark, root), read_table(spark, root, "country_temperatures"))


COUNTRY_CLIMATE_REPAIRED_SQL = f"""
WITH e AS ({COUNTRY_EMISSIONS_SQL}), {sqlf.READINGS_CTE},
t AS (
    SELECT year(month_date) AS Year, lower(trim(regexp_replace(Country, '\\s+', ' ', 'g'))) AS name,
           CAST(avg(reading) AS FLOAT) AS AverageTemperature
    FROM readings GROUP BY 1, 2
)
SELECT e.Year, e.Country, e.TotalEmissions, e.PerCapitaEmissions, e.ShareOfGlobalEmissions, t.AverageTemperature
FROM e JOIN t ON e.Year = t.Year AND lower(trim(regexp_replace(e.Country, '\\s+', ' ', 'g'))) = t.name
"""
