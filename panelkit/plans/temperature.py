"""Temperature analyses: anomalies, climatologies, smoothing, extremes,
percentiles and comparisons between the country and global series.

Country analyses start from the cleaned readings of
:mod:`panelkit.plans.readings`. Annual and monthly aggregates combine
partially before their shuffles, so a country holding a large share of the
readings is reduced on the map side; windows then run over per-country
annual series, whose size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import decade, parse_decimal
from panelkit.operators.asof import asof_join
from panelkit.operators.rank import top_k_with_ties
from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.climate import ROLLUP_TOTAL
from panelkit.plans.readings import annual_means, typed_readings
from panelkit.sources.io import read_table

BASELINE_FIRST, BASELINE_LAST = 1951, 1980


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_temperatures")


def _global(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "global_temperatures")


def global_monthly(global_series: DataFrame) -> DataFrame:
    """Global land mean per calendar month (year, month) of the dated rows.

    At most one row per calendar month, so the result is bounded by the
    calendar.
    """
    dated = global_series.filter(F.col("Date").isNotNull())
    return dated.groupBy(F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.avg("LandAverageTemperature").alias("global_mean")
    ).filter(F.col("global_mean").isNotNull())


def global_annual_land(global_series: DataFrame) -> DataFrame:
    """Mean land temperature per calendar year of the dated rows (double)."""
    dated = global_series.filter(F.col("Date").isNotNull())
    return dated.groupBy(F.year("Date").alias("year")).agg(F.avg("LandAverageTemperature").alias("global_mean"))


# ------------------------------------------------------------- anomalies

def anomalies(annual: DataFrame) -> DataFrame:
    """Annual means minus each country's 1951-1980 average of annual means."""
    in_base = F.col("year").between(BASELINE_FIRST, BASELINE_LAST)
    baseline = F.avg(F.when(in_base, F.col("mean"))).over(Window.partitionBy("country"))
    staged = annual.select("country", "year", "mean", baseline.alias("baseline"))
    return staged.filter(F.col("baseline").isNotNull()).withColumn("anomaly", F.col("mean") - F.col("baseline"))


def country_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each country's annual mean as a departure from its own 1951-1980 average."""
    return anomalies(annual_means(_readings(spark, root)))


COUNTRY_TEMPERATURE_ANOMALIES_SQL = f"""
WITH {sqlf.ANNUAL_MEANS_CTE},
base AS (SELECT country, avg(mean) AS baseline FROM annual WHERE year BETWEEN 1951 AND 1980 GROUP BY country)
SELECT a.country, a.year, a.mean, b.baseline, a.mean - b.baseline AS anomaly
FROM annual a JOIN base b ON a.country = b.country WHERE b.baseline IS NOT NULL
"""


def global_anomalies(global_series: DataFrame) -> DataFrame:
    """Yearly land and land-and-ocean means minus their 1951-1980 averages.

    The yearly table has one row per calendar year, so the baseline window
    over it is bounded by the calendar.
    """
    dated = global_series.filter(F.col("Date").isNotNull())
    yearly = dated.groupBy(F.year("Date").alias("year")).agg(
        F.avg("LandAverageTemperature").alias("land"), F.avg("LandAndOceanAverageTemperature").alias("ocean")
    )
    in_base = F.col("year").between(BASELINE_FIRST, BASELINE_LAST)
    everything = Window.partitionBy(F.lit(0))
    land_base = F.avg(F.when(in_base, F.col("land"))).over(everything)
    ocean_base = F.avg(F.when(in_base, F.col("ocean"))).over(everything)
    return yearly.select(
        "year",
        (F.col("land") - land_base).alias("land_anomaly"),
        (F.col("ocean") - ocean_base).alias("ocean_anomaly"),
    )


def global_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each year's global land and land-and-ocean temperature against 1951-1980."""
    return global_anomalies(_global(spark, root))


GLOBAL_TEMPERATURE_ANOMALIES_SQL = """
WITH y AS (
    SELECT year(Date) AS year, avg(LandAverageTemperature) AS land, avg(LandAndOceanAverageTemperature) AS ocean
    FROM global_temperatures WHERE Date IS NOT NULL GROUP BY 1
), b AS (SELECT avg(land) AS lb, avg(ocean) AS ob FROM y WHERE year BETWEEN 1951 AND 1980)
SELECT y.year, y.land - b.lb AS land_anomaly, y.ocean - b.ob AS ocean_anomaly FROM y, b
"""


# ------------------------------------------------------------ extremes

def warmest_years(annual: DataFrame, k: int = 3) -> DataFrame:
    """Each country's ``k`` warmest years by annual mean, ties included."""
    ranked = top_k_with_ties(annual, ["country"], "mean", k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "year", "mean")


def warmest_years_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's three warmest years, ties included."""
    return warmest_years(annual_means(_readings(spark, root)))


WARMEST_YEARS_PER_COUNTRY_SQL = f"""
WITH {sqlf.ANNUAL_MEANS_CTE}
SELECT country, rank::INTEGER AS rank, year, mean FROM (
    SELECT country, year, mean, rank() OVER (PARTITION BY country ORDER BY mean DESC) AS rank FROM annual
) WHERE rank <= 3
"""


def climatology(readings: DataFrame) -> DataFrame:
    """Mean reading and count per (country, calendar month) over all years."""
    typed = typed_readings(readings)
    return typed.groupBy(F.col("clean_country").alias("country"), "month").agg(
        F.avg("valid_temperature").alias("mean"), F.count("valid_temperature").alias("readings")
    ).filter(F.col("readings") > 0)


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Each country's average temperature for each calendar month."""
    return climatology(_readings(spark, root))


MONTHLY_CLIMATOLOGY_SQL = f"""
WITH {sqlf.READINGS_CTE}
SELECT clean_country AS country, month(month_date) AS month, avg(CAST(reading AS DOUBLE)) AS mean,
       count(*) AS readings
FROM readings WHERE month_date IS NOT NULL AND reading IS NOT NULL GROUP BY 1, 2
"""


def amplitude(clim: DataFrame) -> DataFrame:
    """Warmest and coldest calendar month per country and the swing between them."""
    return clim.groupBy("country").agg(
        F.max_by("month", F.struct(F.col("mean"), -F.col("month"))).alias("warmest_month"),
        F.max_by("month", F.struct(-F.col("mean"), -F.col("month"))).alias("coldest_month"),
        (F.max("mean") - F.min("mean")).alias("amplitude"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def seasonal_amplitude(spark: SparkSession, root: str) -> DataFrame:
    """Each country's seasonal swing between its warmest and coldest month."""
    return amplitude(climatology(_readings(spark, root)))


SEASONAL_AMPLITUDE_SQL = f"""
WITH {sqlf.READINGS_CTE},
clim AS (
    SELECT clean_country AS country, month(month_date) AS month, avg(CAST(reading AS DOUBLE)) AS mean
    FROM readings WHERE month_date IS NOT NULL AND reading IS NOT NULL GROUP BY 1, 2
),
w AS (SELECT country, month AS warmest_month,
             row_number() OVER (PARTITION BY country ORDER BY mean DESC, month ASC) AS rn FROM clim),
c AS (SELECT country, month AS coldest_month,
             row_number() OVER (PARTITION BY country ORDER BY mean ASC, month ASC) AS rn FROM clim),
s AS (SELECT country, max(mean) - min(mean) AS amplitude, count(*)::INTEGER AS months FROM clim GROUP BY 1)
SELECT s.country, w.warmest_month, c.coldest_month, s.amplitude, s.months
FROM s JOIN w ON w.country = s.country AND w.rn = 1 JOIN c ON c.country = s.country AND c.rn = 1
"""


# ------------------------------------------------------------ smoothing

def trailing_mean(annual: DataFrame, years: int = 10) -> DataFrame:
    """Mean of each country's annual means over the trailing ``years`` calendar years."""
    w = Window.partitionBy("country").orderBy("year").rangeBetween(-(years - 1), 0)
    return annual.select(
        "country", "year", F.avg("mean").over(w).alias("rolling"), F.count("mean").over(w).cast("int").alias("years_used")
    )


def rolling_decade_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Each country's annual mean smoothed over a trailing ten-year window."""
    return trailing_mean(annual_means(_readings(spark, root)))


ROLLING_DECADE_TEMPERATURES_SQL = f"""
WITH {sqlf.ANNUAL_MEANS_CTE}
SELECT country, year,
       avg(mean) OVER (PARTITION BY country ORDER BY year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling,
       count(mean) OVER (PARTITION BY country ORDER BY year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)::INTEGER
           AS years_used
FROM annual
"""


# -------------------------------------------------- country against global

def country_vs_global(readings: DataFrame, global_series: DataFrame) -> DataFrame:
    """Country monthly means beside the global land mean of the same month.

    The global side has one row per calendar month, so Spark can send it to
    every task instead of shuffling the country side.
    """
    typed = typed_readings(readings)
    monthly = typed.groupBy(F.col("clean_country").alias("country"), "year", "month").agg(
        F.avg("valid_temperature").alias("country_mean")
    ).filter(F.col("country_mean").isNotNull())
    joined = monthly.join(global_monthly(global_series), ["year", "month"])
    return joined.select(
        "country", "year", "month", "country_mean", "global_mean",
        (F.col("country_mean") - F.col("global_mean")).alias("difference"),
    )


def country_vs_global_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each country's monthly temperature against the global land average of that month."""
    return country_vs_global(_readings(spark, root), _global(spark, root))


COUNTRY_VS_GLOBAL_MONTHLY_SQL = f"""
WITH {sqlf.READINGS_CTE},
c AS (
    SELECT clean_country AS country, year(month_date) AS year, month(month_date) AS month,
           avg(CAST(reading AS DOUBLE)) AS country_mean
    FROM readings WHERE month_date IS NOT NULL AND reading IS NOT NULL GROUP BY 1, 2, 3
),
g AS (
    SELECT year(Date) AS year, month(Date) AS month, avg(LandAverageTemperature) AS global_mean
    FROM global_temperatures WHERE Date IS NOT NULL GROUP BY 1, 2 HAVING avg(LandAverageTemperature) IS NOT NULL
)
SELECT c.country, c.year, c.month, c.country_mean, g.global_mean, c.country_mean - g.global_mean AS difference
FROM c JOIN g ON c.year = g.year AND c.month = g.month
"""


def hottest_months(global_series: DataFrame) -> DataFrame:
    """The warmest month of each year of the global land series."""
    rows = global_series.filter(F.col("Date").isNotNull() & F.col("LandAverageTemperature").isNotNull())
    staged = rows.select(F.year("Date").alias("year"), F.month("Date").alias("month"), F.col("LandAverageTemperature").alias("v"))
    return staged.groupBy("year").agg(
        F.max_by("month", F.struct(F.col("v"), -F.col("month"))).alias("month"), F.max("v").alias("value")
    )


def hottest_month_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The warmest month of each year in the global land series."""
    return hottest_months(_global(spark, root))


HOTTEST_MONTH_PER_YEAR_SQL = """
SELECT year, month, value FROM (
    SELECT year(Date) AS year, month(Date) AS month, LandAverageTemperature AS value,
           row_number() OVER (PARTITION BY year(Date) ORDER BY LandAverageTemperature DESC, month(Date) ASC) AS rn
    FROM global_temperatures WHERE Date IS NOT NULL AND LandAverageTemperature IS NOT NULL
) WHERE rn = 1
"""


def inverse_variance_annual(global_series: DataFrame) -> DataFrame:
    """Yearly land mean weighted by inverse squared uncertainty, beside the plain mean."""
    x, u = F.col("LandAverageTemperature"), F.col("LandAverageTemperatureUncertainty")
    rows = global_series.filter(F.col("Date").isNotNull() & x.isNotNull() & u.isNotNull() & (u > 0))
    agg = rows.groupBy(F.year("Date").alias("year")).agg(
        F.sum(x / (u * u)).alias("_num"), F.sum(F.lit(1.0) / (u * u)).alias("_den"),
        F.avg(x).alias("plain"), F.count(F.lit(1)).alias("months"),
    )
    return agg.select("year", (F.col("_num") / F.col("_den")).alias("weighted"), "plain", "months")


def uncertainty_weighted_global_annual(spark: SparkSession, root: str) -> DataFrame:
    """Yearly global land temperature weighted by measurement precision."""
    return inverse_variance_annual(_global(spark, root))


UNCERTAINTY_WEIGHTED_GLOBAL_ANNUAL_SQL = """
SELECT year(Date) AS year,
       sum(LandAverageTemperature / (LandAverageTemperatureUncertainty * LandAverageTemperatureUncertainty))
         / sum(1.0 / (LandAverageTemperatureUncertainty * LandAverageTemperatureUncertainty)) AS weighted,
       avg(LandAverageTemperature) AS plain, count(*) AS months
FROM global_temperatures
WHERE Date IS NOT NULL AND LandAverageTemperature IS NOT NULL AND LandAverageTemperatureUncertainty > 0
GROUP BY 1
"""


# ----------------------------------------------------------- percentiles

def exact_percentiles(readings: DataFrame, percents=(10, 50, 90)) -> DataFrame:
    """Exact nearest-rank percentiles of every country's readings.

    The p-th percentile of n sorted readings is the one at 1-based position
    ceil(p * n / 100). Readings are first counted per distinct value, so the
    ordered window runs over distinct values (bounded by the resolution of
    the readings) rather than over every row of a large country.
    """
    typed = typed_readings(readings)
    counts = typed.groupBy(F.col("clean_country").alias("country"), "temperature").agg(
        F.count("temperature").alias("_c")
    ).filter(F.col("_c") > 0)
    ordered = Window.partitionBy("country").orderBy("temperature").rowsBetween(Window.unboundedPreceding, 0)
    staged = counts.select(
        "country", "temperature",
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(Window.partitionBy("country")).alias("n"),
    )
    aggs = []
    for p in percents:
        position = F.expr(f"({p} * n + 99) div 100")
        aggs.append(F.min(F.when(F.col("_cum") >= position, F.col("temperature"))).alias(f"p{p}"))
    return staged.groupBy("country").agg(*aggs, F.max("n").alias("n"))


def exact_reading_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of every country's readings."""
    return exact_percentiles(_readings(spark, root))


EXACT_READING_PERCENTILES_SQL = f"""
WITH {sqlf.READINGS_CTE},
o AS (
    SELECT clean_country AS country, reading,
           row_number() OVER (PARTITION BY clean_country ORDER BY reading) AS pos,
           count(*) OVER (PARTITION BY clean_country) AS n
    FROM readings WHERE reading IS NOT NULL
)
SELECT country,
       max(reading) FILTER (WHERE pos = (10 * n + 99) // 100) AS p10,
       max(reading) FILTER (WHERE pos = (50 * n + 99) // 100) AS p50,
       max(reading) FILTER (WHERE pos = (90 * n + 99) // 100) AS p90,
       max(n) AS n
FROM o GROUP BY country
"""


# ----------------------------------------------------------- as-of join

def temperature_asof(emissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Each country-year of emissions with the latest annual temperature at or before it.

    The as-of match is resolved once per distinct (country, year) of the
    emissions side, whose count is bounded by countries times years, and
    then joined back to every emissions row by equality; repeated rows of
    one key never meet in a single window partition.
    """
    left = emissions.filter(
        F.col("Entity").isNotNull() & (F.col("Entity") != F.lit(ROLLUP_TOTAL)) & F.col("Year").isNotNull()
    ).select("Year", F.col("Entity").alias("Country"), F.col("Annual_CO2_emissions").cast("float").alias("TotalEmissions"))
    right = annual_means(readings).withColumnRenamed("mean", "temperature")
    keys = left.select("Country", "Year").distinct()
    matched = asof_join(keys, right, "Country", "Year", "country", "year", ["temperature"], "temp_year")
    return left.join(matched, ["Country", "Year"], "left").select(
        "Year", "Country", "TotalEmissions", "temp_year", "temperature"
    )


def temperature_asof_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Emissions rows with the latest annual temperature known at or before their year."""
    return temperature_asof(read_table(spark, root, "emissions"), _readings(spark, root))


TEMPERATURE_ASOF_EMISSIONS_SQL = f"""
WITH {sqlf.ANNUAL_MEANS_CTE},
l AS (
    SELECT Year, Entity AS Country, CAST(Annual_CO2_emissions AS FLOAT) AS TotalEmissions
    FROM emissions WHERE {sqlf.COUNTRY_ROWS} AND Year IS NOT NULL
)
SELECT l.Year, l.Country, l.TotalEmissions, a.year::INTEGER AS temp_year, a.mean AS temperature
FROM l ASOF LEFT JOIN annual a ON l.Country = a.country AND l.Year >= a.year
"""


def mean_gap(readings: DataFrame, global_series: DataFrame) -> DataFrame:
    """Per year: plain mean of all countries' annual means against the global land mean."""
    per_year = annual_means(readings).groupBy("year").agg(
        F.avg("mean").alias("countries_mean"), F.count(F.lit(1)).alias("countries")
    )
    glob = global_annual_land(global_series).filter(F.col("global_mean").isNotNull())
    joined = per_year.join(glob, "year")
    return joined.select(
        "year", "countries_mean", "countries", "global_mean",
        (F.col("countries_mean") - F.col("global_mean")).alias("gap"),
    )


def global_vs_country_mean_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the global land average against the plain mean of countries."""
    return mean_gap(_readings(spark, root), _global(spark, root))


GLOBAL_VS_COUNTRY_MEAN_GAP_SQL = f"""
WITH {sqlf.ANNUAL_MEANS_CTE},
c AS (SELECT year, avg(mean) AS countries_mean, count(*) AS countries FROM annual GROUP BY year),
g AS (SELECT year(Date) AS year, avg(LandAverageTemperature) AS global_mean FROM global_temperatures
      WHERE Date IS NOT NULL GROUP BY 1 HAVING avg(LandAverageTemperature) IS NOT NULL)
SELECT c.year, c.countries_mean, c.countries, g.global_mean, c.countries_mean - g.global_mean AS gap
FROM c JOIN g ON c.year = g.year
"""


def uncertainty_by_decade(readings: DataFrame) -> DataFrame:
    """Mean reported uncertainty per cleaned country and decade."""
    typed = typed_readings(readings)
    unc = parse_decimal("AverageTemperatureUncertainty", "double")
    rows = typed.select(F.col("clean_country").alias("country"), decade("year").alias("decade"), unc.alias("_u"))
    return rows.filter(F.col("_u").isNotNull()).groupBy("country", "decade").agg(
        F.avg("_u").alias("mean_uncertainty"), F.count(F.lit(1)).alias("rows")
    )


def country_uncertainty_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """How the measurement uncertainty of country readings falls by decade."""
    return uncertainty_by_decade(_readings(spark, root))


COUNTRY_UNCERTAINTY_BY_DECADE_SQL = f"""
WITH {sqlf.READINGS_CTE},
u AS (
    SELECT clean_country AS country, (year(month_date) - year(month_date) % 10)::INTEGER AS decade,
           TRY_CAST(NULLIF(regexp_extract(AverageTemperatureUncertainty,
               '^\\s*([+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+))\\s*$', 1), '') AS DOUBLE) AS u
    FROM readings
)
SELECT country, decade, avg(u) AS mean_uncertainty, count(*) AS rows FROM u WHERE u IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------- coverage

def month_coverage(readings: DataFrame) -> DataFrame:
    """Per country: first and last month with a valid reading, months present, missing and the longest gap.

    Valid months are reduced to one row per country-month first (partial
    aggregation), so the gap window runs over a country's distinct months,
    bounded by the calendar.
    """
    typed = typed_readings(readings)
    months = typed.groupBy(F.col("clean_country").alias("country"), "year", "month").agg(
        F.count("valid_temperature").alias("_n")
    ).filter(F.col("_n") > 0)
    index = (F.col("year") * 12 + F.col("month") - 1).alias("_i")
    gap = F.col("_i") - F.lag("_i").over(Window.partitionBy("country").orderBy("_i")) - 1
    staged = months.select("country", "year", "month", index).withColumn("_gap", gap)
    agg = staged.groupBy("country").agg(
        F.min_by(F.struct("year", "month"), F.col("_i")).alias("_first"),
        F.max_by(F.struct("year", "month"), F.col("_i")).alias("_last"),
        F.count(F.lit(1)).alias("months"),
        (F.max("_i") - F.min("_i") + 1).alias("_span"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
    return agg.select(
        "country",
        F.make_date(F.col("_first.year"), F.col("_first.month"), F.lit(1)).alias("first_month"),
        F.make_date(F.col("_last.year"), F.col("_last.month"), F.lit(1)).alias("last_month"),
        "months",
        (F.col("_span") - F.col("months")).cast("long").alias("missing"),
        "longest_gap",
    )


def reading_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each country's coverage of valid monthly readings and its longest gap in months."""
    return month_coverage(_readings(spark, root))


READING_COVERAGE_SQL = f"""
WITH {sqlf.READINGS_CTE},
m AS (
    SELECT clean_country AS country, year(month_date) AS y, month(month_date) AS mo,
           year(month_date) * 12 + month(month_date) - 1 AS i
    FROM readings WHERE month_date IS NOT NULL AND reading IS NOT NULL
    GROUP BY 1, 2, 3
), g AS (
    SELECT *, i - lag(i) OVER (PARTITION BY country ORDER BY i) - 1 AS gap FROM m
)
SELECT country,
       make_date(arg_min(y, i), arg_min(mo, i), 1) AS first_month,
       make_date(arg_max(y, i), arg_max(mo, i), 1) AS last_month,
       count(*) AS months,
       (max(i) - min(i) + 1 - count(*))::BIGINT AS missing,
       coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM g GROUP BY country
"""
