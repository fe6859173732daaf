"""Data-quality views of the raw inputs: how dirty text is interpreted,
which rows are repeated or conflicting, and which names fail to match.

These are the queries a data team runs before trusting the published
outputs; each one states a cleaning rule as a table a data team can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelkit.functions import clean_label, is_leap_year, loose_key, parse_month, parse_reading
from panelkit.operators.columns import normalize_columns, normalized_names
from panelkit.operators.reshape import melt_measures
from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.readings import typed_readings
from panelkit.sources.io import dataset_path, read_table
from panelkit.sources.schemas import EMISSION_MEASURES

RAW_READING_COLUMNS = ["Date", "AverageTemperature", "AverageTemperatureUncertainty", "Country"]


# ------------------------------------------------------------ column names

def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """How every stored emissions header maps to its Parquet-safe name.

    The headers come from the Parquet footer of the landed table; the
    mapping fails loudly on an empty or colliding result.
    """
    raw = spark.read.parquet(dataset_path(root, "emissions")).columns
    clean = normalized_names(raw)
    rows = [(i + 1, r, c) for i, (r, c) in enumerate(zip(raw, clean))]
    schema = StructType(
        [StructField("position", IntegerType()), StructField("raw_name", StringType()), StructField("clean_name", StringType())]
    )
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------- reading interpretation

def country_label_map(readings: DataFrame) -> DataFrame:
    """Every distinct raw country spelling, its cleaned name and row count."""
    counts = readings.groupBy(F.col("Country").alias("raw_country")).agg(F.count(F.lit(1)).alias("readings"))
    return counts.select("raw_country", clean_label("raw_country").alias("country"), "readings")


def clean_country_labels(spark: SparkSession, root: str) -> DataFrame:
    """Raw country spellings with their cleaned names and how often they occur."""
    return country_label_map(read_table(spark, root, "country_temperatures"))


CLEAN_COUNTRY_LABELS_SQL = f"""
SELECT Country AS raw_country, {sqlf.CLEAN_COUNTRY} AS country, count(*) AS readings
FROM country_temperatures GROUP BY Country
"""


def date_text_map(readings: DataFrame) -> DataFrame:
    """Every distinct raw date text with the year and month it denotes, or NULLs."""
    counts = readings.groupBy(F.col("Date").alias("raw_date")).agg(F.count(F.lit(1)).alias("readings"))
    parsed = parse_month("raw_date")
    return counts.select("raw_date", F.year(parsed).alias("year"), F.month(parsed).alias("month"), "readings")


def parse_reading_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw date texts of the readings and what they parse to."""
    return date_text_map(read_table(spark, root, "country_temperatures"))


PARSE_READING_DATES_SQL = """
SELECT Date AS raw_date, year(d) AS year, month(d) AS month, count(*) AS readings
FROM (SELECT Date, CASE WHEN regexp_full_match(Date, '\\d{1,2}-\\d{1,2}-\\d{4}')
                        THEN CAST(try_strptime(Date, '%m-%d-%Y') AS DATE) END AS d
      FROM country_temperatures)
GROUP BY Date, d
"""


def temperature_text_map(readings: DataFrame) -> DataFrame:
    """Every distinct raw temperature text with the number it carries, or NULL."""
    counts = readings.groupBy(F.col("AverageTemperature").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    return counts.select("raw_value", parse_reading("raw_value").alias("value"), "readings")


def parse_temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw temperature texts and the numbers they carry."""
    return temperature_text_map(read_table(spark, root, "country_temperatures"))


PARSE_TEMPERATURE_READINGS_SQL = f"""
SELECT AverageTemperature AS raw_value, {sqlf.PARSED_READING} AS value, count(*) AS readings
FROM country_temperatures GROUP BY AverageTemperature
"""


def leap_year_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct year of the emissions panel, whether it is a leap year, and its rows."""
    emissions = read_table(spark, root, "emissions")
    counts = emissions.filter(F.col("Year").isNotNull()).groupBy("Year").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("Year", is_leap_year("Year").alias("is_leap"), "rows")


LEAP_YEAR_FLAGS_SQL = """
SELECT Year, (Year % 4 = 0 AND (Year % 100 <> 0 OR Year % 400 = 0)) AS is_leap, count(*) AS rows
FROM emissions WHERE Year IS NOT NULL GROUP BY Year
"""


# ------------------------------------------------------- typed readings

def clean_readings_table(readings: DataFrame) -> DataFrame:
    """Every raw reading as a typed monthly row; nothing is dropped."""
    return typed_readings(readings).select(
        "year", "month", F.col("clean_country").alias("country"), "temperature", "uncertainty", "received_at"
    )


CLEAN_READINGS_SQL = f"""
WITH {sqlf.READINGS_CTE}
SELECT year(month_date) AS year, month(month_date) AS month, clean_country AS country,
       reading AS temperature, unc AS uncertainty, received_at
FROM readings
"""


def classify_readings(readings: DataFrame) -> DataFrame:
    """Typed readings with ``reason``: 'bad_date', 'bad_value' or NULL for a clean row.

    A row is quarantined when its date does not parse ('bad_date') or when
    its temperature text is present but is not a number ('bad_value'). A
    missing temperature with a good date is a valid missing value.
    """
    typed = typed_readings(readings)
    bad_date = F.col("month_date").isNull()
    bad_value = F.col("AverageTemperature").isNotNull() & F.col("temperature").isNull()
    reason = F.when(bad_date, F.lit("bad_date")).when(bad_value, F.lit("bad_value"))
    return typed.withColumn("reason", reason)


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`classify_readings` output into (clean typed rows, quarantined raw rows)."""
    clean = classified.filter(F.col("reason").isNull()).select(
        "year", "month", F.col("clean_country").alias("country"), "temperature", "uncertainty", "received_at"
    )
    quarantine = classified.filter(F.col("reason").isNotNull()).select(*RAW_READING_COLUMNS, "received_at", "reason")
    return clean, quarantine


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into (clean typed rows, quarantined raw rows with a reason).

    Every row lands on exactly one side.
    """
    return split_classified(classify_readings(readings))


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """The quarantine side of :func:`split_readings`."""
    return split_readings(readings)[1]


def quality_profile(readings: DataFrame) -> DataFrame:
    """Per cleaned country: rows, valid, missing, junk, undated, repeated, spellings.

    Exact copies are collapsed first (one row per distinct raw row with its
    multiplicity), so the cleaning expressions run once per distinct row and
    the second aggregation sums multiplicities. Both aggregations combine
    partially before their shuffles, so a country holding a large share of
    rows does not land whole on one task.
    """
    distinct_rows = readings.groupBy(*RAW_READING_COLUMNS, "received_at").agg(F.count(F.lit(1)).alias("_n"))
    typed = typed_readings(distinct_rows)
    n = F.col("_n")
    has_month = F.col("month_date").isNotNull()
    has_reading = F.col("temperature").isNotNull()
    missing = F.col("AverageTemperature").isNull()
    junk = F.col("AverageTemperature").isNotNull() & ~has_reading
    return typed.groupBy(F.col("clean_country").alias("country")).agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(has_month & has_reading, n).otherwise(0)).alias("valid"),
        F.sum(F.when(missing, n).otherwise(0)).alias("missing"),
        F.sum(F.when(junk, n).otherwise(0)).alias("junk"),
        F.sum(F.when(~has_month, n).otherwise(0)).alias("undated"),
        F.sum(n - 1).alias("repeated"),
        F.countDistinct("Country").alias("spellings"),
    )


def reading_quality_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile of the readings per cleaned country."""
    return quality_profile(read_table(spark, root, "country_temperatures"))


READING_QUALITY_BY_COUNTRY_SQL = f"""
WITH {sqlf.READINGS_CTE},
dups AS (
    SELECT Date, AverageTemperature, AverageTemperatureUncertainty, Country, received_at, count(*) AS n
    FROM country_temperatures GROUP BY ALL
),
rep AS (SELECT {sqlf.CLEAN_COUNTRY} AS country, sum(n - 1)::BIGINT AS repeated FROM dups GROUP BY 1)
SELECT r.clean_country AS country,
       count(*) AS rows,
       count(*) FILTER (WHERE month_date IS NOT NULL AND reading IS NOT NULL) AS valid,
       count(*) FILTER (WHERE AverageTemperature IS NULL) AS missing,
       count(*) FILTER (WHERE AverageTemperature IS NOT NULL AND reading IS NULL) AS junk,
       count(*) FILTER (WHERE month_date IS NULL) AS undated,
       any_value(rep.repeated) AS repeated,
       count(DISTINCT r.Country) AS spellings
FROM readings r JOIN rep ON rep.country = r.clean_country
GROUP BY r.clean_country
"""


# ------------------------------------------------------ repeats and conflicts

def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per distinct raw reading with its earliest arrival time.

    Raw text is compared exactly and NULL equals NULL. Running it on its own
    output changes nothing.
    """
    return readings.groupBy(*RAW_READING_COLUMNS).agg(F.min("received_at").alias("received_at"))


def dedupe_country_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings without repeated deliveries, each with its first arrival."""
    return first_arrivals(read_table(spark, root, "country_temperatures"))


DEDUPE_COUNTRY_READINGS_SQL = """
SELECT Date, AverageTemperature, AverageTemperatureUncertainty, Country, min(received_at) AS received_at
FROM country_temperatures GROUP BY ALL
"""


def reading_conflicts(readings: DataFrame) -> DataFrame:
    """Country-months reported with two or more different temperatures.

    Rows are dealt out by country and month once, to more tasks the more files
    there are to read, so that a task's groups fit its memory. Both aggregates
    then find theirs in place: the first counts each value, the second counts
    the values and sums the rows.
    """
    tasks = 8 * readings.rdd.getNumPartitions()
    typed = typed_readings(readings).select(
        F.col("clean_country").alias("country"), "year", "month", "valid_temperature").repartition(tasks, "country", "year", "month")
    per_value = typed.groupBy(
        "country", "year", "month", F.col("valid_temperature").alias("temperature")
    ).agg(F.count("valid_temperature").alias("_n")).filter(F.col("_n") > 0)
    grouped = per_value.groupBy("country", "year", "month").agg(
        F.count(F.lit(1)).alias("values"),
        F.min("temperature").cast("float").alias("low"),
        F.max("temperature").cast("float").alias("high"),
        F.sum("_n").alias("rows"),
    )
    return grouped.filter(F.col("values") >= 2)


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Country-months with more than one different temperature."""
    return reading_conflicts(read_table(spark, root, "country_temperatures"))


CONFLICTING_READINGS_SQL = f"""
WITH {sqlf.READINGS_CTE}
SELECT clean_country AS country, year(month_date) AS year, month(month_date) AS month,
       count(DISTINCT reading) AS "values", min(reading) AS low, max(reading) AS high, count(*) AS rows
FROM readings WHERE month_date IS NOT NULL AND reading IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT reading) >= 2
"""


def distinct_emission_rows(emissions: DataFrame) -> DataFrame:
    """Exact repeated rows of the panel removed; differing copies of a key stay."""
    return normalize_columns(emissions).distinct()


def dedupe_emissions(spark: SparkSession, root: str) -> DataFrame:
    """The emissions panel without exact repeated rows."""
    return distinct_emission_rows(read_table(spark, root, "emissions"))


DEDUPE_EMISSIONS_SQL = "SELECT DISTINCT * FROM emissions"


def key_conflicts(emissions: DataFrame) -> DataFrame:
    """Entity-years appearing more than once, with how many distinct versions.

    Rows are first collapsed to distinct full rows with a multiplicity; a
    second aggregation on the key then yields both the row count and the
    number of versions without a join.
    """
    versions = emissions.groupBy(*emissions.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("Entity", "Year").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter(F.col("rows") > 1).select(
        "Entity", "Year", "rows", "versions", (F.col("versions") > 1).alias("conflict")
    )


def emission_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated entity-years of the panel and whether their copies disagree."""
    return key_conflicts(read_table(spark, root, "emissions"))


EMISSION_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM emissions GROUP BY ALL)
SELECT Entity, Year, sum(n)::BIGINT AS rows, count(*) AS versions, count(*) > 1 AS conflict
FROM v GROUP BY Entity, Year HAVING sum(n) > 1
"""


def long_emissions(emissions: DataFrame) -> DataFrame:
    """One row per entity, year and measure holding a non-NULL value."""
    named = normalize_columns(emissions)
    measures = [c for c in named.columns if c not in ("Entity", "Year")]
    return melt_measures(named, ["Entity", "Year"], measures, "measure", "value")


def emissions_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide emissions panel as (Entity, Year, measure, value)."""
    return long_emissions(read_table(spark, root, "emissions"))


EMISSIONS_LONG_SQL = (
    "SELECT Entity, Year, measure, value FROM (UNPIVOT emissions ON "
    + ", ".join(EMISSION_MEASURES)
    + " INTO NAME measure VALUE value) WHERE value IS NOT NULL"
)


# -------------------------------------------------------- name matching

def unmatched_names(emissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Names that fail to match between cleaned countries and emissions entities.

    Both sides are reduced to one row per name with its count before the
    anti-joins, so the joins only see distinct names.
    """
    temps = readings.groupBy(clean_label("Country").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    entities = emissions.filter(F.col("Entity").isNotNull()).groupBy(F.col("Entity").alias("name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    temp_side = temps.join(entities.select("name"), "name", "left_anti").select(
        F.lit("temperatures").alias("side"), "name", "rows"
    )
    emis_side = (
        entities.filter(F.col("name") != F.lit("World"))
        .join(temps.select("name"), "name", "left_anti")
        .select(F.lit("emissions").alias("side"), "name", "rows")
    )
    return temp_side.unionByName(emis_side)


def unmatched_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Names that match on one side only, with their row counts."""
    return unmatched_names(read_table(spark, root, "emissions"), read_table(spark, root, "country_temperatures"))


UNMATCHED_COUNTRY_NAMES_SQL = f"""
WITH t AS (SELECT {sqlf.CLEAN_COUNTRY} AS name, count(*) AS rows FROM country_temperatures GROUP BY 1),
     e AS (SELECT Entity AS name, count(*) AS rows FROM emissions WHERE Entity IS NOT NULL GROUP BY 1)
SELECT 'temperatures' AS side, name, rows FROM t WHERE name NOT IN (SELECT name FROM e)
UNION ALL
SELECT 'emissions' AS side, name, rows FROM e
WHERE name <> 'World' AND name NOT IN (SELECT name FROM t WHERE name IS NOT NULL)
"""


def coverage(emissions: DataFrame) -> DataFrame:
    """Per entity: first and last year, years present, years missing, empty years."""
    per_year = (
        emissions.filter(F.col("Entity").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Entity", "Year")
        .agg(F.count("Annual_CO2_emissions").alias("_reported"))
    )
    out = per_year.groupBy("Entity").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
        F.sum(F.when(F.col("_reported") == 0, 1).otherwise(0)).cast("long").alias("empty_total"),
    )
    missing = (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("long")
    return out.select("Entity", "first_year", "last_year", "years", missing.alias("missing"), "empty_total")


def emission_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's year coverage of the emissions panel."""
    return coverage(read_table(spark, root, "emissions"))


EMISSION_COVERAGE_SQL = """
WITH y AS (
    SELECT Entity, Year, count(Annual_CO2_emissions) AS reported
    FROM emissions WHERE Entity IS NOT NULL AND Year IS NOT NULL GROUP BY 1, 2
)
SELECT Entity, min(Year) AS first_year, max(Year) AS last_year, count(*) AS years,
       (max(Year) - min(Year) + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE reported = 0) AS empty_total
FROM y GROUP BY Entity
"""


def name_crosswalk(emissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Pairs of cleaned temperature names and emissions entities that differ in text but share a loose key.

    Exact comparison misses 'Kelamo-vaal' against 'Kelamo-Vaal', or a
    trailing space in an entity; the loose key (trimmed, lower-case,
    collapsed white space) pairs them so they can be reviewed or repaired.
    Both sides are reduced to distinct names with counts before the join.
    """
    temps = readings.groupBy(clean_label("Country").alias("temperature_name")).agg(F.count(F.lit(1)).alias("readings"))
    entities = emissions.filter(F.col("Entity").isNotNull() & (F.col("Entity") != F.lit("World"))).groupBy(
        F.col("Entity").alias("entity")
    ).agg(F.count(F.lit(1)).alias("emission_rows"))
    t = temps.withColumn("_key", loose_key("temperature_name"))
    e = entities.withColumn("_key", loose_key("entity"))
    pairs = t.join(e, "_key").filter(F.col("temperature_name") != F.col("entity"))
    return pairs.select("temperature_name", "entity", "readings", "emission_rows")


def country_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and emissions names that differ only in case, padding or spacing."""
    return name_crosswalk(read_table(spark, root, "emissions"), read_table(spark, root, "country_temperatures"))


COUNTRY_NAME_CROSSWALK_SQL = f"""
WITH t AS (SELECT {sqlf.CLEAN_COUNTRY} AS temperature_name, count(*) AS readings FROM country_temperatures GROUP BY 1),
e AS (SELECT Entity AS entity, count(*) AS emission_rows FROM emissions WHERE {sqlf.COUNTRY_ROWS} GROUP BY 1)
SELECT t.temperature_name, e.entity, t.readings, e.emission_rows
FROM t JOIN e ON lower(trim(regexp_replace(t.temperature_name, '\\s+', ' ', 'g')))
               = lower(trim(regexp_replace(e.entity, '\\s+', ' ', 'g')))
WHERE t.temperature_name <> e.entity
"""
