"""Streaming pipelines over arriving readings and published corrections.

Each pipeline reads a landed table as a stream of new files, keeps its
progress in a checkpoint (so a restart neither loses nor repeats input) and
writes only the rows of each micro-batch, to a folder named after the batch,
so a replayed batch replaces its own earlier attempt. Tables updated by key
fold each batch into a small state and are published anew. Each ``*_stream`` function runs the
pipeline; the ``(spark, root)`` functions run it once to completion in a
fresh folder and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelkit.functions import clean_label, parse_month, parse_reading
from panelkit.functions.calendar import instant_wall_clock, wall_clock_instant, wall_clock_micros
from panelkit.operators.revisions import merge_winners
from panelkit.plans import sql_fragments as sqlf
from panelkit.plans.climate import ANNUAL_COUNTRY_TEMPERATURES_SQL
from panelkit.plans.quality import DEDUPE_COUNTRY_READINGS_SQL, RAW_READING_COLUMNS, classify_readings, split_classified
from panelkit.plans.revisions import KEYS as REVISION_KEYS
from panelkit.plans.revisions import VALUES as REVISION_VALUES
from panelkit.plans.revisions import APPLY_EMISSION_REVISIONS_SQL, WINNERS_SCHEMA, base_panel, winning_revisions
from panelkit.session import fresh_work_dir
from panelkit.sources.io import read_table, write_dataset
from panelkit.sources.schemas import COUNTRY_TEMPERATURES
from panelkit.streaming.sources import (
    BATCH,
    append_changes,
    batch_partitioned_sink,
    folded_state,
    latest_by_key,
    read_changes,
    run,
    table_stream,
)

SESSION_GAP_SECONDS = 30 * 60

CLEAN_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("country", StringType()),
        StructField("temperature", FloatType()),
        StructField("uncertainty", FloatType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
#: Sum and number of the valid readings per year and country.
SUMS = "at_year int, country string, total double, readings long"
HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("country", StringType()),
        StructField("readings", LongType()),
        StructField("valid", LongType()),
    ]
)
SLIDING_PARTS_SCHEMA = StructType(
    [StructField("window_start", TimestampNTZType()), StructField("country", StringType()), StructField("readings", LongType())]
)
SESSION_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("readings", LongType()),
    ]
)
LATEST_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("temperature", FloatType()),
    ]
)

def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    work = fresh_work_dir(spark, label)
    return f"{work}/out", f"{work}/checkpoints"


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_changes(spark, path, schema).select(*schema.fieldNames())


# ------------------------------------------------------------- cleaning

def clean_readings_stream(spark: SparkSession, source_root: str, out_root: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Clean arriving readings into ``clean_readings``; bad rows go to ``quarantined_readings``.

    Late rows are processed like any other; nothing is dropped.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)

    def outputs(classified: DataFrame) -> dict[str, DataFrame]:
        clean, quarantine = split_classified(classified)
        return {"clean_readings": clean, "quarantined_readings": quarantine}

    writer = stream.writeStream.foreachBatch(batch_partitioned_sink(out_root, outputs, classify_readings))
    return run(writer, f"{checkpoint}/clean", available_now)


def stream_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings cleaned as a stream; returns the clean table once caught up."""
    out, ckpt = _paths(spark, "stream-clean")
    clean_readings_stream(spark, root, out, ckpt)
    return _read_batches(spark, f"{out}/clean_readings", CLEAN_SCHEMA)


# ----------------------------------------------------- stateful aggregates

def reading_sums(readings: DataFrame) -> DataFrame:
    """One row per raw reading in the columns of SUMS; a reading that is no number counts as none."""
    reading = parse_reading("AverageTemperature").cast("double")
    return readings.select(
        F.year(parse_month("Date")).alias("at_year"), clean_label("Country").alias("country"),
        reading.alias("total"), reading.isNotNull().cast("long").alias("readings"))


def added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy("at_year", "country").agg(F.sum("total").alias("total"), F.sum("readings").alias("readings"))


def means_of(sums: DataFrame) -> DataFrame:
    """Year, Country and AverageTemperature (NULL without a valid reading)."""
    mean = F.when(F.col("readings") > 0, F.col("total") / F.col("readings")).cast("float")
    return sums.select(F.col("at_year").alias("Year"), F.col("country").alias("Country"), mean.alias("AverageTemperature"))


def annual_temperatures_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``<table_root>/published`` current: one row per year and country with its mean temperature.

    Each batch folds its readings into sums per year and country, which are
    bounded by countries times years, and publishes the means.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = folded_state(table_root, batch_id, "sums", SUMS, added_up(reading_sums(batch)), added_up)
        write_dataset(means_of(sums), f"{table_root.rstrip('/')}/published")

    return run(stream.writeStream.foreachBatch(publish), f"{checkpoint}/annual", available_now)


def published_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The table that a stream keeps current."""
    return spark.read.parquet(f"{table_root.rstrip('/')}/published")


def stream_annual_country_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Per-country annual means maintained by a stream; returns the final table."""
    out, ckpt = _paths(spark, "stream-annual")
    annual_temperatures_stream(spark, root, out, ckpt)
    return published_table(spark, out)


def dedupe_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep each distinct raw reading once, with its earliest arrival time.

    The minimum arrival per reading is stream state, so a copy read later
    but received earlier still wins; each batch appends the readings whose
    minimum it created or lowered. For very large inputs, run the stream
    with the RocksDB state store provider so the state spills to disk.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)
    agg = stream.groupBy(*RAW_READING_COLUMNS).agg(F.min("received_at").alias("received_at"))
    writer = agg.writeStream.outputMode("update").foreachBatch(append_changes(table_root))
    return run(writer, f"{checkpoint}/dedupe", available_now)


def deduped_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Distinct readings with their earliest arrival, from the change log."""
    changes = read_changes(spark, table_root, COUNTRY_TEMPERATURES)
    return changes.groupBy(*RAW_READING_COLUMNS).agg(F.min("received_at").alias("received_at"))


def stream_dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings with their first arrival, maintained by a stream."""
    out, ckpt = _paths(spark, "stream-dedupe")
    dedupe_stream(spark, root, out, ckpt)
    return deduped_table(spark, out)


# --------------------------------------------------------- arrival windows

def _arrivals(stream: DataFrame) -> DataFrame:
    return stream.select(
        wall_clock_instant("received_at").alias("_arrived"),
        clean_label("Country").alias("country"),
        parse_reading("AverageTemperature").isNotNull().cast("long").alias("_valid"),
    )


def _hourly_counts(batch: DataFrame) -> DataFrame:
    counts = _arrivals(batch).groupBy(F.window("_arrived", "1 hour"), "country").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("_valid").alias("valid")
    )
    return counts.select(instant_wall_clock("window.start").alias("window_start"), "country", "readings", "valid")


def hourly_arrivals_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Readings per cleaned country and hour of arrival, however late a row comes.

    Counts add up, so each batch appends its own and keeps no state; the
    table sums them when it is read.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(append_changes(table_root, _hourly_counts))
    return run(writer, f"{checkpoint}/hourly", available_now)


def hourly_arrivals_table(spark: SparkSession, table_root: str) -> DataFrame:
    return read_changes(spark, table_root, HOURLY_SCHEMA).groupBy("window_start", "country").agg(
        F.sum("readings").alias("readings"), F.sum("valid").alias("valid"))


def stream_arrivals_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arrival counts per country from a stream."""
    out, ckpt = _paths(spark, "stream-hourly")
    hourly_arrivals_stream(spark, root, out, ckpt)
    return hourly_arrivals_table(spark, out)


def sliding_arrivals_table(spark: SparkSession, table_root: str, hours: int = 6) -> DataFrame:
    """Arrivals and countries in windows of ``hours`` hours, one starting each hour, from the hourly counts.

    A country counts in a window at its first busy hour there, which is the one
    whose busy hour before lies ahead of the window. So windows add up numbers
    and hold no lists of countries.
    """
    starts = F.array(*[F.timestamp_add("HOUR", F.lit(-i), F.col("window_start")) for i in range(hours)])
    before = F.lag("window_start").over(Window.partitionBy("country").orderBy("window_start"))
    hourly = hourly_arrivals_table(spark, table_root).withColumn("_before", before)
    return hourly.select(F.explode(starts).alias("window_start"), "_before", "readings").groupBy("window_start").agg(
        F.sum("readings").alias("readings"),
        F.count_if(F.col("_before").isNull() | (F.col("_before") < F.col("window_start"))).alias("countries"))


def stream_arrivals_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals in six-hour windows sliding hourly, from a stream of hourly counts."""
    out, ckpt = _paths(spark, "stream-sliding")
    hourly_arrivals_stream(spark, root, out, ckpt)
    return sliding_arrivals_table(spark, out)


def window_parts_table(spark: SparkSession, table_root: str) -> DataFrame:
    return latest_by_key(read_changes(spark, table_root, SLIDING_PARTS_SCHEMA), ["window_start", "country"], ["readings"])


def watermarked_arrivals_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
                                delay: str = "2 hours", available_now: bool = True,
                                max_files_per_trigger: int | None = None):
    """Arrivals per country and hour, dropping rows that arrive later than ``delay``.

    Unlike :func:`hourly_arrivals_stream`, this trades completeness for
    small state: a row older than the watermark (latest arrival seen minus
    ``delay``) is ignored, and windows behind the watermark are closed. Spark
    drops a batch's rows by the watermark that the batch before it ran with.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)
    agg = _arrivals(stream).withWatermark("_arrived", delay).groupBy(F.window("_arrived", "1 hour"), "country").agg(
        F.count(F.lit(1)).alias("readings")
    )
    rows = agg.select(instant_wall_clock("window.start").alias("window_start"), "country", "readings")
    writer = rows.writeStream.outputMode("update").foreachBatch(append_changes(table_root))
    return run(writer, f"{checkpoint}/watermarked", available_now)


# ----------------------------------------------------------- sessions

def merge_sessions(intervals: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge (country, start, end, readings) intervals into sessions.

    Intervals are ordered by start within a country; one begins a new
    session when it starts more than ``gap_seconds`` after the latest end
    seen so far. Works for single arrivals (start = end) and for sessions
    stored by earlier batches alike, so a batch can be folded into the
    stored sessions and late rows can bridge two sessions.
    """
    w = Window.partitionBy("country").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = wall_clock_micros("session_start") - wall_clock_micros(prev_end)
    starts = F.when(prev_end.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    numbered = intervals.withColumn("_new", starts).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("country", "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"),
    ).drop("_session")


def _busy_slots(intervals: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """First and last arrival and their number for each country and slot of ``gap_seconds``.

    Two arrivals in one slot are never a gap apart, so sessions can be built
    from slots, of which a country has a bounded number a day.
    """
    slot = F.floor(wall_clock_micros("session_start") / F.lit(gap_seconds * 1_000_000))
    return intervals.groupBy("country", slot.alias("_slot")).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("readings").alias("readings")
    ).select(*SESSION_SCHEMA.fieldNames())


def _arrival_slots(batch: DataFrame) -> DataFrame:
    at = F.col("received_at")
    return _busy_slots(batch.select(
        clean_label("Country").alias("country"), at.alias("session_start"), at.alias("session_end"), F.lit(1).cast("long").alias("readings")))


def sessions_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Record each country's busy half hours as readings stream in, however late a row comes.

    Each batch appends its own slots and reads nothing back; sessions are
    merged from all slots when the table is read, so a late row can still join
    two of them.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(append_changes(table_root, _arrival_slots))
    return run(writer, f"{checkpoint}/sessions", available_now)


def sessions_table(spark: SparkSession, table_root: str) -> DataFrame:
    """All upload sessions over the slots recorded so far."""
    return merge_sessions(_busy_slots(read_changes(spark, table_root, SESSION_SCHEMA).drop(BATCH)))


def stream_upload_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Upload sessions per country (silence over thirty minutes splits them), from a stream."""
    out, ckpt = _paths(spark, "stream-sessions")
    sessions_stream(spark, root, out, ckpt)
    return sessions_table(spark, out)


def latest_per_country(rows: DataFrame) -> DataFrame:
    """The row with the greatest arrival time per country.

    Rows sharing that time are ordered by their values too, so the pick does
    not depend on the order batches or rows are read in.
    """
    payload = F.struct("received_at", "year", "month", "temperature")
    picked = rows.groupBy("country").agg(F.max(payload).alias("_r"))
    return picked.select("country", "_r.received_at", "_r.year", "_r.month", "_r.temperature")


def latest_reading_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the most recently received reading of every cleaned country.

    Each batch appends its own latest row per country; the latest over all
    batches is the latest of those, so no batch reads stored rows, and a
    late row cannot replace a later one already seen.
    """
    stream = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)

    def prepare(batch: DataFrame) -> DataFrame:
        month_date = parse_month("Date")
        typed = batch.select(
            clean_label("Country").alias("country"),
            "received_at",
            F.year(month_date).alias("year"),
            F.month(month_date).alias("month"),
            parse_reading("AverageTemperature").alias("temperature"),
        )
        return latest_per_country(typed)

    writer = stream.writeStream.foreachBatch(append_changes(table_root, prepare))
    return run(writer, f"{checkpoint}/latest", available_now)


def latest_reading_table(spark: SparkSession, table_root: str) -> DataFrame:
    return latest_per_country(read_changes(spark, table_root, LATEST_SCHEMA))


def stream_latest_reading_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The latest received reading per country, maintained by a stream."""
    out, ckpt = _paths(spark, "stream-latest")
    latest_reading_stream(spark, root, out, ckpt)
    return latest_reading_table(spark, out)


# ---------------------------------------------------------- corrections

def revisions_stream(spark: SparkSession, source_root: str, emissions: DataFrame, table_root: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``<table_root>/published``, the emissions panel with all corrections so far merged in.

    The winning correction per key (latest publication, then largest id) is
    the winner among the stored winners and the batch's corrections, so neither
    the order of files nor a copy delivered again matters.
    """
    stream = table_stream(spark, source_root, "emission_revisions", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        winners = folded_state(table_root, batch_id, "winners", WINNERS_SCHEMA, batch, winning_revisions)
        write_dataset(merge_winners(base_panel(emissions), winners, REVISION_KEYS, REVISION_VALUES), f"{table_root.rstrip('/')}/published")

    return run(stream.writeStream.foreachBatch(publish), f"{checkpoint}/revisions", available_now)


def stream_apply_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The emissions panel with corrections merged by a stream; returns the final panel."""
    out, ckpt = _paths(spark, "stream-revisions")
    revisions_stream(spark, root, read_table(spark, root, "emissions"), out, ckpt)
    return published_table(spark, out)


# Reference SQL for the final tables, once every row has been read.
STREAM_CLEAN_READINGS_SQL = f"""
WITH {sqlf.READINGS_CTE}
SELECT year(month_date) AS year, month(month_date) AS month, clean_country AS country,
       reading AS temperature, unc AS uncertainty, received_at
FROM readings WHERE month_date IS NOT NULL AND (AverageTemperature IS NULL OR reading IS NOT NULL)
"""

STREAM_ANNUAL_COUNTRY_TEMPERATURES_SQL = ANNUAL_COUNTRY_TEMPERATURES_SQL

STREAM_DEDUPE_READINGS_SQL = DEDUPE_COUNTRY_READINGS_SQL

STREAM_ARRIVALS_HOURLY_SQL = f"""
WITH {sqlf.READINGS_CTE}
SELECT date_trunc('hour', received_at) AS window_start, clean_country AS country, count(*) AS readings,
       count(reading) AS valid
FROM readings GROUP BY 1, 2
"""

STREAM_ARRIVALS_SLIDING_SQL = f"""
WITH {sqlf.READINGS_CTE},
w AS (SELECT date_trunc('hour', received_at) - INTERVAL (k) HOUR AS window_start, clean_country
      FROM readings, range(0, 6) r(k))
SELECT window_start, count(*) AS readings, count(DISTINCT clean_country) AS countries FROM w GROUP BY 1
"""

STREAM_UPLOAD_SESSIONS_SQL = f"""
WITH {sqlf.READINGS_CTE},
g AS (
    SELECT clean_country AS country, received_at,
           CASE WHEN lag(received_at) OVER (PARTITION BY clean_country ORDER BY received_at) IS NULL
                  OR received_at - lag(received_at) OVER (PARTITION BY clean_country ORDER BY received_at)
                     > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM readings
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY country ORDER BY received_at
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM g
)
SELECT country, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS readings
FROM s GROUP BY country, session
"""

STREAM_LATEST_READING_PER_COUNTRY_SQL = f"""
WITH {sqlf.READINGS_CTE},
r AS (
    SELECT clean_country AS country, received_at, year(month_date) AS year, month(month_date) AS month,
           reading AS temperature,
           row_number() OVER (PARTITION BY clean_country ORDER BY received_at DESC, year(month_date) DESC NULLS LAST,
                              month(month_date) DESC NULLS LAST, reading DESC NULLS LAST) AS rn
    FROM readings
)
SELECT country, received_at, year, month, temperature FROM r WHERE rn = 1
"""

STREAM_APPLY_REVISIONS_SQL = APPLY_EMISSION_REVISIONS_SQL
