"""Arrival-order analysis of the landed readings and incremental landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.calendar import wall_clock_micros
from panelkit.sources.io import read_table
from panelkit.sources.schemas import COUNTRY_TEMPERATURES
from panelkit.streaming.sources import MAX_FILE_AGE, run


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Rows received before a row of an earlier file, with how far behind they are.

    ``landed_at`` names the file a row came in. The clock of a file is the
    latest ``received_at`` of all files that landed before it. Only one row per
    file is put in order; a file with a large share of all rows is reduced
    before it is shuffled.
    """
    files = arrivals.groupBy("landed_at").agg(F.max("received_at").alias("latest"))
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    clocks = files.select("landed_at", F.max("latest").over(earlier).alias("clock"))
    behind = (wall_clock_micros("clock") - wall_clock_micros("received_at")) / F.lit(1e6)
    return arrivals.join(clocks, "landed_at").filter(F.col("received_at") < F.col("clock")).select(
        "landed_at", "received_at", "Country", behind.alias("behind_seconds"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrived out of order and how far behind the stream they were."""
    return late_arrivals(read_table(spark, root, "reading_arrivals"))


LATE_ARRIVAL_REPORT_SQL = """
WITH files AS (
    SELECT landed_at, max(max(received_at)) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM reading_arrivals GROUP BY landed_at
)
SELECT a.landed_at, a.received_at, a.Country, (epoch_us(clock) - epoch_us(received_at)) / 1e6 AS behind_seconds
FROM reading_arrivals a JOIN files f ON f.landed_at = a.landed_at WHERE received_at < clock
"""


def land_new_files(spark: SparkSession, incoming: str, landed: str, max_files_per_trigger: int | None = None) -> None:
    """Append reading files that arrived in ``incoming`` since the last run to ``landed``.

    A file-source stream run until caught up: its checkpoint, kept inside
    the landed folder, records which files were taken, and the Parquet sink
    records which output files were committed, so a rerun lands only new
    files and a run that failed midway lands nothing twice. Readers of
    ``landed`` see committed files only.
    """
    reader = spark.readStream.schema(COUNTRY_TEMPERATURES).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(incoming)
    writer = stream.writeStream.format("parquet").option("path", landed)
    run(writer, f"{landed.rstrip('/')}/_checkpoint")
