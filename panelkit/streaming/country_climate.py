"""Keep the country climate table current while readings and emission corrections both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import climate
from panelkit.plans.republish import CORRECTED_CTE, corrected_rows, over_corrected
from panelkit.plans.revisions import WINNERS_SCHEMA, winning_revisions
from panelkit.session import fresh_work_dir
from panelkit.sources.io import read_table, write_dataset
from panelkit.streaming.pipelines import SUMS, added_up, means_of, reading_sums
from panelkit.streaming.sources import folded_state, run, table_stream


def country_climate_stream(spark: SparkSession, source_root: str, emissions: DataFrame, table_root: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Publish ``<table_root>/published``, which always holds current rows only.

    Readings and corrections are read by one query, so one checkpoint covers
    both. Each batch folds its rows into two small tables, the sum and number of
    readings per year and country and the winning correction per key, and
    publishes the result anew. Their size is bounded by countries times years.
    A batch reads what the batch before it left in one folder and writes to the
    other, so a repeated batch starts from the same state, and nothing piles up.
    Neither order nor lateness matters. ``emissions`` is the panel at the start.
    """
    readings = table_stream(spark, source_root, "country_temperatures", max_files_per_trigger)
    readings = reading_sums(readings).withColumn("kind", F.lit("reading"))
    revisions = table_stream(spark, source_root, "emission_revisions", max_files_per_trigger).withColumn("kind", F.lit("revision"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        sums = folded_state(table_root, batch_id, "sums", SUMS, batch.filter("kind = 'reading'"), added_up)
        corrections = batch.filter("kind = 'revision'")
        winners = folded_state(table_root, batch_id, "winners", WINNERS_SCHEMA, corrections, winning_revisions)
        means = means_of(sums)
        panel = climate.select_country_emissions(corrected_rows(emissions, winners))
        write_dataset(climate.join_country(panel, means), f"{table_root.rstrip('/')}/published")

    writer = readings.unionByName(revisions.withColumnRenamed("Year", "_year"), allowMissingColumns=True)
    return run(writer.withColumnRenamed("_year", "Year").writeStream.foreachBatch(fold), f"{checkpoint}/country-climate", available_now)


def stream_country_climate(spark: SparkSession, root: str) -> DataFrame:
    """Country emissions, corrections applied, beside annual temperatures, both kept current by a stream."""
    work = fresh_work_dir(spark, "stream-country-climate")
    country_climate_stream(spark, root, read_table(spark, root, "emissions"), f"{work}/out", f"{work}/checkpoints")
    return spark.read.parquet(f"{work}/out/published")


STREAM_COUNTRY_CLIMATE_SQL = f"""
WITH {CORRECTED_CTE}
SELECT * FROM ({over_corrected(climate.COUNTRY_CLIMATE_SQL)})
"""
