"""Temperature percentiles of any period, from small summaries stored per country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.readings import typed_readings
from panelkit.session import fresh_work_dir
from panelkit.sources.io import read_table, write_dataset

#: Size of a sketch. Its rank error is then about 0.35 % of the readings, however many sketches are merged.
SKETCH_SIZE = 800


def yearly_summaries(readings: DataFrame) -> DataFrame:
    """A quantile sketch of each country and year: country, year, n (its valid readings) and sketch."""
    typed = typed_readings(readings).select("clean_country", "year", F.col("valid_temperature").cast("float").alias("t"))
    return typed.groupBy(F.col("clean_country").alias("country"), "year").agg(
        F.count("t").alias("n"), F.kll_sketch_agg_float("t", F.lit(SKETCH_SIZE)).alias("sketch")).where("n > 0")


def percentiles_of_periods(summaries: DataFrame, years: int = 30, every: int = 10, first: int = 1) -> DataFrame:
    """The 10th, 50th and 90th percentile of each country over runs of ``years`` years, without reading its readings.

    Runs begin every ``every`` years, in years that leave ``first`` when divided
    by it, and may overlap. One row per country and run with a reading: country,
    first_year, n, p10, p50, p90.
    """
    latest = F.col("year") - F.pmod(F.col("year") - first, F.lit(every))
    starts = F.transform(F.sequence(F.lit(0), F.lit((years - 1) // every)), lambda i: latest - i * every)
    runs = summaries.select("country", "year", "n", "sketch", F.explode(starts).alias("first_year")).where(F.col("year") < F.col("first_year") + years)
    merged = runs.groupBy("country", "first_year").agg(F.sum("n").alias("n"), F.kll_merge_agg_float("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("country", F.col("first_year").cast("int").alias("first_year"), "n",
                         *[F.kll_sketch_get_quantile_float("sketch", F.lit(p / 100)).alias(f"p{p}") for p in (10, 50, 90)])


def period_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store the yearly summaries, then answer all thirty-year periods from them."""
    path = f"{fresh_work_dir(spark, 'summaries')}/yearly"
    write_dataset(yearly_summaries(read_table(spark, root, "country_temperatures")), path)
    return percentiles_of_periods(spark.read.parquet(path))
