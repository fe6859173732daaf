"""Find misspelt country names of the readings beside the emissions entities they may mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.near_names import near_names
from panelkit.plans.climate import ROLLUP_TOTAL
from panelkit.sources.io import read_table


def plain_name(name: str) -> Column:
    """A name without outer spaces, in small letters."""
    return F.lower(F.trim(name))


def misspelt_names(readings: DataFrame, emissions: DataFrame, errors: int = 2) -> DataFrame:
    """Names of the readings that one or two typing errors separate from an entity.

    One row per pair: name, entity, errors, rows (the readings under that name)
    and has_match, which is true if the name also equals some entity and so is
    probably no misspelling. Case and outer spaces don't count.
    """
    names = readings.where("Country IS NOT NULL").groupBy(plain_name("Country").alias("name")).agg(F.count("*").alias("rows"))
    entities = emissions.where(F.col("Entity") != ROLLUP_TOTAL).select(plain_name("Entity").alias("entity")).distinct()
    known = entities.select(F.col("entity").alias("name"), F.lit(True).alias("has_match"))
    pairs = near_names(names.select("name"), entities, "name", "entity", errors)
    return pairs.join(names, "name").join(known, "name", "left").select(
        "name", "entity", "errors", "rows", F.coalesce("has_match", F.lit(False)).alias("has_match"))


def misspelt_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of reading names and emissions entities that differ by one or two typing errors."""
    return misspelt_names(read_table(spark, root, "country_temperatures"), read_table(spark, root, "emissions"))
