"""Typed views of the raw monthly country readings.

``typed_readings`` is the single place where raw reading text is interpreted;
every temperature query starts from it, so all of them agree on what a valid
month, country and temperature are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import clean_label, parse_decimal, parse_month, parse_reading


def typed_readings(raw: DataFrame) -> DataFrame:
    """Add cleaned fields beside the raw columns of the readings.

    Adds ``month_date`` (date or NULL), ``year``, ``month``,
    ``clean_country`` (cleaned label; Spark resolves names without regard to
    case, so it cannot be called ``country`` beside the raw ``Country``), ``temperature`` (32-bit float or NULL) and
    ``uncertainty`` (32-bit float or NULL), and ``valid_temperature``: the
    temperature as a double when both month and reading parsed, else NULL.
    Nothing is dropped and bad text never raises.

    Aggregations should count or average ``valid_temperature`` and filter
    only on aggregate results: a filter on the parsed fields themselves is
    pushed below this projection by the optimizer and makes every row be
    parsed twice.
    """
    month_date = parse_month("Date")
    temperature = parse_reading("AverageTemperature")
    return raw.select(
        "*",
        month_date.alias("month_date"),
        F.year(month_date).alias("year"),
        F.month(month_date).alias("month"),
        clean_label("Country").alias("clean_country"),
        temperature.alias("temperature"),
        F.when(month_date.isNotNull(), temperature).cast("double").alias("valid_temperature"),
        parse_decimal("AverageTemperatureUncertainty").alias("uncertainty"),
    )


def annual_means(raw: DataFrame) -> DataFrame:
    """Mean reading per (year, cleaned country) in double precision.

    Repeats count every time; groups with a NULL year or no reading are
    dropped (a NULL year has no valid reading, so its mean is NULL). The aggregate is partial before the shuffle, so a country that
    holds a large share of rows is combined on the map side.
    """
    typed = typed_readings(raw)
    return (
        typed.groupBy("year", F.col("clean_country").alias("country"))
        .agg(F.avg("valid_temperature").alias("mean"))
        .filter(F.col("mean").isNotNull())
    )
