"""Queries without a fixed answer, checked against brute force, made-up series or held-out data."""

from __future__ import annotations

import datetime
import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from panelkit.plans import arrivals
from panelkit.plans.readings import annual_means
from panelkit.sources.io import read_table
from tests.conftest import data_dir


def test_late_arrivals_are_behind_any_earlier_file(spark):
    # Made-up minutes of landing and receipt. The clocks before the second, third and fourth file are 9, 9 and 30.
    rows = [(10, 2), (10, 9), (20, 9), (20, 8), (20, 8), (30, 30), (30, 1), (40, 30), (40, 29)]
    at = lambda minute: datetime.datetime(2013, 10, 1) + datetime.timedelta(minutes=minute)
    arrivals_df = spark.createDataFrame([(at(a), at(b), " france") for a, b in rows], "landed_at timestamp_ntz, received_at timestamp_ntz, Country string")
    got = arrivals.late_arrivals(arrivals_df.repartition(4)).collect()
    assert sorted((r.landed_at, r.behind_seconds) for r in got) == [(at(20), 60.0), (at(20), 60.0), (at(30), 480.0), (at(40), 60.0)]


def test_annual_means_drop_null_years_and_means(spark):
    readings = read_table(spark, data_dir("odd"), "country_temperatures")
    out = annual_means(readings)
    assert out.filter(F.col("year").isNull() | F.col("mean").isNull()).count() == 0
