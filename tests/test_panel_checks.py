"""Hidden totals, misspelt names, values as known, period percentiles and quoted CSV, on small invented rows."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from panelkit.operators.intervals import as_known
from panelkit.operators.near_names import near_names
from panelkit.plans import period_summaries
from panelkit.sources.io import read_csv


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_comparing_all(spark):
    rng = random.Random(3)
    names = lambda: ["", "a", None, *{"".join(rng.choice("aböñ -") for _ in range(rng.randint(1, 7))) for _ in range(150)}]
    left, right = names(), names()
    found = near_names(spark.createDataFrame([(n,) for n in left], "l string"), spark.createDataFrame([(n,) for n in right], "r string"), "l", "r").collect()
    expected = {(a, b, distance(a, b)) for a in left for b in right if a is not None and b is not None and 1 <= distance(a, b) <= 2}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_versions_as_known_equal_looking_back(spark):
    rng, day = random.Random(4), lambda n: datetime.datetime(2014, 1, 1) + datetime.timedelta(days=n)
    events = [(i, rng.choice(["a", "b", "c", None]), day(rng.randint(0, 30))) for i in range(200)]
    versions = [(rng.choice(["a", "b", "d", None]), day(rng.randint(-9000, 25)), i, rng.choice([None, 1.5, 2.5])) for i in range(60)]
    versions += [("a", day(5), 100, 9.0), ("a", day(5), 101, None), ("a", day(5), 101, None)]
    found = as_known(spark.createDataFrame(events, "id int, key string, at timestamp_ntz"), spark.createDataFrame(versions, "name string, since timestamp_ntz, n int, value double"),
                     ["key"], ["name"], "at", "since", "n", ["value", "since"]).collect()
    def latest(key, at):
        known = [v for v in versions if key is not None and v[0] == key and v[1] <= at]
        version = max(known, key=lambda v: (v[1], v[2])) if known else (None,) * 4
        return version[3], version[1]
    assert sorted((r.id, r.value, r.since) for r in found) == [(i, *latest(key, at)) for i, key, at in events]


def test_period_percentiles_stay_within_one_percent(spark):
    rng = random.Random(9)
    rows = [(f"01-01-{year}", f"{rng.gauss(year % 7, 9):.3f}", "x") for year in range(1938, 1992) for _ in range(200)] + [("junk", "1.0", "x"), ("01-01-1800", "3.5", "Y")]
    readings = spark.createDataFrame([(*r, None) for r in rows], "Date string, AverageTemperature string, Country string, AverageTemperatureUncertainty string")
    found = period_summaries.percentiles_of_periods(period_summaries.yearly_summaries(readings)).collect()
    assert {r.first_year for r in found if r.country == "Y"} == {1771, 1781, 1791} and all(r.p10 == r.p90 == 3.5 for r in found if r.country == "Y")
    for r in (r for r in found if r.country == "X"):
        values = sorted(float(np.float32(t)) for date, t, c in rows if c == "x" and date != "junk" and r.first_year <= int(date[-4:]) < r.first_year + 30)
        assert r.n == len(values)
        for p in (10, 50, 90):
            assert values[max(1, math.ceil((p - 1) * r.n / 100)) - 1] <= r[f"p{p}"] <= values[math.ceil((p + 1) * r.n / 100) - 1]
