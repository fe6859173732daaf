"""Batch jobs: what they write, and what reruns, restarts and failures leave behind."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from panelkit.sources.io import dataset_path, read_table, write_csv
from tests.conftest import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="panelkit-jobs-test-")


def test_revision_deliveries_in_any_order_or_batching_give_the_same_panel(spark):
    from panelkit.plans import revisions

    root = data_dir("odd")
    e, r = read_table(spark, root, "emissions"), read_table(spark, root, "emission_revisions")
    expected = revisions.apply_emission_revisions(spark, root)
    late = F.month("published_at") >= 4
    for deliveries, versions in (([r, r], [1, 1]), ([r.filter(late), r.filter(~late)], [1, 2]), ([r.filter(~late), r.filter(late), r], [1, 2, 2])):
        table = _scratch() + "/panel"
        assert [revisions.apply_revisions_to_table(spark, e, delivery, table) for delivery in deliveries] == versions
        got = revisions.read_merged_table(spark, table)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_csv_inference_keeps_dirty_columns_as_text(spark):
    from panelkit.sources.io import read_csv

    path = _scratch() + "/raw.csv"
    with open(path, "w") as f:
        # Made-up raw rows: a clean number column, a dirty one, a date-time and padded text.
        f.write("Year,Reading,Date,Country\n")
        f.write('1999,4.5,1999-01-01 00:00:00,"  france "\n')
        f.write('2000,?,2000-02-01 00:00:00,""\n')
        f.write("2001,3,2001-03-01 00:00:00,\n")
    df = read_csv(spark, path)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["Year"] == "int" and types["Reading"] == "string"
    assert types["Date"] in ("timestamp", "timestamp_ntz")
    assert [r.Country for r in df.orderBy("Year").collect()] == ["  france ", "", None]


def test_landing_takes_files_with_old_time_stamps(spark):
    from panelkit.plans.arrivals import land_new_files

    incoming, landed = _scratch() + "/in", _scratch() + "/landed"
    readings = read_table(spark, data_dir("sf0.001"), "country_temperatures").limit(500)
    readings.coalesce(1).write.parquet(incoming)
    land_new_files(spark, incoming, landed)
    seen = set(glob.glob(f"{incoming}/part-*"))
    readings.coalesce(1).write.mode("append").parquet(incoming)
    for path in set(glob.glob(f"{incoming}/part-*")) - seen:
        os.utime(path, (os.path.getmtime(path) - 30 * 86400,) * 2)
    land_new_files(spark, incoming, landed)
    assert spark.read.parquet(landed).count() == 1000
