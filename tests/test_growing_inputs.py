"""Tasks stay small when tables grow: their number follows the input, and files have a largest size. All rows are made up."""

from __future__ import annotations

import datetime
import glob

import pytest

from panelkit.plans import quality
from panelkit.sources import io
from panelkit.sources.schemas import COUNTRY_TEMPERATURES
from panelkit.streaming import pipelines


@pytest.fixture
def readings(spark):
    at = datetime.datetime(2013, 10, 1)
    rows = [("01-01-1990" if i % 9 else "unknown", str(i % 4), "0.1", f"Land {i % 5}", at + datetime.timedelta(minutes=17 * i)) for i in range(400)]
    return spark.createDataFrame(rows, COUNTRY_TEMPERATURES)


def test_more_tasks_compare_readings_of_more_files(readings):
    found = quality.reading_conflicts(readings.repartition(5))
    assert found.rdd.getNumPartitions() == 40
    assert found.count() == 5


def test_sliding_windows_hold_no_lists_of_countries(spark, readings, tmp_path):
    readings.write.parquet(io.dataset_path(str(tmp_path), "country_temperatures"))
    pipelines.hourly_arrivals_stream(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoints")
    table = pipelines.sliding_arrivals_table(spark, f"{tmp_path}/out")
    assert "distinct" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert table.agg({"readings": "sum"}).first()[0] == 6 * 400


def test_csv_exports_come_in_several_files(spark, readings, tmp_path, monkeypatch):
    monkeypatch.setattr(io, "CSV_FILE_ROWS", 150)
    io.write_csv(readings.coalesce(1), f"{tmp_path}/export")
    assert len(glob.glob(f"{tmp_path}/export/*.csv")) == 3
    assert io.read_csv(spark, f"{tmp_path}/export", COUNTRY_TEMPERATURES).exceptAll(readings).count() == 0
