"""Streaming pipelines restarted between arrivals end where the batch queries do.

Readings are split in file order into four files that are added to a source
folder one at a time; after each arrival the pipeline runs until caught up
and stops, then restarts from its checkpoint. Every second file carries a time
stamp a month old. Some cases feed the files in reverse so that copies read
later were received earlier.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelkit.plans import revisions as revision_plans
from panelkit.sources.io import dataset_path, read_table
from panelkit.streaming import pipelines as p
from tests.conftest import assert_same_rows, data_dir, duckdb_frame


def _waves(spark, root, name, key_of, reverse=False):
    table = read_table(spark, root, name)
    key = key_of()
    values = sorted(r[0] for r in table.select(key.alias("k")).distinct().collect())
    if reverse:
        values = values[::-1]
    return table, [(lambda df=table, v=v: df.filter(key == F.lit(v))) for v in values]


def _run_in_waves(spark, name, key, reverse, start, read_back, root=None):
    root = root or data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="panelkit-stream-test-")
    src, out, ckpt = f"{work}/src", f"{work}/out", f"{work}/ckpt"
    _, waves = _waves(spark, root, name, key, reverse)
    for i, wave in enumerate(waves):
        before = set(glob.glob(f"{dataset_path(src, name)}/part-*"))
        wave().coalesce(1).write.mode("append").parquet(dataset_path(src, name))
        for path in set(glob.glob(f"{dataset_path(src, name)}/part-*")) - before if i % 2 else ():
            os.utime(path, (os.path.getmtime(path) - 30 * 86400,) * 2)
        start(src, out, ckpt)
    start(src, out, ckpt)
    return read_back(out)


def file_quarter():
    """Rows in the order of the table's file, cut in four at 4,200 rows each; the rest goes to the last."""
    return F.least(F.floor(F.col("_metadata.row_index") / 4200), F.lit(3))


READING_CASES = [
    ("annual", p.annual_temperatures_stream, p.published_table,
     p.STREAM_ANNUAL_COUNTRY_TEMPERATURES_SQL, True),
    ("dedupe", p.dedupe_stream, p.deduped_table,
     p.STREAM_DEDUPE_READINGS_SQL, True),
    ("clean", p.clean_readings_stream, lambda s, o: p._read_batches(s, f"{o}/clean_readings", p.CLEAN_SCHEMA),
     p.STREAM_CLEAN_READINGS_SQL, True),
    ("sessions", p.sessions_stream, p.sessions_table,
     p.STREAM_UPLOAD_SESSIONS_SQL, False),
    ("latest", p.latest_reading_stream, p.latest_reading_table,
     p.STREAM_LATEST_READING_PER_COUNTRY_SQL, True),
    ("hourly", p.hourly_arrivals_stream, p.hourly_arrivals_table,
     p.STREAM_ARRIVALS_HOURLY_SQL, False),
    ("sliding", p.hourly_arrivals_stream, p.sliding_arrivals_table,
     p.STREAM_ARRIVALS_SLIDING_SQL, False),
]


@pytest.mark.parametrize("label,pipeline,read_back,sql,reverse", READING_CASES, ids=[c[0] for c in READING_CASES])
def test_reading_stream_restarts_match_batch(spark, label, pipeline, read_back, sql, reverse):
    def start(src, out, ckpt):
        pipeline(spark, src, out, ckpt, max_files_per_trigger=1)

    got = _run_in_waves(spark, "country_temperatures", file_quarter, reverse, start, lambda o: read_back(spark, o))
    assert_same_rows(got.toPandas(), duckdb_frame(data_dir("sf0.001"), sql))


def test_revision_stream_later_published_wins_whatever_the_reading_order(spark):
    root = data_dir("odd")
    emissions = read_table(spark, root, "emissions")

    def start(src, out, ckpt):
        p.revisions_stream(spark, src, emissions, out, ckpt, max_files_per_trigger=1)

    got = _run_in_waves(
        spark, "emission_revisions", lambda: F.month("published_at"), True, start,
        lambda o: p.published_table(spark, o), root=root,
    )
    assert_same_rows(got.toPandas(), duckdb_frame(root, revision_plans.APPLY_EMISSION_REVISIONS_SQL))


def test_replayed_batch_replaces_its_own_rows(spark):
    from panelkit.streaming.sources import append_changes, latest_by_key, read_changes

    table = tempfile.mkdtemp(prefix="panelkit-changes-test-") + "/t"
    apply = append_changes(table)
    schema = "at int, country string, readings long"
    first = spark.createDataFrame([(2000, "A", 1), (None, "B", 2)], schema)
    second = spark.createDataFrame([(2000, "A", 3), (None, "B", 4), (2001, "C", 5)], schema)
    apply(first, 0)
    apply(second, 1)
    apply(second, 1)
    changes = read_changes(spark, table, first.schema)
    assert changes.count() == 5
    rows = sorted(latest_by_key(changes, ["at", "country"], ["readings"]).collect(), key=lambda r: r.country)
    assert [tuple(r) for r in rows] == [(2000, "A", 3), (None, "B", 4), (2001, "C", 5)]
    assert sorted(os.listdir(table)) == ["batch=0", "batch=1"]


def test_repeated_batch_folds_into_the_same_state(spark):
    from panelkit.streaming.sources import folded_state

    table = tempfile.mkdtemp(prefix="panelkit-state-test-")

    def add(batch_id, total):
        rows = spark.createDataFrame([(2000, "A", total, 1)], p.SUMS)
        return [tuple(r) for r in folded_state(table, batch_id, "sums", p.SUMS, rows, p.added_up).collect()]

    assert add(0, 1.0) == [(2000, "A", 1.0, 1)]
    assert add(1, 2.0) == add(1, 2.0) == [(2000, "A", 3.0, 2)]
    assert add(2, 4.0) == [(2000, "A", 7.0, 3)]


def test_watermark_drops_rows_of_closed_hours_only(spark):
    work = tempfile.mkdtemp(prefix="panelkit-watermark-test-")
    # Made-up arrivals: noon closes the hours before ten o'clock, from the second batch after it on.
    files = [["2013-10-05 00:10", "2013-10-05 12:00"], ["2013-10-05 09:58"], ["2013-10-05 09:59", "2013-10-05 10:00", "2013-10-05 12:30"]]
    for times in files:
        rows = spark.createDataFrame([("01-01-1900", "1.5", None, "Utopia", at) for at in times],
                                     "Date string, AverageTemperature string, AverageTemperatureUncertainty string, Country string, at string")
        rows.select("*", F.to_timestamp_ntz("at").alias("received_at")).drop("at").coalesce(1).write.mode("append").parquet(
            dataset_path(f"{work}/src", "country_temperatures"))
    p.watermarked_arrivals_stream(spark, f"{work}/src", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    counted = {r.window_start.hour: r.readings for r in p.window_parts_table(spark, f"{work}/out").collect()}
    assert counted == {0: 1, 9: 1, 10: 1, 12: 2}
