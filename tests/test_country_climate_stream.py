"""The country climate stream, stopped and restarted between arrivals, ends where one batch does."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from panelkit.sources.io import dataset_path, read_table
from panelkit.streaming.country_climate import STREAM_COUNTRY_CLIMATE_SQL, country_climate_stream
from tests.conftest import assert_same_rows, data_dir, duckdb_frame


def test_any_order_of_arrival_gives_the_same_table(spark):
    root, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="panelkit-climate-stream-")
    readings, revisions = read_table(spark, root, "country_temperatures"), read_table(spark, root, "emission_revisions")
    third = lambda key: F.pmod(F.xxhash64(key), F.lit(3))
    for i in range(3):  # the last revisions come twice, readings each once
        readings.filter(third("received_at") == i).write.mode("append").parquet(dataset_path(f"{work}/in", "country_temperatures"))
        revisions.filter(third("revision_id") >= 2 - i).write.mode("append").parquet(dataset_path(f"{work}/in", "emission_revisions"))
        country_climate_stream(spark, f"{work}/in", read_table(spark, root, "emissions"), f"{work}/out", f"{work}/checkpoints")
    assert_same_rows(spark.read.parquet(f"{work}/out/published").toPandas(), duckdb_frame(root, STREAM_COUNTRY_CLIMATE_SQL))
