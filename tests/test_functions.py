"""Column cleaners and calendar helpers on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.functions import MARKER, clean_label, is_leap_year, normalize_name, parse_month, parse_reading
from panelkit.functions.calendar import instant_wall_clock, wall_clock_instant


def test_marker_is_the_eleven_code_points():
    assert [f"U+{ord(c):04X}" for c in MARKER] == [
        "U+0028", "U+0020", "U+0361", "U+00B0", "U+0020", "U+035C", "U+0296", "U+0020", "U+0361", "U+00B0", "U+0029",
    ]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("Sea level mm", "Sea_level_mm"),
        ("(raw) Sea level", "raw_Sea_level"),
        ("p-q=r;s,t u\tv\nw", "p_q_r_s_t_u_v_w"),
        ("{x}(y)z", "xyz"),
        ("Annual CO2 growth (abs)", "Annual_CO2_growth_abs"),
        ("Annual_CO2_growth_%", "Annual_CO2_growth_%"),
        ("CO2 per GDP (kg per $PPP)", "CO2_per_GDP_kg_per_$PPP"),
        ("two  spaces", "two__spaces"),
    ],
)
def test_normalize_name(raw, clean):
    assert normalize_name(raw) == clean


@given(st.text(max_size=30))
def test_normalize_name_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_label(spark):
    # Made-up country spellings.
    values = ["peRU  ", "   sri LANKA", "CABO VERDE", "TADU-NÖRD", "\tchad", "kelamoía", None]
    got = [r[0] for r in _one_column(spark, values).select(clean_label("v")).collect()]
    assert got == ["Peru", "Sri Lanka", "Cabo Verde", "Tadu-nörd", "\tchad", "Kelamoía", None]


def test_parse_reading(spark):
    # Made-up reading texts, junk included.
    values = [
        f"{MARKER}4.384{MARKER}", "4.384", f"{MARKER}4.384", "  4.2 ", f"{MARKER}-1.53{MARKER}",
        "-", "?", "#", "a long free text note, ümlaut included", None, "", "1.5f", "NaN", "1e5", "Infinity", "4.", ".5",
    ]
    got = [r[0] for r in _one_column(spark, values).select(parse_reading("v")).collect()]
    expected = [4.384, 4.384, 4.384, 4.2, -1.53, None, None, None, None, None, None, None, None, None, None, 4.0, 0.5]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or (g is not None and e is not None and abs(g - e) < 1e-6)


def test_parse_month(spark):
    values = ["01-01-1850", "1-1-1850", "12-31-1999", "1850-01-01", "unknown", "", "00-00-0000", "13-01-1999",
              "02-30-1999", "02-29-2000", "02-29-1900", None, " 01-01-1850"]
    got = [r[0] for r in _one_column(spark, values).select(parse_month("v")).collect()]
    d = datetime.date
    assert got == [d(1850, 1, 1), d(1850, 1, 1), d(1999, 12, 31), None, None, None, None, None, None,
                   d(2000, 2, 29), None, None, None]


def test_is_leap_year(spark):
    years = [1900, 2000, 2020, 2019, 1600, 1700, None]
    got = [r[0] for r in _one_column(spark, years, "v int").select(is_leap_year("v")).collect()]
    assert got == [False, True, True, False, True, False, None]


def test_wall_clock_round_trip_ignores_session_zone(spark):
    ts = datetime.datetime(2013, 3, 10, 2, 30, 0, 123456)  # a wall-clock time that does not exist in New York
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        back = df.select(instant_wall_clock(wall_clock_instant("t")).alias("b")).first()["b"]
        micros = df.select(F.unix_micros(wall_clock_instant("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert back == ts
    assert micros == int((ts - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
