"""The published outputs on a small panel of invented countries.

Expected values are worked out by hand beside each case.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from panelkit.functions import MARKER
from panelkit.plans import climate

MEASURES = ("Annual_CO2_emissions", "Per_capita_CO2_emissions", "Share_of_global_CO2_emissions")


def panel(spark, *rows):
    """Rows of entity, year and up to three measures; the rest is NULL."""
    filled = [tuple(row) + (None,) * (5 - len(row)) for row in rows]
    return climate.select_country_emissions(
        spark.createDataFrame(filled, "Entity string, Year int, " + ", ".join(f"{m} double" for m in MEASURES)))


def test_only_the_exact_roll_up_name_is_left_out(spark):
    # Invented emissions: the roll-up, two names that merely look like it, and no name at all.
    out = panel(spark, ("World", 1987, 410.5), ("WORLD", 1987, 12.25), (" World", 1987, 3.5), (None, 1987, 8.0), ("Zubrowka", 1987, 55.0, 1.5, 0.25))
    assert dict(out.dtypes) == {"Year": "int", "Country": "string", "TotalEmissions": "float", "PerCapitaEmissions": "float", "ShareOfGlobalEmissions": "float"}
    assert {r.Country for r in out.collect()} == {"WORLD", " World", "Zubrowka"}


def test_yearly_totals_keep_years_without_values(spark):
    # Invented emissions; halves and quarters add up exactly in floating point.
    out = climate.total_by_year(panel(
        spark, ("Zubrowka", 1911, 10.5), ("Genovia", 1911, 0.25), ("Genovia", 1936, 7.75), ("Zubrowka", 1936), ("Freedonia", 1962), ("Freedonia", None, 2.5)))
    assert {r.Year: r.TotalEmissions for r in out.collect()} == {1911: 10.75, 1936: 7.75, 1962: None, None: 2.5}


def test_global_temperatures_by_year(spark):
    # Invented months of one year: the means are 8.5 and 15.25, the extremes 14.5 and -2.5. The second year only has a land mean.
    months = [(datetime.datetime(1933, 4, 1), 7.0, 11.5, 1.5, 15.0), (datetime.datetime(1933, 7, 1), 12.5, 14.5, 6.0, 16.0),
              (datetime.datetime(1933, 12, 1), 6.0, 9.0, -2.5, 14.75), (datetime.datetime(1801, 5, 1), 4.25, None, None, None)]
    names = ["LandAverageTemperature", "LandMaxTemperature", "LandMinTemperature", "LandAndOceanAverageTemperature"]
    series = spark.createDataFrame(months, "Date timestamp_ntz, " + ", ".join(f"{n} double" for n in names))
    got = {r.Year: tuple(r)[1:] for r in climate.yearly_global_temperatures(series).collect()}
    assert got[1933] == pytest.approx((8.5, 14.5, -2.5, 15.25))
    assert got[1801] == (4.25, None, None, None)


def test_country_temperatures_from_hand_typed_readings(spark):
    # Invented readings. Genovia: (11.5 + 14.0) / 2; its third value is no number. Zubrowka has one undated reading.
    typed = [("7-1-1921", f"{MARKER}11.5{MARKER}", "GENOVIA "), ("08-01-1921", " 14.0", "genovia"), ("09-01-1921", "#", "Genovia"),
             ("10-01-1944", "#", " zubrowka"), ("someday", f"{MARKER}-6.5{MARKER}", "ZUBROWKA")]
    readings = spark.createDataFrame(typed, "Date string, AverageTemperature string, Country string")
    got = {(r.Country, r.Year): r.AverageTemperature for r in climate.yearly_country_temperatures(readings).collect()}
    assert got == {("Genovia", 1921): 12.75, ("Zubrowka", 1944): None, ("Zubrowka", None): -6.5}


def test_three_countries_side_by_side(spark):
    # Invented emissions. 1955 lacks Germany, 1970 holds none of the three, 1888 is too early.
    out = climate.big_three_table(panel(
        spark, ("United Kingdom", 1955, 61.5, 9.5), ("France", 1955, 33.25, 4.5), ("Genovia", 1970, 1.0, 1.0), ("Germany", 1888, 20.0, 2.0),
        ("Germany", 1981, 70.5, 12.0)))
    cell = lambda row: {c: row[c] for c in row.asDict() if c != "Year" and row[c] is not None}
    assert {r.Year: cell(r) for r in out.collect()} == {
        1955: {"France_TotalEmissions": 33.25, "France_PerCapitaEmissions": 4.5, "UnitedKingdom_TotalEmissions": 61.5, "UnitedKingdom_PerCapitaEmissions": 9.5},
        1970: {},
        1981: {"Germany_TotalEmissions": 70.5, "Germany_PerCapitaEmissions": 12.0},
    }


@pytest.mark.parametrize("around,expected", [
    ({1970: 30.5, 1971: 31.5, 1973: 33.5}, 31.5),  # the year before comes first
    ({1969: 29.5, 1973: 33.5}, 29.5),  # an earlier year within three beats a later one
    ({1968: 28.5, 1974: 34.5, 1975: 35.5}, 34.5),  # nothing within three years before: the nearest after
    ({1968: 28.5, 1976: 36.5}, None),  # everything is too far away, and leap years are no donors
    ({}, None),
])
def test_leap_years_take_the_nearest_trusted_value(spark, around, expected):
    # Invented emissions of one country around the leap year 1972.
    rows = [("Australia", year, value) for year, value in {**around, 1972: 99.0}.items()]
    got = {r.Year: r.TotalEmissions for r in climate.leap_year_corrected(panel(spark, *rows)).collect()}
    assert got[1972] == expected
    assert all(got[year] == value for year, value in around.items() if year % 4)


def test_other_countries_are_not_corrected(spark):
    out = climate.leap_year_corrected(panel(spark, ("Genovia", 1972, 5.0), ("New Zealand", 1972, 6.0), ("New Zealand", 1973, 7.0)))
    assert sorted(out.select("Country", "Year", F.col("TotalEmissions")).collect()) == [("New Zealand", 1972, 7.0), ("New Zealand", 1973, 7.0)]
