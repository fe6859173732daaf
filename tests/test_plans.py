"""Physical plans: native expressions, pushed filters, pruned scans, shared shuffles."""

from __future__ import annotations

from panelkit.plans import climate, temperature
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark):
    for df in (climate.annual_country_temperatures(spark, data_dir("sf0.001")),
               climate.oceania_leap_year_correction(spark, data_dir("sf0.001"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = climate.country_emissions(spark, data_dir("sf0.001"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(Entity), Not(EqualTo(Entity,World))]" in plan
    assert "ReadSchema: struct<Entity:string,Year:int,Annual_CO2_emissions:double,Per_capita_CO2_emissions:double," \
           "Share_of_global_CO2_emissions:double>" in plan


def test_both_fill_frames_share_one_window(spark):
    df = climate.oceania_leap_year_correction(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1


def test_calendar_bounded_side_is_broadcast(spark):
    plan = _plan(temperature.country_vs_global_monthly(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
