"""Gap filling against a brute-force model on random panels."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.operators.fill import backward_fill, forward_fill, impute_flagged

panels = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(1990, 2010)),
    st.one_of(st.none(), st.integers(-5, 5).map(float)),
    max_size=25,
)


def _brute(panel, entity, year, flagged, back=3, ahead=3):
    own = panel[(entity, year)]
    if not flagged:
        return own
    for y in range(year - 1, year - back - 1, -1):
        v = panel.get((entity, y))
        if v is not None and not (y % 4 == 0):
            return v
    for y in range(year + 1, year + ahead + 1):
        v = panel.get((entity, y))
        if v is not None and not (y % 4 == 0):
            return v
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(panels)
def test_impute_flagged_matches_brute_force(spark, panel):
    rows = [(e, y, v) for (e, y), v in panel.items()]
    df = spark.createDataFrame(rows, "e string, y int, v double")
    out = impute_flagged(df, "v", F.col("y") % 4 == 0, "e", "y", 3, 3, out="c").collect()
    for r in out:
        assert r.c == _brute(panel, r.e, r.y, r.y % 4 == 0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(panels)
def test_forward_and_backward_fill_match_brute_force(spark, panel):
    rows = [(e, y, v) for (e, y), v in panel.items()]
    df = spark.createDataFrame(rows, "e string, y int, v double")
    fwd = {(r.e, r.y): r.filled for r in forward_fill(df, "v", "e", "y", 3).collect()}
    bwd = {(r.e, r.y): r.filled for r in backward_fill(df, "v", "e", "y", 3).collect()}
    for (e, y), v in panel.items():
        past = next((panel[(e, p)] for p in range(y - 1, y - 4, -1) if panel.get((e, p)) is not None), None)
        future = next((panel[(e, f)] for f in range(y + 1, y + 4) if panel.get((e, f)) is not None), None)
        assert fwd[(e, y)] == (v if v is not None else past)
        assert bwd[(e, y)] == (v if v is not None else future)
