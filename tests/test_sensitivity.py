"""Window sensitivity: the recommendation rule and agreement with the single-window optimizer."""

import pytest
from spendcurve.plans import jobs
from spendcurve.sources import load_tables


def _window(label, kind, months, level):
    return {"window_label": label, "window_type": kind, "month_count": months, "commitment_per_hour": level}


def test_three_month_window_matches_the_single_window_optimizer(spark, sf01):
    t = load_tables(spark, sf01)
    windows = {r["window_label"]: r for r in jobs.window_sensitivity(t.usage, t.pricing).main.collect()}
    single = jobs.optimal_commitment(t.usage, t.pricing).main.first()
    three = windows["trailing_03m"]
    assert three["commitment_per_hour"] == pytest.approx(single["commitment_per_hour"], rel=1e-9, abs=1e-12)
    assert three["net_savings"] == pytest.approx(single["net_savings"], rel=1e-9, abs=1e-9)
    assert (three["first_period"], three["last_period"]) == (single["first_period"], single["last_period"])
    recommended = [r for r in windows.values() if r["recommended"]]
    assert [r["window_label"] for r in recommended] == ["trailing_03m"]
    assert len({r["recommended_commitment"] for r in windows.values()}) == 1
    change = jobs.window_sensitivity(t.usage, t.pricing, gate=False).payload().first()
    levels = [r["commitment_per_hour"] for r in windows.values()]
    assert change["optimum_spread"] == pytest.approx(max(levels) - min(levels))
