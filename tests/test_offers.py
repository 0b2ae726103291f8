"""Every savings-plan offer sized side by side, against a brute-force hourly biller."""

import random
from datetime import datetime, timedelta

import pytest

from spendcurve.operators import offers as of
from spendcurve.operators.periods import PeriodWindow

START = datetime(2025, 1, 1)
WINDOW = PeriodWindow("analysis", ("2025-01",))
HOURS = WINDOW.hours
USAGE_SCHEMA = ("timestamp timestamp_ntz, billing_period string, commitment_key string, cost_type string, "
                "usage_amount double, on_demand_cost double, price_list_key string")
PRICE_SCHEMA = ("price_list_key string, instrument_type string, term_months bigint, payment_option string, "
                "offering_class string, rate double")
OD = {"A": 0.10, "B": 0.40}
# Offer -> rate per key; the price rows below spell some of them the way exports drift.
RATES = {
    (12, "no_upfront"): {"A": 0.085, "B": 0.36},
    (36, "all_upfront"): {"A": 0.055, "B": 0.30},
}


def net_at(rows, rates, c):
    """Net savings of commitment c: per hour fill highest discount first, unused commitment is waste."""
    by_hour = {}
    for h, key, u in rows:
        by_hour.setdefault(h, []).append((key, u))
    net = 0.0
    for h in range(HOURS):
        items = sorted(by_hour.get(h, []), key=lambda i: -(1 - rates[i[0]] / OD[i[0]]))
        budget = c
        for key, u in items:
            take = min(u, budget / rates[key]) if budget > 0 else 0.0
            budget -= take * rates[key]
            net += take * (OD[key] - rates[key])
        net -= budget
    return net


@pytest.fixture(scope="module")
def sized(spark):
    rnd = random.Random(5)
    rows = []
    for h in range(HOURS):
        if rnd.random() < 0.9:
            rows.append((h, "A", round(rnd.uniform(5, 15), 3)))
        if h % 24 < 12:
            rows.append((h, "B", round(rnd.uniform(0, 3), 3)))
    usage = spark.createDataFrame(
        [(START + timedelta(hours=h), "2025-01", "AWS#Compute#EC2#m5#eu-central-1", "On Demand Usage", float(u),
          float(u * OD[k]), k) for h, k, u in rows if u > 0],
        USAGE_SCHEMA,
    )
    prices = [
        ("A", "compute_savings_plan", 12, "No Upfront", "savings_plan", 0.085),
        ("B", "Compute_Savings_Plan", 12, "no_upfront", "savings plan", 0.36),
        ("A", "compute_savings_plan", 36, "all_upfront", "savings_plan", 0.055),
        ("B", "compute_savings_plan", 36, "all upfront", "savings_plan", 0.30),
        # A lower conflicting rate for the same offer: the higher one is kept.
        ("B", "compute_savings_plan", 36, "all_upfront", "savings_plan", 0.25),
        ("A", "ec2_savings_plan", 36, "no_upfront", "savings_plan", 0.05),
    ]
    pricing = spark.createDataFrame(prices, PRICE_SCHEMA)
    out = {(r["term_months"], r["payment_option"]): r.asDict() for r in of.offer_comparison(usage, pricing, WINDOW).collect()}
    return [(h, k, u) for h, k, u in rows if u > 0], out


def test_one_row_per_offer_with_drift_folded(sized):
    _, out = sized
    assert set(out) == set(RATES)
    assert sorted(r["savings_rank"] for r in out.values()) == [1, 2]


@pytest.mark.parametrize("offer", sorted(RATES))
def test_optimum_beats_every_level_of_a_fine_grid(sized, offer):
    rows, out = sized
    rates = RATES[offer]
    row = out[offer]
    assert row["net_savings"] == pytest.approx(net_at(rows, rates, row["commitment_per_hour"]), rel=1e-9, abs=1e-6)
    top = max(sum(u * rates[k] for hh, k, u in rows if hh == h) for h in range(HOURS))
    grid = [top * i / 400 for i in range(401)]
    best = max(net_at(rows, rates, c) for c in grid)
    assert row["net_savings"] >= best - 1e-6
