"""Bucketed running totals against a brute-force sum, baseline levels read and rebuilt, and the line-count sketch."""

import os
import random
from datetime import datetime

import pytest

from spendcurve.operators import backtest as bt
from spendcurve.operators.prefix import running_totals


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_running_totals_match_a_brute_force_sum(spark, buckets):
    rnd = random.Random(buckets)
    # One hot group holds most keys; a one-key group and negative keys are included.
    sizes = {"hot": 600, "small": 20, "single": 1}
    rows = []
    for group, n in sizes.items():
        for key in rnd.sample(range(-500, 5000), n):
            rows.append((group, float(key) / 7, rnd.uniform(-1, 3), float(rnd.randint(0, 5))))
    df = spark.createDataFrame(rows, "g string, k double, a double, b double")
    got = {(r["g"], r["k"]): (r["cum_a"], r["cum_b"])
           for r in running_totals(df, ["g"], "k", ["a", "b"], buckets=buckets).collect()}
    assert len(got) == len(rows)
    for group in sizes:
        mine = sorted((k, a, b) for g, k, a, b in rows if g == group)
        ca = cb = 0.0
        for k, a, b in mine:
            ca, cb = ca + a, cb + b
            assert got[(group, k)][0] == pytest.approx(ca, rel=1e-9, abs=1e-9)
            assert got[(group, k)][1] == pytest.approx(cb, rel=1e-9, abs=1e-9)


def test_running_totals_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "g string, k double, a double")
    assert running_totals(df, ["g"], "k", ["a"], buckets=8).collect() == []


USAGE = ("timestamp timestamp_ntz, billing_period string, commitment_key string, baseline_max double")


def test_baseline_level_is_the_latest_hours_maximum(spark):
    # made-up rows: the latest hour with a compute level wins, its rows are maxed, not summed
    rows = [
        (datetime(2025, 3, 1, 1), "2025-03", "AWS#Compute#x", 4.0),
        (datetime(2025, 3, 31, 22, 15), "2025-03", "AWS#Compute#x", 2.0),
        (datetime(2025, 3, 31, 22), "2025-03", "AWS#Compute#y", 3.0),
        (datetime(2025, 3, 31, 23), "2025-03", "AWS#Compute#x", None),
        (datetime(2025, 3, 31, 23), "2025-03", "AWS#AmazonRDS#z", 9.0),
        (datetime(2025, 4, 1, 0), "2025-04", "AWS#Compute#x", 7.0),
    ]
    usage = spark.createDataFrame(rows, USAGE)
    assert bt.read_baseline_level(usage, "2025-03") == pytest.approx(3.0)
    with pytest.raises(ValueError):
        bt.read_baseline_level(usage, "2025-02")
