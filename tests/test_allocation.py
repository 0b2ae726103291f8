"""The hourly allocator on small hand-built inputs, against a brute-force greedy."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spendcurve.operators import allocation as al
from spendcurve.operators.periods import PeriodWindow, hour_spine, window_spans_frame

START = datetime(2025, 1, 1)
VALID_SCHEMA = ("window_label string, hour timestamp_ntz, discount_pct double, discounted_cost double, "
                "gross_savings_if_fully_covered double, on_demand_cost double")


def allocation(spark, rows, hours):
    """rows: (hour index, discounted cost, on-demand cost)."""
    window = PeriodWindow("w", ("2025-01",))
    spans = window_spans_frame(spark, [window]).withColumn("window_end", F.lit(START + timedelta(hours=hours)).cast(
        "timestamp_ntz")).withColumn("hours", F.lit(hours).cast("bigint"))
    data = [("w", START + timedelta(hours=h), (1 - dc / od) if od > 0 else None, float(dc), float(od - dc), float(od))
            for h, dc, od in rows]
    valid = spark.createDataFrame(data, VALID_SCHEMA)
    return al.build_allocation(valid, spans, hour_spine(spans))


def greedy(rows, hours, c):
    """Independent greedy: per hour fill by discount desc, cost desc; return measures at c."""
    by_hour = {}
    for h, dc, od in rows:
        by_hour.setdefault(h, []).append((dc, od))
    gross = covered = consumed = 0.0
    for h in range(hours):
        items = sorted(by_hour.get(h, []), key=lambda x: (-(1 - x[0] / x[1]) if x[1] > 0 else 1, -x[0]))
        total = sum(dc for dc, _ in items)
        left = min(c, total)
        consumed += left
        if left <= 0:
            continue
        for dc, od in items:
            if dc == 0:
                share = 1.0
            else:
                take = min(left, dc)
                share = take / dc
                left -= take
            gross += share * (od - dc)
            covered += share * od
            if left <= 0 and dc > 0:
                break
    waste = c * hours - consumed
    return {"net_savings": gross - waste, "covered_on_demand": covered, "consumed": consumed, "waste": waste}


def evaluate(spark, alloc, c):
    cand = spark.createDataFrame([("w", float(c))], "window_label string, commitment_per_hour double")
    return al.evaluate_commitments(alloc, cand).first().asDict()


def test_highest_discount_first(spark):
    a = allocation(spark, [(0, 8, 10), (0, 5, 10)], 1)
    r = evaluate(spark, a, 5)
    assert r["net_savings"] == pytest.approx(5)
    assert r["covered_on_demand"] == pytest.approx(10)


def test_waste_when_commitment_exceeds_usage(spark):
    r = evaluate(spark, allocation(spark, [(0, 5, 10)], 1), 8)
    assert r["waste"] == pytest.approx(3)
    assert r["net_savings"] == pytest.approx(2)


def test_empty_hour_is_fully_wasted(spark):
    r = evaluate(spark, allocation(spark, [(0, 5, 10)], 2), 5)
    assert r["paid"] == pytest.approx(10)
    assert r["waste"] == pytest.approx(5)
    assert r["net_savings"] == pytest.approx(0)


def test_zero_optimum_when_waste_outweighs_discount(spark):
    a = allocation(spark, [(0, 9, 10)], 2)
    opt = al.optimum_of(al.sweep(a)).first()
    assert opt["commitment_per_hour"] == 0.0


def random_rows(seed, hours=6, n=25):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        od = round(rng.uniform(0.5, 10), 3)
        dc = round(od * rng.choice([0.4, 0.55, 0.7, 0.7, 0.9, 1.0]), 3)
        rows.append((rng.randrange(hours - 1), dc, od))
    rows.append(rows[0])  # an exact repeat
    rows.append((rows[1][0], 0.0, 2.0))  # a zero-cost row (rate 0)
    return rows, hours


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curve_matches_greedy_at_every_breakpoint(spark, seed):
    rows, hours = random_rows(seed)
    a = allocation(spark, rows, hours)
    curve = {r["commitment_per_hour"]: r for r in al.sweep(a).collect()}
    assert 0.0 in curve and curve[0.0]["net_savings"] == 0.0
    for c, r in curve.items():
        g = greedy(rows, hours, c)
        assert r["net_savings"] == pytest.approx(g["net_savings"], abs=1e-9)
        assert r["covered_on_demand"] == pytest.approx(g["covered_on_demand"], abs=1e-9)
        assert r["consumed"] == pytest.approx(g["consumed"], abs=1e-9)
    best = max(r["net_savings"] for r in curve.values())
    opt = al.optimum_of(al.sweep(a)).first()["commitment_per_hour"]
    assert opt == min(c for c, r in curve.items() if r["net_savings"] >= best - 1e-9)
    # evaluation at a point between breakpoints agrees with the greedy too
    mid = sorted(curve)[len(curve) // 2] * 0.97
    assert evaluate(spark, a, mid)["net_savings"] == pytest.approx(greedy(rows, hours, mid)["net_savings"], abs=1e-9)


def test_curve_laws(spark):
    rows, hours = random_rows(7)
    pts = sorted(al.sweep(allocation(spark, rows, hours)).collect(), key=lambda r: r["commitment_per_hour"])
    for a, b in zip(pts, pts[1:]):
        assert b["consumed"] >= a["consumed"] - 1e-12
        assert b["covered_on_demand"] >= a["covered_on_demand"] - 1e-12
    assert all(p["coverage"] <= 1 + 1e-9 for p in pts)
    assert all(p["waste"] >= -1e-9 for p in pts)


def test_an_hour_spread_over_several_tasks_is_placed_in_one_order(spark):
    rows, hours = random_rows(11, hours=2, n=60)
    rows += [rows[2]] * 30  # copies are spread too
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = allocation(spark, rows, hours).checkpoint()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    placed = spread.segments.orderBy("position").collect()
    assert [r["position"] for r in placed] == list(range(1, len(rows) + 1))
    expected = sorted((-(1 - dc / od), -dc, round(od - dc, 9)) for _, dc, od in rows)
    assert sorted((-r["discount_pct"], -r["discounted_cost"], round(r["gross_savings"], 9)) for r in placed) == expected
    assert [(-r["discount_pct"], -r["discounted_cost"]) for r in placed] == [key[:2] for key in expected]
    assert placed[0]["lo"] == 0 and all(a["hi"] == pytest.approx(b["lo"], abs=1e-12) for a, b in zip(placed, placed[1:]))
    for point in al.sweep(spread).collect():
        best = greedy(rows, hours, point["commitment_per_hour"])
        assert point["net_savings"] == pytest.approx(best["net_savings"], abs=1e-9)



def test_segments_tile_each_hour(spark):
    rows, hours = random_rows(5, n=40)
    seg = allocation(spark, rows, hours).segments.collect()
    by_hour = {}
    for s in seg:
        by_hour.setdefault(s["hour"], []).append(s)
    for items in by_hour.values():
        items.sort(key=lambda s: s["position"])
        assert items[0]["lo"] == 0.0
        for a, b in zip(items, items[1:]):
            assert b["lo"] == a["hi"]
        assert [s["position"] for s in items] == list(range(1, len(items) + 1))
