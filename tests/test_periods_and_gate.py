"""Window choice, window specs, quarantine reasons and the readiness gate."""

import gc
from datetime import datetime, timedelta

import pytest

from spendcurve.operators import pricing as pr
from spendcurve.operators import readiness as rd
from spendcurve.operators.periods import (
    build_window_specs,
    choose_analysis_window,
    choose_backtest_window,
    period_status,
)
from tests.test_late import USAGE_SCHEMA


def test_window_skips_partial_periods_and_keeps_the_span():
    status = [("2025-01", True), ("2025-02", True), ("2025-03", True), ("2025-04", False), ("2025-05", True)]
    w = choose_analysis_window(status, 3)
    assert w.periods == ("2025-02", "2025-03", "2025-05")
    assert w.partial == ("2025-04",) and w.excluded == ("2025-01",)
    assert w.start == datetime(2025, 2, 1) and w.end == datetime(2025, 6, 1)
    assert w.hours == (28 + 31 + 30 + 31) * 24
    with pytest.raises(ValueError):
        choose_analysis_window(status, 5)


def test_window_specs_labels():
    labels = [w.label for w in build_window_specs([f"2025-{m:02d}" for m in range(1, 7)])]
    assert labels[:4] == ["trailing_01m", "trailing_02m", "trailing_03m", "trailing_06m"]
    assert "anchored_2025-01_to_2025-03" in labels and "anchored_2025-04_to_2025-06" in labels
    assert len(labels) == 8


def test_backtest_window():
    complete = [f"2025-{m:02d}" for m in range(1, 12)]
    anchor, forward = choose_backtest_window(complete, 9)
    assert anchor == "2025-02" and forward[0] == "2025-03" and len(forward) == 9
    with pytest.raises(ValueError):
        choose_backtest_window(complete[:10], 9)


def test_quarantine_reasons_in_order(spark):
    rows = [
        (0.0, 0.1, 1.0, 0.0, 1.0),     # non_positive_usage
        (1.0, None, 1.0, None, None),  # missing_rate
        (1.0, 0.1, 1.0, -0.1, 1.1),    # negative discounted cost
        (1.0, 0.1, 0.05, 0.1, -0.05),  # negative gross savings
        (1.0, 0.1, 0.0, 0.2, -0.1),    # (caught by gross savings first)
        (1.0, 0.1, 0.3, 0.2, 0.1),     # rate above the on-demand rate
        (2.0, 0.5, 1.0, 0.5, 0.0),     # valid, rate equal to on-demand rate
    ]
    df = spark.createDataFrame(rows, "usage_amount double, on_demand_rate double, on_demand_cost double, "
                                     "discounted_rate double, gross_savings_if_fully_covered double")
    df = df.withColumn("discounted_cost", df.usage_amount * df.discounted_rate)
    reasons = [r[0] for r in df.select(pr.quarantine_reason()).collect()]
    assert reasons == ["non_positive_usage", "missing_rate", "negative_discounted_cost", "negative_gross_savings",
                       "negative_gross_savings", "rate_above_on_demand", None]


def _usage(spark, rows):
    # made-up cost rows for the gate
    return spark.createDataFrame(rows, USAGE_SCHEMA)


def _row(ts, cost_type, usage=1.0, am=1.0):
    return (ts, "2025-01", "AmazonEC2", "BoxUsage", None, usage, 1.0, am, "k", "AWS#Compute", "a", None, cost_type,
            None, None)


def _pricing(spark, rate=0.5):
    return spark.createDataFrame([("k", "compute_savings_plan", 36, "no_upfront", rate, "Hrs", "USD", "savings_plan")],
                                 "price_list_key string, instrument_type string, term_months bigint, "
                                 "payment_option string, rate double, unit string, currency string, "
                                 "offering_class string")


def test_gate_warns_on_off_hour_unused_rows_only(spark):
    usage = _usage(spark, [_row(datetime(2025, 1, 1, 0, 30), "Unused Commitment"),
                           _row(datetime(2025, 1, 1, 1), "On Demand Usage")])
    warnings = rd.assert_ready(usage, _pricing(spark))
    assert len(warnings) == 1 and "Unused Commitment: 1" in warnings[0]
    assert rd.readiness_metrics(usage, _pricing(spark)).first()["trust_level"] == "medium"


def test_gate_fails_on_other_off_hour_rows_and_bad_values(spark):
    usage = _usage(spark, [_row(datetime(2025, 1, 1, 0, 30), "On Demand Usage", usage=-1.0, am=float("nan"))])
    issues = {r["check_name"]: r for r in rd.data_quality_issues(usage, _pricing(spark, rate=-1.0)).collect()}
    assert issues["off_hour_timestamps"]["severity"] == "fatal"
    assert {"negative_usage_amount", "non_finite_amortized_cost", "invalid_pricing_rate"} <= set(issues)
    with pytest.raises(rd.ReadinessError):
        rd.assert_ready(usage, _pricing(spark))


def test_missing_columns_are_fatal_and_skip_value_checks(spark):
    usage = _usage(spark, [_row(datetime(2025, 1, 1), "On Demand Usage")]).drop("commitment")
    issues = rd.data_quality_issues(usage, _pricing(spark)).collect()
    assert [(r["check_name"], r["row_count"]) for r in issues] == [("required_columns", 1)]


def test_ready_view_is_idempotent(spark):
    usage = _usage(spark, [_row(datetime(2025, 1, 1, 0, 30), "Unused Commitment")])
    once = rd.usage_ready(usage)
    twice = rd.usage_ready(once)
    assert once.columns == twice.columns
    r = once.first()
    assert r["analysis_timestamp"] == datetime(2025, 1, 1) and r["timestamp_was_normalized"]


def test_gate_completeness_and_metrics_share_one_hourly_pass(spark):
    # made-up rows: every hour of January, one repeated row, a null timestamp,
    # a null cost type, an off-hour unused fee, and two hours of February
    january = [_row(datetime(2025, 1, 1) + timedelta(hours=h), "On Demand Usage") for h in range(31 * 24)]
    odd = [
        _row(datetime(2025, 1, 3, 5), "On Demand Usage"),
        _row(None, "On Demand Usage"),
        _row(datetime(2025, 1, 4, 6), None),
        _row(datetime(2025, 1, 9, 7, 15), "Unused Commitment"),
    ]
    february = [r[:1] + ("2025-02",) + r[2:] for r in
                (_row(datetime(2025, 2, 1, h), "On Demand Usage") for h in (0, 1))]
    usage = _usage(spark, january + odd + february)
    assert rd.hourly_checks(usage) is rd.hourly_checks(usage)
    assert period_status(usage) == [("2025-01", True), ("2025-02", False)]
    warnings = rd.assert_ready(usage, _pricing(spark))
    assert len(warnings) == 1 and "Unused Commitment: 1" in warnings[0]
    metrics = rd.readiness_metrics(usage, _pricing(spark)).first()
    assert metrics["usage_rows"] == len(january) + len(odd) + len(february)
    assert metrics["normalized_rows"] == 1
    completeness = {r["billing_period"]: r for r in rd.billing_period_completeness(usage).collect()}
    assert completeness["2025-01"]["observed_hours"] == 31 * 24
    assert completeness["2025-01"]["last_timestamp"] == datetime(2025, 1, 31, 23)
    assert completeness["2025-02"]["observed_hours"] == 2


def test_shared_pass_is_released_with_its_usage_frame(spark):
    usage = _usage(spark, [_row(datetime(2025, 1, 1), "On Demand Usage")])
    checks = rd.hourly_checks(usage)
    assert checks.is_cached
    del usage
    gc.collect()
    assert not checks.is_cached
