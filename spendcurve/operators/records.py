"""One-row records of whole jobs: what they found, and the warnings that limit trust in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.operators import audit as au
from spendcurve.operators import backtest as bt
from spendcurve.operators import diagnostics as dg
from spendcurve.operators import duplicates as du
from spendcurve.operators import readiness as rd

READINESS = (
    "trust_level string, usage_rows bigint, pricing_rows bigint, normalized_rows bigint, cleaning_applied boolean, "
    "complete_periods array<string>, partial_periods array<string>, trend string, trend_months array<string>, last_month_excluded boolean, "
    "exact_duplicate_rows bigint, duplicate_line_keys bigint, numeric_anomaly_rows bigint, commitment_consistency_failures bigint, "
    "unexpected_cost_types array<string>, unexpected_commitment_prefixes array<string>, missing_price_rows bigint, missing_price_share double"
)
AUDIT = (
    "trust_level string, warning_count bigint, warnings array<string>, included_periods array<string>, partial_periods array<string>, "
    "commitments bigint, over_committed bigint, under_committed bigint, well_sized bigint, portfolio_coverage double, "
    "portfolio_utilization double, total_paid double, total_consumed double, total_waste double, monthly_paid_gap double, "
    "consumed_plus_unused_gap double"
)
BACKTEST = (
    "trust_level string, warning_count bigint, warnings array<string>, anchor_period string, anchor_hour timestamp_ntz, "
    "forward_periods array<string>, partial_periods array<string>, savings_gap double, savings_rate_gap double"
)


def _trust(warnings: list[str]) -> tuple[str, int, list[str]]:
    return "medium" if warnings else "high", len(warnings), warnings


def _warnings(usage: DataFrame, pricing: DataFrame | None) -> list[str]:
    return [text for severity, *_, text in rd.issue_rows(usage, pricing) if severity == "warning"]


def readiness_record(usage: DataFrame, pricing: DataFrame) -> DataFrame:
    """Trust level, periods, trend, duplicates, anomalies and missing prices. Every part is a small aggregate."""
    verdict = rd.readiness_metrics(usage, pricing).first()
    months = sorted(row.month for row in dg.included_months(dg.monthly_load_trend(usage)).select("month").collect() if row.month is not None)
    trend = dg.trend_direction(usage).first()
    duplicates = {row.check_name: row.duplicate_count for row in du.duplicate_summary(usage).collect()}
    failing = [sum(row.failing_rows for row in checks.collect()) for checks in (dg.numeric_sanity(usage), dg.commitment_consistency_summary(usage))]
    unexpected = dg.categorical_validation(usage).where("NOT expected").collect()
    prices = dg.pricing_key_coverage(usage, pricing).where("scope = 'overall'").first()
    row = (
        verdict.trust_level, verdict.usage_rows, verdict.pricing_rows, verdict.normalized_rows, verdict.normalized_rows > 0,
        verdict.complete_periods, verdict.partial_periods, trend.direction, months, trend.last_month_excluded,
        duplicates["exact_full_row_duplicates"], duplicates["duplicate_hourly_line_keys"], *failing,
        *(sorted(r.value for r in unexpected if r.field == field and r.value is not None) for field in ("cost_type", "commitment_prefix")),
        prices.missing_price_rows if prices else 0, prices.missing_share if prices else None,
    )
    return usage.sparkSession.createDataFrame([row], READINESS)


def audit_record(usage: DataFrame, window: DataFrame, audit: DataFrame, inventory: DataFrame, included: tuple, partial: tuple) -> DataFrame:
    """Counts by sizing, portfolio totals, reconciliation gaps and warnings of a commitment audit.

    ``window`` has the cost rows of the audited periods, ``audit`` those of commitments, and ``inventory`` a row for each commitment.
    """
    sizing = {row.assessment: row["count"] for row in inventory.groupBy("assessment").count().collect()}
    totals = au.portfolio_summary(inventory, window).first()
    monthly = au.commitment_monthly(audit).agg(F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid")).first().paid
    gaps = {
        "monthly paid and the total differ": abs(monthly - totals.total_paid),
        "consumed and unused fees differ from what was paid": abs(totals.total_consumed + totals.total_waste - totals.total_paid),
    }
    missing = au.missing_commitment_warnings(window).first()
    orphans = au.orphan_commitments(window).count()
    found = {
        f"{missing.unused_rows_without_commitment} unused-commitment rows name no commitment": missing.unused_rows_without_commitment,
        f"{missing.discounted_rows_without_commitment} discounted rows name no commitment": missing.discounted_rows_without_commitment,
        f"{orphans} commitments have unused fees but cover nothing": orphans,
        "incomplete periods: " + ", ".join(sorted(partial)): partial,
        **{f"{text} by {gap:.6g}": gap > vocab.RECONCILIATION_TOLERANCE for text, gap in gaps.items()},
    }
    warnings = _warnings(usage, None) + [text for text, holds in found.items() if holds]
    row = (
        *_trust(warnings), sorted(included), sorted(partial), sum(sizing.values()),
        *(sizing.get(name, 0) for name in ("over_committed", "under_committed", "well_sized")),
        totals.portfolio_coverage, totals.portfolio_utilization, totals.total_paid, totals.total_consumed, totals.total_waste, *gaps.values(),
    )
    return usage.sparkSession.createDataFrame([row], AUDIT)


def backtest_record(
    usage: DataFrame, pricing: DataFrame, report: DataFrame, reconciliation: DataFrame, input_warnings: DataFrame,
    anchor: str, forward: tuple, partial: tuple,
) -> DataFrame:
    """Window of a backtest, the gap between the baseline and the optimum, and warnings.

    ``report`` has a row for each scenario, and ``input_warnings`` the warnings on the priced rows of the forward periods.
    """
    outcome = {row.scenario: row for row in report.collect()}
    savings = [outcome[name].net_savings for name in ("optimal", "baseline")]
    rates = [outcome[name].net_savings / outcome[name].eligible_on_demand if outcome[name].eligible_on_demand > 0 else 0.0 for name in ("optimal", "baseline")]
    warnings = _warnings(usage, pricing)
    warnings += [f"{row.warning.replace('_', ' ')}: {row.row_count}" for row in input_warnings.collect()]
    warnings += ["incomplete periods: " + ", ".join(sorted(partial))] if partial else []
    warnings += [f"{row.check_name.replace('_', ' ')} of {row.scenario}: off by {row.gap:.6g}" for row in reconciliation.where("NOT passes").collect()]
    hour = bt.baseline_commitment(usage, anchor).first().hour
    row = (*_trust(warnings), anchor, hour, sorted(forward), sorted(partial), savings[0] - savings[1], rates[0] - rates[1])
    return usage.sparkSession.createDataFrame([row], BACKTEST)
