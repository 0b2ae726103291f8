"""Baseline backtest: a commitment level read from an anchor month, replayed
over the following complete periods against the hindsight optimum.

Both scenarios are evaluated in one pass over the forward window's segments
(a two-row scenario table joined on ``window_label``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.functions.columns import hour_of, is_compute_scope, month_of
from spendcurve.operators import allocation as al
from spendcurve.plans.study import CommitmentStudy

SCENARIOS = ("baseline", "optimal")


def baseline_commitment(usage: DataFrame, anchor: str) -> DataFrame:
    """The anchor month's latest hourly baseline level (max per hour, never summed)."""
    per_hour = (
        usage.where(
            (F.col("billing_period") == anchor) & is_compute_scope("commitment_key") & F.col("baseline_max").isNotNull()
        )
        .groupBy(hour_of("timestamp").alias("hour"))
        .agg(F.max("baseline_max").alias("baseline_level"))
    )
    return per_hour.agg(
        F.max("hour").alias("hour"), F.max_by("baseline_level", "hour").alias("baseline_level")
    ).select(F.lit(anchor).alias("anchor_period"), "hour", "baseline_level")


def read_baseline_level(usage: DataFrame, anchor: str) -> float:
    row = baseline_commitment(usage, anchor).first()
    if row is None or row["hour"] is None:
        raise ValueError(f"no compute baseline level in anchor period {anchor}")
    return float(row["baseline_level"])


def scenario_table(study: CommitmentStudy, baseline_level: float) -> DataFrame:
    """(window_label, scenario, commitment_per_hour) for baseline and optimum."""
    optimum = study.optimum.select(al.KEY, F.lit("optimal").alias("scenario"), "commitment_per_hour")
    baseline = study.spans.select(
        al.KEY, F.lit("baseline").alias("scenario"), F.lit(float(baseline_level)).alias("commitment_per_hour")
    )
    return baseline.unionByName(optimum)


def backtest_report(study: CommitmentStudy, scenarios: DataFrame) -> DataFrame:
    ev = al.evaluate_commitments(study.allocation, scenarios)
    return ev.select(
        "scenario", "commitment_per_hour", "paid", "consumed", "waste", "gross_savings", "net_savings",
        "covered_on_demand", "eligible_on_demand", "coverage", "utilization",
    ).orderBy("scenario")


def backtest_monthly(study: CommitmentStudy, scenarios: DataFrame) -> DataFrame:
    """Per scenario and calendar month of the hour: paid, consumed, waste, savings, ratios."""
    hourly = al.hourly_summary(study.allocation, scenarios)
    monthly = hourly.groupBy("scenario", month_of("hour").alias("month")).agg(
        F.first("commitment_per_hour").alias("commitment_per_hour"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.sum("eligible_on_demand").alias("eligible_on_demand"),
        F.sum("covered_on_demand").alias("covered_on_demand"),
        F.sum("consumed").alias("consumed"),
        F.sum("waste").alias("waste"),
        F.sum("gross_savings").alias("gross_savings"),
    )
    paid = F.col("consumed") + F.col("waste")
    return monthly.select(
        "scenario",
        "month",
        "commitment_per_hour",
        "hours",
        "eligible_on_demand",
        "covered_on_demand",
        "consumed",
        "waste",
        paid.alias("paid"),
        "gross_savings",
        (F.col("gross_savings") - F.col("waste")).alias("net_savings"),
        F.when(F.col("eligible_on_demand") > 0, F.col("covered_on_demand") / F.col("eligible_on_demand")).alias(
            "coverage"
        ),
        F.when(paid > 0, F.col("consumed") / paid).alias("utilization"),
    )


def backtest_gap(monthly: DataFrame) -> DataFrame:
    """Per month: how much more the optimum saves, split into gross gain and waste avoided."""
    b = monthly.where(F.col("scenario") == "baseline").select(
        "month",
        F.col("net_savings").alias("baseline_net_savings"),
        F.col("gross_savings").alias("_bg"),
        F.col("waste").alias("_bw"),
    )
    o = monthly.where(F.col("scenario") == "optimal").select(
        "month",
        F.col("net_savings").alias("optimal_net_savings"),
        F.col("gross_savings").alias("_og"),
        F.col("waste").alias("_ow"),
    )
    return b.join(o, on="month").select(
        "month",
        "baseline_net_savings",
        "optimal_net_savings",
        (F.col("optimal_net_savings") - F.col("baseline_net_savings")).alias("net_gap"),
        (F.col("_og") - F.col("_bg")).alias("extra_gross_savings"),
        (F.col("_bw") - F.col("_ow")).alias("waste_avoided"),
    )


def backtest_reconciliation(report: DataFrame, monthly: DataFrame,
                            tolerance: float = vocab.RECONCILIATION_TOLERANCE) -> DataFrame:
    """Monthly figures against window totals, per scenario."""
    sums = monthly.groupBy("scenario").agg(
        F.sum("net_savings").alias("_net"),
        F.sum("consumed").alias("_consumed"),
        F.sum("waste").alias("_waste"),
        F.sum("eligible_on_demand").alias("_eligible"),
    )
    joined = report.join(sums, on="scenario")
    checks = joined.select(
        "scenario",
        F.expr(
            "stack(3, 'monthly_net_vs_total', abs(_net - net_savings), "
            "'consumed_plus_unused_vs_paid', abs(_consumed + _waste - paid), "
            "'monthly_eligible_vs_total', abs(_eligible - eligible_on_demand)) as (check_name, gap)"
        ),
    )
    return checks.withColumn("passes", F.col("gap") <= tolerance)
