"""Whole jobs: each returns its main table plus named side tables and a
one-row metrics payload, and writes them all when given an output folder.

Jobs that size or audit commitments start with the readiness gate, which
raises on fatal data issues before any heavy work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.functions.frames import attach_row
from spendcurve.operators import allocation as al
from spendcurve.operators import audit as au
from spendcurve.operators import backtest as bt
from spendcurve.operators import diagnostics as dg
from spendcurve.operators import duplicates as du
from spendcurve.operators import frontier as fr
from spendcurve.operators import pricing as pr
from spendcurve.operators import profiling as pf
from spendcurve.operators import readiness as rd
from spendcurve.operators import records as rc
from spendcurve.operators import savings as sv
from spendcurve.operators import sensitivity as se
from spendcurve.operators.periods import (
    PeriodWindow,
    choose_analysis_window,
    choose_backtest_window,
    period_status,
)
from spendcurve.plans.study import CommitmentStudy, analysis_study, windows_study
from spendcurve.sources.sinks import write_metrics, write_table


Lazy = Callable[[], DataFrame]


@dataclass
class JobResult:
    """Main table plus side tables and payload; side parts may be deferred callables."""

    main: DataFrame
    tables: dict[str, DataFrame | Lazy] = field(default_factory=dict)
    metrics: DataFrame | Lazy | None = None
    partitioned: dict[str, list[str]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        value = self.tables[name]
        return value() if callable(value) else value

    def payload(self) -> DataFrame | None:
        return self.metrics() if callable(self.metrics) else self.metrics

    def write(self, out_dir: str, main_name: str) -> None:
        write_table(self.main, out_dir, main_name)
        for name in self.tables:
            write_table(self.table(name), out_dir, name, partition_by=self.partitioned.get(name))
        payload = self.payload()
        if payload is not None:
            write_metrics(payload, out_dir)


# -- readiness ---------------------------------------------------------------


def data_readiness(usage: DataFrame, pricing: DataFrame) -> JobResult:
    """Issues found in both inputs, with every profile and diagnostic table.

    The tables are made only when they are asked for. If required columns are
    absent, the issues say so, and only the schema is listed beside them.
    """
    complete = set(vocab.REQUIRED_USAGE_COLUMNS) <= set(usage.columns) and set(vocab.REQUIRED_PRICING_COLUMNS) <= set(pricing.columns)
    keyed = "price_list_key" in usage.columns
    tables = {
        "schema_summary": lambda: rd.schema_summary(usage, pricing),
        "billing_period_completeness": lambda: rd.billing_period_completeness(usage),
        "null_profile": lambda: pf.null_profile(usage),
        "cost_type_profile": lambda: pf.cost_type_profile(usage),
        "monthly_dataset_profile": lambda: pf.monthly_dataset_profile(usage),
        "duplicate_summary": lambda: du.duplicate_summary(usage),
        "exact_duplicates": lambda: du.exact_duplicates(usage),
        "duplicate_key_rows": lambda: du.duplicate_key_rows(usage),
        "monthly_load_trend": lambda: dg.monthly_load_trend(usage),
        "monthly_spike_flags": lambda: dg.monthly_spike_flags(usage),
        "monthly_load_by_top_services": lambda: dg.monthly_load_by_top_services(usage),
        "numeric_sanity": lambda: dg.numeric_sanity(usage),
        "cost_usage_ratio_summary": lambda: dg.cost_usage_ratio_summary(usage),
        "top_cost_per_usage_rows": lambda: dg.top_cost_per_usage_rows(usage),
        "top_cost_rows": lambda: dg.top_cost_rows(usage),
        "categorical_validation": lambda: dg.categorical_validation(usage),
        "commitment_consistency_summary": lambda: dg.commitment_consistency_summary(usage),
        "commitment_consistency_failures": lambda: dg.commitment_consistency_failures(usage),
        "pricing_key_coverage": lambda: dg.pricing_key_coverage(usage, pricing),
        "missing_price_key_rows": lambda: dg.missing_price_key_rows(usage, pricing),
        "trend_direction": lambda: dg.trend_direction(usage),
        "off_hour_timestamps": lambda: rd.off_hour_timestamps(rd.usage_ready(usage)),
    }
    priced = ("pricing_key_coverage", "missing_price_key_rows")
    tables = {name: table for name, table in tables.items() if name == "schema_summary" or complete and (keyed or name not in priced)}
    return JobResult(
        main=rd.data_quality_issues(usage, pricing),
        tables=tables,
        metrics=(lambda: rc.readiness_record(usage, pricing)) if complete and keyed else None,
    )


# -- effective savings -------------------------------------------------------


def effective_savings(usage: DataFrame, pricing: DataFrame | None = None, gate: bool = True) -> JobResult:
    warnings = rd.assert_ready(usage, pricing) if (gate and pricing is not None) else []
    periods = [p for p, ok in period_status(usage) if ok]
    rows = sv.complete_rows(usage, periods)
    monthly = sv.monthly_savings(rows).orderBy("billing_period")
    headline = sv.effective_savings_headline(rows, periods)
    gap = sv.bridge_reconciliation(monthly).agg(F.max("gap").alias("reconciliation_gap"))
    negative = monthly.agg(F.count_if(F.col("savings") < 0).alias("negative_savings_months"))
    metrics = attach_row(headline, gap, negative).withColumn(
        "warnings", F.lit(len(warnings)).cast("bigint")
    )
    return JobResult(
        main=monthly,
        tables={
            "savings_by_service": sv.savings_by_service(rows),
            "savings_by_commitment": sv.savings_by_commitment(rows),
            "savings_by_cost_type": sv.savings_by_cost_type(rows),
            "savings_by_instrument_detail": sv.savings_by_instrument_detail(rows),
            "savings_by_instrument": sv.savings_by_instrument(rows),
            "bridge_reconciliation": sv.bridge_reconciliation(monthly),
            "savings_drivers": sv.savings_drivers(rows),
            "monthly_extremes": sv.monthly_extremes(monthly),
        },
        metrics=metrics,
    )


# -- optimal commitment ------------------------------------------------------


def single(df: DataFrame) -> DataFrame:
    """Drop the window label of a one-window study."""
    return df.drop(al.KEY)


def commitment_options(study: CommitmentStudy) -> DataFrame:
    c = study.optimum.first()["commitment_per_hour"]
    options, seen = [], set()
    for label, factor in (("none", 0.0), ("half", 0.5), ("optimal", 1.0), ("optimal_plus_10pct", 1.1)):
        value = factor * c
        if round(value, 6) in seen:
            continue
        seen.add(round(value, 6))
        options.append((study.windows[0].label, label, float(value)))
    cand = study.spark.createDataFrame(options, f"{al.KEY} string, option_label string, commitment_per_hour double")
    ev = al.evaluate_commitments(study.allocation, cand)
    return ev.select("option_label", "commitment_per_hour", "paid", "waste", "net_savings", "coverage",
                     "utilization").orderBy("commitment_per_hour")


def optimum_profile(study: CommitmentStudy, warnings: DataFrame | None = None) -> DataFrame:
    hourly = al.hourly_summary(study.allocation, study.optimum)
    counts = hourly.groupBy(al.KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.count_if(F.col("net_savings") < 0).cast("bigint").alias("negative_net_hours"),
        F.count_if(F.col("eligible_discounted") == 0).cast("bigint").alias("idle_hours"),
    )
    peak = study.curve.groupBy(al.KEY).agg(F.max("net_savings").alias("curve_net_savings"))
    ev = study.optimum_evaluation.select(al.KEY, F.col("net_savings").alias("evaluated_net_savings"))
    warn_count = 0 if warnings is None else warnings.count()
    warned = warn_count > 0 or bool(study.warnings)
    gap = F.abs(F.col("curve_net_savings") - F.col("evaluated_net_savings"))
    return counts.join(peak, al.KEY).join(ev, al.KEY).select(
        "hours",
        "negative_net_hours",
        "idle_hours",
        "curve_net_savings",
        "evaluated_net_savings",
        gap.alias("reconciliation_gap"),
        (gap <= vocab.RECONCILIATION_TOLERANCE).alias("reconciles"),
        F.when((gap <= vocab.RECONCILIATION_TOLERANCE) & F.lit(not warned), F.lit("high"))
        .otherwise(F.lit("medium"))
        .alias("trust_level"),
    )


def optimal_commitment_row(study: CommitmentStudy) -> DataFrame:
    return study.optimum_evaluation.join(
        F.broadcast(study.spans.select(al.KEY, "first_period", "last_period")), on=al.KEY
    ).select("first_period", "last_period", "hours", "commitment_per_hour", "net_savings", "coverage", "utilization")


def optimal_commitment(usage: DataFrame, pricing: DataFrame, months: int = 3, gate: bool = True) -> JobResult:
    study = analysis_study(usage, pricing, months, gate=gate)
    warnings = pr.optimizer_warnings(study.priced, pricing)
    return JobResult(
        main=optimal_commitment_row(study),
        tables={
            "optimizer_quarantine": lambda: pr.quarantined_rows(study.priced),
            "optimizer_warnings": warnings,
            "savings_curve": lambda: single(al.savings_curve(study.curve)),
            "hourly_commitment_summary": lambda: single(al.hourly_summary(study.allocation, study.optimum)),
            "commitment_options": lambda: commitment_options(study),
            "service_upside": lambda: pr.service_upside(study.valid),
        },
        metrics=lambda: optimum_profile(study, warnings),
    )


# -- window sensitivity ------------------------------------------------------


def window_sensitivity(usage: DataFrame, pricing: DataFrame, gate: bool = True) -> JobResult:
    complete = [p for p, ok in period_status(usage) if ok]
    study = se.sensitivity_study(usage, pricing, complete, gate=gate)
    regime = se.monthly_regime(usage, pricing, complete, prices=study.prices)
    result = se.window_sensitivity(study)
    return JobResult(
        main=result,
        tables={"monthly_regime": regime.orderBy("billing_period")},
        metrics=lambda: se.regime_change(result, regime),
    )


# -- baseline backtest -------------------------------------------------------


def backtest_study(usage: DataFrame, pricing: DataFrame, months_back: int = 9, gate: bool = True):
    warnings = rd.assert_ready(usage, pricing) if gate else []
    complete = [p for p, ok in period_status(usage) if ok]
    anchor, forward = choose_backtest_window(complete, months_back)
    level = bt.read_baseline_level(usage, anchor)
    window = PeriodWindow("forward", forward, "forward")
    study = windows_study(usage, pricing, [window], gate=False)
    study.warnings = warnings
    return study, anchor, level


def baseline_backtest(usage: DataFrame, pricing: DataFrame, months_back: int = 9, gate: bool = True) -> JobResult:
    study, anchor, level = backtest_study(usage, pricing, months_back, gate)
    scenarios = bt.scenario_table(study, level)
    report = bt.backtest_report(study, scenarios)
    monthly = bt.backtest_monthly(study, scenarios)
    partial = tuple(p for p, ok in period_status(usage) if not ok)
    return JobResult(
        main=report,
        tables={
            "backtest_monthly": monthly,
            "backtest_gap": lambda: bt.backtest_gap(monthly),
            "backtest_reconciliation": lambda: bt.backtest_reconciliation(report, monthly),
        },
        metrics=lambda: rc.backtest_record(
            usage, pricing, report, bt.backtest_reconciliation(report, monthly), pr.optimizer_warnings(study.priced, pricing),
            anchor, study.windows[0].periods, partial,
        ),
    )


# -- audit and frontier --------------------------------------------------------


@dataclass
class AuditState:
    window: PeriodWindow
    rows: DataFrame
    audit: DataFrame
    inventory: DataFrame


def audit_state(usage: DataFrame, pricing: DataFrame | None, months: int = 3, gate: bool = True) -> AuditState:
    if gate and pricing is not None:
        rd.assert_ready(usage, pricing)
    window = choose_analysis_window(period_status(usage), months)
    rows = au.window_rows(usage, list(window.periods))
    audit = au.audit_rows(rows)
    inventory = au.commitment_inventory(audit, rows)
    return AuditState(window, rows, audit, inventory)


def commitment_audit(usage: DataFrame, pricing: DataFrame | None = None, months: int = 3, gate: bool = True) -> JobResult:
    state = audit_state(usage, pricing, months, gate)
    monthly = au.commitment_monthly(state.audit)
    review = au.review_priority(state.inventory)
    return JobResult(
        main=au.commitment_audit_report(state.inventory),
        tables={
            "audit_rows": state.audit,
            "commitment_inventory": state.inventory,
            "commitment_monthly": monthly,
            "portfolio_summary": au.portfolio_summary(state.inventory, state.rows),
            "orphan_commitments": au.orphan_commitments(state.rows),
            "missing_commitment_warnings": au.missing_commitment_warnings(state.rows),
            "review_priority": review,
            "utilization_matrix": lambda: au.utilization_matrix(review, monthly, list(state.window.periods)),
        },
        metrics=lambda: rc.audit_record(usage, state.rows, state.audit, state.inventory, state.window.periods, state.window.partial),
        partitioned={"audit_rows": ["billing_period"]},
    )


def frontier(
    usage: DataFrame, pricing: DataFrame, months: int = 3, gate: bool = True, inventory: DataFrame | None = None
):
    """Thinned frontier, today's posture and the optimum check.

    ``inventory`` replaces the audit's own commitment inventory for the
    posture, for example one read with ``read_commitment_inventory``.
    """
    study = analysis_study(usage, pricing, months, gate=gate)
    points = fr.thinned(study.curve)
    report = fr.frontier_report(points)
    state = audit_state(usage, pricing, months, gate=False)
    eligible = study.allocation.hours.agg(F.sum("eligible_on_demand").alias("eligible_on_demand"))
    held = state.inventory if inventory is None else inventory
    posture = fr.current_posture(held, eligible, study.windows[0].hours)
    exact = study.optimum_evaluation.select(
        F.col("commitment_per_hour").alias("exact_optimum"), F.col("net_savings").alias("exact_net_savings"))
    plotted = report.agg(
        F.max_by("commitment_per_hour", F.struct("net_savings", -F.col("commitment_per_hour"))).alias(
            "plotted_optimum"),
        F.max_by("commitment_per_hour", F.col("recommended").cast("int")).alias("recommended_commitment"),
        F.count(F.lit(1)).cast("bigint").alias("plotted_points"),
    )
    curve_points = study.curve.agg(F.count(F.lit(1)).cast("bigint").alias("exact_points"))
    metrics = attach_row(exact, plotted, curve_points).withColumn(
        "thinned", F.col("exact_points") > F.col("plotted_points"))
    result = JobResult(main=single(report), tables={"current_posture": posture}, metrics=metrics)
    return result, study, state


# -- findings ------------------------------------------------------------------


def _first(rules: list[tuple[bool, str]]) -> str:
    for holds, name in rules:
        if holds:
            return name
    return "none"


def finding_flags(usage: DataFrame, pricing: DataFrame, months: int = 3, months_back: int = 9) -> DataFrame:
    """Headline finding per analysis area: the first rule that holds.

    The rules read per-month, per-window and thinned-frontier rows (bounded by
    months, windows and 251 points) and one-row aggregates; per-commitment
    figures are reduced in Spark first.
    """
    spark = usage.sparkSession
    warnings = rd.assert_ready(usage, pricing)
    status = period_status(usage)
    flags = []

    savings = effective_savings(usage, pricing, gate=False)
    months_rows = savings.main.collect()
    bridge_gap = max([r["gap"] for r in savings.table("bridge_reconciliation").collect()] or [0.0])
    flags.append(("savings", _first([
        (any((r["savings"] or 0) < 0 for r in months_rows), "negative_month"),
        (bool(warnings) or bridge_gap > vocab.RECONCILIATION_TOLERANCE, "warnings"),
        (any(not ok for _, ok in status), "partial_periods"),
    ])))

    opt = optimal_commitment(usage, pricing, months, gate=False)
    profile = opt.payload().first()
    warn_rows = opt.table("optimizer_warnings").count()
    flags.append(("optimum", _first([
        (profile["negative_net_hours"] > 0, "negative_net_hours"),
        (profile["idle_hours"] > 0, "idle_hours"),
        (warn_rows > 0 or bool(warnings), "warnings"),
    ])))

    sens = window_sensitivity(usage, pricing, gate=False).payload().first()
    flags.append(("windows", "regime_shift" if sens["regime_shift"] else "largest_jump"))

    if sum(ok for _, ok in status) < months_back + 2:  # too short a history for a backtest
        flags.append(("backtest", "none"))
    else:
        report = {r["scenario"]: r for r in baseline_backtest(usage, pricing, months_back, gate=False).main.collect()}
        b, o = report["baseline"], report["optimal"]
        flags.append(("backtest", _first([
            ((b["utilization"] or 0) >= vocab.FULLY_UTILIZED
             and (o["coverage"] or 0) - (b["coverage"] or 0) > 0.05, "growth"),
            ((b["waste"] or 0) > 0, "regime"),
        ])))

    # The inventory grows with the number of commitments: reduce it in Spark to one row.
    audit = commitment_audit(usage, pricing, months, gate=False).table("commitment_inventory").agg(
        F.coalesce(F.sum("waste"), F.lit(0.0)).alias("total_waste"),
        F.coalesce(F.max("waste"), F.lit(0.0)).alias("top_waste"),
        F.coalesce(F.max((F.col("assessment") == "under_committed").cast("int")), F.lit(0)).alias("under"),
    ).first()
    total_waste, top_waste = audit["total_waste"], audit["top_waste"]
    flags.append(("audit", _first([
        (total_waste > 0 and top_waste / total_waste > 0.2, "concentrated_waste"),
        (audit["under"] == 1, "under_committed"),
    ])))

    result, _, _ = frontier(usage, pricing, months, gate=False)
    points = result.main.collect()
    posture = result.table("current_posture").first()
    rec = next((p for p in points if p["recommended"]), None)
    max_util = max((p["utilization"] for p in points if p["utilization"] is not None), default=None)
    flags.append(("frontier", _first([
        (rec is not None and posture["utilization"] is not None and rec["utilization"] is not None
         and posture["coverage"] is not None and rec["coverage"] is not None
         and posture["utilization"] > rec["utilization"] and posture["coverage"] < rec["coverage"],
         "more_utilized_less_covered"),
        (max_util is not None and max_util >= 1 - vocab.VALIDITY_TOLERANCE, "full_utilization"),
    ])))
    return spark.createDataFrame(flags, "area string, finding string")
