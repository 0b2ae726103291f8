"""Entry points by query name: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding ``cost_usage.parquet``, ``price_options.parquet``
and (for late-arrival jobs) ``cost_usage_late.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcurve.operators import allocation as al
from spendcurve.operators import offers as of
from spendcurve.operators import late as lt
from spendcurve.operators import backtest as bt
from spendcurve.operators import chargeback as cb
from spendcurve.operators import duplicates as du
from spendcurve.operators import pricing as pr
from spendcurve.operators import profiling as pf
from spendcurve.operators import readiness as rd
from spendcurve.operators import records as rc
from spendcurve.operators import savings as sv
from spendcurve.operators.periods import (
    analysis_window_frame,
    backtest_window_frame,
    build_window_specs,
    choose_analysis_window,
    choose_backtest_window,
    choose_holdout_windows,
    complete_periods,
    period_status,
    window_specs_frame,
)
from spendcurve.plans import jobs
from spendcurve.plans.study import analysis_study
from spendcurve.session import require_checkpoint_dir
from spendcurve.sources import load_tables, read_cost_usage, read_cost_usage_late, read_price_options
from spendcurve.streaming.late_stream import run_late_stream


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cost_usage(spark, data_dir)


def _complete(usage: DataFrame) -> list[str]:
    return [p for p, ok in period_status(usage) if ok]


# -- readiness and profiles ------------------------------------------------------

def usage_ready(spark, data_dir):
    return rd.usage_ready(_usage(spark, data_dir))


def billing_period_completeness(spark, data_dir):
    return rd.billing_period_completeness(_usage(spark, data_dir))


def off_hour_timestamps(spark, data_dir):
    return rd.off_hour_timestamps(_usage(spark, data_dir))


def numeric_value_checks(spark, data_dir):
    t = load_tables(spark, data_dir)
    return rd.numeric_value_checks(t.usage, t.pricing)


def _report(job: jobs.JobResult, name: str, out_dir: str | None) -> DataFrame:
    """A whole job's main table; with ``out_dir``, all its tables and metrics are written there too."""
    if out_dir:
        job.write(out_dir, name)
    return job.main


def data_readiness_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    return _report(jobs.data_readiness(t.usage, t.pricing), "data_quality_issues", out_dir)


def readiness_metrics(spark, data_dir):
    t = load_tables(spark, data_dir)
    return rd.readiness_metrics(t.usage, t.pricing)


def readiness_payload(spark, data_dir):
    """The record of the readiness job: trust level, periods, trend, duplicates, anomalies and missing prices."""
    t = load_tables(spark, data_dir)
    return rc.readiness_record(t.usage, t.pricing)


def schema_summary(spark, data_dir):
    t = load_tables(spark, data_dir)
    return rd.schema_summary(t.usage, t.pricing)


def null_profile(spark, data_dir):
    return pf.null_profile(_usage(spark, data_dir))


def cost_type_profile(spark, data_dir):
    return pf.cost_type_profile(_usage(spark, data_dir))


def monthly_dataset_profile(spark, data_dir):
    return pf.monthly_dataset_profile(_usage(spark, data_dir))


def exact_duplicates(spark, data_dir):
    return du.exact_duplicates(_usage(spark, data_dir))


def duplicate_key_rows(spark, data_dir):
    return du.duplicate_key_rows(_usage(spark, data_dir))


def duplicate_summary(spark, data_dir):
    return du.duplicate_summary(_usage(spark, data_dir))


# -- diagnostics -------------------------------------------------------------------


def _recent_range(usage: DataFrame, months: int = 2):
    window = choose_analysis_window(period_status(usage), months)
    return window.start, window.end


# -- effective savings ---------------------------------------------------------------

def _complete_rows(spark, data_dir):
    usage = _usage(spark, data_dir)
    periods = _complete(usage)
    return sv.complete_rows(usage, periods), periods


def effective_savings_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    return _report(jobs.effective_savings(t.usage, t.pricing), "monthly_savings", out_dir)


def effective_savings_headline(spark, data_dir):
    rows, periods = _complete_rows(spark, data_dir)
    return sv.effective_savings_headline(rows, periods)


def savings_by_service(spark, data_dir):
    return sv.savings_by_service(_complete_rows(spark, data_dir)[0])


def savings_by_commitment(spark, data_dir):
    return sv.savings_by_commitment(_complete_rows(spark, data_dir)[0])


def savings_by_cost_type(spark, data_dir):
    return sv.savings_by_cost_type(_complete_rows(spark, data_dir)[0])


def savings_by_instrument_detail(spark, data_dir):
    return sv.savings_by_instrument_detail(_complete_rows(spark, data_dir)[0])


def savings_by_instrument(spark, data_dir):
    return sv.savings_by_instrument(_complete_rows(spark, data_dir)[0])


def bridge_reconciliation(spark, data_dir):
    return sv.bridge_reconciliation(sv.monthly_savings(_complete_rows(spark, data_dir)[0]))


def savings_drivers(spark, data_dir):
    return sv.savings_drivers(_complete_rows(spark, data_dir)[0])


def monthly_extremes(spark, data_dir):
    return sv.monthly_extremes(sv.monthly_savings(_complete_rows(spark, data_dir)[0]))


# -- windows -------------------------------------------------------------------------

def analysis_window(spark, data_dir):
    return analysis_window_frame(spark, choose_analysis_window(period_status(_usage(spark, data_dir))))


def window_specs(spark, data_dir):
    return window_specs_frame(spark, build_window_specs(_complete(_usage(spark, data_dir))))


def backtest_window(spark, data_dir):
    anchor, forward = choose_backtest_window(_complete(_usage(spark, data_dir)))
    return backtest_window_frame(spark, anchor, forward)


# -- optimizer -------------------------------------------------------------------------

def _study(spark, data_dir, gate=False):
    t = load_tables(spark, data_dir)
    return analysis_study(t.usage, t.pricing, gate=gate)


def duplicate_price_keys(spark, data_dir):
    return pr.duplicate_price_keys(read_price_options(spark, data_dir))


def optimizer_input(spark, data_dir):
    t = load_tables(spark, data_dir)
    window = choose_analysis_window(period_status(t.usage))
    return pr.optimizer_input(t.usage, t.pricing, list(window.periods))


def optimizer_quarantine(spark, data_dir):
    t = load_tables(spark, data_dir)
    window = choose_analysis_window(period_status(t.usage))
    return pr.quarantined_rows(pr.optimizer_input(t.usage, t.pricing, list(window.periods)))


def service_upside(spark, data_dir):
    t = load_tables(spark, data_dir)
    window = choose_analysis_window(period_status(t.usage))
    return pr.service_upside(pr.valid_rows(pr.optimizer_input(t.usage, t.pricing, list(window.periods))))


def allocation_segments(spark, data_dir):
    seg = _study(spark, data_dir).allocation.segments
    return seg.select(
        "hour", "position", "lo", "hi", "discounted_cost",
        F.col("gross_savings").alias("gross_savings_if_fully_covered"), "on_demand_cost",
    )


def evaluate_commitment(spark, data_dir, commitment_per_hour: float | None = None):
    """Outcome of ``commitment_per_hour`` (default: the window's optimum)."""
    study = _study(spark, data_dir)
    if commitment_per_hour is None:
        return jobs.single(study.optimum_evaluation)
    cand = spark.createDataFrame([(study.windows[0].label, float(commitment_per_hour))],
                                 f"{al.KEY} string, commitment_per_hour double")
    return jobs.single(al.evaluate_commitments(study.allocation, cand))


def savings_curve(spark, data_dir):
    return jobs.single(al.savings_curve(_study(spark, data_dir).curve))


def commitment_frontier(spark, data_dir):
    """Every breakpoint of the curve, de-duplicated at 9 decimals (first kept)."""
    curve = _study(spark, data_dir).curve
    first = curve.groupBy(al.KEY, F.round("commitment_per_hour", 9).alias("_r")).agg(
        F.min("commitment_per_hour").alias("commitment_per_hour"))
    return curve.join(first.drop("_r"), on=[al.KEY, "commitment_per_hour"], how="left_semi").select(
        "commitment_per_hour", "paid", "consumed", "waste", "gross_savings", "net_savings", "covered_on_demand",
        "eligible_on_demand", "coverage", "utilization",
    )


def hourly_commitment_summary(spark, data_dir):
    study = _study(spark, data_dir)
    return jobs.single(al.hourly_summary(study.allocation, study.optimum)).drop("commitment_per_hour")


def commitment_options(spark, data_dir):
    return jobs.commitment_options(_study(spark, data_dir))


def optimum_profile(spark, data_dir):
    study = _study(spark, data_dir)
    return jobs.optimum_profile(study, pr.optimizer_warnings(study.priced, study.pricing))


def optimal_commitment_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    return _report(jobs.optimal_commitment(t.usage, t.pricing), "optimal_commitment", out_dir)


# -- sensitivity -------------------------------------------------------------------------


def window_sensitivity_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    return _report(jobs.window_sensitivity(t.usage, t.pricing), "window_sensitivity", out_dir)


def regime_change(spark, data_dir):
    t = load_tables(spark, data_dir)
    return jobs.window_sensitivity(t.usage, t.pricing, gate=False).payload()


# -- backtest ------------------------------------------------------------------------------

def baseline_commitment(spark, data_dir):
    usage = _usage(spark, data_dir)
    anchor, _ = choose_backtest_window(_complete(usage))
    bt.read_baseline_level(usage, anchor)
    return bt.baseline_commitment(usage, anchor)


def baseline_backtest_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    return _report(jobs.baseline_backtest(t.usage, t.pricing), "baseline_backtest", out_dir)


def backtest_monthly(spark, data_dir):
    t = load_tables(spark, data_dir)
    return jobs.baseline_backtest(t.usage, t.pricing, gate=False).table("backtest_monthly")


def backtest_gap(spark, data_dir):
    t = load_tables(spark, data_dir)
    return jobs.baseline_backtest(t.usage, t.pricing, gate=False).table("backtest_gap")


def backtest_reconciliation(spark, data_dir):
    t = load_tables(spark, data_dir)
    return jobs.baseline_backtest(t.usage, t.pricing, gate=False).table("backtest_reconciliation")


# -- audit -----------------------------------------------------------------------------------

def _audit(spark, data_dir, gate=False):
    t = load_tables(spark, data_dir)
    return jobs.audit_state(t.usage, t.pricing, gate=gate)


def audit_rows(spark, data_dir):
    return _audit(spark, data_dir).audit


def account_chargeback(spark, data_dir):
    return cb.account_chargeback(_usage(spark, data_dir))


def commitment_audit_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    return _report(jobs.commitment_audit(t.usage, t.pricing), "commitment_audit", out_dir)


def audit_payload(spark, data_dir):
    """The record of the commitment audit: counts by sizing, totals, gaps and warnings."""
    return jobs.commitment_audit(_usage(spark, data_dir)).payload()


# -- frontier -------------------------------------------------------------------------------


def current_posture(spark, data_dir):
    t = load_tables(spark, data_dir)
    result, _, _ = jobs.frontier(t.usage, t.pricing, gate=False)
    return result.table("current_posture")


def coverage_utilization_frontier_report(spark, data_dir, out_dir=None):
    t = load_tables(spark, data_dir)
    result, _, _ = jobs.frontier(t.usage, t.pricing)
    return _report(result, "frontier", out_dir)


# -- late deliveries -------------------------------------------------------------------------

def _late(spark, data_dir):
    return read_cost_usage(spark, data_dir), read_cost_usage_late(spark, data_dir)


def late_usage_upsert(spark, data_dir):
    return lt.late_usage_upsert(*_late(spark, data_dir))


def late_arrival_profile(spark, data_dir):
    return lt.late_arrival_profile(*_late(spark, data_dir))


def late_restatement_impact(spark, data_dir):
    return lt.late_restatement_impact(*_late(spark, data_dir))


def late_usage_stream_hourly(spark, data_dir):
    """Run the streaming merge over every available late file into the checkpoint folder."""
    base = os.path.join(require_checkpoint_dir(spark), "late_usage_stream", uuid.uuid4().hex)
    return run_late_stream(spark, data_dir, os.path.join(base, "out"), os.path.join(base, "checkpoint"))


# -- forward-looking and sketches ----------------------------------------------------------------


def backtest_payload(spark, data_dir):
    """The record of the backtest: its window, the gap between baseline and optimum, and warnings."""
    t = load_tables(spark, data_dir)
    return jobs.baseline_backtest(t.usage, t.pricing, gate=False).payload()


def finding_flags(spark, data_dir):
    t = load_tables(spark, data_dir)
    return jobs.finding_flags(t.usage, t.pricing)


# -- commitment basket ---------------------------------------------------------------------


def plan_offer_comparison(spark, data_dir):
    """Every compute-plan term and payment option sized over the analysis window, ranked."""
    t = load_tables(spark, data_dir)
    return of.offer_comparison(t.usage, t.pricing, choose_analysis_window(period_status(t.usage)))
