"""Readiness of the cost data: the hour-normalised view, period completeness,
value checks, the issue table and the gate that stops a job on fatal issues.

Every check over the fact table is one aggregation pass; the per-check counts
are then reshaped, so the table is scanned once per family of checks.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcurve.functions import vocab
from spendcurve.functions.columns import (
    count_where,
    hour_of,
    hours_in_period,
    is_non_finite,
)
from spendcurve.functions.frames import attach_row

READY_COLUMNS = ("source_timestamp", "analysis_timestamp", "timestamp_was_normalized")

ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("severity", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("details", T.StringType()),
    ]
)


def usage_ready(usage: DataFrame) -> DataFrame:
    """Add the analysis hour, keep the raw timestamp, flag rows that moved.

    Idempotent: a frame that already carries the three columns is returned as is.
    """
    if all(c in usage.columns for c in READY_COLUMNS):
        return usage
    hour = hour_of("timestamp")
    return usage.withColumns(
        {
            "source_timestamp": F.col("timestamp"),
            "analysis_timestamp": hour,
            "timestamp_was_normalized": hour != F.col("timestamp"),
        }
    )


USAGE_READY_SQL = """
select *, timestamp as source_timestamp,
       date_trunc('hour', timestamp) as analysis_timestamp,
       date_trunc('hour', timestamp) <> timestamp as timestamp_was_normalized
from cost_usage
"""


_CHECK_COLUMNS = ("billing_period", "cost_type", "timestamp", "usage_amount", "on_demand_cost", "amortized_cost")
_HOURLY_CHECKS: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def hourly_checks(usage: DataFrame) -> DataFrame:
    """Per billing period, cost type and hour: rows, first/last timestamp and value-check counts.

    This one pass over the fact table feeds the readiness gate, the period
    completeness table and the readiness metrics, which jobs call one after
    another on the same frame.  Its size is bounded by periods x cost types x
    hours whatever the row count, so it is persisted once per usage frame.
    """
    cached = _HOURLY_CHECKS.get(usage)
    if cached is None:
        cached = usage.groupBy("billing_period", "cost_type", hour_of("timestamp").alias("_hour")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
            count_where(hour_of("timestamp") != F.col("timestamp")).alias("off_hour"),
            count_where(F.col("usage_amount") < 0).alias("negative_usage_amount"),
            count_where(F.col("on_demand_cost") < 0).alias("negative_on_demand_cost"),
            count_where(is_non_finite("amortized_cost")).alias("non_finite_amortized_cost"),
        ).persist()
        _HOURLY_CHECKS[usage] = cached
        # Release the cached aggregate with its usage frame, so a long-lived session does not collect them.
        weakref.finalize(usage, _release, cached).atexit = False
    return cached


def _release(frame: DataFrame) -> None:
    try:
        frame.unpersist()
    except Exception:
        # The session may already be gone; there is nothing left to release then.
        return


def _has_check_columns(usage: DataFrame) -> bool:
    return set(_CHECK_COLUMNS) <= set(usage.columns)


def billing_period_completeness(usage: DataFrame) -> DataFrame:
    """Per billing period: first/last timestamp, distinct hours vs calendar hours.

    Distinct hours are counted by grouping on (period, hour) first; that
    aggregate has at most periods x hours rows, so the second step is tiny.
    """
    if _has_check_columns(usage):
        per_hour = hourly_checks(usage).groupBy("billing_period", "_hour").agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last")
        )
    else:
        per_hour = usage.groupBy("billing_period", hour_of("timestamp").alias("_hour")).agg(
            F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
        )
    return (
        per_hour.groupBy("billing_period")
        .agg(
            F.min("_first").alias("first_timestamp"),
            F.max("_last").alias("last_timestamp"),
            F.count("_hour").cast("bigint").alias("observed_hours"),
        )
        .withColumn("expected_hours", hours_in_period("billing_period").cast("bigint"))
        .withColumn(
            "is_complete",
            F.coalesce(F.col("observed_hours") == F.col("expected_hours"), F.lit(False)),
        )
        .orderBy(F.asc_nulls_last("billing_period"))
    )


BILLING_PERIOD_COMPLETENESS_SQL = """
select billing_period,
       min(timestamp) as first_timestamp,
       max(timestamp) as last_timestamp,
       count(distinct date_trunc('hour', timestamp)) as observed_hours,
       date_diff('hour', strptime(billing_period, '%Y-%m'),
                 strptime(billing_period, '%Y-%m') + interval 1 month) as expected_hours,
       coalesce(count(distinct date_trunc('hour', timestamp)) =
                date_diff('hour', strptime(billing_period, '%Y-%m'),
                          strptime(billing_period, '%Y-%m') + interval 1 month), false) as is_complete
from cost_usage
group by billing_period
order by billing_period
"""


def off_hour_timestamps(usage: DataFrame) -> DataFrame:
    """Rows whose timestamp is not on the hour, per cost type, graded.

    'warning' when the only such cost type is 'Unused Commitment', else 'fatal'.
    The grading window runs over the per-cost-type aggregate (a handful of rows).
    """
    counts = (
        usage.where(hour_of("timestamp") != F.col("timestamp"))
        .groupBy("cost_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    everything = Window.partitionBy()
    only_unused = F.min(F.coalesce(F.col("cost_type") == vocab.UNUSED, F.lit(False))).over(everything)
    return counts.select(
        "cost_type",
        "row_count",
        F.when(only_unused, F.lit("warning")).otherwise(F.lit("fatal")).alias("severity"),
    )


OFF_HOUR_TIMESTAMPS_SQL = """
with c as (
  select cost_type, count(*) as row_count
  from cost_usage
  where date_trunc('hour', timestamp) <> timestamp
  group by cost_type
)
select cost_type, row_count,
       case when (select bool_and(coalesce(cost_type = 'Unused Commitment', false)) from c)
            then 'warning' else 'fatal' end as severity
from c
"""


def _usage_value_counts(usage: DataFrame) -> DataFrame:
    return usage.agg(
        count_where(F.col("usage_amount") < 0).alias("negative_usage_amount"),
        count_where(F.col("on_demand_cost") < 0).alias("negative_on_demand_cost"),
        count_where(is_non_finite("amortized_cost")).alias("non_finite_amortized_cost"),
    )


def _pricing_value_counts(pricing: DataFrame) -> DataFrame:
    return pricing.agg(
        count_where(is_non_finite("rate") | (F.col("rate") < 0)).alias("invalid_pricing_rate")
    )


def numeric_value_checks(usage: DataFrame, pricing: DataFrame) -> DataFrame:
    """The four fatal value checks, one row each, with their counts."""
    usage_rows = _usage_value_counts(usage).select(
        F.expr(
            "stack(3, 'negative_usage_amount', negative_usage_amount, "
            "'negative_on_demand_cost', negative_on_demand_cost, "
            "'non_finite_amortized_cost', non_finite_amortized_cost) as (check_name, row_count)"
        )
    ).withColumn("dataset", F.lit("usage"))
    pricing_rows = _pricing_value_counts(pricing).select(
        F.lit("invalid_pricing_rate").alias("check_name"),
        F.col("invalid_pricing_rate").alias("row_count"),
        F.lit("pricing").alias("dataset"),
    )
    return (
        usage_rows.unionByName(pricing_rows)
        .select(
            "check_name",
            "dataset",
            F.col("row_count").cast("bigint"),
            (F.col("row_count") > 0).alias("is_fatal"),
        )
    )


NUMERIC_VALUE_CHECKS_SQL = """
select check_name, dataset, row_count, row_count > 0 as is_fatal from (
select 'negative_usage_amount' as check_name, 'usage' as dataset, count(*) filter (where usage_amount < 0) as row_count from cost_usage
union all
select 'negative_on_demand_cost', 'usage', count(*) filter (where on_demand_cost < 0) from cost_usage
union all
select 'non_finite_amortized_cost', 'usage', count(*) filter (where not isfinite(amortized_cost)) from cost_usage
union all
select 'invalid_pricing_rate', 'pricing', count(*) filter (where not isfinite(rate) or rate < 0) from price_options
)
"""


def _missing_columns(df: DataFrame, required: tuple[str, ...]) -> list[str]:
    return sorted(set(required) - set(df.columns))


def usage_check_counts(usage: DataFrame) -> DataFrame:
    """Per cost type, counts of every usage value check, from the shared hourly pass.

    The result has one row per distinct cost type, so it is small.
    """
    checks = ("off_hour", "negative_usage_amount", "negative_on_demand_cost", "non_finite_amortized_cost")
    return hourly_checks(usage).groupBy("cost_type").agg(*[F.sum(c).cast("bigint").alias(c) for c in checks])


USAGE_VALUE_DETAILS = {
    "negative_usage_amount": "usage_amount below zero",
    "negative_on_demand_cost": "on_demand_cost below zero",
    "non_finite_amortized_cost": "amortized_cost NaN or infinite",
}


def issue_rows(usage: DataFrame, pricing: DataFrame | None) -> list[tuple]:
    """Issues as (severity, dataset, check_name, row_count, details) tuples.

    Without ``pricing``, only the usage table is checked.
    One aggregation pass over each table; the per-cost-type counts (a handful
    of rows) are graded on the driver.
    """
    rows: list[tuple] = []
    usage_missing = _missing_columns(usage, vocab.REQUIRED_USAGE_COLUMNS)
    pricing_missing = _missing_columns(pricing, vocab.REQUIRED_PRICING_COLUMNS) if pricing is not None else []
    for dataset, missing in (("usage", usage_missing), ("pricing", pricing_missing)):
        if missing:
            rows.append(("fatal", dataset, "required_columns", len(missing),
                         "missing required columns: " + ", ".join(missing)))
    if not usage_missing:
        counts = [r.asDict() for r in usage_check_counts(usage).collect()]
        off = sorted(((r["cost_type"], r["off_hour"]) for r in counts if r["off_hour"] > 0),
                     key=lambda x: (x[0] is None, x[0] or ""))
        if off:
            total = sum(n for _, n in off)
            only_unused = all(ct == vocab.UNUSED for ct, _ in off)
            detail = ", ".join(f"{'NULL' if ct is None else ct}: {n}" for ct, n in off)
            rows.append(("warning" if only_unused else "fatal", "usage", "off_hour_timestamps", total,
                         "timestamps not on the hour by cost type: " + detail))
        for check, text in USAGE_VALUE_DETAILS.items():
            n = sum(r[check] for r in counts)
            if n:
                rows.append(("fatal", "usage", check, n, text))
    if pricing is not None and not pricing_missing:
        n = _pricing_value_counts(pricing).first()["invalid_pricing_rate"]
        if n:
            rows.append(("fatal", "pricing", "invalid_pricing_rate", n, "rate NaN, infinite or below zero"))
    return rows


def data_quality_issues(usage: DataFrame, pricing: DataFrame) -> DataFrame:
    """One row per issue found (severity, dataset, check_name, row_count, details).

    Value checks are skipped for a table that lacks required columns.
    """
    return usage.sparkSession.createDataFrame(issue_rows(usage, pricing), ISSUE_SCHEMA)


DATA_QUALITY_ISSUES_SQL = """
with off as (
  select cost_type, count(*) as n from cost_usage
  where date_trunc('hour', timestamp) <> timestamp group by cost_type
), off_issue as (
  select case when bool_and(coalesce(cost_type = 'Unused Commitment', false)) then 'warning' else 'fatal' end as severity,
         'usage' as dataset, 'off_hour_timestamps' as check_name, sum(n)::bigint as row_count
  from off having count(*) > 0
), vals as (
  select 'negative_usage_amount' as check_name, count(*) filter (where usage_amount < 0) as row_count from cost_usage
  union all select 'negative_on_demand_cost', count(*) filter (where on_demand_cost < 0) from cost_usage
  union all select 'non_finite_amortized_cost', count(*) filter (where not isfinite(amortized_cost)) from cost_usage
), pr as (
  select count(*) filter (where not isfinite(rate) or rate < 0) as row_count from price_options
)
select severity, dataset, check_name, row_count from off_issue
union all select 'fatal', 'usage', check_name, row_count from vals where row_count > 0
union all select 'fatal', 'pricing', 'invalid_pricing_rate', row_count from pr where row_count > 0
"""


class ReadinessError(ValueError):
    """Raised when the cost data has fatal issues."""


def assert_ready(usage: DataFrame, pricing: DataFrame) -> list[str]:
    """Readiness gate: raise on fatal issues, return warning texts otherwise.

    The issue table has at most a few rows, so collecting it is cheap.
    """
    issues = issue_rows(usage, pricing)
    fatal = [details for severity, _, _, _, details in issues if severity == "fatal"]
    if fatal:
        raise ReadinessError("; ".join(fatal))
    return [details for severity, _, _, _, details in issues if severity == "warning"]


def readiness_metrics(usage: DataFrame, pricing: DataFrame) -> DataFrame:
    """One-row verdict: trust level, counts and complete/partial period lists."""
    issues = data_quality_issues(usage, pricing).agg(
        count_where(F.col("severity") == "fatal").cast("bigint").alias("fatal_issues"),
        count_where(F.col("severity") == "warning").cast("bigint").alias("warning_issues"),
    )
    if _has_check_columns(usage):
        usage_counts = hourly_checks(usage).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("usage_rows"),
            F.coalesce(F.sum("off_hour"), F.lit(0)).cast("bigint").alias("normalized_rows"),
        )
    else:
        usage_counts = usage.agg(
            F.count(F.lit(1)).cast("bigint").alias("usage_rows"),
            count_where(hour_of("timestamp") != F.col("timestamp")).cast("bigint").alias("normalized_rows"),
        )
    pricing_counts = pricing.agg(F.count(F.lit(1)).cast("bigint").alias("pricing_rows"))
    periods = billing_period_completeness(usage).where(F.col("billing_period").isNotNull()).agg(
        F.array_sort(F.collect_list(F.when(F.col("is_complete"), F.col("billing_period")))).alias("complete_periods"),
        F.array_sort(F.collect_list(F.when(~F.col("is_complete"), F.col("billing_period")))).alias("partial_periods"),
    )
    # Each side is a one-row aggregate.
    row = attach_row(issues, usage_counts, pricing_counts, periods)
    return row.select(
        F.when(F.col("fatal_issues") > 0, F.lit("low"))
        .when(F.col("warning_issues") > 0, F.lit("medium"))
        .otherwise(F.lit("high"))
        .alias("trust_level"),
        "usage_rows",
        "pricing_rows",
        "normalized_rows",
        "fatal_issues",
        "warning_issues",
        "complete_periods",
        "partial_periods",
    )


def schema_summary(usage: DataFrame, pricing: DataFrame) -> DataFrame:
    """Every column of both inputs with its simple type name (schema only, no job)."""
    rows = [("usage", f.name, f.dataType.simpleString()) for f in usage.schema.fields]
    rows += [("pricing", f.name, f.dataType.simpleString()) for f in pricing.schema.fields]
    return usage.sparkSession.createDataFrame(
        rows, "dataset string, column_name string, data_type string"
    )
