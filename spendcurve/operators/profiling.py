"""Profiles of the cost table: nulls per column, cost types, billing periods.

Each profile is one aggregation pass; per-column counts are computed together
and unpivoted, instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(usage: DataFrame) -> DataFrame:
    """Null rows and share of every column (NaN and '' are not null)."""
    columns = usage.columns
    counts = usage.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    stacked = counts.select("_total", F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"))
    return stacked.select(
        "column_name",
        F.col("null_rows").cast("bigint"),
        F.when(F.col("_total") > 0, F.col("null_rows") / F.col("_total")).otherwise(F.lit(0.0)).alias("null_share"),
    )


NULL_PROFILE_SQL = """
unpivot (select count(*) as _total,
                count(*) filter (where "timestamp" is null) as "timestamp",
                count(*) filter (where billing_period is null) as billing_period,
                count(*) filter (where product_code is null) as product_code,
                count(*) filter (where usage_type is null) as usage_type,
                count(*) filter (where instance_type is null) as instance_type,
                count(*) filter (where usage_amount is null) as usage_amount,
                count(*) filter (where on_demand_cost is null) as on_demand_cost,
                count(*) filter (where amortized_cost is null) as amortized_cost,
                count(*) filter (where price_list_key is null) as price_list_key,
                count(*) filter (where commitment_key is null) as commitment_key,
                count(*) filter (where account_id is null) as account_id,
                count(*) filter (where commitment is null) as commitment,
                count(*) filter (where cost_type is null) as cost_type,
                count(*) filter (where baseline_covered is null) as baseline_covered,
                count(*) filter (where baseline_max is null) as baseline_max
         from cost_usage)
on columns(* exclude (_total)) into name column_name value null_rows
"""
NULL_PROFILE_SQL = (
    "select column_name, null_rows, case when _total > 0 then null_rows / _total else 0.0 end as null_share from ("
    + NULL_PROFILE_SQL
    + ")"
)


def cost_type_profile(usage: DataFrame) -> DataFrame:
    """Row count and usage/on-demand/amortized sums per cost type (NULL its own group)."""
    return usage.groupBy("cost_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("usage_amount").alias("usage_amount"),
        F.sum("on_demand_cost").alias("on_demand_cost"),
        F.sum("amortized_cost").alias("amortized_cost"),
    )


COST_TYPE_PROFILE_SQL = """
select cost_type, count(*) as row_count, sum(usage_amount) as usage_amount,
       sum(on_demand_cost) as on_demand_cost, sum(amortized_cost) as amortized_cost
from cost_usage group by cost_type
"""


def monthly_dataset_profile(usage: DataFrame) -> DataFrame:
    """Per billing period: first/last timestamp, rows, on-demand and amortized sums."""
    return usage.groupBy("billing_period").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("on_demand_cost").alias("on_demand_cost"),
        F.sum("amortized_cost").alias("amortized_cost"),
    )


MONTHLY_DATASET_PROFILE_SQL = """
select billing_period, min(timestamp) as first_timestamp, max(timestamp) as last_timestamp,
       count(*) as row_count, sum(on_demand_cost) as on_demand_cost, sum(amortized_cost) as amortized_cost
from cost_usage group by billing_period
"""
