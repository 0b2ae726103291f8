"""Repeated rows: exact copies and repeated hourly line keys.

Group sizes come from a partially aggregated ``groupBy`` (copies of a hot
group collapse on the map side).  Samples take the largest groups with a
distributed top-k and join back only those few keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.functions.columns import hour_of
from spendcurve.functions.frames import attach_row
from spendcurve.operators.pricing import size_checked

SAMPLE_SIZE = 20

LINE_KEY = (
    "hour",
    "billing_period",
    "product_code",
    "usage_type",
    "account_id",
    "price_list_key",
    "commitment_key",
    "cost_type",
)
LINE_KEY_TEXT = (
    "analysis_timestamp, billing_period, product_code, usage_type, account_id, "
    "price_list_key, commitment_key, cost_type"
)


def _with_hour(usage: DataFrame) -> DataFrame:
    return usage.withColumn("hour", hour_of("timestamp"))


def line_key(usage: DataFrame) -> list[str]:
    """The hourly line key, without optional columns that the table lacks."""
    return [c for c in LINE_KEY if c == "hour" or c in usage.columns]


def repeated_groups(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each combination of the columns' values that more than one row has, with its ``duplicate_instances``.

    Hashes are counted first, so that only rows whose hash repeats are shuffled with all these columns.
    """
    hashed = rows.select(*columns, F.xxhash64(*columns).alias("_hash"))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return hashed.join(size_checked(repeated), "_hash", "left_semi").groupBy(*columns).agg(
        F.count(F.lit(1)).alias("duplicate_instances")
    ).where("duplicate_instances > 1")


def exact_duplicates(usage: DataFrame, sample: int = SAMPLE_SIZE) -> DataFrame:
    """The largest groups of identical rows, and surplus copies over all groups."""
    columns = usage.columns
    groups = repeated_groups(usage, columns)
    surplus = groups.agg(F.coalesce(F.sum(F.col("duplicate_instances") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"))
    top = groups.orderBy(F.desc("duplicate_instances"), *[F.asc_nulls_last(c) for c in columns]).limit(sample)
    # ``surplus`` is a one-row aggregate.
    return attach_row(top, surplus).select(
        *columns, F.col("duplicate_instances").cast("bigint"), "surplus_rows"
    )


def duplicate_key_rows(usage: DataFrame, sample: int = SAMPLE_SIZE) -> DataFrame:
    """Sample rows whose hourly line key repeats, largest groups first.

    A key with a NULL part never matches another row here (equi-join semantics).
    Only the ``sample`` largest keys can supply the sample, so just those are
    joined back (a broadcast of at most ``sample`` rows).
    """
    key = line_key(usage)
    non_null = _with_hour(usage).na.drop(subset=key)
    sizes = repeated_groups(non_null, key)
    top_keys = sizes.orderBy(F.desc("duplicate_instances"), *[F.asc(c) for c in key]).limit(sample)
    picked = non_null.join(F.broadcast(top_keys), on=key)
    return (
        picked.orderBy(F.desc("duplicate_instances"), *[F.asc(c) for c in key], F.desc("on_demand_cost"))
        .limit(sample)
        .select(
            *key,
            "on_demand_cost",
            "amortized_cost",
            "commitment",
            F.col("duplicate_instances").cast("bigint"),
        )
    )


def duplicate_summary(usage: DataFrame) -> DataFrame:
    """Surplus counts and shares of exact copies and of repeated hourly line keys."""
    total = usage.agg(F.count(F.lit(1)).alias("_total"))
    key = line_key(usage)
    surplus = F.coalesce(F.sum(F.col("duplicate_instances") - 1), F.lit(0))
    exact = repeated_groups(usage, usage.columns).agg(surplus.alias("_exact"))
    keyed = repeated_groups(_with_hour(usage), key).agg(surplus.alias("_keyed"))
    key_text = LINE_KEY_TEXT if key == list(LINE_KEY) else ", ".join(["analysis_timestamp", *key[1:]])
    # Three one-row aggregates.
    one = attach_row(total, exact, keyed)
    denominator = F.greatest(F.col("_total"), F.lit(1))
    return one.select(
        F.expr(
            f"stack(2, 'exact_full_row_duplicates', _exact, 'all columns', "
            f"'duplicate_hourly_line_keys', _keyed, '{key_text}') as (check_name, duplicate_count, key_columns_used)"
        ),
        "_total",
    ).select(
        "check_name",
        F.col("duplicate_count").cast("bigint"),
        (F.col("duplicate_count") / denominator).alias("duplicate_share"),
        "key_columns_used",
    )


_ALL = ", ".join(
    ["timestamp", "billing_period", "product_code", "usage_type", "instance_type", "usage_amount",
     "on_demand_cost", "amortized_cost", "price_list_key", "commitment_key", "account_id", "commitment",
     "cost_type", "baseline_covered", "baseline_max"]
)
_KEY = ("date_trunc('hour', timestamp), billing_period, product_code, usage_type, account_id, "
        "price_list_key, commitment_key, cost_type")

DUPLICATE_SUMMARY_SQL = f"""
with t as (select count(*) as n from cost_usage),
e as (select coalesce(sum(c - 1), 0) as d from (select count(*) as c from cost_usage group by {_ALL}) where c > 1),
k as (select coalesce(sum(c - 1), 0) as d from (select count(*) as c from cost_usage group by {_KEY}) where c > 1)
select 'exact_full_row_duplicates' as check_name, e.d as duplicate_count, e.d / greatest(t.n, 1) as duplicate_share,
       'all columns' as key_columns_used from e, t
union all
select 'duplicate_hourly_line_keys', k.d, k.d / greatest(t.n, 1),
       '{LINE_KEY_TEXT}' from k, t
"""

EXACT_DUPLICATES_SURPLUS_SQL = f"""
select coalesce(sum(c - 1), 0) as surplus_rows
from (select count(*) as c from cost_usage group by {_ALL}) where c > 1
"""
