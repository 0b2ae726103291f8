"""Pricing compute usage at the pinned savings-plan rate (the optimizer input).

The price list is a dimension that grows slowly with the fact table.  The join
broadcasts it only after counting it against ``broadcast_row_limit``; beyond
that the join is a shuffle join (with AQE skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.functions.columns import hour_of, is_compute_scope
from spendcurve.functions.frames import attach_row

BROADCAST_ROW_LIMIT = 2_000_000
VALIDITY_TOLERANCE = vocab.VALIDITY_TOLERANCE

QUARANTINE_REASONS = (
    "non_positive_usage",
    "missing_rate",
    "negative_discounted_cost",
    "negative_gross_savings",
    "rate_above_on_demand",
)


def pinned_prices(pricing: DataFrame, offer: dict | None = None) -> DataFrame:
    """Price rows of the pinned offer; text compared lower-cased, not trimmed."""
    o = {**vocab.PINNED_OFFER, **(offer or {})}
    return pricing.where(
        (F.lower("instrument_type") == o["instrument_type"])
        & (F.col("term_months") == o["term_months"])
        & (F.lower("payment_option") == o["payment_option"])
        & (F.lower("offering_class") == o["offering_class"])
    ).select("price_list_key", "rate")


def size_checked(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only when its row count is within the limit."""
    return F.broadcast(dim) if dim.count() <= row_limit else dim


def duplicate_price_keys(pricing: DataFrame, offer: dict | None = None) -> DataFrame:
    """Keys with more than one pinned price row, and how many distinct rates they carry."""
    return (
        pinned_prices(pricing, offer)
        .groupBy("price_list_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.countDistinct("rate").cast("bigint").alias("distinct_rates"),
        )
        .where(F.col("row_count") > 1)
    )


PINNED_PRICES_SQL = """
select price_list_key, rate from price_options
where lower(instrument_type) = 'compute_savings_plan' and term_months = 36
  and lower(payment_option) = 'no_upfront' and lower(offering_class) = 'savings_plan'
"""

DUPLICATE_PRICE_KEYS_SQL = f"""
select price_list_key, count(*) as row_count, count(distinct rate) as distinct_rates
from ({PINNED_PRICES_SQL}) p
group by price_list_key having count(*) > 1
"""


def compute_rows(usage: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Compute-scope rows of the given periods, Spot excluded (NULL cost type kept).

    The period list and the key prefix are pushed down to the parquet scan.
    """
    rows = usage
    if periods is not None:
        rows = rows.where(F.col("billing_period").isin(list(periods)))
    return rows.where(
        is_compute_scope("commitment_key") & F.coalesce(F.col("cost_type") != vocab.SPOT, F.lit(True))
    )


def price_rows(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join rows to the pinned price rows and derive the optimizer columns.

    A row matching k price rows appears k times; unmatched rows once with NULL rate.
    """
    joined = rows.join(prices, on="price_list_key", how="left")
    usage, od, rate = F.col("usage_amount"), F.col("on_demand_cost"), F.col("rate")
    on_demand_rate = F.when(usage > 0, od / usage)
    discounted_cost = usage * rate
    return joined.select(
        hour_of("timestamp").alias("hour"),
        "billing_period",
        "product_code",
        "usage_type",
        "usage_amount",
        "on_demand_cost",
        "amortized_cost",
        "price_list_key",
        "commitment_key",
        "commitment",
        "cost_type",
        rate.alias("discounted_rate"),
        on_demand_rate.alias("on_demand_rate"),
        discounted_cost.alias("discounted_cost"),
        (od - discounted_cost).alias("gross_savings_if_fully_covered"),
        F.when((usage > 0) & (od > 0) & rate.isNotNull(), 1 - rate / on_demand_rate).alias("discount_pct"),
    )


def optimizer_input(
    usage: DataFrame, pricing: DataFrame, periods: list[str] | None, prices: DataFrame | None = None
) -> DataFrame:
    """Compute-eligible rows of ``periods`` priced at the pinned savings-plan rate."""
    if prices is None:
        prices = size_checked(pinned_prices(pricing))
    return price_rows(compute_rows(usage, periods), prices)


def quarantine_reason() -> F.Column:
    """First failing validity test of an optimizer row, NULL for a valid row."""
    tol = VALIDITY_TOLERANCE
    return (
        F.when(~F.coalesce(F.col("usage_amount") > 0, F.lit(False)), F.lit("non_positive_usage"))
        .when(
            F.col("discounted_rate").isNull() | F.col("on_demand_rate").isNull(), F.lit("missing_rate")
        )
        .when(~F.coalesce(F.col("discounted_cost") >= 0, F.lit(False)), F.lit("negative_discounted_cost"))
        .when(
            ~F.coalesce(F.col("gross_savings_if_fully_covered") >= -tol, F.lit(False)),
            F.lit("negative_gross_savings"),
        )
        .when(
            ~F.coalesce(F.col("discounted_rate") <= F.col("on_demand_rate") + tol, F.lit(False)),
            F.lit("rate_above_on_demand"),
        )
    )


def valid_rows(priced: DataFrame) -> DataFrame:
    """Rows that pass every validity test."""
    return priced.where(quarantine_reason().isNull())


def quarantined_rows(priced: DataFrame) -> DataFrame:
    """Rows that fail a validity test, with the first reason."""
    return priced.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull()).select(
        "hour",
        "product_code",
        "usage_type",
        "price_list_key",
        "cost_type",
        "usage_amount",
        "on_demand_cost",
        "discounted_rate",
        "reason",
    )


def optimizer_warnings(priced: DataFrame, pricing: DataFrame) -> DataFrame:
    """Warning rows (warning, count) of the optimizer input; only non-zero ones."""
    counts = priced.agg(
        F.count_if(quarantine_reason().isNotNull()).alias("quarantined_rows"),
        F.count_if(quarantine_reason().isNull()).alias("valid_rows"),
        F.count_if(F.coalesce(F.col("cost_type") == vocab.UNUSED, F.lit(False))).alias("unused_rows"),
    )
    dup = duplicate_price_keys(pricing).agg(F.count(F.lit(1)).alias("duplicate_price_keys"))
    row = attach_row(counts, dup)  # two one-row aggregates
    stacked = row.select(
        F.expr(
            "stack(4, 'duplicate_price_keys', duplicate_price_keys, "
            "'quarantined_rows', quarantined_rows, "
            "'no_valid_rows', cast(valid_rows = 0 as bigint), "
            "'unused_commitment_rows_in_input', unused_rows) as (warning, row_count)"
        )
    )
    return stacked.where(F.col("row_count") > 0).select("warning", F.col("row_count").cast("bigint"))


def service_upside(valid: DataFrame) -> DataFrame:
    """Per service: eligible on-demand, cost at plan rate, savings if fully covered."""
    return (
        valid.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.sum("on_demand_cost").alias("on_demand_cost"),
            F.sum("discounted_cost").alias("discounted_cost"),
            F.sum("gross_savings_if_fully_covered").alias("gross_savings_if_fully_covered"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  CTE fragments are joined with ``with_ctes``.
# ---------------------------------------------------------------------------


def with_ctes(*ctes: str) -> str:
    return "with " + ",\n".join(ctes) + "\n"


def window_ctes(months: int = 3) -> list[str]:
    """complete_periods, window_periods (last ``months`` complete) and span."""
    return [
        """per_hour as (
  select billing_period, date_trunc('hour', timestamp) as h from cost_usage group by all)""",
        """complete_periods as (
  select billing_period from per_hour where billing_period is not null group by billing_period
  having count(*) = date_diff('hour', strptime(billing_period, '%Y-%m'),
                              strptime(billing_period, '%Y-%m') + interval 1 month))""",
        f"""window_periods as (
  select billing_period from complete_periods order by billing_period desc limit {months})""",
        """span as (
  select min(strptime(billing_period, '%Y-%m')) as window_start,
         max(strptime(billing_period, '%Y-%m')) + interval 1 month as window_end,
         date_diff('hour', min(strptime(billing_period, '%Y-%m')),
                   max(strptime(billing_period, '%Y-%m')) + interval 1 month) as hours
  from window_periods)""",
    ]


PRICED_CTES = [
    f"prices as ({PINNED_PRICES_SQL})",
    """priced as (
  select date_trunc('hour', u.timestamp) as hour, u.billing_period, u.product_code, u.usage_type,
         u.usage_amount, u.on_demand_cost, u.amortized_cost, u.price_list_key, u.commitment_key,
         u.commitment, u.cost_type, p.rate as discounted_rate,
         case when u.usage_amount > 0 then u.on_demand_cost / u.usage_amount end as on_demand_rate,
         u.usage_amount * p.rate as discounted_cost,
         u.on_demand_cost - u.usage_amount * p.rate as gross_savings_if_fully_covered,
         case when u.usage_amount > 0 and u.on_demand_cost > 0 and p.rate is not null
              then 1 - p.rate / (u.on_demand_cost / u.usage_amount) end as discount_pct
  from cost_usage u
  left join prices p on u.price_list_key = p.price_list_key
  where u.billing_period in (select billing_period from window_periods)
    and starts_with(u.commitment_key, 'AWS#Compute')
    and coalesce(u.cost_type <> 'Spot Usage', true))""",
    """checked as (
  select *, case
     when not coalesce(usage_amount > 0, false) then 'non_positive_usage'
     when discounted_rate is null or on_demand_rate is null then 'missing_rate'
     when not coalesce(discounted_cost >= 0, false) then 'negative_discounted_cost'
     when not coalesce(gross_savings_if_fully_covered >= -1e-9, false) then 'negative_gross_savings'
     when not coalesce(discounted_rate <= on_demand_rate + 1e-9, false) then 'rate_above_on_demand'
  end as reason from priced)""",
    "valid as (select * from checked where reason is null)",
]

OPTIMIZER_INPUT_SQL = with_ctes(*window_ctes(), *PRICED_CTES[:2]) + "select * from priced"

OPTIMIZER_QUARANTINE_SQL = with_ctes(*window_ctes(), *PRICED_CTES[:3]) + """
select hour, product_code, usage_type, price_list_key, cost_type, usage_amount, on_demand_cost,
       discounted_rate, reason
from checked where reason is not null
"""

SERVICE_UPSIDE_SQL = with_ctes(*window_ctes(), *PRICED_CTES) + """
select product_code, sum(on_demand_cost) as on_demand_cost, sum(discounted_cost) as discounted_cost,
       sum(gross_savings_if_fully_covered) as gross_savings_if_fully_covered
from valid where product_code is not null group by product_code
"""
