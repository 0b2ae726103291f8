"""Monthly cost of each account, with the fees of unused commitments charged to the accounts that use them.

Billing puts an unused fee on the account that bought the commitment, often a
central one. Here the fee follows the covered usage instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.functions.columns import safe_ratio, value_present
from spendcurve.operators.readiness import billing_period_completeness


def account_chargeback(usage: DataFrame) -> DataFrame:
    """One row for each billing period and account; the charged costs of a period add up to its amortized cost.

    A commitment's unused fee is split over accounts by the amortized cost of
    the usage that it covered in the same period. If it covered none, or the
    commitment is missing, the account on the unused row pays. The fact table is
    summed by period, account and commitment before any fee is split.
    """
    unused, amortized = F.col("cost_type") == vocab.UNUSED, F.col("amortized_cost")
    is_unused = F.coalesce(unused, F.lit(False))

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, amortized)), F.lit(0.0))

    parts = usage.groupBy(
        "billing_period", "account_id", F.when(value_present("commitment"), F.col("commitment")).alias("commitment")
    ).agg(
        F.coalesce(F.sum("on_demand_cost"), F.lit(0.0)).alias("on_demand_cost"),
        total(~is_unused).alias("direct_cost"),
        total(is_unused).alias("own_fee"),
        total(F.col("cost_type") == vocab.DISCOUNTED).alias("covered"),
    )
    of_commitment = Window.partitionBy("billing_period", "commitment")
    all_covered = F.sum("covered").over(of_commitment)
    shared = F.sum("own_fee").over(of_commitment) * F.col("covered") / all_covered
    named = parts.where("commitment IS NOT NULL").withColumn("unused_fee", F.when(all_covered > 0, shared).otherwise(F.col("own_fee")))
    unnamed = parts.where("commitment IS NULL").withColumn("unused_fee", F.col("own_fee"))

    accounts = named.unionByName(unnamed).groupBy("billing_period", "account_id").agg(
        *(F.sum(name).alias(name) for name in ("on_demand_cost", "direct_cost", "unused_fee"))
    ).withColumn("charged_cost", F.col("direct_cost") + F.col("unused_fee")).withColumn(
        "savings", F.col("on_demand_cost") - F.col("charged_cost")
    )
    status = billing_period_completeness(usage).select("billing_period", "is_complete")
    return accounts.join(status, "billing_period", "left").select(
        "billing_period", "account_id", "is_complete", "on_demand_cost", "direct_cost", "unused_fee", "charged_cost",
        "savings", safe_ratio("savings", "on_demand_cost").alias("effective_savings_rate"),
    )


ACCOUNT_CHARGEBACK_SQL = """
with rows as (
    select *, case when trim(commitment) not in ('', 'None') then commitment end as owner from cost_usage
), covered as (
    select billing_period, owner, account_id, sum(amortized_cost) as cost
    from rows where cost_type = 'Usage with Discount' and owner is not null group by all
), covered_all as (
    select billing_period, owner, sum(cost) as all_cost from covered group by all having sum(cost) > 0
), fees as (
    select billing_period, owner, account_id, sum(amortized_cost) as fee
    from rows where cost_type = 'Unused Commitment' group by all
), charged as (
    select billing_period, c.account_id, fee * cost / all_cost as fee
    from fees join covered_all using (billing_period, owner) join covered c using (billing_period, owner)
    union all
    select billing_period, account_id, fee from fees anti join covered_all using (billing_period, owner)
), lines as (
    select billing_period, account_id, on_demand_cost,
           case when cost_type is distinct from 'Unused Commitment' then amortized_cost else 0 end as direct, 0 as fee
    from rows
    union all
    select billing_period, account_id, 0, 0, fee from charged
), months as (
    select billing_period,
           coalesce(count(distinct date_trunc('hour', timestamp)) =
                    date_diff('hour', strptime(billing_period, '%Y-%m'),
                              strptime(billing_period, '%Y-%m') + interval 1 month), false) as is_complete
    from cost_usage group by billing_period
), accounts as (
    select billing_period, account_id, sum(on_demand_cost) as on_demand_cost, sum(direct) as direct_cost,
           sum(fee) as unused_fee, sum(direct) + sum(fee) as charged_cost
    from lines group by all
)
select billing_period, account_id, is_complete, on_demand_cost, direct_cost, unused_fee, charged_cost,
       on_demand_cost - charged_cost as savings,
       case when on_demand_cost > 0 then (on_demand_cost - charged_cost) / on_demand_cost end as effective_savings_rate
from accounts join months using (billing_period)
"""
