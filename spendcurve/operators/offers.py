"""Savings-plan offers side by side: every term and payment option in the price list.

The single-plan optimizer prices usage at one pinned offer.  Here each offer
of the instrument (1 or 3 years; no, partial or all upfront) gets its own
exact optimum over the same analysis window, so the report shows what a
longer term or more upfront payment buys.  The offers run as scopes of one
allocation job: the usage lines are joined to every offer's rate and each
(offer, hour) is filled highest discount first, as for analysis windows.
Rates of upfront offers are the effective hourly rates of the price list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.operators.basket import KEY, LINE_KEYS, basket_lines, folded, size_scopes
from spendcurve.operators.periods import PeriodWindow
from spendcurve.operators.pricing import size_checked

OFFER_COLUMNS = [
    "instrument_type",
    "term_months",
    "payment_option",
    "commitment_per_hour",
    "hours",
    "paid",
    "consumed",
    "waste",
    "gross_savings",
    "net_savings",
    "covered_on_demand",
    "eligible_on_demand",
    "coverage",
    "utilization",
    "savings_rate",
    "savings_rank",
]


def offer_prices(pricing: DataFrame, instrument_type: str = "compute_savings_plan") -> DataFrame:
    """One rate per price key, term and payment option of the instrument's plan offers.

    Spelling drift is folded; a key listed twice for one offer keeps the
    higher rate, so savings are never overstated.
    """
    return (
        pricing.where(
            (folded("instrument_type") == instrument_type)
            & (folded("offering_class") == "savings_plan")
            & F.col("price_list_key").isNotNull()
            & F.col("term_months").isNotNull()
            & F.col("payment_option").isNotNull()
            & F.col("rate").isNotNull()
        )
        .groupBy("price_list_key", "term_months", folded("payment_option").alias("payment_option"))
        .agg(F.max("rate").alias("rate"))
        .withColumn(KEY, F.concat_ws("/", F.col("term_months").cast("string"), F.col("payment_option")))
    )


def offer_rows(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage lines priced at every offer they have a rate for, in allocation columns."""
    tol = vocab.VALIDITY_TOLERANCE
    rate, od_rate, usage = F.col("rate"), F.col("on_demand_rate"), F.col("remaining_usage")
    priced = lines.join(prices, on="price_list_key", how="inner").where((rate >= 0) & (rate <= od_rate + tol))
    dc = usage * rate
    od = usage * od_rate
    return priced.select(
        KEY,
        *LINE_KEYS,
        "term_months",
        "payment_option",
        "rate",
        dc.alias("discounted_cost"),
        od.alias("on_demand_cost"),
        (od - dc).alias("gross_savings"),
        (od - dc).alias("real_gross"),
        (1 - rate / od_rate).alias("discount_pct"),
        "remaining_usage",
    )


def offer_comparison(
    usage: DataFrame, pricing: DataFrame, window: PeriodWindow, instrument_type: str = "compute_savings_plan"
) -> DataFrame:
    """Per offer of the instrument: its optimal hourly commitment and outcome, ranked by net savings."""
    prices = size_checked(offer_prices(pricing, instrument_type))
    rows = offer_rows(basket_lines(usage, list(window.periods)), prices)
    _, _, outcome = size_scopes(rows, window, positive_only=False)
    labels = prices.select(KEY, "term_months", "payment_option").distinct()
    # ``labels`` has one row per offer; so does ``outcome``, which makes the ranking window tiny.
    ranked = outcome.join(F.broadcast(labels), on=KEY).withColumn(
        "savings_rank", F.rank().over(Window.orderBy(F.desc("net_savings")))
    )
    return ranked.select(
        F.lit(instrument_type).alias("instrument_type"),
        F.col("term_months").cast("bigint").alias("term_months"),
        "payment_option",
        "commitment_per_hour",
        "hours",
        "paid",
        "consumed",
        "waste",
        "gross_savings",
        "net_savings",
        "covered_on_demand",
        "eligible_on_demand",
        "coverage",
        "utilization",
        F.when(F.col("eligible_on_demand") > 0, F.col("net_savings") / F.col("eligible_on_demand")).alias(
            "savings_rate"
        ),
        F.col("savings_rank").cast("int").alias("savings_rank"),
    )
