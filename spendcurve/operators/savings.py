"""Effective savings decomposition over complete billing periods.

List (on-demand) cost minus amortized cost is split into commitment savings
(discounted usage), Spot savings, unused-commitment waste (added back) and
the remainder ("other").  All tables are conditional sums over the rows of
complete periods; the period filter is an IN list that reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.functions.columns import instrument_family, safe_ratio
from spendcurve.operators.periods import complete_periods


def complete_rows(usage: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Rows of complete billing periods (periods collected once: one per month)."""
    periods = complete_periods(usage) if periods is None else periods
    return usage.where(F.col("billing_period").isin(list(periods)))


def _components() -> list[Column]:
    ct = F.col("cost_type")
    diff = F.col("on_demand_cost") - F.col("amortized_cost")
    family = instrument_family()
    return [
        F.sum("on_demand_cost").alias("on_demand_cost"),
        F.sum("amortized_cost").alias("amortized_cost"),
        F.coalesce(F.sum(F.when((ct == vocab.DISCOUNTED) & (family != vocab.FAMILY_SPOT), diff)), F.lit(0.0)).alias(
            "commitment_savings"
        ),
        F.coalesce(F.sum(F.when(ct == vocab.SPOT, diff)), F.lit(0.0)).alias("spot_savings"),
        F.coalesce(F.sum(F.when(ct == vocab.UNUSED, F.col("amortized_cost"))), F.lit(0.0)).alias(
            "unused_commitment_waste"
        ),
    ]


def _bridge(df: DataFrame, keys: list[str]) -> DataFrame:
    savings = F.col("on_demand_cost") - F.col("amortized_cost")
    return df.select(
        *keys,
        "on_demand_cost",
        "amortized_cost",
        savings.alias("savings"),
        safe_ratio(savings, "on_demand_cost").alias("effective_savings_rate"),
        "commitment_savings",
        "spot_savings",
        "unused_commitment_waste",
        (savings - F.col("commitment_savings") - F.col("spot_savings") + F.col("unused_commitment_waste")).alias(
            "other_savings"
        ),
    )


def monthly_savings(rows: DataFrame) -> DataFrame:
    """The cost bridge per billing period (input: rows of complete periods)."""
    return _bridge(rows.groupBy("billing_period").agg(*_components()), ["billing_period"])


def effective_savings_headline(rows: DataFrame, periods: list[str]) -> DataFrame:
    """One row over all complete periods, with the number of periods."""
    return _bridge(rows.agg(*_components()), []).withColumn(
        "complete_periods", F.lit(len(periods)).cast("bigint")
    )


def _by(rows: DataFrame, keys: list[str]) -> DataFrame:
    savings = F.col("on_demand_cost") - F.col("amortized_cost")
    grouped = rows.groupBy(*keys).agg(
        F.sum("on_demand_cost").alias("on_demand_cost"), F.sum("amortized_cost").alias("amortized_cost")
    )
    return grouped.select(
        *keys,
        "on_demand_cost",
        "amortized_cost",
        savings.alias("savings"),
        safe_ratio(savings, "on_demand_cost").alias("effective_savings_rate"),
    )


def savings_by_service(rows: DataFrame) -> DataFrame:
    return _by(rows, ["product_code"])


def savings_by_cost_type(rows: DataFrame) -> DataFrame:
    return _by(rows, ["cost_type"])


def savings_by_commitment(rows: DataFrame) -> DataFrame:
    labelled = rows.withColumn("commitment_label", F.coalesce("commitment", F.lit("No Commitment")))
    return _by(labelled, ["commitment_label", "commitment_key", "cost_type"])


def savings_by_instrument_detail(rows: DataFrame) -> DataFrame:
    return _by(rows.withColumn("instrument_family", instrument_family()), ["billing_period", "instrument_family", "cost_type"])


def savings_by_instrument(rows: DataFrame) -> DataFrame:
    """Per instrument family: realized commitment savings, spot savings, waste, net."""
    ct = F.col("cost_type")
    diff = F.col("on_demand_cost") - F.col("amortized_cost")
    grouped = rows.groupBy(instrument_family().alias("instrument_family")).agg(
        F.sum("on_demand_cost").alias("on_demand_cost"),
        F.sum("amortized_cost").alias("amortized_cost"),
        F.coalesce(F.sum(F.when(ct == vocab.DISCOUNTED, diff)), F.lit(0.0)).alias("commitment_realized_savings"),
        F.coalesce(F.sum(F.when(ct == vocab.SPOT, diff)), F.lit(0.0)).alias("spot_savings"),
        F.coalesce(F.sum(F.when(ct == vocab.UNUSED, F.col("amortized_cost"))), F.lit(0.0)).alias("waste"),
    )
    net = F.col("on_demand_cost") - F.col("amortized_cost")
    return grouped.select(
        "instrument_family",
        "on_demand_cost",
        "amortized_cost",
        "commitment_realized_savings",
        "spot_savings",
        "waste",
        net.alias("net_savings"),
        safe_ratio(net, "on_demand_cost").alias("net_effective_savings_rate"),
    )


def bridge_reconciliation(monthly: DataFrame, tolerance: float = vocab.RECONCILIATION_TOLERANCE) -> DataFrame:
    """Per month: does amortized = od - commitment - spot + waste - other hold?"""
    rebuilt = (
        F.col("on_demand_cost")
        - F.col("commitment_savings")
        - F.col("spot_savings")
        + F.col("unused_commitment_waste")
        - F.col("other_savings")
    )
    gap = F.abs(F.col("amortized_cost") - rebuilt)
    return monthly.select(
        "billing_period",
        "amortized_cost",
        rebuilt.alias("reconstructed_amortized"),
        gap.alias("gap"),
        (gap <= tolerance).alias("passes"),
    )


def _top(df: DataFrame, driver: str, name: str, value: str, k: int) -> DataFrame:
    # Inputs are per-family / per-service aggregates (bounded by the category count).
    order = Window.orderBy(F.desc("value"), F.asc_nulls_last("name"))
    return (
        df.where(F.col(value) > 0)
        .select(F.col(name).alias("name"), F.col(value).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.lit(driver).alias("driver"), F.col("rank").cast("int"), "name", "value")
    )


def savings_drivers(rows: DataFrame) -> DataFrame:
    """Leading families by realized savings and waste, top services, top spot family."""
    families = savings_by_instrument(rows)
    services = savings_by_service(rows)
    parts = [
        _top(families, "instrument_savings", "instrument_family", "commitment_realized_savings", 3),
        _top(families, "waste", "instrument_family", "waste", 3),
        _top(services, "service", "product_code", "savings", 3),
        _top(families, "spot", "instrument_family", "spot_savings", 1),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXTREMES = (
    ("max_savings_rate", "effective_savings_rate", True),
    ("min_savings_rate", "effective_savings_rate", False),
    ("max_waste", "unused_commitment_waste", True),
    ("max_spot_savings", "spot_savings", True),
    ("max_commitment_savings", "commitment_savings", True),
)


def monthly_extremes(monthly: DataFrame) -> DataFrame:
    """Months holding the extreme rate, waste, spot and commitment savings (earliest on ties)."""
    out = None
    for measure, column, largest in EXTREMES:
        order = F.desc(column) if largest else F.asc(column)
        # ``monthly`` has one row per complete period.
        part = (
            monthly.where(F.col(column).isNotNull())
            .withColumn("_r", F.row_number().over(Window.orderBy(order, F.asc("billing_period"))))
            .where("_r = 1")
            .select(F.lit(measure).alias("measure"), "billing_period", F.col(column).alias("value"))
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
COMPLETE_ROWS_CTES = [
    """per_hour as (
  select billing_period, date_trunc('hour', timestamp) as h from cost_usage group by all)""",
    """complete_periods as (
  select billing_period from per_hour where billing_period is not null group by billing_period
  having count(*) = date_diff('hour', strptime(billing_period, '%Y-%m'),
                              strptime(billing_period, '%Y-%m') + interval 1 month))""",
    """cr as (
  select *, case when cost_type = 'Spot Usage' then 'Spot (non-commitment cost)'
                 when cost_type = 'On Demand Usage' then 'On Demand / No Commitment'
                 when starts_with(commitment_key, 'AWS#Compute') then 'Compute Savings Plan'
                 when starts_with(commitment_key, 'AWS#Database') then 'Database Savings Plan'
                 when starts_with(commitment_key, 'AWS#Sagemaker') then 'SageMaker Savings Plan'
                 when commitment is not null then 'Reserved Instance'
                 when commitment_key is null then 'Not Commitment-Eligible'
                 else 'Commitment-Eligible Uncovered' end as instrument_family
  from cost_usage where billing_period in (select billing_period from complete_periods))""",
]


def _sql(body: str) -> str:
    return "with " + ",\n".join(COMPLETE_ROWS_CTES) + "\n" + body


_COMPONENTS_SQL = """sum(on_demand_cost) as on_demand_cost, sum(amortized_cost) as amortized_cost,
  coalesce(sum(on_demand_cost - amortized_cost) filter (where cost_type = 'Usage with Discount'
           and instrument_family <> 'Spot (non-commitment cost)'), 0) as commitment_savings,
  coalesce(sum(on_demand_cost - amortized_cost) filter (where cost_type = 'Spot Usage'), 0) as spot_savings,
  coalesce(sum(amortized_cost) filter (where cost_type = 'Unused Commitment'), 0) as unused_commitment_waste"""

_BRIDGE_SQL = """on_demand_cost, amortized_cost, on_demand_cost - amortized_cost as savings,
  case when on_demand_cost > 0 then (on_demand_cost - amortized_cost) / on_demand_cost end as effective_savings_rate,
  commitment_savings, spot_savings, unused_commitment_waste,
  (on_demand_cost - amortized_cost) - commitment_savings - spot_savings + unused_commitment_waste as other_savings"""

EFFECTIVE_SAVINGS_REPORT_SQL = _sql(
    f"select billing_period, {_BRIDGE_SQL} from (select billing_period, {_COMPONENTS_SQL} from cr group by billing_period)"
)
EFFECTIVE_SAVINGS_HEADLINE_SQL = _sql(
    f"select {_BRIDGE_SQL}, (select count(*) from complete_periods) as complete_periods "
    f"from (select {_COMPONENTS_SQL} from cr)"
)


def _by_sql(keys: str) -> str:
    return _sql(
        f"""select {keys}, sum(on_demand_cost) as on_demand_cost, sum(amortized_cost) as amortized_cost,
  sum(on_demand_cost) - sum(amortized_cost) as savings,
  case when sum(on_demand_cost) > 0 then (sum(on_demand_cost) - sum(amortized_cost)) / sum(on_demand_cost) end
    as effective_savings_rate
from (select *, coalesce(commitment, 'No Commitment') as commitment_label from cr) group by {keys}"""
    )


SAVINGS_BY_SERVICE_SQL = _by_sql("product_code")
SAVINGS_BY_COST_TYPE_SQL = _by_sql("cost_type")
SAVINGS_BY_COMMITMENT_SQL = _by_sql("commitment_label, commitment_key, cost_type")
SAVINGS_BY_INSTRUMENT_DETAIL_SQL = _by_sql("billing_period, instrument_family, cost_type")
SAVINGS_BY_INSTRUMENT_SQL = _sql(
    """select instrument_family, sum(on_demand_cost) as on_demand_cost, sum(amortized_cost) as amortized_cost,
  coalesce(sum(on_demand_cost - amortized_cost) filter (where cost_type = 'Usage with Discount'), 0)
    as commitment_realized_savings,
  coalesce(sum(on_demand_cost - amortized_cost) filter (where cost_type = 'Spot Usage'), 0) as spot_savings,
  coalesce(sum(amortized_cost) filter (where cost_type = 'Unused Commitment'), 0) as waste,
  sum(on_demand_cost) - sum(amortized_cost) as net_savings,
  case when sum(on_demand_cost) > 0 then (sum(on_demand_cost) - sum(amortized_cost)) / sum(on_demand_cost) end
    as net_effective_savings_rate
from cr group by instrument_family"""
)
BRIDGE_RECONCILIATION_SQL = _sql(
    f"""select billing_period, amortized_cost,
  on_demand_cost - commitment_savings - spot_savings + unused_commitment_waste - other_savings as reconstructed_amortized,
  abs(amortized_cost - (on_demand_cost - commitment_savings - spot_savings + unused_commitment_waste - other_savings)) as gap,
  abs(amortized_cost - (on_demand_cost - commitment_savings - spot_savings + unused_commitment_waste - other_savings)) <= 1e-6 as passes
from (select billing_period, {_BRIDGE_SQL} from (select billing_period, {_COMPONENTS_SQL} from cr group by billing_period))"""
)
