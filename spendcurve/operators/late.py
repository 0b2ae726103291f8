"""Late deliveries: merge restated, re-sent and new cost lines into the cost table.

A usage line is identified by its hour, account, product, usage type,
instance type, price key, commitment key, commitment and cost type, NULLs
equal to NULLs.  For each identity present in the late table, its rows with
the greatest ``delivered_at`` replace every cost row of that identity.

The latest delivery per identity is a grouped ``max`` (partially aggregated,
so a hot identity collapses map-side) joined back with null-safe equality;
no per-identity window holds a whole group in one task.

Few cost rows have a late row. A small broadcast table of hashed identities
tells most of the others apart, so that only the rest is shuffled and compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.functions.columns import hour_of, hours_between
from spendcurve.operators.readiness import billing_period_completeness
from spendcurve.session import require_checkpoint_dir

IDENTITY = (
    "timestamp",
    "account_id",
    "product_code",
    "usage_type",
    "instance_type",
    "price_list_key",
    "commitment_key",
    "commitment",
    "cost_type",
)
LATE_DAY_HOURS = 24.0
# Identities are hashed to so many words of 64 bits, which bounds the broadcast table for any number of late rows.
HASH_WORDS = 1 << 20


def _null_safe(left: DataFrame, right: DataFrame, columns) -> F.Column:
    return reduce(lambda acc, c: acc & left[c].eqNullSafe(right[c]), columns[1:], left[columns[0]].eqNullSafe(right[columns[0]]))


def with_late_mark(usage: DataFrame, late: DataFrame) -> DataFrame:
    """Add ``may_be_late``: true for each cost row whose identity has a late row, and for few others."""
    digest = F.xxhash64(*IDENTITY)
    word, bit = F.pmod(digest, F.lit(HASH_WORDS)).alias("_word"), F.shiftrightunsigned(digest, 58).cast("int")
    marks = late.select(word, F.expr("1L").alias("_one"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits")
    )
    marked = usage.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    return marked.withColumn("may_be_late", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def possibly_late(usage: DataFrame, late: DataFrame) -> DataFrame:
    """The cost rows whose identity has a late row, and few others."""
    return with_late_mark(usage, late).where("may_be_late").drop("may_be_late")


def latest_deliveries(late: DataFrame) -> DataFrame:
    """Per identity, its late rows with the greatest delivered_at, exact repeats once."""
    newest = late.groupBy(*IDENTITY).agg(F.max("delivered_at").alias("_newest"))
    cols = list(IDENTITY)
    cond = _null_safe(late, newest, cols) & (late["delivered_at"] == newest["_newest"])
    chosen = late.join(newest, cond, "left_semi")
    return chosen.dropDuplicates(list(vocab.USAGE_COLUMNS) + ["delivered_at"])


def late_usage_upsert(usage: DataFrame, late: DataFrame) -> DataFrame:
    """Cost rows with each late-delivered identity replaced by its latest delivery."""
    chosen = latest_deliveries(late)
    identities = late.select(*IDENTITY).dropDuplicates()
    cols = list(IDENTITY)
    untouched = with_late_mark(usage, late).where("NOT may_be_late")
    compared = possibly_late(usage, late)
    kept = compared.join(identities, _null_safe(compared, identities, cols), "left_anti")
    return reduce(DataFrame.unionByName, (rows.select(*vocab.USAGE_COLUMNS) for rows in (untouched, kept, chosen)))


def affected_periods(usage: DataFrame, late: DataFrame) -> DataFrame:
    """Billing periods whose rows change when the late table is merged."""
    identities = late.select(*IDENTITY).dropDuplicates()
    cols = list(IDENTITY)
    usage = possibly_late(usage, late)
    replaced = usage.join(identities, _null_safe(usage, identities, cols), "left_semi").select("billing_period")
    return replaced.unionByName(late.select("billing_period")).distinct()


def late_arrival_profile(usage: DataFrame, late: DataFrame) -> DataFrame:
    """Per billing period and kind (new / restated / resent): counts and delays of late rows."""
    full = list(vocab.USAGE_COLUMNS)
    ident = list(IDENTITY)
    usage = possibly_late(usage, late)
    resent = late.join(usage, _null_safe(late, usage, full), "left_semi").withColumn("kind", F.lit("resent"))
    others = late.join(usage, _null_safe(late, usage, full), "left_anti")
    restated = others.join(usage, _null_safe(others, usage, ident), "left_semi").withColumn("kind", F.lit("restated"))
    new = others.join(usage, _null_safe(others, usage, ident), "left_anti").withColumn("kind", F.lit("new"))
    rows = resent.unionByName(restated).unionByName(new)
    delay = hours_between("timestamp", "delivered_at")
    return rows.groupBy("billing_period", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
        F.count_if(delay > LATE_DAY_HOURS).cast("bigint").alias("delivered_over_24h"),
    )


def late_restatement_impact(usage: DataFrame, late: DataFrame) -> DataFrame:
    """Monthly cost and completeness before and after merging the late deliveries.

    Both tables are read once, for sums by hour, from which all else follows.
    """
    require_checkpoint_dir(usage.sparkSession)
    merged = late_usage_upsert(usage, late)

    def sums(df: DataFrame, tag: str) -> DataFrame:
        hourly = df.groupBy("billing_period", hour_of("timestamp").alias("timestamp")).agg(
            F.sum("on_demand_cost").alias("on_demand_cost"), F.sum("amortized_cost").alias("amortized_cost")
        ).checkpoint()
        totals = hourly.groupBy("billing_period").agg(
            F.sum("on_demand_cost").alias(f"on_demand_{tag}"), F.sum("amortized_cost").alias(f"amortized_{tag}")
        )
        complete = billing_period_completeness(hourly).select(
            "billing_period",
            F.col("observed_hours").alias(f"observed_hours_{tag}"),
            F.col("is_complete").alias(f"_complete_{tag}"),
        )
        return totals.join(complete, on="billing_period", how="full")

    joined = sums(usage, "before").join(sums(merged, "after"), on="billing_period", how="full")
    return joined.select(
        "billing_period",
        F.coalesce("on_demand_before", F.lit(0.0)).alias("on_demand_before"),
        F.coalesce("on_demand_after", F.lit(0.0)).alias("on_demand_after"),
        F.coalesce("amortized_before", F.lit(0.0)).alias("amortized_before"),
        F.coalesce("amortized_after", F.lit(0.0)).alias("amortized_after"),
        F.coalesce("observed_hours_before", F.lit(0)).cast("bigint").alias("observed_hours_before"),
        F.coalesce("observed_hours_after", F.lit(0)).cast("bigint").alias("observed_hours_after"),
        (~F.coalesce("_complete_before", F.lit(False)) & F.coalesce("_complete_after", F.lit(False))).alias(
            "became_complete"
        ),
    )


def current_hourly(lines: DataFrame) -> DataFrame:
    """Hourly count and cost sums per cost type over the given line rows."""
    return lines.groupBy(hour_of("timestamp").alias("hour"), "cost_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum("on_demand_cost").alias("on_demand_cost"),
        F.sum("amortized_cost").alias("amortized_cost"),
    )


_IDENT_SQL = ", ".join(IDENTITY)
_FULL_SQL = ", ".join(vocab.USAGE_COLUMNS)

LATEST_DELIVERIES_SQL = f"""
select distinct {_FULL_SQL}, delivered_at from (
  select *, max(delivered_at) over (partition by {_IDENT_SQL}) as newest from cost_usage_late)
where delivered_at = newest
"""

LATE_USAGE_UPSERT_SQL = f"""
select {_FULL_SQL} from cost_usage u
where not exists (select 1 from cost_usage_late l where
  {' and '.join(f'l.{c} is not distinct from u.{c}' for c in IDENTITY)})
union all
select {_FULL_SQL} from ({LATEST_DELIVERIES_SQL})
"""

LATE_USAGE_STREAM_HOURLY_SQL = f"""
select date_trunc('hour', timestamp) as hour, cost_type, count(*) as line_count,
       sum(on_demand_cost) as on_demand_cost, sum(amortized_cost) as amortized_cost
from ({LATEST_DELIVERIES_SQL}) group by all
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
with k as (
  select l.*, case
    when exists (select 1 from cost_usage u where {' and '.join(f'l.{c} is not distinct from u.{c}' for c in vocab.USAGE_COLUMNS)}) then 'resent'
    when exists (select 1 from cost_usage u where {' and '.join(f'l.{c} is not distinct from u.{c}' for c in IDENTITY)}) then 'restated'
    else 'new' end as kind
  from cost_usage_late l)
select billing_period, kind, count(*) as late_rows,
       max(epoch_us(delivered_at) - epoch_us(timestamp)) / 3.6e9 as max_delay_hours,
       count(*) filter (where (epoch_us(delivered_at) - epoch_us(timestamp)) / 3.6e9 > 24) as delivered_over_24h
from k group by billing_period, kind
"""
