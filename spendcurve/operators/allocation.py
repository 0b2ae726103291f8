"""Hourly commitment allocation: fill order, evaluation, the exact savings curve.

Model.  In every hour a commitment of C $/h (sized in discounted dollars)
covers the hour's valid compute rows in fill order (highest discount first,
then larger discounted cost), the boundary row pro rata; what is left over is
paid but unused (waste).  Net savings are the covered gross savings minus the
waste.

Layout.  All tables carry ``window_label`` so several analysis windows run in
one job.  ``segments`` has one row per valid row with its interval
[lo, hi) of cumulative discounted cost in its hour; ``hours`` has one row per
hour of each window span, empty hours included.

Savings curve.  For a segment with slope s = gross / discounted_cost the
covered gross is s * (max(C - lo, 0) - max(C - hi, 0)); the consumed
commitment of an hour is C - max(C - T_h, 0).  So every measure is a sum of
``w * max(C - p, 0)`` terms over events (p, w), i.e. ``C * A(C) - B(C)`` with
A, B running sums of w and w*p over events with p <= C.  The sweep evaluates
that at every breakpoint with a distributed running sum (``prefix``), never
with a single-task window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.operators.prefix import running_totals
from spendcurve.operators.pricing import PRICED_CTES, window_ctes, with_ctes
from spendcurve.session import require_checkpoint_dir

KEY = "window_label"


@dataclass
class Allocation:
    """Fill-order segments and hour totals of one or more analysis windows."""

    segments: DataFrame
    hours: DataFrame
    spans: DataFrame

    def checkpoint(self) -> "Allocation":
        return Allocation(self.segments.checkpoint(), self.hours.checkpoint(), self.spans)


def _fill_order() -> list[Column]:
    return [F.desc_nulls_last("discount_pct"), F.desc("discounted_cost")]


def rows_in_spans(valid: DataFrame, spans: DataFrame) -> DataFrame:
    """Valid rows (carrying ``window_label``) whose hour lies inside their window span."""
    span = spans.select(KEY, "window_start", "window_end")
    # One row per window: bounded by the number of windows.
    return (
        valid.join(F.broadcast(span), on=KEY, how="inner")
        .where((F.col("hour") >= F.col("window_start")) & (F.col("hour") < F.col("window_end")))
        .select(
            KEY,
            "hour",
            "discount_pct",
            "discounted_cost",
            F.col("gross_savings_if_fully_covered").alias("gross_savings"),
            "on_demand_cost",
        )
    )


def fill_segments(rows: DataFrame) -> DataFrame:
    """Place every row in its hour's fill order, however many rows an hour has.

    Rows are range-partitioned on the fill order, so a large hour spreads over
    several chunks. The first row of a chunk starts from the total of the
    chunks before it. ``rows`` must come in the same order whenever a task
    reads them again, as checkpointed rows do.
    """
    require_checkpoint_dir(rows.sparkSession)
    order = [*_fill_order(), F.col("_row")]
    chunk = [KEY, "hour", "_chunk"]
    ranged = (
        rows.withColumn("_row", F.monotonically_increasing_id())  # tells copies of a row apart
        .repartitionByRange(KEY, "hour", *order)
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )
    inside = Window.partitionBy(*chunk).orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Added up in fill order too, so that an hour cut in two has the same sums as a whole one.
    totals = ranged.select(*chunk, F.sum("discounted_cost").over(running).alias("_hi")).groupBy(*chunk).agg(
        F.max("_hi").alias("_cost"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(KEY, "hour").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *chunk,
        F.coalesce(F.sum("_cost").over(earlier), F.lit(0.0)).alias("_cost_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
    )
    numbered = ranged.join(offsets, on=chunk).withColumn("_place", F.row_number().over(inside))
    cost = F.col("discounted_cost") + F.when(F.col("_place") == 1, F.col("_cost_before")).otherwise(0.0)
    return (
        numbered.withColumn("_added", cost)
        .withColumn("hi", F.sum("_added").over(running))
        .withColumn("lo", F.coalesce(F.lag("hi").over(inside), F.col("_cost_before")))
        .select(*rows.columns, (F.col("_rows_before") + F.col("_place")).cast("int").alias("position"), "lo", "hi")
    )


def build_allocation(valid: DataFrame, spans: DataFrame, spine: DataFrame) -> Allocation:
    """Segments and hour totals for valid rows carrying ``window_label``."""
    segments = fill_segments(rows_in_spans(valid, spans))
    totals = segments.groupBy(KEY, "hour").agg(
        F.max("hi").alias("eligible_discounted"),
        F.sum("on_demand_cost").alias("eligible_on_demand"),
        F.count(F.lit(1)).alias("valid_rows"),
    )
    hours = (
        spine.join(totals, on=[KEY, "hour"], how="left")
        .na.fill(0.0, ["eligible_discounted", "eligible_on_demand"])
        .na.fill(0, ["valid_rows"])
    )
    # The hour table is bounded by windows x hours of span.
    segments = segments.join(
        F.broadcast(totals.select(KEY, "hour", F.col("eligible_discounted").alias("hour_total"))),
        on=[KEY, "hour"],
    ).select(
        KEY,
        "hour",
        "position",
        "lo",
        "hi",
        "discount_pct",
        "discounted_cost",
        "gross_savings",
        "on_demand_cost",
        "hour_total",
    )
    return Allocation(segments=segments, hours=hours, spans=spans)


def covered_share(c: Column) -> Column:
    """Share of a segment covered by commitment ``c`` (zero-cost rows: 1 once reached)."""
    lo, hi, dc = F.col("lo"), F.col("hi"), F.col("discounted_cost")
    partial = F.least(F.greatest(c - lo, F.lit(0.0)), dc) / dc
    reached = (c > 0) & (hi <= c) & (F.col("hour_total") > 0)
    return F.when(dc > 0, partial).when(reached, F.lit(1.0)).otherwise(F.lit(0.0))


def evaluate_commitments(alloc: Allocation, candidates: DataFrame) -> DataFrame:
    """Outcome of each candidate commitment.

    ``candidates`` has ``window_label``, ``commitment_per_hour`` and any label
    columns; it holds a handful of rows per window, so each segment meets only
    its own window's few candidates.
    """
    labels = [c for c in candidates.columns if c not in (KEY, "commitment_per_hour")]
    cand = F.broadcast(candidates)
    c = F.col("commitment_per_hour")
    covered = (
        alloc.segments.join(cand, on=KEY)
        .withColumn("_share", covered_share(c))
        .groupBy(KEY, *labels, "commitment_per_hour")
        .agg(
            F.sum(F.col("_share") * F.col("gross_savings")).alias("gross_savings"),
            F.sum(F.col("_share") * F.col("on_demand_cost")).alias("covered_on_demand"),
        )
    )
    per_hour = (
        alloc.hours.join(cand, on=KEY)
        .groupBy(KEY, *labels, "commitment_per_hour")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("hours"),
            F.sum(F.least(c, F.col("eligible_discounted"))).alias("consumed"),
            F.sum("eligible_on_demand").alias("eligible_on_demand"),
        )
    )
    out = per_hour.join(covered, on=[KEY, *labels, "commitment_per_hour"], how="left").na.fill(
        0.0, ["gross_savings", "covered_on_demand"]
    )
    paid = c * F.col("hours")
    waste = paid - F.col("consumed")
    return out.select(
        KEY,
        *labels,
        "commitment_per_hour",
        "hours",
        paid.alias("paid"),
        "consumed",
        waste.alias("waste"),
        "gross_savings",
        (F.col("gross_savings") - waste).alias("net_savings"),
        "covered_on_demand",
        "eligible_on_demand",
        F.when(F.col("eligible_on_demand") > 0, F.col("covered_on_demand") / F.col("eligible_on_demand")).alias(
            "coverage"
        ),
        F.when(paid > 0, F.col("consumed") / paid).alias("utilization"),
    )


def hourly_summary(alloc: Allocation, commitments: DataFrame) -> DataFrame:
    """Per hour of each span at the given commitments.

    ``commitments`` has ``window_label``, ``commitment_per_hour`` and any label
    columns (for example a scenario); a few rows per window.
    """
    labels = [c for c in commitments.columns if c not in (KEY, "commitment_per_hour")]
    cand = F.broadcast(commitments.select(KEY, *labels, "commitment_per_hour"))
    c = F.col("commitment_per_hour")
    covered = (
        alloc.segments.join(cand, on=KEY)
        .withColumn("_share", covered_share(c))
        .groupBy(KEY, *labels, "hour")
        .agg(
            F.sum(F.col("_share") * F.col("gross_savings")).alias("gross_savings"),
            F.sum(F.col("_share") * F.col("on_demand_cost")).alias("covered_on_demand"),
        )
    )
    hours = (
        alloc.hours.join(cand, on=KEY)
        .join(covered, on=[KEY, *labels, "hour"], how="left")
        .na.fill(0.0, ["gross_savings", "covered_on_demand"])
    )
    consumed = F.least(c, F.col("eligible_discounted"))
    waste = c - consumed
    return hours.select(
        KEY,
        *labels,
        "hour",
        "commitment_per_hour",
        "eligible_on_demand",
        "eligible_discounted",
        "covered_on_demand",
        consumed.alias("consumed"),
        waste.alias("waste"),
        "gross_savings",
        (F.col("gross_savings") - waste).alias("net_savings"),
        F.when(c > 0, consumed / c).alias("utilization"),
        F.when(F.col("eligible_on_demand") > 0, F.col("covered_on_demand") / F.col("eligible_on_demand")).alias(
            "coverage"
        ),
    )


EVENT_VALUES = ["_s", "_sp", "_r", "_rp", "_t", "_tp", "_jg", "_jr", "_pt"]


def _events(alloc: Allocation, points: DataFrame | None) -> DataFrame:
    """Slope events of every segment and hour, and the points to evaluate.

    Segment with cost: +s/+r at lo, -s/-r at hi (s, r = gross and on-demand per
    discounted dollar).  Zero-cost segment in an hour with spend: a step of
    its gross and on-demand at hi.  Hour: +1 at its total (consumption stops
    growing).  Points: every hi and 0 (or the given candidates).
    """
    seg = alloc.segments
    dc = F.col("discounted_cost")
    s = F.col("gross_savings") / dc
    r = F.col("on_demand_cost") / dc
    zero = F.lit(0.0)

    def ev(p, s_, r_, t_, jg, jr, pt):
        return [p.alias("p"), s_.alias("_s"), r_.alias("_r"), t_.alias("_t"), jg.alias("_jg"), jr.alias("_jr"),
                pt.alias("_pt")]

    costly = seg.where(dc > 0)
    parts = [
        costly.select(KEY, *ev(F.col("lo"), s, r, zero, zero, zero, zero)),
        costly.select(KEY, *ev(F.col("hi"), -s, -r, zero, zero, zero, zero)),
        seg.where((dc == 0) & (F.col("hour_total") > 0)).select(
            KEY, *ev(F.col("hi"), zero, zero, zero, F.col("gross_savings"), F.col("on_demand_cost"), zero)
        ),
        alloc.hours.select(KEY, *ev(F.col("eligible_discounted"), zero, zero, F.lit(1.0), zero, zero, zero)),
    ]
    if points is None:
        parts.append(seg.select(KEY, *ev(F.col("hi"), zero, zero, zero, zero, zero, F.lit(1.0))))
        parts.append(alloc.spans.select(KEY, *ev(zero, zero, zero, zero, zero, zero, F.lit(1.0))))
    else:
        parts.append(points.select(KEY, *ev(F.col("commitment_per_hour").cast("double"), zero, zero, zero, zero,
                                           zero, F.lit(1.0))))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    # Equal positions merge here (map-side partial aggregation).
    return events.groupBy(KEY, "p").agg(
        F.sum("_s").alias("_s"),
        F.sum(F.col("_s") * F.col("p")).alias("_sp"),
        F.sum("_r").alias("_r"),
        F.sum(F.col("_r") * F.col("p")).alias("_rp"),
        F.sum("_t").alias("_t"),
        F.sum(F.col("_t") * F.col("p")).alias("_tp"),
        F.sum("_jg").alias("_jg"),
        F.sum("_jr").alias("_jr"),
        F.max("_pt").alias("_pt"),
    )


def sweep(alloc: Allocation, points: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """Exact measures at every breakpoint (or at the given candidate points).

    Output per (window_label, commitment_per_hour): paid, consumed, waste,
    gross_savings, net_savings, covered_on_demand, eligible_on_demand,
    coverage, utilization, slope_after.
    """
    events = _events(alloc, points).checkpoint()
    cum = running_totals(events, [KEY], "p", EVENT_VALUES, buckets=buckets)
    per_window = alloc.hours.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("_h"),
        F.sum("eligible_on_demand").alias("eligible_on_demand"),
    )
    c = F.col("p")
    h = F.col("_h")
    positive = c > 0
    gross = c * F.col("cum__s") - F.col("cum__sp") + F.when(positive, F.col("cum__jg")).otherwise(0.0)
    covered = c * F.col("cum__r") - F.col("cum__rp") + F.when(positive, F.col("cum__jr")).otherwise(0.0)
    consumed = h * c - (c * F.col("cum__t") - F.col("cum__tp"))
    paid = c * h
    # per_window has one row per window.
    out = cum.where(F.col("_pt") > 0).join(F.broadcast(per_window), on=KEY)
    out = out.select(
        KEY,
        c.alias("commitment_per_hour"),
        "_h",
        paid.alias("paid"),
        consumed.alias("consumed"),
        gross.alias("gross_savings"),
        covered.alias("covered_on_demand"),
        "eligible_on_demand",
        (F.col("cum__s") - F.col("cum__t")).alias("slope_after"),
    )
    waste = F.col("paid") - F.col("consumed")
    return out.select(
        KEY,
        "commitment_per_hour",
        F.col("_h").alias("hours"),
        "paid",
        "consumed",
        waste.alias("waste"),
        "gross_savings",
        (F.col("gross_savings") - waste).alias("net_savings"),
        "covered_on_demand",
        "eligible_on_demand",
        F.when(F.col("eligible_on_demand") > 0, F.col("covered_on_demand") / F.col("eligible_on_demand")).alias(
            "coverage"
        ),
        F.when(F.col("paid") > 0, F.col("consumed") / F.col("paid")).alias("utilization"),
        "slope_after",
    )


def optimum_of(curve: DataFrame, tolerance: float = vocab.OPTIMUM_TOLERANCE) -> DataFrame:
    """Per window, the smallest breakpoint whose net savings is within tolerance of the maximum."""
    best = curve.groupBy(KEY).agg(F.max("net_savings").alias("_best"))
    # ``best`` has one row per window.
    return (
        curve.join(F.broadcast(best), on=KEY)
        .where(F.col("net_savings") >= F.col("_best") - tolerance)
        .groupBy(KEY)
        .agg(F.min("commitment_per_hour").alias("commitment_per_hour"))
    )


def savings_curve(curve: DataFrame, tolerance: float = vocab.OPTIMUM_TOLERANCE) -> DataFrame:
    """Breakpoints with net savings, slope after, and the optimum flag."""
    opt = optimum_of(curve, tolerance).withColumnRenamed("commitment_per_hour", "_opt")
    return curve.join(F.broadcast(opt), on=KEY).select(
        KEY,
        "commitment_per_hour",
        "net_savings",
        "slope_after",
        (F.col("commitment_per_hour") == F.col("_opt")).alias("is_optimum"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the last 3 complete periods.  The curve is a
# brute force: every breakpoint evaluated against every segment.
# ---------------------------------------------------------------------------

SEGMENT_CTES = [
    """seg0 as (
  select v.hour, v.discount_pct, v.discounted_cost as dc, v.gross_savings_if_fully_covered as g,
         v.on_demand_cost as od,
         row_number() over w as position,
         sum(v.discounted_cost) over (w rows between unbounded preceding and current row) as hi
  from valid v, span
  where v.hour >= span.window_start and v.hour < span.window_end
  window w as (partition by v.hour order by v.discount_pct desc nulls last, v.discounted_cost desc))""",
    """seg as (
  select *, coalesce(lag(hi) over (partition by hour order by hi, position), 0) as lo from seg0)""",
    "hour_tot as (select hour, max(hi) as total, sum(od) as eod from seg group by hour)",
    "seg_t as (select seg.*, hour_tot.total from seg join hour_tot using (hour))",
]

CURVE_CTES = [
    "pts as (select distinct hi as c from seg union select 0.0 as c)",
    """gross as (
  select pts.c,
         sum(case when s.dc > 0 then least(greatest(pts.c - s.lo, 0), s.dc) / s.dc * s.g
                  when pts.c > 0 and s.hi <= pts.c and s.total > 0 then s.g else 0 end) as gross,
         sum(case when s.dc > 0 then least(greatest(pts.c - s.lo, 0), s.dc) / s.dc * s.od
                  when pts.c > 0 and s.hi <= pts.c and s.total > 0 then s.od else 0 end) as covered,
         sum(case when s.dc > 0 and s.lo <= pts.c and pts.c < s.hi then s.g / s.dc else 0 end) as active_slope
  from pts, seg_t s group by pts.c)""",
    """cons as (
  select pts.c, sum(least(pts.c, h.total)) as consumed,
         count(*) filter (where h.total > pts.c) as open_hours
  from pts, hour_tot h group by pts.c)""",
    """curve as (
  select g.c as commitment_per_hour, span.hours, g.c * span.hours as paid, cons.consumed,
         g.c * span.hours - cons.consumed as waste, g.gross as gross_savings,
         g.gross - (g.c * span.hours - cons.consumed) as net_savings,
         g.covered as covered_on_demand, (select sum(od) from seg) as eligible_on_demand,
         g.active_slope - (span.hours - cons.open_hours) as slope_after
  from gross g join cons using (c), span)""",
    """optimum as (
  select min(commitment_per_hour) as c from curve
  where net_savings >= (select max(net_savings) from curve) - 1e-9)""",
]

_ALLOC = [*window_ctes(), *PRICED_CTES, *SEGMENT_CTES]

ALLOCATION_SEGMENTS_SQL = with_ctes(*_ALLOC) + """
select hour, position, lo, hi, dc as discounted_cost, g as gross_savings_if_fully_covered,
       od as on_demand_cost
from seg
"""

SAVINGS_CURVE_SQL = with_ctes(*_ALLOC, *CURVE_CTES) + """
select commitment_per_hour, net_savings, slope_after,
       commitment_per_hour = (select c from optimum) as is_optimum
from curve order by commitment_per_hour
"""

COMMITMENT_FRONTIER_SQL = with_ctes(*_ALLOC, *CURVE_CTES) + """
select commitment_per_hour, paid, consumed, waste, gross_savings, net_savings, covered_on_demand,
       eligible_on_demand,
       case when eligible_on_demand > 0 then covered_on_demand / eligible_on_demand end as coverage,
       case when paid > 0 then consumed / paid end as utilization
from (select *, row_number() over (partition by round(commitment_per_hour, 9)
                                   order by commitment_per_hour) as k from curve)
where k = 1
order by commitment_per_hour
"""

EVALUATE_AT_OPTIMUM_SQL = with_ctes(*_ALLOC, *CURVE_CTES) + """
select commitment_per_hour, hours, paid, consumed, waste, gross_savings, net_savings,
       covered_on_demand, eligible_on_demand,
       case when eligible_on_demand > 0 then covered_on_demand / eligible_on_demand end as coverage,
       case when paid > 0 then consumed / paid end as utilization
from curve where commitment_per_hour = (select c from optimum)
"""

HOURLY_SUMMARY_SQL = with_ctes(*_ALLOC, *CURVE_CTES) + """
, spine as (select unnest(generate_series(window_start, window_end - interval 1 hour, interval 1 hour)) as hour from span)
, cov as (
  select s.hour,
         sum(case when s.dc > 0 then least(greatest(o.c - s.lo, 0), s.dc) / s.dc * s.g
                  when o.c > 0 and s.hi <= o.c and s.total > 0 then s.g else 0 end) as gross,
         sum(case when s.dc > 0 then least(greatest(o.c - s.lo, 0), s.dc) / s.dc * s.od
                  when o.c > 0 and s.hi <= o.c and s.total > 0 then s.od else 0 end) as covered
  from seg_t s, optimum o group by s.hour)
select spine.hour, coalesce(h.eod, 0) as eligible_on_demand, coalesce(h.total, 0) as eligible_discounted,
       coalesce(cov.covered, 0) as covered_on_demand,
       least(o.c, coalesce(h.total, 0)) as consumed,
       o.c - least(o.c, coalesce(h.total, 0)) as waste,
       coalesce(cov.gross, 0) as gross_savings,
       coalesce(cov.gross, 0) - (o.c - least(o.c, coalesce(h.total, 0))) as net_savings,
       case when o.c > 0 then least(o.c, coalesce(h.total, 0)) / o.c end as utilization,
       case when coalesce(h.eod, 0) > 0 then coalesce(cov.covered, 0) / h.eod end as coverage
from spine cross join optimum o
left join hour_tot h on h.hour = spine.hour
left join cov on cov.hour = spine.hour
"""

OPTIMAL_COMMITMENT_SQL = with_ctes(*_ALLOC, *CURVE_CTES) + """
select (select min(billing_period) from window_periods) as first_period,
       (select max(billing_period) from window_periods) as last_period,
       hours, commitment_per_hour, net_savings,
       case when eligible_on_demand > 0 then covered_on_demand / eligible_on_demand end as coverage,
       case when paid > 0 then consumed / paid end as utilization
from curve where commitment_per_hour = (select c from optimum)
"""
