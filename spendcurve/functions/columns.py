"""Reusable column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcurve.functions import vocab


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: str | Column) -> Column:
    """Timestamp truncated to the start of its hour; the session's time zone plays no part."""
    local = col(ts).cast("timestamp_ntz")
    return local - F.make_dt_interval(
        F.lit(0), F.lit(0), F.date_part(F.lit("MINUTE"), local), F.date_part(F.lit("SECOND"), local)
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from one timestamp without time zone to another, as a double."""
    return (col(end) - col(start)).cast("interval second").cast("decimal(20,6)").cast("double") / 3600


def is_finite(c: str | Column) -> Column:
    """True for ordinary numbers; NULL stays NULL (as SQL isfinite)."""
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def is_non_finite(c: str | Column) -> Column:
    """NaN or +-infinity; NULL never counts."""
    return F.coalesce(~is_finite(c), F.lit(False))


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is not positive."""
    d = col(denominator)
    return F.when(d > 0, col(numerator) / d)


def nonzero_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    d = col(denominator)
    return F.when(d != 0, col(numerator) / d)


def value_present(c: str | Column) -> Column:
    """Not NULL and, trimmed, neither empty nor the literal text 'None'."""
    x = col(c)
    return x.isNotNull() & ~F.trim(x).isin("", "None")


def commitment_prefix(c: str | Column = "commitment_key") -> Column:
    """Collapsed scope of a commitment key.

    'None' for absent keys; the three savings-plan scopes collapse to their
    prefix; any other key keeps its first two '#'-separated parts.
    """
    key = col(c)
    parts = F.split(key, "#", -1)
    expr = F.when(~value_present(key), F.lit("None"))
    for prefix in vocab.COLLAPSED_PLAN_PREFIXES:
        expr = expr.when(key.startswith(prefix), F.lit(prefix))
    two_parts = F.concat(
        F.coalesce(F.get(parts, 0), F.lit("")), F.lit("#"), F.coalesce(F.get(parts, 1), F.lit(""))
    )
    return expr.otherwise(two_parts)


def is_compute_scope(c: str | Column = "commitment_key") -> Column:
    """Commitment key in the compute savings-plan scope (case-sensitive prefix)."""
    return col(c).startswith(vocab.COMPUTE_SCOPE)


def instrument_family(
    cost_type: str | Column = "cost_type",
    key: str | Column = "commitment_key",
    commitment: str | Column = "commitment",
) -> Column:
    """Instrument family of a cost row; the first matching rule wins."""
    ct, k, cm = col(cost_type), col(key), col(commitment)
    return (
        F.when(ct == vocab.SPOT, F.lit(vocab.FAMILY_SPOT))
        .when(ct == vocab.ON_DEMAND, F.lit(vocab.FAMILY_ON_DEMAND))
        .when(k.startswith("AWS#Compute"), F.lit(vocab.FAMILY_COMPUTE_SP))
        .when(k.startswith("AWS#Database"), F.lit(vocab.FAMILY_DATABASE_SP))
        .when(k.startswith("AWS#Sagemaker"), F.lit(vocab.FAMILY_SAGEMAKER_SP))
        .when(cm.isNotNull(), F.lit(vocab.FAMILY_RESERVED))
        .when(k.isNull(), F.lit(vocab.FAMILY_NOT_ELIGIBLE))
        .otherwise(F.lit(vocab.FAMILY_ELIGIBLE_UNCOVERED))
    )


def commitment_kind(c: str | Column = "commitment") -> Column:
    """savings_plan / reserved_instance / other from the commitment identifier."""
    x = col(c)
    return (
        F.when(x.contains(":savingsplan/"), F.lit("savings_plan"))
        .when(x.contains(":ri:"), F.lit("reserved_instance"))
        .otherwise(F.lit("other"))
    )


def period_start(period: str | Column = "billing_period") -> Column:
    """First instant of a 'YYYY-MM' period (NULL when the text is not a month)."""
    return F.try_to_timestamp(F.concat(col(period), F.lit("-01")), F.lit("yyyy-MM-dd")).cast(
        "timestamp_ntz"
    )


def hours_in_period(period: str | Column = "billing_period") -> Column:
    """Calendar hours of a 'YYYY-MM' period (672, 696, 720 or 744)."""
    start = period_start(period)
    return F.timestamp_diff("HOUR", start, F.timestamp_add("MONTH", F.lit(1), start))


def month_of(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(col(ts), "yyyy-MM")
