"""Billing-period windows: which complete months an analysis runs over.

Periods are few (one per month), so the window choice collects the
completeness table (one row per billing period) to the driver; everything
row-scaled stays distributed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcurve.operators.readiness import billing_period_completeness

TRAILING_MONTHS = (1, 2, 3, 6)
ANCHORED_LENGTH = 3
SINGLE_WINDOW = "analysis"


@dataclass(frozen=True)
class PeriodWindow:
    """A set of billing periods and the hour span they define."""

    label: str
    periods: tuple[str, ...]
    window_type: str = "analysis"
    partial: tuple[str, ...] = field(default=())
    excluded: tuple[str, ...] = field(default=())

    @property
    def start(self) -> datetime:
        return datetime.strptime(self.periods[0] + "-01", "%Y-%m-%d")

    @property
    def end(self) -> datetime:
        last = datetime.strptime(self.periods[-1] + "-01", "%Y-%m-%d")
        year, month = (last.year + 1, 1) if last.month == 12 else (last.year, last.month + 1)
        return datetime(year, month, 1)

    @property
    def hours(self) -> int:
        return int((self.end - self.start).total_seconds() // 3600)


def period_status(usage: DataFrame) -> list[tuple[str, bool]]:
    """(billing_period, is_complete) ascending; one row per month, so small."""
    rows = (
        billing_period_completeness(usage)
        .where(F.col("billing_period").isNotNull())
        .select("billing_period", "is_complete")
        .collect()
    )
    return sorted((r["billing_period"], bool(r["is_complete"])) for r in rows)


def complete_periods(usage: DataFrame) -> list[str]:
    return [p for p, ok in period_status(usage) if ok]


def choose_analysis_window(status: list[tuple[str, bool]], months: int = 3) -> PeriodWindow:
    """The ``months`` latest complete periods (need not be adjacent)."""
    complete = [p for p, ok in status if ok]
    if len(complete) < months:
        raise ValueError(
            f"need {months} complete billing periods, found {len(complete)}: {complete}"
        )
    chosen = tuple(complete[-months:])
    return PeriodWindow(
        label=SINGLE_WINDOW,
        periods=chosen,
        partial=tuple(p for p, ok in status if not ok),
        excluded=tuple(complete[:-months]),
    )


def analysis_window_frame(spark: SparkSession, window: PeriodWindow) -> DataFrame:
    """One row per billing period with its role in the window."""
    rows = [(p, "included") for p in window.periods]
    rows += [(p, "partial") for p in window.partial]
    rows += [(p, "excluded") for p in window.excluded]
    schema = T.StructType(
        [T.StructField("billing_period", T.StringType()), T.StructField("role", T.StringType())]
    )
    return (
        spark.createDataFrame(sorted(rows), schema)
        .withColumn("window_start", F.lit(window.start).cast("timestamp_ntz"))
        .withColumn("window_end", F.lit(window.end).cast("timestamp_ntz"))
    )


def build_window_specs(complete: list[str]) -> list[PeriodWindow]:
    """Trailing windows of 1/2/3/6 periods and every run of 3 listed periods."""
    windows = []
    for n in TRAILING_MONTHS:
        if len(complete) >= n:
            windows.append(PeriodWindow(f"trailing_{n:02d}m", tuple(complete[-n:]), "trailing"))
    for i in range(len(complete) - ANCHORED_LENGTH + 1):
        members = tuple(complete[i : i + ANCHORED_LENGTH])
        windows.append(
            PeriodWindow(f"anchored_{members[0]}_to_{members[-1]}", members, "anchored")
        )
    return windows


def window_specs_frame(spark: SparkSession, windows: list[PeriodWindow]) -> DataFrame:
    """One row per (window_label, member billing_period)."""
    schema = T.StructType(
        [
            T.StructField("window_label", T.StringType()),
            T.StructField("billing_period", T.StringType()),
            T.StructField("window_type", T.StringType()),
            T.StructField("month_count", T.IntegerType()),
        ]
    )
    rows = [(w.label, p, w.window_type, len(w.periods)) for w in windows for p in w.periods]
    return spark.createDataFrame(rows, schema)


def window_spans_frame(spark: SparkSession, windows: list[PeriodWindow]) -> DataFrame:
    """One row per window: label, type, month count, first/last period, hour span."""
    schema = T.StructType(
        [
            T.StructField("window_label", T.StringType()),
            T.StructField("window_type", T.StringType()),
            T.StructField("month_count", T.IntegerType()),
            T.StructField("first_period", T.StringType()),
            T.StructField("last_period", T.StringType()),
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("window_end", T.TimestampNTZType()),
            T.StructField("hours", T.LongType()),
        ]
    )
    rows = [
        (
            w.label,
            w.window_type,
            len(w.periods),
            w.periods[0],
            w.periods[-1],
            w.start,
            w.end,
            w.hours,
        )
        for w in windows
    ]
    return spark.createDataFrame(rows, schema)


def choose_backtest_window(complete: list[str], months_back: int = 9) -> tuple[str, tuple[str, ...]]:
    """Anchor period and the ``months_back`` forward periods after it."""
    if len(complete) < months_back + 2:
        raise ValueError(
            f"backtest needs {months_back + 2} complete billing periods, found {len(complete)}"
        )
    forward = tuple(complete[-months_back:])
    anchor = complete[-(months_back + 1)]
    return anchor, forward


def choose_holdout_windows(complete: list[str], months: int = 3) -> tuple[PeriodWindow, PeriodWindow]:
    """A sizing window of ``months`` complete periods and the ``months`` complete periods after it."""
    if len(complete) < 2 * months:
        raise ValueError(f"a holdout needs {2 * months} complete billing periods, found {len(complete)}")
    forward = tuple(complete[-months:])
    sizing = tuple(complete[-2 * months:-months])
    return PeriodWindow("sizing", sizing, "sizing"), PeriodWindow("forward", forward, "forward")


def backtest_window_frame(spark: SparkSession, anchor: str, forward: tuple[str, ...]) -> DataFrame:
    rows = [(anchor, "anchor")] + [(p, "forward") for p in forward]
    return spark.createDataFrame(rows, "billing_period string, role string")


def hour_spine(spans: DataFrame) -> DataFrame:
    """Every hour of each window span, half-open [window_start, window_end).

    The span table has one row per window and each window covers a bounded
    number of hours, so the explode output is bounded by windows x hours.
    """
    return spans.select(
        "window_label",
        F.explode(
            F.sequence(
                F.col("window_start"),
                F.col("window_end") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour"),
    )
