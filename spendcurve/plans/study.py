"""A commitment study: the shared state of every optimizer-based job.

One study reads the tables once, passes the readiness gate, chooses its
analysis windows, prices compute rows (all windows in one pass, each row
tagged with the windows it belongs to), and builds the allocation and the
exact savings curve.  Frames with several uses are checkpointed: unlike cached
ones, they are never taken for those of a later study over changed files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcurve.operators import allocation as al
from spendcurve.operators import pricing as pr
from spendcurve.operators.periods import (
    PeriodWindow,
    choose_analysis_window,
    hour_spine,
    period_status,
    window_spans_frame,
    window_specs_frame,
)
from spendcurve.operators.readiness import assert_ready


@dataclass
class CommitmentStudy:
    usage: DataFrame
    pricing: DataFrame
    windows: list[PeriodWindow]
    warnings: list[str] = field(default_factory=list)
    buckets: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.usage.sparkSession

    @cached_property
    def prices(self) -> DataFrame:
        return pr.size_checked(pr.pinned_prices(self.pricing))

    @cached_property
    def spans(self) -> DataFrame:
        return window_spans_frame(self.spark, self.windows)

    @cached_property
    def priced(self) -> DataFrame:
        """Priced compute rows of every window, tagged with ``window_label``."""
        members = window_specs_frame(self.spark, self.windows).select("window_label", "billing_period")
        periods = sorted({p for w in self.windows for p in w.periods})
        rows = pr.optimizer_input(self.usage, self.pricing, periods, prices=self.prices)
        # members has one row per window and period: a bounded broadcast.
        return rows.join(F.broadcast(members), on="billing_period").checkpoint()

    @cached_property
    def valid(self) -> DataFrame:
        return pr.valid_rows(self.priced)

    @cached_property
    def allocation(self) -> al.Allocation:
        return al.build_allocation(self.valid, self.spans, hour_spine(self.spans)).checkpoint()

    @cached_property
    def curve(self) -> DataFrame:
        """Measures at every breakpoint of every window."""
        return al.sweep(self.allocation, buckets=self.buckets).checkpoint()

    @cached_property
    def optimum(self) -> DataFrame:
        """(window_label, commitment_per_hour) of each window's optimum."""
        return al.optimum_of(self.curve).checkpoint()

    @cached_property
    def optimum_evaluation(self) -> DataFrame:
        return al.evaluate_commitments(self.allocation, self.optimum)


def analysis_study(
    usage: DataFrame, pricing: DataFrame, months: int = 3, gate: bool = True, **options
) -> CommitmentStudy:
    """Study over the last ``months`` complete billing periods."""
    warnings = assert_ready(usage, pricing) if gate else []
    window = choose_analysis_window(period_status(usage), months)
    return CommitmentStudy(usage, pricing, [window], warnings=warnings, **options)


def windows_study(
    usage: DataFrame, pricing: DataFrame, windows: list[PeriodWindow], gate: bool = True, **options
) -> CommitmentStudy:
    warnings = assert_ready(usage, pricing) if gate else []
    return CommitmentStudy(usage, pricing, windows, warnings=warnings, **options)
