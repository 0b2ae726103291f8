"""Readers for the cost tables and writers for result tables."""

from spendcurve.sources.tables import (
    CostTables,
    load_tables,
    read_commitment_inventory,
    read_cost_usage,
    read_cost_usage_late,
    read_price_options,
)
from spendcurve.sources.sinks import write_metrics, write_table

__all__ = [
    "CostTables",
    "load_tables",
    "read_commitment_inventory",
    "read_cost_usage",
    "read_cost_usage_late",
    "read_price_options",
    "write_metrics",
    "write_table",
]
