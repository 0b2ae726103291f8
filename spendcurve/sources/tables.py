"""Parquet readers for the hourly cost export, its late deliveries and the price list,
and a CSV reader for commitment inventories handed over by another audit run.

Timestamps are wall-clock UTC without zone.  Files written with nanosecond
precision are refused by Spark's parquet reader unless read as longs; the
reader converts them back to microsecond ``timestamp_ntz`` in that case.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USAGE_TABLE = "cost_usage"
PRICING_TABLE = "price_options"
LATE_TABLE = "cost_usage_late"

TIMESTAMP_COLUMNS = ("timestamp", "delivered_at")

# Columns of a commitment inventory, as the audit writes them.
INVENTORY_SCHEMA = (
    "commitment string, kind string, scope_label string, covered_on_demand double, consumed double, "
    "waste double, paid double, utilization double, waste_share double, products string, "
    "product_count bigint, residual_on_demand double, assessment string"
)


def _table_path(location: str, name: str) -> str:
    """Accept either a folder holding ``<name>.parquet`` or a direct parquet path."""
    if location.endswith(".parquet"):
        return location
    return os.path.join(location, f"{name}.parquet")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; files with nanosecond timestamps need a setting, which stays in the session."""
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return _normalise_timestamps(spark.read.parquet(path))


def _normalise_timestamps(df: DataFrame) -> DataFrame:
    """Turn timestamps read as long nanoseconds or zoned timestamps into timestamp_ntz."""
    types = dict(df.dtypes)
    changes = {}
    for name in TIMESTAMP_COLUMNS:
        micros = {"bigint": F.expr(f"`{name}` div 1000"), "timestamp": F.unix_micros(name) if name in types else None}.get(types.get(name))
        if micros is not None:  # since the epoch in UTC, whatever the session's time zone
            seconds = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
            changes[name] = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return df.withColumns(changes) if changes else df


def read_cost_usage(spark: SparkSession, location: str) -> DataFrame:
    """The hourly cost-and-usage fact table."""
    return _read(spark, _table_path(location, USAGE_TABLE))


def read_price_options(spark: SparkSession, location: str) -> DataFrame:
    """The commitment price list (one row per key, instrument, term, payment, class)."""
    return spark.read.parquet(_table_path(location, PRICING_TABLE))


def read_cost_usage_late(spark: SparkSession, location: str) -> DataFrame:
    """Cost lines delivered after the main extract, with ``delivered_at``."""
    return _read(spark, _table_path(location, LATE_TABLE))


def read_commitment_inventory(spark: SparkSession, path: str) -> DataFrame:
    """A commitment inventory stored as CSV with a header row.

    Read with the fixed inventory schema and the header checked against it,
    so a missing folder or a renamed column fails at once instead of turning
    into NULL figures.
    """
    return (
        spark.read.schema(INVENTORY_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


@dataclass(frozen=True)
class CostTables:
    usage: DataFrame
    pricing: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> CostTables:
    """Both tables a job reads, from one folder."""
    return CostTables(read_cost_usage(spark, data_dir), read_price_options(spark, data_dir))
