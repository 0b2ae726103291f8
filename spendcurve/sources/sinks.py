"""Writers for result tables and one-row metric payloads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    out_dir: str,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write a result table under ``out_dir/name``.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun over some billing periods leaves
    the others as they were.
    """
    path = os.path.join(out_dir, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_metrics(df: DataFrame, out_dir: str, name: str = "metrics") -> str:
    """Write a small payload frame as a single JSON file folder."""
    path = os.path.join(out_dir, name)
    df.coalesce(1).write.mode("overwrite").json(path)
    return path
