"""Streaming merge of late cost deliveries into current hourly costs.

The stream reads the late-delivery parquet files.  Each micro-batch is landed
under its batch id (overwritten if the batch is replayed after a restart, so
nothing is applied twice); then the hourly table is recomputed for the months
the batch touched, from every landed delivery, keeping per line
identity only its latest delivery (exact repeats once).  Because "latest per
identity" is associative, the result does not depend on how the stream is cut
into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcurve.functions.columns import hour_of
from spendcurve.operators.late import current_hourly, latest_deliveries
from spendcurve.sources.tables import LATE_TABLE


def _land_and_refresh(out_dir: str):
    landed = os.path.join(out_dir, "deliveries")
    hourly = os.path.join(out_dir, "hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(landed))
        month = F.date_format(hour_of("timestamp"), "yyyy-MM")  # as the hourly table is stored, whatever the billing period
        touched = [r[0] for r in batch.select(month).distinct().collect()]
        if not touched:
            return
        lines = latest_deliveries(spark.read.parquet(landed).drop("batch_id"))
        current = current_hourly(lines.where(month.isin(touched))).withColumn(
            "period", F.date_format("hour", "yyyy-MM")
        )
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(hourly))

    return handle


def run_late_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available late-delivery file, then return the hourly table."""
    path = os.path.join(source_dir, f"{LATE_TABLE}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not os.path.isdir(path):
        # A single file: the stream source lists files by pattern under their folder.
        reader = reader.option("basePath", os.path.dirname(path))
        path = os.path.join(os.path.dirname(path), f"{LATE_TABLE}*.parquet")
    stream = reader.parquet(path)
    query = (
        stream.writeStream.foreachBatch(_land_and_refresh(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_hourly(spark, out_dir)


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "hourly")).select(
        "hour", "cost_type", "line_count", "on_demand_cost", "amortized_cost"
    )
