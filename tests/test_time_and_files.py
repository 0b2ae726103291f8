"""Results do not depend on the session's time zone, on earlier calls, or on how timestamps are stored."""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spendcurve.functions.columns import hour_of, hours_between
from spendcurve.plans import queries as q
from spendcurve.sources import read_cost_usage
from spendcurve.streaming.late_stream import run_late_stream


def test_hours_ignore_the_session_time_zone(spark):
    # 02:30 on this day does not exist in New York.
    rows = spark.createDataFrame([(datetime(2025, 3, 9, 2, 30, 5), datetime(2025, 3, 10, 2, 30, 5))], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = rows.select(hour_of("a").alias("hour"), hours_between("a", "b").alias("hours")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.hour == datetime(2025, 3, 9, 2) and row.hours == 24


def test_nanosecond_files_are_read(spark, sf01):
    table = pq.read_table(os.path.join(sf01, "cost_usage.parquet")).slice(0, 50)
    at = table.column_names.index("timestamp")
    folder = tempfile.mkdtemp(prefix="nanoseconds-")
    nanoseconds = table.set_column(at, "timestamp", table["timestamp"].cast(pa.timestamp("ns")))
    pq.write_table(nanoseconds, os.path.join(folder, "cost_usage.parquet"))
    found = sorted(r.timestamp for r in read_cost_usage(spark, folder).select("timestamp").collect())
    assert found == sorted(t.replace(tzinfo=None) for t in table["timestamp"].to_pylist())


def test_a_replaced_file_gives_new_totals_and_outputs_are_written(spark, sf01):
    folder = tempfile.mkdtemp(prefix="replaced-")
    usage = pq.read_table(os.path.join(sf01, "cost_usage.parquet"))
    pq.write_table(pq.read_table(os.path.join(sf01, "price_options.parquet")), os.path.join(folder, "price_options.parquet"))
    totals = []
    for factor in (1, 2):
        at = usage.column_names.index("on_demand_cost")
        changed = usage.set_column(at, "on_demand_cost", pa.array(usage["on_demand_cost"].to_numpy() * factor))
        pq.write_table(changed, os.path.join(folder, "cost_usage.parquet"))
        out = tempfile.mkdtemp(prefix="report-")
        report = q.effective_savings_report(spark, folder, out)
        totals.append(report.agg(F.sum("on_demand_cost")).first()[0])
        assert spark.read.parquet(os.path.join(out, "monthly_savings")).count() == report.count()
        assert spark.read.json(os.path.join(out, "metrics")).count() == 1
    assert abs(totals[1] - 2 * totals[0]) < 1e-6 * totals[1]


def test_stream_gives_the_same_for_one_batch_and_several(spark, odd):
    late = pq.read_table(os.path.join(odd, "cost_usage_late.parquet"))
    results = []
    for parts in (1, 3):
        folder, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="hourly-")
        os.mkdir(os.path.join(folder, "cost_usage_late.parquet"))
        size = -(-late.num_rows // parts)
        for i in range(parts):
            pq.write_table(late.slice(i * size, size), os.path.join(folder, "cost_usage_late.parquet", f"part-{i}.parquet"))
        hourly = run_late_stream(spark, folder, os.path.join(out, "out"), os.path.join(out, "progress"), max_files_per_trigger=1)
        results.append(sorted(map(tuple, hourly.select("hour", "cost_type", "line_count").collect()), key=str))
    assert results[0] == results[1]
