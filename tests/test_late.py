"""Late deliveries: upsert laws, arrival kinds, and the streaming merge."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from spendcurve.functions import vocab
from spendcurve.operators import late as lt
from spendcurve.sources import read_cost_usage, read_cost_usage_late
from spendcurve.streaming.late_stream import run_late_stream

USAGE_SCHEMA = (
    "timestamp timestamp_ntz, billing_period string, product_code string, usage_type string, instance_type string, "
    "usage_amount double, on_demand_cost double, amortized_cost double, price_list_key string, commitment_key string, "
    "account_id string, commitment string, cost_type string, baseline_covered double, baseline_max double"
)
T0 = datetime(2025, 1, 5, 3)


def row(hour=0, od=1.0, am=1.0, product="AmazonEC2", instance=None, commitment=None):
    # made-up cost lines for the test
    return (T0 + timedelta(hours=hour), "2025-01", product, "BoxUsage", instance, 1.0, od, am, "k1", "AWS#Compute",
            "a1", commitment, vocab.ON_DEMAND, None, None)


def late_rows(spark, rows):
    return spark.createDataFrame(rows, USAGE_SCHEMA + ", delivered_at timestamp_ntz")


def test_upsert_replaces_each_identity_by_its_latest_delivery(spark):
    usage = spark.createDataFrame([row(0), row(0), row(1), row(2, instance="m5")], USAGE_SCHEMA)
    d1, d2 = T0 + timedelta(days=1), T0 + timedelta(days=2)
    late = late_rows(spark, [
        row(0, am=0.8) + (d1,),
        row(0, am=0.7) + (d2,),
        row(0, am=0.7) + (d2,),      # exact repeat of the latest delivery
        row(2, am=0.5, instance="m5") + (d1,),
        row(5, od=3.0, am=3.0) + (d1,),  # a new line
    ])
    merged = lt.late_usage_upsert(usage, late)
    got = sorted((r["timestamp"], r["instance_type"], r["amortized_cost"]) for r in merged.collect())
    assert got == sorted([
        (T0, None, 0.7),
        (T0 + timedelta(hours=1), None, 1.0),
        (T0 + timedelta(hours=2), "m5", 0.5),
        (T0 + timedelta(hours=5), None, 3.0),
    ])
    # rerunning with the same late table changes nothing
    again = lt.late_usage_upsert(merged, late)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    # one delivery at a time in delivered_at order gives the same result
    step = usage
    for d in (d1, d2):
        step = lt.late_usage_upsert(step, late.where(F.col("delivered_at") == d))
    assert sorted(map(tuple, step.collect())) == sorted(map(tuple, merged.collect()))


def test_few_cost_rows_without_a_late_row_are_compared(spark):
    usage = spark.createDataFrame([row(hour, instance="m5" if hour % 2 else None) for hour in range(5000)], USAGE_SCHEMA)
    late = late_rows(spark, [row(hour, instance="m5" if hour % 2 else None) + (T0,) for hour in range(0, 5000, 50)])
    compared = {r["timestamp"] for r in lt.possibly_late(usage, late).collect()}
    assert {T0 + timedelta(hours=hour) for hour in range(0, 5000, 50)} <= compared and len(compared) < 110
    assert lt.possibly_late(usage, late.limit(0)).count() == 0


def test_restatement_impact_reads_each_table_once_for_sums_by_hour(spark, capsys):
    usage = spark.createDataFrame([row(0), row(0), row(1)], USAGE_SCHEMA)
    impact = lt.late_restatement_impact(usage, late_rows(spark, [row(0, am=0.5) + (T0,), row(7) + (T0,)]))
    assert [tuple(r) for r in impact.collect()] == [("2025-01", 3.0, 3.0, 3.0, 2.5, 2, 3, False)]
    impact.explain()
    plan = capsys.readouterr().out
    assert "billing_period" in plan and "usage_type" not in plan


def test_arrival_kinds(spark):
    usage = spark.createDataFrame([row(0), row(1)], USAGE_SCHEMA)
    d = T0 + timedelta(hours=30)
    late = late_rows(spark, [row(0) + (d,), row(1, am=0.5) + (d,), row(9) + (d,)])
    kinds = {r["kind"]: r for r in lt.late_arrival_profile(usage, late).collect()}
    assert set(kinds) == {"resent", "restated", "new"}
    assert kinds["resent"]["max_delay_hours"] == 30.0
    assert kinds["resent"]["delivered_over_24h"] == 1
    assert kinds["new"]["delivered_over_24h"] == 0  # 21 hours late


def rounded(df):
    # sums over batches may add in another order, so compare to 9 places
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_stream_result_independent_of_batches_and_restarts(spark, sf01):
    late = read_cost_usage_late(spark, sf01)
    expected = rounded(lt.current_hourly(lt.latest_deliveries(late)))
    work = tempfile.mkdtemp(prefix="late-stream-")
    source = os.path.join(work, "source", "cost_usage_late.parquet")
    # split the deliveries into several files so the stream sees several batches
    late.withColumn("_part", F.abs(F.hash("timestamp", "account_id")) % 4).write.partitionBy("_part").parquet(
        os.path.join(work, "staged"))
    staged = spark.read.parquet(os.path.join(work, "staged"))
    for part in range(4):
        staged.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(source)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    first = run_late_stream(spark, os.path.dirname(source), out, ck, max_files_per_trigger=1)
    assert rounded(first) == expected
    # a restart over the same checkpoint applies nothing twice
    again = run_late_stream(spark, os.path.dirname(source), out, ck, max_files_per_trigger=1)
    assert rounded(again) == expected


def test_merged_table_keeps_untouched_rows(spark, sf01):
    usage, late = read_cost_usage(spark, sf01), read_cost_usage_late(spark, sf01)
    merged = lt.late_usage_upsert(usage, late)
    identities = late.select(*lt.IDENTITY).distinct().count()
    assert merged.count() >= usage.count() - usage.join(
        late.select(*lt.IDENTITY).distinct(), list(lt.IDENTITY), "left_semi").count()
    assert identities > 0
