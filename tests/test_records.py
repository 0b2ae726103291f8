"""Records of whole jobs, missing and optional columns, and written results."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendcurve.operators import duplicates as du
from spendcurve.plans import jobs, queries
from spendcurve.sources import load_tables, read_cost_usage


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return load_tables(spark, sf01)


def test_the_backtest_record_has_the_gap_between_the_scenarios(spark, sf01):
    record = queries.backtest_payload(spark, sf01).first()
    report = {r.scenario: r for r in queries.baseline_backtest_report(spark, sf01).collect()}
    gap = report["optimal"].net_savings - report["baseline"].net_savings
    assert record.savings_gap == pytest.approx(gap) and gap >= 0
    assert record.savings_rate_gap == pytest.approx(gap / report["optimal"].eligible_on_demand)
    assert len(record.forward_periods) == 9 and record.anchor_period < record.forward_periods[0] and record.anchor_hour.strftime("%Y-%m") == record.anchor_period


def test_missing_required_columns_are_reported(tables):
    job = jobs.data_readiness(tables.usage.drop("commitment", "cost_type"), tables.pricing)
    issue = job.main.where("check_name = 'required_columns'").first()
    assert (issue.severity, issue.dataset, issue.row_count) == ("fatal", "usage", 2) and "commitment" in issue.details
    assert list(job.tables) == ["schema_summary"]


def test_optional_columns_may_be_absent(tables, tmp_path):
    usage = tables.usage.drop("instance_type", "account_id", "usage_type")
    jobs.data_readiness(usage, tables.pricing).write(str(tmp_path), "issues")
    spark = usage.sparkSession
    assert "instance_type" not in spark.read.parquet(f"{tmp_path}/top_cost_rows").columns
    summary = spark.read.parquet(f"{tmp_path}/duplicate_summary").where("check_name LIKE 'duplicate%'").first()
    assert "account_id" not in summary.key_columns_used and spark.read.json(f"{tmp_path}/metrics").count() == 1


def test_the_audit_writes_its_tables(spark, sf01, tmp_path):
    report = queries.commitment_audit_report(spark, sf01, out_dir=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/commitment_audit").count() == report.count()
    assert any(name.startswith("billing_period=") for name in os.listdir(f"{tmp_path}/audit_rows"))
    assert spark.read.json(f"{tmp_path}/metrics").first().commitments == report.count()


def test_repeated_groups_are_those_of_a_plain_grouping(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None), (None, "a"), ("b", "b"), ("a", "a"), ("a", "a"), ("a", "a")], "x string, y string")
    assert {tuple(r) for r in du.repeated_groups(rows, ["x", "y"]).collect()} == {(None, "a", 2), ("a", "a", 3)}


def test_zoned_timestamps_are_read_as_utc(spark, tmp_path):
    moment = F.timestamp_seconds(F.lit(1_740_000_000)).alias("timestamp")
    spark.range(1).select(moment).write.parquet(str(tmp_path / "cost_usage.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert read_cost_usage(spark, str(tmp_path)).first().timestamp == datetime(2025, 2, 19, 21, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
