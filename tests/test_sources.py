"""Round trip of the commitment inventory through CSV, and the reader's checks."""

import os

import pytest
from pyspark.sql import functions as F

from spendcurve.plans import jobs
from spendcurve.sources import load_tables, read_commitment_inventory, write_table
from spendcurve.sources.tables import INVENTORY_SCHEMA
from tests.frames import close


def test_inventory_survives_a_csv_round_trip(spark, sf01, scratch_dir):
    t = load_tables(spark, sf01)
    inventory = jobs.commitment_audit(t.usage, t.pricing, gate=False).table("commitment_inventory")
    path = write_table(inventory, os.path.join(scratch_dir, "inventory-csv"), "inventory", fmt="csv")
    back = read_commitment_inventory(spark, path)
    assert back.columns == inventory.columns
    expected = {r["commitment"]: r for r in inventory.collect()}
    got = {r["commitment"]: r for r in back.collect()}
    assert expected.keys() == got.keys()
    for key, row in expected.items():
        for name in inventory.columns:
            assert close(row[name], got[key][name]), (key, name)


def test_posture_from_a_read_inventory_equals_the_audit_posture(spark, sf01, scratch_dir):
    t = load_tables(spark, sf01)
    own, _, state = jobs.frontier(t.usage, t.pricing, gate=False)
    path = write_table(state.inventory, os.path.join(scratch_dir, "inventory-posture"), "inventory", fmt="csv")
    read, _, _ = jobs.frontier(t.usage, t.pricing, gate=False, inventory=read_commitment_inventory(spark, path))
    a, b = own.table("current_posture").first(), read.table("current_posture").first()
    for name in a.asDict():
        assert close(a[name], b[name]), name


def test_renamed_inventory_column_is_refused(spark, scratch_dir):
    # A made-up two-row inventory whose header misspells one column.
    rows = [("arn:made-up:1", "savings_plan", "compute", 1.0, 1.0, 0.0, 1.0, 1.0, 0.0, "a", 1, 0.0, "well_sized")]
    good = spark.createDataFrame(rows * 2, INVENTORY_SCHEMA)
    bad = good.withColumnRenamed("waste", "wasted")
    path = write_table(bad, os.path.join(scratch_dir, "inventory-bad"), "inventory", fmt="csv")
    with pytest.raises(Exception):
        read_commitment_inventory(spark, path).agg(F.sum("waste")).collect()
