"""Fees of unused commitments charged to the accounts that use them."""

from datetime import datetime

import pytest

from spendcurve.operators.chargeback import ACCOUNT_CHARGEBACK_SQL, account_chargeback
from spendcurve.plans import queries as q
from tests.conftest import duck
from tests.frames import assert_same, sql_frame, to_pandas


def test_unused_fees_follow_the_covered_usage(spark):
    # Made-up rows: account a buys plan p, which b and c use 3 to 1; nobody uses plan q.
    rows = [
        ("a", "p", "Unused Commitment", 0.0, 8.0), ("b", "p", "Usage with Discount", 5.0, 3.0),
        ("c", "p", "Usage with Discount", 2.0, 1.0), ("a", "q", "Unused Commitment", 0.0, 2.0),
        ("c", " None ", "Unused Commitment", 0.0, 1.0), ("b", None, "On Demand Usage", 4.0, 4.0),
        ("b", " None ", "Usage with Discount", 1.0, 1.0),
    ]
    usage = spark.createDataFrame(
        [("2024-05", datetime(2024, 5, 1), *row) for row in rows],
        "billing_period string, timestamp timestamp_ntz, account_id string, commitment string, cost_type string, "
        "on_demand_cost double, amortized_cost double",
    )
    found = {row.account_id: row for row in account_chargeback(usage).collect()}
    assert {name: (row.direct_cost, row.unused_fee) for name, row in found.items()} == {"a": (0, 2), "b": (8, 6), "c": (1, 3)}
    assert found["a"].effective_savings_rate is None and found["b"].effective_savings_rate == pytest.approx(-0.4)
    assert not found["b"].is_complete and account_chargeback(usage.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_same_as_the_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(to_pandas(q.account_chargeback(spark, data_dir)), sql_frame(duck(data_dir), ACCOUNT_CHARGEBACK_SQL))
