"""Small made-up tables on which rounding, labels and quoting decide the result."""

import datetime as dt
from decimal import Decimal

import pytest

from tablewise.operators import sales
from tablewise.plans import catalog, customers, maintenance
from tablewise.sources.schemas import SCHEMAS
from tablewise.sources.store import latest_snapshot, new_snapshot_path, read_csv, write_csv
from tablewise.sources.tables import Venue

NOON = dt.datetime(2024, 1, 1, 12)
ORDERS = "created_at timestamp_ntz, payment_status string, payment_method string, total_amount decimal(10,2)"
EXPENSES = "expense_date date, category_name string, amount decimal(10,2)"


def test_days_without_a_named_guest_count_zero(spark):
    orders = spark.createDataFrame([(NOON, None), (NOON + dt.timedelta(days=1), 5), (NOON + dt.timedelta(days=1), 5)], "created_at timestamp_ntz, customer_id long")
    assert sorted(r.approx_guests for r in sales.approx_daily_guests(orders).collect()) == [0, 1]


def test_quotes_in_csv_are_doubled_and_read_back(spark):
    names = ['12" pizza', 'a "b", c', "back\\slash", "two\nlines"]
    path = write_csv(spark.createDataFrame([(n,) for n in names], "name string").coalesce(1), new_snapshot_path(spark, "quotes"))
    assert sorted(r.name for r in read_csv(spark, "name string", path).collect()) == sorted(names)
    assert '"a ""b"", c"' in "\n".join(r.value for r in spark.read.text(path).collect())


def test_load_check_refuses_a_file_of_another_shape(spark):
    root = new_snapshot_path(spark, "misshapen")
    spark.createDataFrame([("x", 1)], "id string, other int").write.parquet(f"{root}/menu_items.parquet")
    with pytest.raises(ValueError, match="menu_items does not match"):
        maintenance.load_check_counts(spark, root, ["menu_items"])


def test_closing_balances_follow_request_time(spark, tmp_path):
    # The request with the highest seq is the earliest.
    requests = [(1, NOON + dt.timedelta(hours=1), "earn", 7, 30), (2, NOON, "earn", 7, 5)]
    rows = [dict(zip(("seq", "ts", "kind", "subject_id", "points"), r)) for r in requests]
    rows += [dict(seq=r["seq"] + 2, ts=r["ts"], kind="stock_add", subject_id=3, quantity=Decimal(r["points"])) for r in rows]
    tables = {
        "service_requests": rows,
        "guests": [dict(id=7, program_id=1, points_balance=10, lifetime_points=10, tier="bronze")],
        "inventory": [dict(id=3, quantity=Decimal(10), unit_cost=Decimal(1))],
    }
    for name, values in tables.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([{f.name: v.get(f.name) for f in schema} for v in values], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    scope = Venue(spark, str(tmp_path)).scope
    customers.loyalty_ledger(spark, str(tmp_path))
    catalog.stock_ledger(spark, str(tmp_path))
    assert spark.read.parquet(latest_snapshot(spark, f"{scope}/loyalty_accounts")).first().points_balance == 45
    assert spark.read.parquet(latest_snapshot(spark, f"{scope}/inventory")).first().quantity == 45
