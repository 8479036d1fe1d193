import pytest

from tablewise.plans import orders
from tests.conftest import assert_matches_sql

CASES = [
    ("order_list", orders.ORDER_LIST_SQL, True),
    ("price_orders", orders.PRICE_ORDERS_SQL, False),
    ("apply_order_status", orders.APPLY_ORDER_STATUS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql, ordered):
    df = getattr(orders, name)(spark, root)
    assert_matches_sql(df, duck, sql, ordered=ordered)


RUNS = ["order_detail", "price_order_lines", "order_capture", "consolidate_carts",
        "order_documents", "ingest_pos_exports"]


@pytest.mark.parametrize("name", RUNS)
def test_runs(spark, root, name):
    df = getattr(orders, name)(spark, root)
    assert df.count() >= 0


def test_ingest_counts_add_up(spark, root):
    for row in orders.ingest_pos_exports(spark, root).collect():
        assert row.rows_read == row.rows_duplicate + row.rows_quarantined + row.rows_written


def _stored_options(spark, root):
    from pyspark.sql import functions as F

    from tablewise.sources.tables import Venue

    return Venue(spark, root).orders.select(
        F.col("id").alias("order_id"),
        (F.coalesce(F.col("tax"), F.lit(0)) > 0).alias("apply_tax"),
        F.lit("amount").alias("discount_type"),
        F.col("discount").alias("discount_value"),
    )


def test_bill_totals_match_line_sums(spark, root):
    from decimal import ROUND_HALF_UP, Decimal

    from tablewise.sources.tables import Venue

    v = Venue(spark, root)
    subtotal = {}
    for r in v.lines_by_order().collect():
        subtotal[r.order_id] = subtotal.get(r.order_id, Decimal(0)) + r.subtotal
    got = {r.order_id: r for r in orders.bill_totals(spark, root, _stored_options(spark, root)).collect()}
    for o in v.orders.collect():
        sub = subtotal.get(o.id, Decimal(0))
        tax = (sub * Decimal("0.10")).quantize(Decimal("0.01"), ROUND_HALF_UP) if (o.tax or 0) > 0 else Decimal(0)
        disc = Decimal(0) if o.discount is None or o.discount <= 0 else min(o.discount, sub)
        g = got[o.id]
        assert (g.subtotal, g.tax, g.discount, g.total) == (sub, tax, disc, sub + tax - disc)


def test_settle_payments_cash_must_cover(spark, root):
    from pyspark.sql import functions as F

    options = _stored_options(spark, root)
    bills = orders.bill_totals(spark, root, options)
    tenders = bills.select(
        "order_id",
        F.when(F.col("order_id") % 3 == 0, F.lit("card")).otherwise(F.lit("cash")).alias("method"),
        F.when(F.col("order_id") % 2 == 0, F.col("total") + 1).otherwise(F.col("total") - 1).cast("decimal(18,2)").alias("received"),
    )
    for r in orders.settle_payments(spark, root, options, tenders).collect():
        if r.method != "cash":
            assert r.accepted and r.change == 0
        elif r.received > 0 and r.received >= r.total:
            assert r.accepted and r.change == r.received - r.total
        else:
            assert not r.accepted and r.change is None


def test_bill_documents_carry_prices_and_totals(spark, root):
    from tablewise.operators import orders as ops
    from tablewise.sources.tables import Venue

    v = Venue(spark, root)
    bills = ops.order_documents(v.orders, v.lines_by_order(), v.menu_items, v.dining_tables, v.staff_users, "bill")
    assert bills.count() == v.orders.count()
    assert {"subtotal", "tax", "discount", "total_amount"} <= set(bills.columns)
    row = bills.where("size(lines) > 0").first()
    assert {"unit_price", "subtotal"} <= set(row.lines[0].asDict())


def test_delete_by_key_reports_unknown_ids(spark):
    from tablewise.operators.maintenance import delete_by_key

    # Made-up rows for the test.
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    keys = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    outcome, remaining = delete_by_key(target, keys)
    assert {r.id: r.found for r in outcome.collect()} == {2: True, 9: False}
    assert sorted(r.id for r in remaining.collect()) == [1, 3]
