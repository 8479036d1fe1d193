"""Cross-checks between jobs, and accuracy bounds of the approximate ones."""

import pytest
from pyspark.sql import functions as F

from tablewise.plans import finance, sales
from tablewise.sources.tables import Venue


def test_approx_daily_guests_within_bounds(spark, root):
    got = {r.sale_date: r.approx_guests for r in sales.approx_daily_guests(spark, root).collect()}
    exact = {
        r.d: r.n
        for r in Venue(spark, root).orders
        .groupBy(F.to_date("created_at").alias("d")).agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert abs(got[day] - n) <= 1
        else:
            assert abs(got[day] - n) <= 0.10 * n


def test_order_value_quantiles_are_actual_totals_near_their_rank(spark, root):
    paid = Venue(spark, root).orders.where(F.col("payment_status") == "paid")
    by_month = {}
    for r in paid.select(F.trunc("created_at", "month").alias("m"), "total_amount").collect():
        by_month.setdefault(r.m, []).append(r.total_amount)
    for r in sales.order_value_quantiles(spark, root).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_monthly_pnl_equals_ranged_pnl_with_whole_days(spark, root):
    monthly = {r.month: r for r in finance.monthly_profit_and_loss(spark, root).collect()}
    one = finance.profit_and_loss(spark, root, "2024-02-01", "2024-02-29", whole_end_day=True).first()
    m = [v for k, v in monthly.items() if k.year == 2024 and k.month == 2][0]
    for field in ("revenue", "expenses", "food_cost", "labor_cost", "gross_profit", "net_profit", "profit_margin"):
        assert getattr(one, field) == getattr(m, field), field


def test_rollup_order_measures_equal_daily_summary(spark, root):
    rollup = {r.sale_date: r for r in finance.daily_sales_rollup(spark, root).collect()}
    summary = sales.daily_sales_summary(spark, root).collect()
    assert len(rollup) == 731
    for s in summary:
        r = rollup[s.sale_date]
        assert (r.total_orders, r.total_revenue, r.total_tax, r.average_order_value, r.cash_amount) == (
            s.total_orders, s.total_revenue, s.total_tax, s.average_order_value, s.cash_payments
        )
        assert r.profit == r.total_revenue - r.labor_cost - r.food_cost


def test_refresh_is_idempotent(spark, root):
    first = sorted(map(tuple, finance.daily_sales_refresh(spark, root).collect()))
    second = sorted(map(tuple, finance.daily_sales_refresh(spark, root).collect()))
    assert first == second


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_results_do_not_depend_on_partitioning(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    before = sorted(map(tuple, sales.daily_top_items(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, sales.daily_top_items(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_staff_hours_add_up_to_monthly_labor(spark, root):
    from tablewise.plans import workforce

    from decimal import Decimal

    cost, rows = {}, {}
    for r in workforce.staff_hours(spark, root).collect():
        cost[r.month] = cost.get(r.month, 0) + r.labor_cost
        rows[r.month] = rows.get(r.month, 0) + 1
    for r in finance.monthly_profit_and_loss(spark, root).collect():
        # Each staff-month cost is rounded to cents once, so the sum may differ by half a cent per row.
        assert abs(cost.get(r.month, 0) - r.labor_cost) <= Decimal("0.005") * rows.get(r.month, 0)
