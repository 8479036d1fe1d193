import pytest

from tablewise.plans import sales
from tests.conftest import assert_matches_sql

ORDERED = {"monthly_daily_breakdown", "sales_trend", "export_sales_csv"}

CASES = [
    ("daily_sales_summary", sales.DAILY_SALES_SUMMARY_SQL),
    ("daily_top_items", sales.DAILY_TOP_ITEMS_SQL),
    ("monthly_daily_breakdown", sales.MONTHLY_DAILY_BREAKDOWN_SQL),
    ("monthly_sales_summary", sales.MONTHLY_SALES_SUMMARY_SQL),
    ("order_status_kpis", sales.ORDER_STATUS_KPIS_SQL),
    ("sales_trend", sales.SALES_TREND_SQL),
    ("payment_mix", sales.PAYMENT_MIX_SQL),
    ("order_status_distribution", sales.ORDER_STATUS_DISTRIBUTION_SQL),
    ("period_top_items", sales.PERIOD_TOP_ITEMS_SQL),
    ("dashboard_kpis", sales.DASHBOARD_KPIS_SQL),
    ("recent_orders", sales.RECENT_ORDERS_SQL),
    ("item_daily_sales", sales.ITEM_DAILY_SALES_SQL),
    ("export_sales_csv", sales.EXPORT_SALES_CSV_SQL),
    ("category_sales", sales.CATEGORY_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql):
    df = getattr(sales, name)(spark, root)
    assert_matches_sql(df, duck, sql, ordered=name in ORDERED)
