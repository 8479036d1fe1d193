"""Nested and multi-table results compared with their DuckDB restatements."""

import pytest

from tablewise.plans import catalog, floor, maintenance, orders, sales
from tests.conftest import assert_matches_sql

CASES = [
    (catalog, "inventory_health", catalog.INVENTORY_HEALTH_SQL),
    (catalog, "inventory_detail", catalog.INVENTORY_DETAIL_SQL),
    (floor, "floor_counts", floor.FLOOR_COUNTS_SQL),
    (floor, "table_detail", floor.TABLE_DETAIL_SQL),
    (floor, "reservation_list", floor.RESERVATION_LIST_SQL),
    (orders, "price_order_lines", orders.PRICE_ORDER_LINES_SQL),
    (orders, "order_capture", orders.PRICE_ORDERS_SQL),
    (orders, "order_detail", orders.ORDER_DETAIL_SQL),
    (orders, "order_documents", orders.ORDER_DOCUMENTS_SQL),
    (sales, "daily_sales_report", sales.DAILY_SALES_REPORT_SQL),
    (maintenance, "load_check_counts", maintenance.LOAD_CHECK_COUNTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, duck, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, root), duck, sql)


@pytest.mark.parametrize(
    "module,name,sql",
    [(catalog, "stock_ledger", catalog.STOCK_LEDGER_SQL)],
    ids=["stock_ledger"],
)
def test_ledger_matches_recursive_sql(spark, root, duck, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, root), duck, sql)


def test_loyalty_ledger_matches_recursive_sql(spark, root, duck):
    from tablewise.plans import customers

    assert_matches_sql(customers.loyalty_ledger(spark, root), duck, customers.LOYALTY_LEDGER_SQL)


def _more_cases():
    from tablewise.plans import customers, finance, workforce

    return [
        (customers, "customer_loyalty_history", customers.CUSTOMER_LOYALTY_HISTORY_SQL),
        (customers, "customer_profile", customers.CUSTOMER_PROFILE_SQL),
        (workforce, "staff_hours", workforce.STAFF_HOURS_SQL),
        (workforce, "staff_purge", workforce.STAFF_PURGE_SQL),
        (workforce, "last_login", workforce.LAST_LOGIN_SQL),
        (finance, "daily_sales_refresh", finance.DAILY_SALES_REFRESH_SQL),
        (finance, "daily_sales_history", finance.DAILY_SALES_HISTORY_SQL),
    ]


@pytest.mark.parametrize("case", range(7))
def test_more_restatements(spark, root, duck, case):
    module, name, sql = _more_cases()[case]
    assert_matches_sql(getattr(module, name)(spark, root), duck, sql)


def _fold_cases():
    from tablewise.plans import orders, workforce

    return [
        (orders, "consolidate_carts", orders.CONSOLIDATE_CARTS_SQL),
        (workforce, "schedule_admit", workforce.SCHEDULE_ADMIT_SQL),
        (workforce, "schedule_list", workforce.SCHEDULE_LIST_SQL),
        (workforce, "staff_cards", workforce.STAFF_CARDS_SQL),
    ]


@pytest.mark.parametrize("case", range(4))
def test_fold_restatements(spark, root, duck, case):
    module, name, sql = _fold_cases()[case]
    assert_matches_sql(getattr(module, name)(spark, root), duck, sql)


def test_table_occupancy_matches_recursive_sql(spark, root, duck):
    assert_matches_sql(floor.table_occupancy(spark, root), duck, floor.TABLE_OCCUPANCY_SQL)


def test_review_ingest_matches_sql(spark, root, duck):
    from tablewise.plans import workforce

    assert_matches_sql(workforce.review_ingest(spark, root), duck, workforce.REVIEW_INGEST_SQL)


@pytest.mark.parametrize("name", ["export_menu_csv", "export_inventory_csv"])
def test_csv_exports_keep_values_exactly(spark, root, duck, name):
    sql = {"export_menu_csv": catalog.EXPORT_MENU_CSV_SQL, "export_inventory_csv": catalog.EXPORT_INVENTORY_CSV_SQL}[name]
    assert_matches_sql(getattr(catalog, name)(spark, root), duck, sql)


def test_audit_rows_match_sql(spark, root, duck):
    assert_matches_sql(maintenance.activity_log_rows(spark, root), duck, maintenance.ACTIVITY_LOG_ROWS_SQL)
