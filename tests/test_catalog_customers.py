import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewise.functions.money import average, percent
from tablewise.operators import catalog as catalog_ops
from tablewise.operators import maintenance as maintenance_ops
from tablewise.plans import catalog, customers, maintenance
from tests.conftest import assert_matches_sql

CASES = [
    (catalog, "menu_list", catalog.MENU_LIST_SQL, True),
    (catalog, "menu_search", catalog.MENU_SEARCH_SQL, False),
    (catalog, "menu_margins", catalog.MENU_MARGINS_SQL, False),
    (catalog, "menu_category_counts", catalog.MENU_CATEGORY_COUNTS_SQL, False),
    (catalog, "menu_by_category", catalog.MENU_BY_CATEGORY_SQL, True),
    (catalog, "lookup_lists", catalog.LOOKUP_LISTS_SQL, False),
    (catalog, "inventory_list", catalog.INVENTORY_LIST_SQL, True),
    (catalog, "stock_report", catalog.STOCK_REPORT_SQL, True),
    (catalog, "inventory_summary", catalog.INVENTORY_SUMMARY_SQL, False),
    (catalog, "inventory_kpis", catalog.INVENTORY_KPIS_SQL, False),
    (catalog, "inventory_search", catalog.INVENTORY_SEARCH_SQL, False),
    (catalog, "recent_purchases", catalog.RECENT_PURCHASES_SQL, True),
    (customers, "customer_list", customers.CUSTOMER_LIST_SQL, True),
    (customers, "customer_search", customers.CUSTOMER_SEARCH_SQL, False),
    (customers, "customer_recent_orders", customers.CUSTOMER_RECENT_ORDERS_SQL, False),
    (customers, "loyalty_totals", customers.LOYALTY_TOTALS_SQL, False),
    (customers, "tier_progress", customers.TIER_PROGRESS_SQL, False),
    (customers, "loyalty_accrue", customers.LOYALTY_ACCRUE_SQL, False),
    (customers, "loyalty_backfill", customers.LOYALTY_BACKFILL_SQL, False),
    (maintenance, "validate_service_requests", maintenance.VALIDATE_SERVICE_REQUESTS_SQL, False),
]


@pytest.mark.parametrize("module,name,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, duck, module, name, sql, ordered):
    assert_matches_sql(getattr(module, name)(spark, root), duck, sql, ordered=ordered)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.675"), 1), (Decimal("-2.675"), 1), (Decimal("10.00"), 3), (Decimal("0.00"), 0)],
        "total decimal(18,3), n long",
    )
    got = [r.a for r in df.select(average(F.col("total"), F.col("n")).alias("a")).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.68"), Decimal("3.33"), None]
    pct = df.select(percent(F.lit(Decimal("1.00")), F.lit(Decimal("8.00"))).alias("p")).first().p
    assert pct == Decimal("12.50")


def test_flag_changes_toggle_after_last_absolute_value(spark):
    # Made-up menu rows and requests for the test.
    items = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, is_available boolean")
    t = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame(
        [
            (t, 1, [1, 2], "deactivate"),
            (t + dt.timedelta(minutes=1), 2, [1, 2, 3], "toggle"),
            (t + dt.timedelta(minutes=2), 3, [2], "activate"),
            (t + dt.timedelta(minutes=3), 4, [3], "toggle"),
        ],
        "ts timestamp_ntz, seq long, ids array<long>, action string",
    )
    got = {r.id: r.is_available for r in catalog_ops.apply_flag_changes(items, changes, "is_available").collect()}
    assert got == {1: True, 2: True, 3: None}


def test_patches_last_write_wins_and_explicit_null_resets(spark):
    # Made-up rows for the test.
    current = spark.createDataFrame(
        [(1, "a", Decimal("10.00")), (2, "b", Decimal("5.00"))], "id long, name string, tax_rate decimal(5,2)"
    )
    t = dt.datetime(2024, 1, 1)
    patches = spark.createDataFrame(
        [
            (1, t, 1, ["name"], "x", None),
            (1, t, 2, ["tax_rate"], None, None),
            (2, t, 3, ["name", "tax_rate"], "y", Decimal("7.00")),
            (2, t + dt.timedelta(1), 4, ["name"], None, None),
            (9, t, 5, ["name"], "z", None),
        ],
        "id long, ts timestamp_ntz, seq long, set_fields array<string>, name string, tax_rate decimal(5,2)",
    )
    nxt, rejected = maintenance_ops.apply_patches(current, patches, ["name", "tax_rate"], {"tax_rate": 10})
    assert {r.id: (r.name, r.tax_rate) for r in nxt.collect()} == {1: ("x", Decimal("10.00")), 2: (None, Decimal("7.00"))}
    assert [r.seq for r in rejected.collect()] == [5]


def test_stock_ledger_refusal_lets_a_later_request_pass(spark):
    # Made-up stock rows for the test: opening 5, subtract 8 (refused), subtract 4 (passes), add 0 (invalid).
    inv = spark.createDataFrame([(1, Decimal("5.00"), None)], "id long, quantity decimal(10,2), unit_cost decimal(10,2)")
    t = dt.datetime(2024, 1, 1)
    reqs = spark.createDataFrame(
        [(1, t, "stock_subtract", 1, Decimal("8")), (2, t, "stock_subtract", 1, Decimal("4")),
         (3, t, "stock_add", 1, Decimal("0")), (4, t, "stock_add", 2, Decimal("1"))],
        "seq long, ts timestamp_ntz, kind string, subject_id long, quantity decimal(10,2)",
    )
    got = {r.seq: (r.accepted, r.reject_reason, r.balance_after) for r in catalog_ops.stock_ledger(inv, reqs).collect()}
    assert got == {
        1: (False, "insufficient", Decimal("5.00")),
        2: (True, None, Decimal("1.00")),
        3: (False, "invalid", Decimal("1.00")),
        4: (False, "unknown_item", None),
    }


def test_unique_patches_refuse_values_held_by_another_row(spark):
    # Made-up guests and patches for the test; phone 555 is shared by guests 2 and 3.
    current = spark.createDataFrame(
        [(1, "111", "a@x.test"), (2, "555", None), (3, "555", "c@x.test")], "id long, phone string, email string"
    )
    t = dt.datetime(2024, 1, 1)
    patches = spark.createDataFrame(
        [
            (10, 1, t, ["phone"], "555", None),
            (11, 2, t, ["phone"], "555", None),
            (12, 1, t, ["email"], None, "new@x.test"),
            (13, 1, t, [], None, None),
            (14, 9, t, ["phone"], "999", None),
            (15, 3, t, ["email"], None, "a@x.test"),
            (16, 9, t, ["phone"], "777", None),
            (17, 3, t, ["phone"], "777", None),
            (18, 2, t, ["phone"], "777", None),
            (19, 3, t, ["phone"], "777", None),
        ],
        "seq long, id long, ts timestamp_ntz, set_fields array<string>, phone string, email string",
    )
    nxt, outcome = maintenance_ops.apply_unique_patches(current, patches, ["phone", "email"], ["phone", "email"])
    got = {r.seq: r.reject_reason for r in outcome.collect()}
    assert got == {10: "taken", 11: "taken", 12: None, 13: "empty", 14: "unknown_id", 15: "taken", 16: "unknown_id", 17: None, 18: "taken", 19: None}
    assert {r.id: r.email for r in nxt.collect()}[1] == "new@x.test"
    assert {r.id: r.phone for r in nxt.collect()} == {1: "111", 2: "555", 3: "777"}


def test_validate_rows_generic_rules(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [("ok", 5, "a@b.cd", [1], 1, 2), ("  ", -1, "nope", [], 3, 2), (None, None, None, None, None, None)],
        "name string, price int, email string, tags array<int>, s int, e int",
    )
    rules = [
        ("name", maintenance_ops.required("name")),
        ("price", maintenance_ops.below("price", 0)),
        ("email", maintenance_ops.bad_email("email")),
        ("tags", maintenance_ops.empty_array("tags")),
        ("interval", maintenance_ops.ends_before("s", "e")),
    ]
    got = [r.failed_rules for r in maintenance_ops.validate_rows(df, rules).collect()]
    assert got == [[], ["email", "interval", "name", "price", "tags"], ["name", "price", "tags"]]
