"""Planned and worked time, status history, audit rows, purchase plans and stock alerts."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from tablewise.plans import kitchen, maintenance, orders
from tablewise.sources.store import latest_snapshot
from tablewise.sources.tables import Venue
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("module, name", [ (orders, "order_status_history")])
def test_jobs_match_sql(spark, root, duck, module, name):
    assert_matches_sql(getattr(module, name)(spark, root), duck, getattr(module, f"{name.upper()}_SQL"))


def test_audit_details_read_back(spark, root):
    v = Venue(spark, root)
    menu = {r.id: r for r in v.menu_items.collect()}
    staff = {r.id: r for r in v.staff_users.collect()}
    rows = maintenance.change_audit(spark, root).collect()
    assert sum(r.action == "CREATE_MENU_ITEM" for r in rows) == len(menu)
    for r in rows:
        held, details = (menu if r.entity_type == "menu_item" else staff)[r.entity_id], json.loads(r.details, parse_float=Decimal)
        keys = {"CREATE_MENU_ITEM": ["name", "price"], "UPDATE_MENU_ITEM": ["price"], "UPDATE_USER": ["full_name", "email"]}[r.action]
        assert details == {k: held[k] for k in keys} and r.created_at == (held.created_at if r.action[0] == "C" else held.updated_at)


def test_purchase_plan_is_near_sql(spark, root, duck):
    got = {r.inventory_id: r for r in kitchen.purchase_plan(spark, root).collect()}
    want = duck.execute(kitchen.PURCHASE_PLAN_SQL).fetchall()
    assert len(got) == len(want)
    for supplier, item, use, quantity, price, total in want:
        row = got[item]
        assert (row.supplier_id, row.unit_price) == (supplier, price) and row.total_amount == (total and pytest.approx(total))
        assert (row.expected_use, row.order_quantity) == (pytest.approx(use), pytest.approx(quantity))
    written = spark.read.parquet(latest_snapshot(spark, f"{Venue(spark, root).scope}/purchase_orders")).collect()
    assert sum(len(r.lines) for r in written) == len(want) and len(written) == len({w[0] for w in want})
