"""Recipes, dish pairs, payments, references and bookings: against SQL, and on small rows made up for the tests."""

import pytest

from tablewise.operators import kitchen
from tablewise.operators.references import reference_audit
from tablewise.plans import catalog, floor, maintenance, payments, workforce
from tablewise.plans import kitchen as kitchen_jobs
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("module, name", [
    (kitchen_jobs, "recipe_costing"), (kitchen_jobs, "dishes_bought_together"), (payments, "payment_reconciliation"),
    (maintenance, "reference_audit"), (floor, "reservation_outcomes"), (catalog, "menu_counts"), (workforce, "staff_headcount"),
])
def test_jobs_match_sql(spark, root, duck, module, name):
    assert_matches_sql(getattr(module, name)(spark, root), duck, getattr(module, f"{name.upper()}_SQL"))


def test_sections_are_in_order_with_null_last(spark, root, duck):
    assert_matches_sql(floor.table_sections(spark, root), duck, floor.TABLE_SECTIONS_SQL + " ORDER BY section NULLS LAST", ordered=True)


def test_ingredient_usage_is_near_sql(spark, root, duck):
    got = {(r.month, r.inventory_id): r for r in kitchen_jobs.ingredient_usage(spark, root).collect()}
    want = duck.execute(kitchen_jobs.INGREDIENT_USAGE_SQL).fetchall()
    assert len(got) == len(want)
    for month, item, name, expected, logged, difference in want:
        row = got[month, item]
        assert (row.item_name, row.logged_use) == (name, logged)
        assert row.expected_use == pytest.approx(float(expected)) and row.difference == pytest.approx(difference, abs=1e-6)


def test_units_and_waste(spark):
    ingredients = spark.createDataFrame(
        [(1, 1, 1, 500, " G ", 10), (2, 1, 2, 2, "L", None), (3, 1, 3, 1, "box", 0), (4, 1, 9, 1, "g", 0), (5, 1, 3, 1, "Pcs", 0)],
        "id long, recipe_id long, inventory_id long, quantity int, unit string, waste_percentage int",
    )
    items = spark.createDataFrame([(1, "KG", 2, "a"), (2, "ml", 2, "b"), (3, "pcs", 2, "c")], "id long, unit string, unit_cost int, item_name string")
    got = {r.id: r.amount and float(r.amount) for r in kitchen.ingredient_amounts(ingredients, items).collect()}
    assert got == {1: 0.55, 2: 2000, 3: None, 4: None, 5: 1}


def test_pairs_of_dishes(spark):
    lines = [(1, 7, 1), (1, 7, 2), (1, 8, 1), (2, 7, 1), (2, 8, 1), (2, 9, 1), (3, 9, 1), (4, 7, 0), (5, 7, 1), (5, 8, 1), (6, 99, 1), (6, 7, 1)]
    orders = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (6,)], "id long")  # order 5 is not among them
    menu = spark.createDataFrame([(7,), (8,), (9,)], "id long")
    got = kitchen.dishes_bought_together(orders, spark.createDataFrame(lines * 2, "order_id long, menu_item_id long, quantity int"), menu).collect()
    assert {tuple(r) for r in got} == {(7, 8, 2, 3, 2, 2 * 4 / 6), (7, 9, 1, 3, 2, 4 / 6), (8, 9, 1, 2, 2, 1.0)}


def test_references_to_nothing(spark):
    tables = {"guests": spark.createDataFrame([(1,), (2,)], "id long"), "orders": spark.createDataFrame([(1, 1, None), (2, 5, 2), (3, 5, 9), (4, None, 1)], "id long, guest long, parent long")}
    got = reference_audit(tables, {"orders": {"guest": "guests", "parent": "orders"}, "guests": {}}).collect()
    assert {tuple(r) for r in got} == {("orders", "guest", "guests", 1, 2, 1), ("orders", "parent", "orders", 1, 1, 1)}
    empty = reference_audit({n: t.limit(0) for n, t in tables.items()}, {"orders": {"guest": "guests"}}).collect()
    assert [tuple(r) for r in empty] == [("orders", "guest", "guests", 0, 0, 0)]
