"""Kitchen jobs: recipe costs, ingredient use and dishes ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.domain import day_range
from tablewise.operators import kitchen
from tablewise.operators.sales import paid
from tablewise.plans._sql import LINES, ORDERS
from tablewise.sources.store import new_snapshot_path, write_and_read, write_parquet
from tablewise.sources.tables import Venue


def recipe_costing(spark: SparkSession, root: str) -> DataFrame:
    """Food cost and margin per serving of every recipe."""
    v = Venue(spark, root)
    return kitchen.recipe_costing(v.table("recipes"), v.table("recipe_ingredients"), v.inventory, v.menu_items)


def _unit_sql(unit: str, item_unit: str) -> str:
    """How many of ``item_unit`` one ``unit`` is, as a fraction times 1000; null if they are unlike."""
    plain = lambda u: f"lower(regexp_replace({u}, '^\\s+|\\s+$', '', 'g'))"
    a, b = plain(unit), plain(item_unit)
    return (
        f"CASE WHEN {a} = {b} THEN 1000 WHEN ({a}, {b}) IN (('kg', 'g'), ('l', 'ml')) THEN 1000000 "
        f"WHEN ({a}, {b}) IN (('g', 'kg'), ('ml', 'l')) THEN 1 END"
    )


RECIPE_COSTING_SQL = f"""
WITH i AS (SELECT r.recipe_id, CAST(ROUND(r.quantity * 100) AS HUGEINT) * CAST(ROUND((100 + COALESCE(r.waste_percentage, 0)) * 100) AS HUGEINT)
                  * ({_unit_sql('r.unit', 'v.unit')}) * CAST(ROUND(v.unit_cost * 100) AS HUGEINT) AS cost
           FROM recipe_ingredients r LEFT JOIN inventory v ON v.id = r.inventory_id),
s AS (SELECT recipe_id, COUNT(*) AS n, COUNT(*) - COUNT(cost) AS u, SUM(cost) AS cost FROM i GROUP BY 1),
c AS (SELECT r.id, r.menu_item_id, s.n, s.u, CASE WHEN COALESCE(r.serving_size, 1) >= 1 THEN
             CAST((2 * s.cost + 1000000000::HUGEINT * COALESCE(r.serving_size, 1)) // (2 * 1000000000::HUGEINT * COALESCE(r.serving_size, 1)) AS DECIMAL(38,0)) / 100 END AS food_cost
      FROM recipes r LEFT JOIN s ON s.recipe_id = r.id)
SELECT c.id AS recipe_id, c.menu_item_id, m.name AS dish_name, COALESCE(c.n, 0) AS ingredient_count, COALESCE(c.u, 0) AS uncosted_count,
       c.food_cost, m.price, m.price - c.food_cost AS margin
FROM c LEFT JOIN menu_items m ON m.id = c.menu_item_id
"""


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Expected and logged stock use per month and item."""
    v = Venue(spark, root)
    return kitchen.ingredient_usage(v.orders_where(paid()), v.lines_by_order(), v.table("recipes"), v.table("recipe_ingredients"), v.inventory, v.stock_movements)


INGREDIENT_USAGE_SQL = f"""
WITH d AS (SELECT menu_item_id, MIN(id) AS recipe_id FROM recipes WHERE menu_item_id IS NOT NULL GROUP BY 1),
u AS (SELECT d.menu_item_id, i.inventory_id, i.quantity * (1 + COALESCE(i.waste_percentage, 0) / 100) / COALESCE(r.serving_size, 1)
             * ({_unit_sql('i.unit', 'v.unit')}) / 1000.0 AS amount
      FROM d JOIN recipes r ON r.id = d.recipe_id JOIN recipe_ingredients i ON i.recipe_id = r.id JOIN inventory v ON v.id = i.inventory_id
      WHERE COALESCE(r.serving_size, 1) >= 1),
e AS (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, u.inventory_id, SUM(CAST(l.quantity AS DOUBLE) * u.amount) AS x
      FROM {ORDERS} o JOIN {LINES} l ON l.order_id = o.id JOIN u ON u.menu_item_id = l.menu_item_id
      WHERE o.payment_status = 'paid' AND u.amount IS NOT NULL GROUP BY 1, 2),
g AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, inventory_id, SUM(quantity) AS x
      FROM stock_movements WHERE transaction_type = 'sale' GROUP BY 1, 2)
SELECT month, inventory_id, v.item_name, COALESCE(e.x, 0) AS expected_use, CAST(COALESCE(g.x, 0) AS DECIMAL(18,2)) AS logged_use,
       CAST(COALESCE(g.x, 0) AS DOUBLE) - COALESCE(e.x, 0) AS difference
FROM e FULL JOIN g USING (month, inventory_id) JOIN inventory v ON v.id = inventory_id
"""


def purchase_plan(spark: SparkSession, root: str, start: str = "2024-12-04", end: str = "2024-12-31") -> DataFrame:
    """What to order so that stock lasts as long again as the given days; writes one purchase order per supplier."""
    v = Venue(spark, root)
    orders = v.orders_where(paid() & day_range(F.col("created_at"), start, end))
    use = kitchen.expected_use(orders, v.lines_by_order(), v.table("recipes"), v.table("recipe_ingredients"), v.inventory, [])
    plan = write_and_read(kitchen.purchase_plan(use, v.inventory), f"{v.scope}/purchase_plan")
    line = F.struct("inventory_id", "order_quantity", "unit_price", "total_amount")
    per_supplier = plan.groupBy("supplier_id").agg(F.array_sort(F.collect_list(line)).alias("lines"), F.sum("total_amount").alias("total_amount"))
    write_parquet(per_supplier, new_snapshot_path(spark, f"{v.scope}/purchase_orders"))
    return plan


PURCHASE_PLAN_SQL = f"""
WITH d AS (SELECT menu_item_id, MIN(id) AS recipe_id FROM recipes WHERE menu_item_id IS NOT NULL GROUP BY 1),
s AS (SELECT l.menu_item_id, SUM(l.quantity) AS n FROM {ORDERS} o JOIN {LINES} l ON l.order_id = o.id
      WHERE o.payment_status = 'paid' AND o.created_at >= TIMESTAMP '2024-12-04' AND o.created_at < TIMESTAMP '2025-01-01' GROUP BY 1),
u AS (SELECT i.inventory_id, SUM(s.n * i.quantity::DOUBLE * (1 + COALESCE(i.waste_percentage, 0) / 100) / COALESCE(r.serving_size, 1)
                                 * ({_unit_sql('i.unit', 'v.unit')}) / 1000.0) AS x
      FROM s JOIN d USING (menu_item_id) JOIN recipes r ON r.id = d.recipe_id JOIN recipe_ingredients i ON i.recipe_id = r.id
      JOIN inventory v ON v.id = i.inventory_id WHERE COALESCE(r.serving_size, 1) >= 1 GROUP BY 1),
p AS (SELECT v.*, COALESCE(u.x, 0) AS use, COALESCE(u.x, 0) + COALESCE(v.reorder_level, 0) - v.quantity AS n FROM inventory v LEFT JOIN u ON u.inventory_id = v.id)
SELECT supplier_id, id AS inventory_id, use AS expected_use, n AS order_quantity, unit_cost AS unit_price, n * unit_cost AS total_amount FROM p WHERE n > 0
"""


def dishes_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of dishes is in one paid order, and the lift over chance."""
    v = Venue(spark, root)
    return kitchen.dishes_bought_together(v.raw("pos_orders").where(paid()), v.raw("pos_order_lines"), v.menu_items)


DISHES_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, l.menu_item_id AS item FROM pos_order_lines l
           WHERE l.quantity >= 1 AND l.menu_item_id IN (SELECT id FROM menu_items)
             AND l.order_id IN (SELECT id FROM pos_orders WHERE payment_status = 'paid')),
n AS (SELECT item, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS together FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, together AS baskets_together, a.n AS baskets_a, b2.n AS baskets_b,
       together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b) / (a.n::DOUBLE * b2.n) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n b2 ON b2.item = item_b
"""
