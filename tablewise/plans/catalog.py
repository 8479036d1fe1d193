"""Menu and stock jobs: listings, searches, margins, stock levels and the stock ledger.

Jobs that act on a batch of requests (new items, items to retire or purge)
take the requests as a DataFrame next to the table root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import catalog
from tablewise.plans._sql import pct_sql
from tablewise.sources.store import new_snapshot_path, read_csv, write_csv, write_parquet
from tablewise.sources.tables import Venue

# ---------------------------------------------------------------- menu


def menu_list(spark: SparkSession, root: str, category: str | None = "Desserts", available: bool | None = None, ids: list[int] | None = None) -> DataFrame:
    """Menu items filtered by exact category name, availability or ids."""
    return catalog.menu_list(Venue(spark, root).menu_items, category, available, ids)


MENU_LIST_SQL = """
SELECT id, category_name, name, price, is_available FROM menu_items
WHERE category_name = 'Desserts' ORDER BY category_name, name, id
"""


def menu_search(spark: SparkSession, root: str, term: str = "chick", fields: tuple[str, ...] = ("name", "description")) -> DataFrame:
    """Case-insensitive literal search of the menu."""
    return catalog.menu_search(Venue(spark, root).menu_items, term, list(fields))


MENU_SEARCH_SQL = """
SELECT id, name, category_name FROM menu_items
WHERE COALESCE(contains(lower(name), 'chick'), FALSE) OR COALESCE(contains(lower(description), 'chick'), FALSE)
"""


def menu_margins(spark: SparkSession, root: str) -> DataFrame:
    """Profit and margin per item with a cost."""
    return catalog.menu_margins(Venue(spark, root).menu_items)


MENU_MARGINS_SQL = f"""
SELECT id, name, price, cost, CAST(price - cost AS DECIMAL(10,2)) AS profit,
       {pct_sql("price - cost", "price")} AS margin,
       {pct_sql("price - cost", "price")} > 30 AS high_margin,
       COALESCE(track_inventory AND stock_quantity < 10, FALSE) AS low_stock
FROM menu_items WHERE cost > 0 AND price <> 0
"""


def menu_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Item and available counts per category name plus a total row."""
    return catalog.menu_category_counts(Venue(spark, root).menu_items)


MENU_CATEGORY_COUNTS_SQL = """
SELECT category_name, COUNT(*) AS item_count, COUNT(*) FILTER (WHERE is_available) AS available_count
FROM menu_items WHERE category_name IS NOT NULL AND category_name <> '' GROUP BY 1
UNION ALL
SELECT NULL, COUNT(*), COUNT(*) FILTER (WHERE is_available) FROM menu_items
"""


def menu_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total and available menu items."""
    return catalog.menu_counts(Venue(spark, root).menu_items)


MENU_COUNTS_SQL = "SELECT COUNT(*) AS item_count, COUNT(*) FILTER (WHERE is_available) AS available_count FROM menu_items"


def menu_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Available items joined to the category list derived from the menu."""
    menu = Venue(spark, root).menu_items
    return catalog.menu_by_category(menu, catalog.menu_categories(menu))


MENU_BY_CATEGORY_SQL = """
SELECT m.category_id, CAST(m.category_id AS INTEGER) AS display_order, m.id, m.name, m.price
FROM menu_items m WHERE m.is_available AND m.category_id IS NOT NULL
ORDER BY display_order, m.name, m.id
"""


def menu_ingest(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Validate and default new menu item requests."""
    return catalog.menu_ingest(requests)


def menu_reload(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """Replace the whole menu from a compact feed; the new menu is written as one snapshot."""
    v = Venue(spark, root)
    path = write_parquet(catalog.menu_reload(feed), new_snapshot_path(spark, f"{v.scope}/menu_items"))
    return spark.read.parquet(path)


def menu_retire(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Retire requested items; write the next menu snapshot without the deleted ones."""
    v = Venue(spark, root)
    path = write_parquet(catalog.menu_retire(ids, v.raw("pos_order_lines")), new_snapshot_path(spark, f"{v.scope}/menu_retire"))
    decided = spark.read.parquet(path)
    deleted = decided.where(F.col("action") == "deleted").select("id")
    off = decided.where(F.col("action") == "deactivated").select("id", F.lit(True).alias("_off"))
    next_menu = (
        v.menu_items.join(deleted, "id", "left_anti")
        .join(off, "id", "left")
        .withColumn("is_available", F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_available")))
        .drop("_off")
    )
    write_parquet(next_menu, new_snapshot_path(spark, f"{v.scope}/menu_items"))
    return decided


def menu_flag_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply availability changes to the menu."""
    v = Venue(spark, root)
    return catalog.apply_flag_changes(v.menu_items, changes, "is_available").select("id", "name", "is_available")


def lookup_lists(spark: SparkSession, root: str) -> DataFrame:
    """Menu categories, expense categories and stock units in use, positioned."""
    v = Venue(spark, root)
    return catalog.lookup_lists(v.menu_items, v.expenses, v.inventory)


LOOKUP_LISTS_SQL = """
SELECT list, value, CAST(ROW_NUMBER() OVER (PARTITION BY list ORDER BY value) AS INTEGER) AS position FROM (
  SELECT DISTINCT 'menu_category' AS list, category_name AS value FROM menu_items WHERE category_name IS NOT NULL AND category_name <> ''
  UNION SELECT DISTINCT 'expense_category', category_name FROM expenses WHERE category_name IS NOT NULL
  UNION SELECT DISTINCT 'stock_unit', unit FROM inventory WHERE unit IS NOT NULL)
"""

# ---------------------------------------------------------------- stock


def inventory_list(spark: SparkSession, root: str, low_stock: bool = False, category_id: int | None = None) -> DataFrame:
    """Stock items with a three-level status, by name."""
    return catalog.inventory_list(Venue(spark, root).inventory, low_stock, category_id)


_STATUS = """CASE WHEN quantity <= reorder_level THEN 'Low Stock' WHEN quantity <= reorder_level * 2 THEN 'Medium Stock' ELSE 'Good Stock' END"""

INVENTORY_LIST_SQL = f"""
SELECT id, item_name, category_id, supplier_id, quantity, unit, reorder_level, unit_cost, {_STATUS} AS stock_status
FROM inventory ORDER BY item_name, id
"""


def stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock items by severity of their level."""
    return catalog.stock_report(Venue(spark, root).inventory)


STOCK_REPORT_SQL = f"""
SELECT id, item_name, supplier_id, quantity, reorder_level, {_STATUS} AS stock_status,
       CAST(CASE WHEN quantity <= reorder_level THEN 1 WHEN quantity <= reorder_level * 2 THEN 2 ELSE 3 END AS INTEGER) AS severity
FROM inventory ORDER BY severity, item_name, id
"""


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Item count, low-stock count and stock value."""
    return catalog.inventory_summary(Venue(spark, root).inventory)


INVENTORY_SUMMARY_SQL = """
SELECT COUNT(*) AS total_items, COUNT(*) FILTER (WHERE quantity <= reorder_level) AS low_stock_items,
       CAST(SUM(quantity * unit_cost) AS DECIMAL(18,2)) AS total_inventory_value
FROM inventory
"""


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stock figures with nulls as zero."""
    return catalog.inventory_kpis(Venue(spark, root).inventory)


INVENTORY_KPIS_SQL = """
SELECT COUNT(*) AS total_items,
       COUNT(*) FILTER (WHERE COALESCE(quantity, 0) <= COALESCE(reorder_level, 0)) AS low_stock_items,
       COUNT(*) FILTER (WHERE COALESCE(quantity, 0) <= 0) AS out_of_stock_items,
       CAST(COALESCE(SUM(COALESCE(quantity, 0) * COALESCE(unit_cost, 0)), 0) AS DECIMAL(18,2)) AS total_value
FROM inventory
"""


def inventory_health(spark: SparkSession, root: str, as_of: str = "2024-06-30 12:00:00") -> DataFrame:
    """Status, value, fill percent and expiry per stock item."""
    return catalog.inventory_health(Venue(spark, root).inventory, as_of)


def inventory_search(spark: SparkSession, root: str, term: str = "RICE") -> DataFrame:
    """Literal search of stock items over name and location."""
    inv = Venue(spark, root).inventory
    return inv.where(catalog.literal_search(inv, term, ["item_name", "location"])).select("id", "item_name", "location")


INVENTORY_SEARCH_SQL = """
SELECT id, item_name, location FROM inventory
WHERE COALESCE(contains(lower(item_name), 'rice'), FALSE) OR COALESCE(contains(lower(location), 'rice'), FALSE)
"""


def recent_purchases(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The newest purchase movements with item names."""
    v = Venue(spark, root)
    return catalog.recent_purchases(v.stock_movements, v.inventory, k)


RECENT_PURCHASES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY m.created_at DESC, m.id DESC) AS INTEGER) AS rank, m.id AS movement_id,
       i.item_name, i.supplier_id, m.quantity, m.unit_price, m.total_amount, m.created_at
FROM stock_movements m JOIN inventory i ON i.id = m.inventory_id
WHERE m.transaction_type = 'purchase'
ORDER BY m.created_at DESC, m.id DESC LIMIT 20
"""


def inventory_detail(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each stock item with its newest movements nested."""
    v = Venue(spark, root)
    return catalog.inventory_detail(v.inventory, v.stock_movements, k)


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Apply stock requests in order; append movements, write the next stock snapshot and rejections."""
    v = Venue(spark, root)
    path = write_parquet(
        catalog.stock_ledger(v.inventory, v.requests_of("stock_add", "stock_subtract")),
        new_snapshot_path(spark, f"{v.scope}/stock_requests"),
    )
    decided = spark.read.parquet(path)
    accepted = decided.where("accepted")
    movements = accepted.select(
        F.col("seq").alias("reference_id"), "inventory_id",
        F.col("movement_type").alias("transaction_type"), "quantity",
        F.col("movement_amount").alias("total_amount"),
    )
    write_parquet(movements, new_snapshot_path(spark, f"{v.scope}/stock_movements_appended"))
    closing = accepted.groupBy("inventory_id").agg(F.max_by("balance_after", F.struct("ts", "seq")).alias("_closing"))
    next_inv = v.inventory.join(closing, v.inventory.id == closing.inventory_id, "left").select(
        *[F.coalesce(F.col("_closing").cast("decimal(10,2)"), F.col("quantity")).alias("quantity") if c == "quantity" else F.col(c)
          for c in v.inventory.columns]
    )
    write_parquet(next_inv, new_snapshot_path(spark, f"{v.scope}/inventory"))
    write_parquet(decided.where(~F.col("accepted")), new_snapshot_path(spark, f"{v.scope}/stock_rejections"))
    return decided.drop("quantity", "ts")


def inventory_purge(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Purge requested items without purchases; write next item and movement snapshots."""
    v = Venue(spark, root)
    path = write_parquet(catalog.inventory_purge(ids, v.stock_movements), new_snapshot_path(spark, f"{v.scope}/inventory_purge"))
    decided = spark.read.parquet(path)
    gone = decided.where("purged").select("id")
    write_parquet(v.inventory.join(gone, "id", "left_anti"), new_snapshot_path(spark, f"{v.scope}/inventory"))
    write_parquet(
        v.stock_movements.join(gone.withColumnRenamed("id", "inventory_id"), "inventory_id", "left_anti"),
        new_snapshot_path(spark, f"{v.scope}/stock_movements"),
    )
    return decided


def inventory_ingest(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Validate new stock items; write accepted items and one opening purchase movement each."""
    v = Venue(spark, root)
    path = write_parquet(catalog.inventory_ingest(requests), new_snapshot_path(spark, f"{v.scope}/inventory_requests"))
    decided = spark.read.parquet(path)
    accepted = decided.where("accepted")
    write_parquet(accepted.drop("accepted", "reject_reason", "opening_amount"), new_snapshot_path(spark, f"{v.scope}/inventory_added"))
    write_parquet(
        accepted.select(
            F.col("request_id").alias("inventory_id"), F.lit("purchase").alias("transaction_type"),
            "quantity", F.col("unit_cost").alias("unit_price"), F.col("opening_amount").alias("total_amount"),
        ),
        new_snapshot_path(spark, f"{v.scope}/opening_movements"),
    )
    return decided


def _yes_no(col: str):
    return F.when(F.coalesce(F.col(col), F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def export_inventory_csv(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Write the stock list as CSV (name, quantity, unit, cost, value, two-level status); returns the rows read back.

    ``limit`` keeps only the first items by name, as a short preview export does.
    """
    v = Venue(spark, root)
    level = F.coalesce(F.col("reorder_level"), F.lit(0))
    rows = v.inventory.orderBy("item_name", "id").select(
        F.col("item_name").alias("Item Name"),
        F.col("quantity").cast("string").alias("Quantity"),
        F.col("unit").alias("Unit"),
        F.col("unit_cost").cast("string").alias("Unit Cost"),
        (F.col("quantity") * F.coalesce(F.col("unit_cost"), F.lit(0))).cast("decimal(18,2)").cast("string").alias("Total Value"),
        F.when(F.col("quantity") <= level, F.lit("Low Stock")).otherwise(F.lit("Good")).alias("Status"),
    )
    if limit:
        rows = rows.limit(limit)
    path = new_snapshot_path(spark, f"{v.scope}/inventory_export")
    write_csv(rows, path)
    schema = ", ".join(f"`{c}` string" for c in rows.columns)
    return read_csv(spark, schema, path)


def export_menu_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the menu as CSV with Yes/No flags and a blank prep time for 0 or missing; returns the rows read back."""
    v = Venue(spark, root)
    prep = F.col("preparation_time")
    rows = v.menu_items.orderBy("category_name", "name", "id").select(
        F.col("category_name").alias("Category"),
        F.col("name").alias("Item Name"),
        F.col("price").cast("string").alias("Price"),
        F.col("cost").cast("string").alias("Cost"),
        F.when(F.coalesce(F.col("is_available"), F.lit(False)), F.lit("Active")).otherwise(F.lit("Inactive")).alias("Status"),
        _yes_no("is_vegetarian").alias("Vegetarian"),
        _yes_no("is_spicy").alias("Spicy"),
        F.when(F.coalesce(prep, F.lit(0)) == 0, F.lit("")).otherwise(prep.cast("string")).alias("Prep Time"),
    )
    path = new_snapshot_path(spark, f"{v.scope}/menu_export")
    write_csv(rows, path)
    schema = ", ".join(f"`{c}` string" for c in rows.columns)
    return read_csv(spark, schema, path)


INVENTORY_HEALTH_SQL = f"""
SELECT id, {_STATUS} AS stock_status,
       CAST(quantity * COALESCE(unit_cost, 0) AS DECIMAL(18,2)) AS value,
       CASE WHEN reorder_level IS NOT NULL AND reorder_level <> 0
            THEN CAST(LEAST(100, ROUND(CAST(quantity AS DECIMAL(38,10)) * 100 / (reorder_level * 3), 2)) AS DECIMAL(10,2)) END AS fill_percent,
       COALESCE(TIMESTAMP '2024-06-30 12:00:00' > CAST(expiry_date AS TIMESTAMP), FALSE) AS expired
FROM inventory
"""

INVENTORY_DETAIL_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY inventory_id ORDER BY created_at DESC, id DESC) AS rk FROM stock_movements),
n AS (SELECT inventory_id,
             list({'movement_id': id, 'transaction_type': transaction_type, 'quantity': quantity,
                   'total_amount': total_amount, 'created_at': created_at} ORDER BY created_at DESC, id DESC) AS movements
      FROM r WHERE rk <= 20 GROUP BY 1)
SELECT i.id, i.item_name, i.supplier_id, COALESCE(n.movements, []) AS movements
FROM inventory i LEFT JOIN n ON n.inventory_id = i.id
"""


STOCK_LEDGER_SQL = """
WITH RECURSIVE q AS (SELECT DISTINCT * FROM service_requests WHERE kind IN ('stock_add', 'stock_subtract')),
k AS (SELECT q.seq, q.kind, q.subject_id AS inventory_id, q.quantity, i.quantity AS opening, i.unit_cost,
             ROW_NUMBER() OVER (PARTITION BY q.subject_id ORDER BY q.ts, q.seq) AS rn
      FROM q JOIN inventory i ON i.id = q.subject_id),
l AS (
  SELECT inventory_id, CAST(0 AS BIGINT) AS rn, CAST(opening AS DECIMAL(18,2)) AS bal,
         CAST(NULL AS BOOLEAN) AS ok, CAST(NULL AS VARCHAR) AS reason
  FROM (SELECT DISTINCT inventory_id, opening FROM k)
  UNION ALL
  SELECT k.inventory_id, k.rn,
         CAST(CASE WHEN k.quantity IS NULL OR k.quantity <= 0 THEN l.bal
                   WHEN k.kind = 'stock_subtract' AND k.quantity > l.bal THEN l.bal
                   WHEN k.kind = 'stock_add' THEN l.bal + k.quantity
                   ELSE l.bal - k.quantity END AS DECIMAL(18,2)),
         NOT (k.quantity IS NULL OR k.quantity <= 0 OR (k.kind = 'stock_subtract' AND k.quantity > l.bal)),
         CASE WHEN k.quantity IS NULL OR k.quantity <= 0 THEN 'invalid'
              WHEN k.kind = 'stock_subtract' AND k.quantity > l.bal THEN 'insufficient' END
  FROM l JOIN k ON k.inventory_id = l.inventory_id AND k.rn = l.rn + 1)
SELECT k.seq, k.inventory_id, l.ok AS accepted, l.reason AS reject_reason, l.bal AS balance_after,
       CASE WHEN l.ok THEN CASE WHEN k.kind = 'stock_add' THEN 'purchase' ELSE 'sale' END END AS movement_type,
       CASE WHEN l.ok THEN CAST(ROUND(k.quantity * COALESCE(k.unit_cost, 0), 2) AS DECIMAL(18,2)) END AS movement_amount
FROM l JOIN k ON k.inventory_id = l.inventory_id AND k.rn = l.rn
UNION ALL
SELECT seq, subject_id, FALSE, 'unknown_item', NULL, NULL, NULL FROM q
WHERE subject_id NOT IN (SELECT id FROM inventory)
"""


EXPORT_MENU_CSV_SQL = """
SELECT category_name AS "Category", name AS "Item Name", CAST(price AS VARCHAR) AS "Price", CAST(cost AS VARCHAR) AS "Cost",
       CASE WHEN COALESCE(is_available, FALSE) THEN 'Active' ELSE 'Inactive' END AS "Status",
       CASE WHEN COALESCE(is_vegetarian, FALSE) THEN 'Yes' ELSE 'No' END AS "Vegetarian",
       CASE WHEN COALESCE(is_spicy, FALSE) THEN 'Yes' ELSE 'No' END AS "Spicy",
       CASE WHEN COALESCE(preparation_time, 0) = 0 THEN NULL ELSE CAST(preparation_time AS VARCHAR) END AS "Prep Time"
FROM menu_items
"""

EXPORT_INVENTORY_CSV_SQL = """
SELECT item_name AS "Item Name", CAST(quantity AS VARCHAR) AS "Quantity", unit AS "Unit",
       CAST(unit_cost AS VARCHAR) AS "Unit Cost",
       CAST(CAST(quantity * COALESCE(unit_cost, 0) AS DECIMAL(18,2)) AS VARCHAR) AS "Total Value",
       CASE WHEN quantity <= COALESCE(reorder_level, 0) THEN 'Low Stock' ELSE 'Good' END AS "Status"
FROM inventory
"""
