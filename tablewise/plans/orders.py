"""Order jobs: listings, nested records, basket pricing and capture, status changes and bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import orders as ops
from tablewise.plans._sql import LINES, ORDERS
from tablewise.sources.store import new_snapshot_path, write_parquet
from tablewise.sources.tables import Venue


def order_list(spark: SparkSession, root: str, status: str | None = None, start: str | None = None,
               end: str | None = None, table_id: int | None = None, limit: int | None = None) -> DataFrame:
    """Orders with table number, waiter name and line count, newest first."""
    v = Venue(spark, root)
    return ops.order_list(v.orders, v.lines_by_order(), v.dining_tables, v.staff_users,
                          status, start, end, table_id, limit)


ORDER_LIST_SQL = f"""
SELECT o.id, o.order_number, o.status, o.total_amount, o.created_at, t.table_number,
       s.full_name AS waiter_name, COALESCE(c.n, 0) AS item_count
FROM {ORDERS} o
LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM {LINES} l GROUP BY 1) c ON c.order_id = o.id
LEFT JOIN dining_tables t ON t.id = o.table_id
LEFT JOIN staff_users s ON s.id = o.waiter_id
ORDER BY o.created_at DESC, o.id DESC
"""


def order_detail(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-31") -> DataFrame:
    """Orders of a range with table, waiter, customer and nested lines."""
    v = Venue(spark, root)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    orders = v.orders_where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    return ops.order_detail(orders, v.lines_by_order(), v.menu_items, v.dining_tables, v.staff_users, v.guests)


def price_orders(spark: SparkSession, root: str) -> DataFrame:
    """Price every basket request: accepted totals or a reject reason per request."""
    v = Venue(spark, root)
    return ops.price_orders(v.order_requests, v.menu_items)


PRICE_ORDERS_SQL = """
WITH e AS (
  SELECT r.seq, u.item, m.id AS mid, m.price, m.is_available
  FROM order_requests r, UNNEST(r.items) AS u(item)
  LEFT JOIN menu_items m ON m.id = u.item.menu_item_id),
agg AS (
  SELECT seq,
         BOOL_OR(item IS NULL OR item.menu_item_id IS NULL OR item.menu_item_id = 0 OR item.quantity IS NULL OR item.quantity < 1) AS bad,
         BOOL_OR(NOT (item IS NULL OR item.menu_item_id IS NULL OR item.menu_item_id = 0 OR item.quantity IS NULL OR item.quantity < 1) AND mid IS NULL) AS unknown,
         BOOL_OR(NOT (item IS NULL OR item.menu_item_id IS NULL OR item.menu_item_id = 0 OR item.quantity IS NULL OR item.quantity < 1) AND mid IS NOT NULL AND NOT COALESCE(is_available, FALSE)) AS unavail,
         SUM(item.quantity * price) AS sub
  FROM e GROUP BY seq),
j AS (
  SELECT r.*, a.bad, a.unknown, a.unavail, CAST(a.sub AS DECIMAL(18,2)) AS sub,
         MIN(r.seq) OVER (PARTITION BY r.order_id) AS first_seq,
         CASE WHEN r.items IS NULL OR len(r.items) = 0 THEN 'empty'
              WHEN a.bad THEN 'invalid_line' WHEN a.unknown THEN 'unknown_item'
              WHEN a.unavail THEN 'unavailable' END AS r1
  FROM order_requests r LEFT JOIN agg a ON a.seq = r.seq),
k AS (SELECT *, COALESCE(r1, CASE WHEN seq > first_seq THEN 'duplicate_order' END) AS reason,
             CAST(ROUND(sub * 0.10, 2) AS DECIMAL(18,2)) AS tx FROM j)
SELECT seq, order_id, reason IS NULL AS accepted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN sub END AS subtotal,
       CASE WHEN reason IS NULL THEN tx END AS tax,
       CASE WHEN reason IS NULL THEN CAST(sub + tx AS DECIMAL(18,2)) END AS total_amount,
       CASE WHEN reason IS NULL THEN CAST(len(items) AS INTEGER) END AS line_count,
       COALESCE(order_type, 'dine-in') AS order_type, COALESCE(guest_count, 1) AS guest_count,
       COALESCE(server_id, requested_by) AS waiter_id, 'pending' AS status, 'unpaid' AS payment_status
FROM k
"""


def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Priced lines of every accepted basket."""
    v = Venue(spark, root)
    priced = ops.price_orders(v.order_requests, v.menu_items)
    return ops.price_order_lines(v.order_requests, v.menu_items, priced)


def order_capture(spark: SparkSession, root: str) -> DataFrame:
    """Price all baskets; write accepted orders, priced lines, rejections and occupied tables."""
    v = Venue(spark, root)
    priced_path = write_parquet(
        ops.price_orders(v.order_requests, v.menu_items), new_snapshot_path(spark, f"{v.scope}/order_capture")
    )
    priced = spark.read.parquet(priced_path)
    accepted = priced.where("accepted")
    requests = v.order_requests.select("seq", "ts", "table_id", "customer_id", "special_instructions")
    headers = accepted.join(requests, "seq").select(
        F.col("order_id").alias("id"), "seq", "table_id", "customer_id", "waiter_id", "status",
        "order_type", "subtotal", "tax", F.lit(0).cast("decimal(18,2)").alias("discount"),
        "total_amount", "payment_status", "special_instructions", "guest_count",
        F.col("ts").alias("created_at"),
    )
    write_parquet(headers, new_snapshot_path(spark, f"{v.scope}/captured_orders"))
    write_parquet(ops.price_order_lines(v.order_requests, v.menu_items, priced),
                  new_snapshot_path(spark, f"{v.scope}/captured_order_lines"))
    write_parquet(priced.where(~F.col("accepted")).select("seq", "order_id", "reject_reason"),
                  new_snapshot_path(spark, f"{v.scope}/order_rejections"))
    dine_in = headers.where((F.col("order_type") == "dine-in") & F.col("table_id").isNotNull())
    latest = dine_in.groupBy("table_id").agg(
        F.max_by(F.struct("id", "created_at"), F.struct("created_at", "seq")).alias("_new")
    )
    tables = v.dining_tables.join(latest, v.dining_tables.id == latest.table_id, "left")
    placed = F.col("_new").isNotNull()
    next_tables = tables.select(
        *[
            F.when(placed, F.lit("occupied")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(placed, F.col("_new.id")).otherwise(F.col(c)).alias(c) if c == "current_order_id"
            else F.when(placed, F.col("_new.created_at")).otherwise(F.col(c)).alias(c) if c == "occupied_since"
            else F.col(c)
            for c in v.dining_tables.columns
        ]
    )
    write_parquet(next_tables, new_snapshot_path(spark, f"{v.scope}/dining_tables"))
    return priced


def apply_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Apply logged status changes; write the rejected ones with their reason."""
    v = Venue(spark, root)
    result, rejected = ops.apply_order_status(v.orders, v.requests_of("order_status"))
    write_parquet(rejected, new_snapshot_path(spark, f"{v.scope}/order_status_rejections"))
    return result


APPLY_ORDER_STATUS_SQL = f"""
WITH c AS (
  SELECT r.* FROM (SELECT DISTINCT * FROM service_requests WHERE kind = 'order_status') r
  WHERE r.status IN ('pending', 'preparing', 'ready', 'served', 'paid', 'cancelled')
    AND r.subject_id IN (SELECT id FROM pos_orders)),
l AS (SELECT subject_id, arg_max(status, (ts, seq)) AS st, arg_max(seq, (ts, seq)) AS sq, COUNT(*) AS n
      FROM c GROUP BY 1)
SELECT o.id, COALESCE(l.st, o.status) AS status, COALESCE(l.n, 0) AS changes_applied, l.sq AS last_change_seq
FROM {ORDERS} o LEFT JOIN l ON l.subject_id = o.id
"""


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Who set which status of every order when, and until when it lasted."""
    v = Venue(spark, root)
    return ops.order_status_history(v.raw("pos_orders"), v.requests_of("order_status"))


ORDER_STATUS_HISTORY_SQL = """
SELECT seq, subject_id AS order_id, status, LAG(status) OVER w AS previous_status, actor_id AS changed_by, ts AS created_at, LEAD(ts) OVER w AS ended_at
FROM (SELECT DISTINCT * FROM service_requests WHERE kind = 'order_status') r
WHERE status IN ('pending', 'preparing', 'ready', 'served', 'paid', 'cancelled') AND subject_id IN (SELECT id FROM pos_orders)
WINDOW w AS (PARTITION BY subject_id ORDER BY ts, seq)
"""


def consolidate_carts(spark: SparkSession, root: str) -> DataFrame:
    """Final basket lines per cart from the click log."""
    v = Venue(spark, root)
    return ops.consolidate_carts(v.requests_of("cart_add", "cart_delta", "cart_note", "cart_remove"))


def bill_totals(spark: SparkSession, root: str, options: DataFrame) -> DataFrame:
    """Counter bill per order from its lines and the given bill options."""
    return ops.bill_totals(options, Venue(spark, root).lines_by_order())


def settle_payments(spark: SparkSession, root: str, options: DataFrame, tenders: DataFrame) -> DataFrame:
    """Check each order's tender against its bill."""
    bills = ops.bill_totals(options, Venue(spark, root).lines_by_order())
    return ops.settle_payments(bills, tenders)


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Kitchen tickets of open orders, written as one JSON record per order."""
    v = Venue(spark, root)
    docs = ops.order_documents(v.orders, v.lines_by_order(), v.menu_items, v.dining_tables, v.staff_users)
    path = new_snapshot_path(spark, f"{v.scope}/kitchen_tickets")
    docs.write.mode("errorifexists").json(path)
    return spark.read.schema(docs.schema).json(path)


def ingest_pos_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load order exports typed, drop repeats, quarantine invalid rows, write clean tables by month."""
    v = Venue(spark, root)
    headers, lines = ops.tag_exports(v.raw("pos_orders"), v.raw("pos_order_lines"), v.menu_items)
    run = new_snapshot_path(spark, f"{v.scope}/pos_ingest")
    h_path = write_parquet(headers, f"{run}/tagged_orders")
    l_path = write_parquet(lines, f"{run}/tagged_lines")
    headers, lines = spark.read.parquet(h_path), spark.read.parquet(l_path)
    month = F.date_format("created_at", "yyyy-MM").alias("month")
    for name, tagged in (("orders", headers), ("order_lines", lines)):
        clean = tagged.where(F.size("failed_rules") == 0).drop("copies", "failed_rules")
        write_parquet(clean.select("*", month), f"{run}/clean_{name}", ["month"])
        write_parquet(tagged.where(F.size("failed_rules") > 0).drop("copies"), f"{run}/quarantine_{name}")
    return ops.load_stats("pos_orders", headers).unionByName(ops.load_stats("pos_order_lines", lines))


PRICE_ORDER_LINES_SQL = f"""
WITH p AS ({PRICE_ORDERS_SQL})
SELECT r.seq, r.order_id, CAST(u.pos AS INTEGER) AS line_no, u.item.menu_item_id AS menu_item_id, u.item.quantity AS quantity,
       m.price AS unit_price, CAST(u.item.quantity * m.price AS DECIMAL(18,2)) AS subtotal,
       substr(COALESCE(u.item.notes, ''), 1, 500) AS notes, 'pending' AS status
FROM order_requests r JOIN p ON p.seq = r.seq AND p.accepted,
     UNNEST(r.items) WITH ORDINALITY AS u(item, pos)
JOIN menu_items m ON m.id = u.item.menu_item_id
"""

ORDER_DETAIL_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS} x WHERE created_at >= TIMESTAMP '2024-12-01' AND created_at < TIMESTAMP '2025-01-01'),
l AS (SELECT l.order_id, list({{'line_id': l.id, 'menu_item_id': l.menu_item_id, 'name': m.name, 'quantity': l.quantity,
                                'unit_price': l.unit_price, 'subtotal': l.subtotal, 'notes': l.notes}} ORDER BY l.id) AS items
      FROM {LINES} l JOIN menu_items m ON m.id = l.menu_item_id GROUP BY 1)
SELECT o.id, o.order_number, o.status, o.total_amount, t.table_number, s.full_name AS waiter_name,
       g.full_name AS customer_name, g.phone AS customer_phone, COALESCE(l.items, []) AS items
FROM o LEFT JOIN l ON l.order_id = o.id LEFT JOIN dining_tables t ON t.id = o.table_id
LEFT JOIN staff_users s ON s.id = o.waiter_id LEFT JOIN guests g ON g.id = o.customer_id
"""

ORDER_DOCUMENTS_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS} x WHERE status IN ('pending', 'preparing')),
l AS (SELECT l.order_id, list({{'name': m.name, 'quantity': l.quantity, 'notes': l.notes}} ORDER BY l.id) AS lines
      FROM {LINES} l JOIN menu_items m ON m.id = l.menu_item_id GROUP BY 1)
SELECT o.id AS order_id, o.order_number,
       CASE WHEN t.table_number IS NOT NULL THEN 'Table ' || CAST(t.table_number AS VARCHAR) ELSE 'Takeaway' END AS table_label,
       COALESCE(s.full_name, s.username, 'Staff') AS server, COALESCE(l.lines, []) AS lines
FROM o LEFT JOIN l ON l.order_id = o.id LEFT JOIN dining_tables t ON t.id = o.table_id LEFT JOIN staff_users s ON s.id = o.waiter_id
"""


def _cart_quantity() -> str:
    """The cart line quantity after one event, before lines below 1 are removed."""
    return """CASE k.kind WHEN 'cart_add' THEN COALESCE(s.qty + 1, 1)
                    WHEN 'cart_delta' THEN CASE WHEN s.qty IS NOT NULL AND k.delta IS NOT NULL THEN s.qty + k.delta ELSE s.qty END
                    WHEN 'cart_note' THEN s.qty
                    ELSE NULL END"""


CONSOLIDATE_CARTS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT * FROM service_requests
                     WHERE kind IN ('cart_add', 'cart_delta', 'cart_note', 'cart_remove')
                       AND subject_id IS NOT NULL AND ref_id IS NOT NULL),
k AS (SELECT subject_id AS cart_id, ref_id AS menu_item_id, kind, delta, note,
             ROW_NUMBER() OVER (PARTITION BY subject_id, ref_id ORDER BY ts, seq) AS rn FROM e),
s AS (
  SELECT DISTINCT cart_id, menu_item_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS INTEGER) AS qty, CAST(NULL AS VARCHAR) AS note
  FROM k
  UNION ALL
  SELECT k.cart_id, k.menu_item_id, k.rn,
         CAST(CASE WHEN ({_cart_quantity()}) < 1 THEN NULL ELSE ({_cart_quantity()}) END AS INTEGER),
         CASE WHEN ({_cart_quantity()}) IS NULL OR ({_cart_quantity()}) < 1 THEN NULL
              WHEN k.kind = 'cart_note' THEN k.note
              WHEN k.kind = 'cart_add' AND s.qty IS NULL THEN NULL
              ELSE s.note END
  FROM s JOIN k ON k.cart_id = s.cart_id AND k.menu_item_id = s.menu_item_id AND k.rn = s.rn + 1),
last AS (SELECT cart_id, menu_item_id, MAX(rn) AS rn FROM k GROUP BY 1, 2)
SELECT s.cart_id, s.menu_item_id, s.qty AS quantity, s.note
FROM s JOIN last USING (cart_id, menu_item_id, rn) WHERE s.qty IS NOT NULL
"""
