"""Floor jobs: table status and detail, order history, occupancy replay, tables and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import floor
from tablewise.plans._sql import LINES, ORDERS
from tablewise.sources.store import new_snapshot_path, write_and_read, write_parquet
from tablewise.sources.tables import Venue


def floor_status(spark: SparkSession, root: str) -> DataFrame:
    """Active tables with waiter and the current unpaid order's figures."""
    v = Venue(spark, root)
    return floor.floor_status(v.dining_tables, v.orders, v.lines_by_order(), v.staff_users)


FLOOR_STATUS_SQL = f"""
WITH cur AS (SELECT * FROM {ORDERS} o WHERE status IS DISTINCT FROM 'paid'),
n AS (SELECT order_id, COUNT(*) AS n FROM {LINES} l GROUP BY 1)
SELECT t.id AS table_id, t.table_number, t.status, t.section, t.capacity, s.full_name AS waiter_name,
       c.id AS order_id, c.total_amount AS order_total, c.created_at AS order_time,
       CASE WHEN c.id IS NOT NULL THEN COALESCE(n.n, 0) END AS line_count
FROM dining_tables t
LEFT JOIN staff_users s ON s.id = t.current_waiter_id
LEFT JOIN cur c ON c.id = t.current_order_id
LEFT JOIN n ON n.order_id = c.id
WHERE t.is_active
ORDER BY t.table_number
"""


def table_detail(spark: SparkSession, root: str) -> DataFrame:
    """Active tables with the current order and its lines nested."""
    v = Venue(spark, root)
    return floor.table_detail(v.dining_tables, v.orders, v.lines_by_order(), v.menu_items)


def table_order_history(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest orders of every table."""
    return floor.table_order_history(Venue(spark, root).orders, k)


TABLE_ORDER_HISTORY_SQL = f"""
SELECT table_id, CAST(rank AS INTEGER) AS rank, order_id, order_number, status, total_amount, created_at FROM (
  SELECT table_id, id AS order_id, order_number, status, total_amount, created_at,
         ROW_NUMBER() OVER (PARTITION BY table_id ORDER BY created_at DESC, id DESC) AS rank
  FROM {ORDERS} o WHERE table_id IS NOT NULL) WHERE rank <= 10
"""


def floor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Available and occupied counts and distinct sections of active tables."""
    return floor.floor_counts(Venue(spark, root).dining_tables)


def table_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Each table's final floor state after replaying orders and manual status changes."""
    v = Venue(spark, root)
    return floor.table_occupancy(v.dining_tables, v.raw("pos_orders"), v.raw("service_requests").where("kind = 'table_status'"))


def table_ingest(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Create the requested tables unless their number is already used.

    ``requests`` has ``request_id``, ``table_number`` and ``capacity``.
    """
    return floor.table_ingest(Venue(spark, root).dining_tables, requests)


def table_retire(spark: SparkSession, root: str) -> DataFrame:
    """Retire tables without open orders; write the next dining table snapshot."""
    v = Venue(spark, root)
    path = write_parquet(floor.table_retire(v.dining_tables, v.orders), new_snapshot_path(spark, f"{v.scope}/table_retire"))
    decided = spark.read.parquet(path)
    flags = decided.select(F.col("table_id").alias("id"), F.col("is_active").alias("_active"))
    next_tables = v.dining_tables.join(flags, "id").withColumn("is_active", F.col("_active")).drop("_active")
    write_parquet(next_tables, new_snapshot_path(spark, f"{v.scope}/dining_tables"))
    return decided


TABLE_RETIRE_SQL = f"""
WITH b AS (SELECT table_id, COUNT(DISTINCT id) AS n FROM {ORDERS} o
           WHERE table_id IS NOT NULL AND status IS NOT NULL AND status NOT IN ('paid', 'cancelled') GROUP BY 1)
SELECT t.id AS table_id, b.n IS NULL AS retired, CASE WHEN b.n IS NULL THEN FALSE ELSE t.is_active END AS is_active,
       COALESCE(b.n, 0) AS open_orders
FROM dining_tables t LEFT JOIN b ON b.table_id = t.id
"""


def reservations_of(v: Venue) -> DataFrame:
    return floor.reservation_admit(v.requests_of("reserve"))


def reservation_admit(spark: SparkSession, root: str) -> DataFrame:
    """Admit booking requests; write admitted bookings and the rejections."""
    v = Venue(spark, root)
    path = write_parquet(reservations_of(v), new_snapshot_path(spark, f"{v.scope}/reservation_requests"))
    decided = spark.read.parquet(path)
    write_parquet(decided.where("admitted"), new_snapshot_path(spark, f"{v.scope}/reservations"))
    write_parquet(decided.where(~F.col("admitted")), new_snapshot_path(spark, f"{v.scope}/reservation_rejections"))
    return decided


RESERVATION_ADMIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM service_requests WHERE kind = 'reserve'),
f AS (SELECT ref_id, slot_date, start_secs, arg_min(seq, (ts, seq)) AS first_seq FROM r
      WHERE slot_date IS NOT NULL AND start_secs IS NOT NULL AND status IS DISTINCT FROM 'cancelled' AND ref_id IS NOT NULL
      GROUP BY 1, 2, 3),
j AS (SELECT r.*, CASE WHEN r.slot_date IS NULL OR r.start_secs IS NULL THEN 'invalid'
                       WHEN r.status IS DISTINCT FROM 'cancelled' AND r.ref_id IS NOT NULL AND f.first_seq <> r.seq THEN 'conflict' END AS reason
      FROM r LEFT JOIN f ON f.ref_id = r.ref_id AND f.slot_date = r.slot_date AND f.start_secs = r.start_secs)
SELECT seq, subject_id AS guest_id, ref_id AS table_id, slot_date, start_secs, party_size, reason IS NULL AS admitted,
       CASE WHEN reason IS NULL THEN CASE WHEN status = 'cancelled' THEN 'cancelled' ELSE 'confirmed' END END AS status,
       reason AS reject_reason
FROM j
"""


def reservation_outcomes(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Close past bookings as completed or no-show and write the next reservations table."""
    v = Venue(spark, root)
    admitted = reservations_of(v).where("admitted")
    orders = v.raw("pos_orders").where(F.coalesce(F.col("status") != "cancelled", F.lit(True)))
    decided = write_and_read(floor.reservation_outcomes(admitted, orders, as_of), f"{v.scope}/reservation_outcomes")
    closed = decided.select("seq", F.col("status").alias("_closed"))
    following = admitted.join(closed, "seq", "left").withColumn("status", F.coalesce("_closed", "status")).drop("_closed")
    write_parquet(following, new_snapshot_path(spark, f"{v.scope}/reservations"))
    return decided


RESERVATION_OUTCOMES_SQL = f"""
WITH a AS ({RESERVATION_ADMIT_SQL}),
o AS (SELECT customer_id, CAST(created_at AS DATE) AS day, MIN(id) AS id FROM pos_orders WHERE status IS DISTINCT FROM 'cancelled' GROUP BY 1, 2)
SELECT seq, guest_id, slot_date,
       CASE WHEN slot_date >= DATE '2024-12-31' THEN 'confirmed' WHEN o.id IS NOT NULL THEN 'completed' ELSE 'no-show' END AS status,
       CASE WHEN slot_date < DATE '2024-12-31' THEN o.id END AS order_id
FROM a LEFT JOIN o ON o.customer_id = a.guest_id AND o.day = a.slot_date WHERE a.status = 'confirmed'
"""


def table_sections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sections of active tables."""
    return floor.table_sections(Venue(spark, root).dining_tables)


TABLE_SECTIONS_SQL = "SELECT DISTINCT section FROM dining_tables WHERE is_active"


def reservation_list(spark: SparkSession, root: str, date: str = "2024-06-15", status: str | None = None) -> DataFrame:
    """Admitted reservations of a day with guest and table."""
    v = Venue(spark, root)
    return floor.reservation_list(reservations_of(v), v.guests, v.dining_tables, date, status)


FLOOR_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE status = 'available') AS available_count,
       COUNT(*) FILTER (WHERE status = 'occupied') AS occupied_count,
       list_sort(list_distinct(list(section))) || CASE WHEN bool_or(section IS NULL) THEN [NULL::VARCHAR] ELSE [] END AS sections
FROM dining_tables WHERE is_active
"""

TABLE_DETAIL_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS} x WHERE id IN (SELECT current_order_id FROM dining_tables WHERE is_active)),
l AS (SELECT l.order_id, list({{'line_id': l.id, 'name': m.name, 'quantity': l.quantity, 'subtotal': l.subtotal}} ORDER BY l.id) AS lines
      FROM {LINES} l LEFT JOIN menu_items m ON m.id = l.menu_item_id GROUP BY 1)
SELECT t.id AS table_id, t.table_number, t.status,
       CASE WHEN o.id IS NOT NULL THEN {{'id': o.id, 'order_number': o.order_number, 'status': o.status,
            'total_amount': o.total_amount, 'lines': COALESCE(l.lines, [])}} END AS current_order
FROM dining_tables t LEFT JOIN o ON o.id = t.current_order_id LEFT JOIN l ON l.order_id = o.id
WHERE t.is_active
"""

RESERVATION_LIST_SQL = f"""
WITH a AS ({RESERVATION_ADMIT_SQL})
SELECT a.seq, a.slot_date, a.start_secs, a.party_size, a.status, g.full_name AS guest_name, g.phone AS guest_phone, t.table_number
FROM a JOIN guests g ON g.id = a.guest_id JOIN dining_tables t ON t.id = a.table_id
WHERE a.admitted AND a.slot_date = DATE '2024-06-15'
ORDER BY a.slot_date, a.start_secs, a.seq
"""


TABLE_OCCUPANCY_SQL = f"""
WITH RECURSIVE o AS (SELECT * FROM {ORDERS} x WHERE table_id IS NOT NULL AND order_type = 'dine-in'
                     AND table_id IN (SELECT id FROM dining_tables)),
ev AS (
  SELECT table_id, created_at AS t, 1 AS rank, id AS tb, 'placed' AS event, CAST(NULL AS VARCHAR) AS st, id AS oid FROM o
  UNION ALL
  SELECT table_id, updated_at, 2, id, 'closed', NULL, id FROM o WHERE status IN ('paid', 'cancelled') AND updated_at IS NOT NULL
  UNION ALL
  SELECT subject_id, ts, 3, seq, 'status', status, NULL
  FROM (SELECT DISTINCT * FROM service_requests WHERE kind = 'table_status') r
  WHERE subject_id IN (SELECT id FROM dining_tables)),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY table_id ORDER BY t, rank, tb) AS rn FROM ev),
s AS (
  SELECT id AS table_id, CAST(0 AS BIGINT) AS rn, status, current_order_id AS cur, occupied_since AS since,
         current_waiter_id AS waiter
  FROM dining_tables
  UNION ALL
  SELECT k.table_id, k.rn,
         CASE WHEN k.event = 'placed' THEN 'occupied'
              WHEN k.event = 'closed' THEN CASE WHEN s.cur = k.oid THEN 'available' ELSE s.status END
              WHEN k.st IN ('occupied', 'available', 'reserved', 'cleaning', 'maintenance') THEN k.st
              ELSE s.status END,
         CASE WHEN k.event = 'placed' THEN k.oid
              WHEN k.event = 'closed' THEN CASE WHEN s.cur = k.oid THEN NULL ELSE s.cur END
              WHEN k.st = 'available' THEN NULL
              ELSE s.cur END,
         CASE WHEN k.event = 'placed' THEN k.t
              WHEN k.event = 'closed' THEN CASE WHEN s.cur = k.oid THEN NULL ELSE s.since END
              WHEN k.st = 'occupied' THEN k.t
              WHEN k.st = 'available' THEN NULL
              ELSE s.since END,
         s.waiter
  FROM s JOIN k ON k.table_id = s.table_id AND k.rn = s.rn + 1),
last AS (SELECT table_id, MAX(rn) AS rn FROM s GROUP BY 1)
SELECT s.table_id, s.status, s.cur AS current_order_id, s.since AS occupied_since, s.waiter AS current_waiter_id
FROM s JOIN last USING (table_id, rn)
"""
