"""Sales report jobs: each reads the venue tables under ``root`` and returns a DataFrame.

The ``*_SQL`` constants restate a job's result as a DuckDB statement over the
source tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.domain import day_range
from tablewise.operators import sales
from tablewise.plans._sql import LINES, ORDERS, avg_sql, pct_sql
from tablewise.sources.store import new_snapshot_path, read_csv, write_csv
from tablewise.sources.tables import Venue



def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day with paid orders: count, revenue, tax, average, staff and tender totals."""
    v = Venue(spark, root)
    return sales.daily_sales_summary(v.orders_where(sales.paid()))


DAILY_SALES_SUMMARY_SQL = f"""
SELECT CAST(created_at AS DATE) AS sale_date,
       COUNT(*) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue,
       CAST(SUM(tax) AS DECIMAL(18,2)) AS total_tax,
       {avg_sql("SUM(total_amount)", "COUNT(*)")} AS average_order_value,
       COUNT(DISTINCT waiter_id) AS active_staff,
       CAST(COALESCE(SUM(CASE WHEN payment_method = 'cash' THEN total_amount END), 0) AS DECIMAL(18,2)) AS cash_payments,
       CAST(COALESCE(SUM(CASE WHEN payment_method = 'card' THEN total_amount END), 0) AS DECIMAL(18,2)) AS card_payments,
       CAST(COALESCE(SUM(CASE WHEN payment_method = 'upi' THEN total_amount END), 0) AS DECIMAL(18,2)) AS upi_payments
FROM {ORDERS} o
WHERE payment_status = 'paid'
GROUP BY 1
"""


def daily_top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` best-selling item names of paid orders, ranked."""
    v = Venue(spark, root)
    return sales.daily_top_items(v.orders_where(sales.paid()), v.lines_by_order(), v.menu_items, k)


DAILY_TOP_ITEMS_SQL = f"""
SELECT sale_date, CAST(rank AS INTEGER) AS rank, name, total_quantity, total_revenue FROM (
  SELECT sale_date, name, total_quantity, total_revenue,
         ROW_NUMBER() OVER (PARTITION BY sale_date ORDER BY total_quantity DESC, name ASC) AS rank
  FROM (
    SELECT CAST(o.created_at AS DATE) AS sale_date, m.name,
           CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
           CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS total_revenue
    FROM {LINES} l JOIN {ORDERS} o ON l.order_id = o.id
    JOIN menu_items m ON l.menu_item_id = m.id
    WHERE o.payment_status = 'paid'
    GROUP BY 1, 2))
WHERE rank <= 10
"""


def daily_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Nested daily report (summary plus top ten names), written as one JSON record per day."""
    v = Venue(spark, root)
    paid = v.orders_where(sales.paid())
    report = sales.daily_sales_report(
        sales.daily_sales_summary(paid),
        sales.daily_top_items(paid, v.lines_by_order(), v.menu_items, 10),
    )
    path = new_snapshot_path(spark, "daily_sales_report")
    report.write.mode("errorifexists").json(path)
    return spark.read.schema(report.schema).json(path)


def monthly_daily_breakdown(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Paid order count and revenue per day of one month."""
    return sales.monthly_daily_breakdown(Venue(spark, root).orders_where(sales.paid() & sales.in_month(F.col("created_at"), year, month)), year, month)


MONTHLY_DAILY_BREAKDOWN_SQL = f"""
SELECT CAST(date_trunc('day', created_at) AS TIMESTAMP) AS day, COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM {ORDERS} o
WHERE payment_status = 'paid' AND created_at >= TIMESTAMP '2024-03-01' AND created_at < TIMESTAMP '2024-04-01'
GROUP BY 1 ORDER BY 1
"""


def monthly_sales_summary(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    """One row for a month of paid orders."""
    return sales.monthly_sales_summary(Venue(spark, root).orders_where(sales.paid() & sales.in_month(F.col("created_at"), year, month)), year, month)


MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_orders, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue,
       {avg_sql("SUM(total_amount)", "COUNT(*)")} AS avg_order_value,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM {ORDERS} o
WHERE payment_status = 'paid' AND created_at >= TIMESTAMP '2024-03-01' AND created_at < TIMESTAMP '2024-04-01'
"""


def order_status_kpis(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Order count, revenue, average and status bucket counts over a range."""
    v = Venue(spark, root)
    return sales.order_status_kpis(v.orders_where(day_range(F.col("created_at"), start, end)), start, end)


ORDER_STATUS_KPIS_SQL = f"""
SELECT COUNT(*) AS total_orders, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       COALESCE({avg_sql("SUM(total_amount)", "COUNT(*)")}, 0) AS average_order_value,
       COUNT(*) FILTER (WHERE status IN ('pending', 'preparing')) AS pending_count,
       COUNT(*) FILTER (WHERE status IN ('paid', 'served')) AS completed_count,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_count
FROM {ORDERS} o
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-04-01'
"""


def sales_trend(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """Revenue and order count per day over a range, every status."""
    v = Venue(spark, root)
    return sales.sales_trend(v.orders_where(day_range(F.col("created_at"), start, end)), start, end)


SALES_TREND_SQL = f"""
SELECT CAST(created_at AS DATE) AS sale_date, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) AS orders
FROM {ORDERS} o
WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2025-01-01'
GROUP BY 1 ORDER BY 1
"""


def payment_mix(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Revenue per payment method with its share of the range's revenue."""
    v = Venue(spark, root)
    return sales.payment_mix(v.orders_where(day_range(F.col("created_at"), start, end)), start, end)


PAYMENT_MIX_SQL = f"""
WITH m AS (
  SELECT COALESCE(NULLIF(payment_method, ''), 'cash') AS method_key,
         CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
  FROM {ORDERS} o
  WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
  GROUP BY 1),
t AS (SELECT SUM(revenue) AS total FROM m)
SELECT method_key, upper(substr(method_key, 1, 1)) || substr(method_key, 2) AS label, revenue,
       {pct_sql("revenue", "CASE WHEN total = 0 THEN 1 ELSE total END")} AS percent
FROM m, t
"""


def order_status_distribution(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Order count per stored status over a range."""
    v = Venue(spark, root)
    return sales.order_status_distribution(v.orders_where(day_range(F.col("created_at"), start, end)), start, end)


ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT COALESCE(NULLIF(status, ''), 'unknown') AS status, COUNT(*) AS order_count
FROM {ORDERS} o
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
GROUP BY 1
"""


def period_top_items(spark: SparkSession, root: str, start: str = "2024-10-01", end: str = "2024-12-31", k: int = 5) -> DataFrame:
    """Top ``k`` items by quantity over a range, every order status."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return sales.period_top_items(orders, v.lines_by_order(), v.menu_items, start, end, k)


PERIOD_TOP_ITEMS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, menu_item_id) AS INTEGER) AS rank,
       menu_item_id, COALESCE(m.name, 'Item ' || CAST(menu_item_id AS VARCHAR)) AS name,
       total_quantity, total_revenue
FROM (
  SELECT l.menu_item_id, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
         CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS total_revenue
  FROM {LINES} l JOIN {ORDERS} o ON l.order_id = o.id
  WHERE l.menu_item_id IS NOT NULL
    AND o.created_at >= TIMESTAMP '2024-10-01' AND o.created_at < TIMESTAMP '2025-01-01'
  GROUP BY 1) x LEFT JOIN menu_items m ON m.id = x.menu_item_id
ORDER BY rank LIMIT 5
"""


def dashboard_kpis(spark: SparkSession, root: str, as_of: str = "2024-12-31", months: int = 1) -> DataFrame:
    """Ten headline figures for the month ending on ``as_of``."""
    v = Venue(spark, root)
    orders = v.orders_where(sales.in_recent_months(F.col("created_at"), as_of, months))
    return sales.dashboard_kpis(orders, v.dining_tables, v.staff_users, v.menu_items, as_of, months)


DASHBOARD_KPIS_SQL = f"""
SELECT * FROM (
  SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS period_revenue,
         COUNT(*) AS period_orders,
         COALESCE({avg_sql("SUM(total_amount)", "COUNT(*)")}, 0) AS period_average,
         COUNT(DISTINCT customer_id) AS period_customers,
         COUNT(*) FILTER (WHERE status = 'pending') AS pending_orders,
         CAST(COALESCE(SUM(total_amount) FILTER (WHERE CAST(created_at AS DATE) = DATE '2024-12-31'), 0) AS DECIMAL(18,2)) AS today_revenue,
         COUNT(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2024-12-31') AS today_orders
  FROM {ORDERS} o
  WHERE created_at >= TIMESTAMP '2024-11-30' AND created_at < TIMESTAMP '2025-01-01'),
 (SELECT COUNT(*) FILTER (WHERE is_active AND status = 'occupied') AS occupied_tables FROM dining_tables),
 (SELECT COUNT(*) FILTER (WHERE is_active) AS active_staff FROM staff_users),
 (SELECT COUNT(*) FILTER (WHERE track_inventory AND stock_quantity <= reorder_level) AS low_stock_items FROM menu_items)
"""


def recent_orders(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-31", k: int = 5) -> DataFrame:
    """The ``k`` newest orders of a range with their table label."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return sales.recent_orders(orders, v.dining_tables, start, end, k)


RECENT_ORDERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o.created_at DESC, o.id DESC) AS INTEGER) AS rank, o.id, o.order_number,
       CASE WHEN t.table_number IS NOT NULL THEN 'Table ' || CAST(t.table_number AS VARCHAR) ELSE 'Takeaway' END AS place,
       o.total_amount, o.status, o.created_at
FROM (SELECT * FROM {ORDERS} x
      WHERE created_at >= TIMESTAMP '2024-12-01' AND created_at < TIMESTAMP '2025-01-01'
      ORDER BY created_at DESC, id DESC LIMIT 5) o
LEFT JOIN dining_tables t ON t.id = o.table_id
"""


def item_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, revenue and distinct orders per menu item per day of paid orders."""
    v = Venue(spark, root)
    return sales.item_daily_sales(v.orders_where(sales.paid()), v.lines_by_order(), v.menu_items)


ITEM_DAILY_SALES_SQL = f"""
SELECT CAST(o.created_at AS DATE) AS sale_date, l.menu_item_id, m.name,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity, CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT l.order_id) AS orders
FROM {LINES} l JOIN {ORDERS} o ON l.order_id = o.id
LEFT JOIN menu_items m ON m.id = l.menu_item_id
WHERE o.payment_status = 'paid' AND l.menu_item_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def approx_daily_guests(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct guests per day over orders of every status."""
    return sales.approx_daily_guests(Venue(spark, root).raw("pos_orders"))


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of paid order totals per month."""
    return sales.order_value_quantiles(Venue(spark, root).orders_where(sales.paid()))


def export_sales_csv(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """Write the range's daily sales trend as one CSV file (Date, Orders, Revenue).

    The export holds one row per day of the range, so a single output file is
    bounded by the range length, not by the data volume.  The returned rows are
    read back from the written file.
    """
    v = Venue(spark, root)
    rows = sales.sales_export_rows(v.orders_where(day_range(F.col("created_at"), start, end)), start, end)
    path = new_snapshot_path(spark, "sales_export")
    write_csv(rows.coalesce(1), path)
    return read_csv(spark, "Date string, Orders bigint, Revenue string", path)


EXPORT_SALES_CSV_SQL = f"""
SELECT strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS "Date", COUNT(*) AS "Orders",
       CAST(CAST(SUM(total_amount) AS DECIMAL(18,2)) AS VARCHAR) AS "Revenue"
FROM {ORDERS} o
WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-07-01'
GROUP BY 1 ORDER BY 1
"""


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue of paid orders per menu category and month."""
    v = Venue(spark, root)
    return sales.category_sales(v.orders_where(sales.paid()), v.lines_by_order(), v.menu_items)


CATEGORY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month,
       COALESCE(NULLIF(m.category_name, ''), 'Uncategorised') AS category,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity, CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) AS lines
FROM {LINES} l JOIN {ORDERS} o ON l.order_id = o.id
LEFT JOIN menu_items m ON m.id = l.menu_item_id
WHERE o.payment_status = 'paid' AND l.menu_item_id IS NOT NULL
GROUP BY 1, 2
"""


DAILY_SALES_REPORT_SQL = f"""
WITH s AS ({DAILY_SALES_SUMMARY_SQL}),
t AS ({DAILY_TOP_ITEMS_SQL}),
n AS (SELECT sale_date, list({{'name': name, 'total_quantity': total_quantity, 'total_revenue': total_revenue}} ORDER BY rank) AS top_items
      FROM t GROUP BY 1)
SELECT s.*, COALESCE(n.top_items, []) AS top_items FROM s LEFT JOIN n USING (sale_date)
"""
