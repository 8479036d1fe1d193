"""Finance jobs: profit and loss, daily rollups, the stored daily sales table and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.domain import day_range, through_midnight
from tablewise.operators import finance, workforce
from tablewise.operators.sales import paid
from tablewise.plans._sql import ORDERS, avg_sql, pct_sql, shifts_cte
from tablewise.plans.workforce import shifts_of
from tablewise.sources.store import latest_snapshot, new_snapshot_path, write_parquet
from tablewise.sources.tables import Venue


def _labor(v: Venue) -> DataFrame:
    return workforce.labor_by_day(shifts_of(v)[0], v.staff_users)


def profit_and_loss(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31", whole_end_day: bool = False) -> DataFrame:
    """Revenue, expenses, food and labor cost, profits and margin over a range."""
    v = Venue(spark, root)
    window = day_range if whole_end_day else through_midnight
    orders = v.orders_where(paid() & window(F.col("created_at"), start, end))
    punches = v.raw("service_requests").where(F.col("kind").isin("clock_in", "clock_out"))
    shifts = workforce.pair_shifts(workforce.punches_around(punches, start, end))[0]
    labor = workforce.labor_by_day(shifts, v.staff_users)
    return finance.profit_and_loss(orders, v.expenses, v.stock_movements, labor, start, end, whole_end_day)


def monthly_profit_and_loss(spark: SparkSession, root: str, first_month: str = "2023-01-01", last_month: str = "2024-12-01") -> DataFrame:
    """Profit and loss for every month of the span, whole days included."""
    v = Venue(spark, root)
    first = F.trunc(F.lit(first_month).cast("date"), "month").cast("timestamp_ntz")
    after = F.add_months(F.trunc(F.lit(last_month).cast("date"), "month"), 1).cast("timestamp_ntz")
    orders = v.orders_where(paid() & (F.col("created_at") >= first) & (F.col("created_at") < after))
    return finance.monthly_profit_and_loss(orders, v.expenses, v.stock_movements, _labor(v), first_month, last_month)


def daily_sales_rollup(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    """Per calendar day of the span: order measures, labor, food cost and profit."""
    v = Venue(spark, root)
    spine = finance.date_spine(spark, start, end)
    orders = v.orders_where(paid() & day_range(F.col("created_at"), start, end))
    return finance.daily_rollup(orders, v.stock_movements, _labor(v), spine)


DAILY_STORE = "daily_sales"


def daily_sales_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every day with activity and upsert it into the stored daily sales table.

    The previous snapshot (if any) is read, upserted and written as the next
    snapshot in a new folder; the input snapshot is never modified, so a run
    stopped half-way leaves the last complete snapshot in place and a rerun
    recomputes the same measures without counting anything twice.
    """
    v = Venue(spark, root)
    shifts = shifts_of(v)[0]
    orders = v.orders_where(paid())
    dates = finance.activity_dates(orders, v.stock_movements, shifts)
    rollup = finance.daily_rollup(
        orders, v.stock_movements, workforce.labor_by_day(shifts, v.staff_users), dates
    )
    dataset = f"{v.scope}/{DAILY_STORE}"
    previous = latest_snapshot(spark, dataset)
    if previous:
        existing = spark.read.parquet(previous)
    else:
        existing = rollup.limit(0).select(
            "*",
            F.lit(0).cast("decimal(18,2)").alias("total_tips"),
            F.lit(0).cast("decimal(18,2)").alias("voucher_amount"),
            F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
            F.current_timestamp().cast("timestamp_ntz").alias("updated_at"),
        )
    run_at = F.lit(F.current_timestamp().cast("timestamp_ntz"))
    table = finance.daily_sales_upsert(existing, rollup, run_at)
    path = write_parquet(table, new_snapshot_path(spark, dataset))
    return spark.read.parquet(path).drop("created_at", "updated_at")


def daily_sales_history(spark: SparkSession, root: str, start: str | None = "2024-07-01", end: str | None = "2024-09-30") -> DataFrame:
    """Stored daily sales rows in an optional range, newest first (refreshing the store first)."""
    stored = daily_sales_refresh(spark, root)
    if start:
        stored = stored.where(F.col("sale_date") >= F.lit(start).cast("date"))
    if end:
        stored = stored.where(F.col("sale_date") <= F.lit(end).cast("date"))
    return stored.select("sale_date", "total_orders", "total_revenue", "profit").orderBy(F.desc("sale_date"))


def expense_list(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-06-30", category_id: int | None = None) -> DataFrame:
    """Expenses of a range with names, newest first."""
    v = Venue(spark, root)
    return finance.expense_list(v.expenses, v.staff_users, start, end, category_id)


EXPENSE_LIST_SQL = """
SELECT e.id, e.expense_date, e.amount, e.category_name, e.description,
       c.full_name AS created_by_name, a.full_name AS approved_by_name
FROM expenses e LEFT JOIN staff_users c ON c.id = e.created_by
LEFT JOIN staff_users a ON a.id = e.approved_by
WHERE e.expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
ORDER BY e.expense_date DESC, e.id DESC
"""


def expense_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Judge expense submissions and approvals; append accepted expenses, write rejections."""
    v = Venue(spark, root)
    result, appended = finance.expense_ingest(v.expenses, v.staff_users)
    path = write_parquet(result, new_snapshot_path(spark, f"{v.scope}/expense_requests"))
    judged = spark.read.parquet(path)
    write_parquet(appended, new_snapshot_path(spark, f"{v.scope}/expenses"))
    write_parquet(judged.where(~F.col("accepted")), new_snapshot_path(spark, f"{v.scope}/expense_rejections"))
    return judged


EXPENSE_INGEST_SQL = """
WITH j AS (
  SELECT e.id, e.approved_by,
         CASE WHEN e.amount IS NULL OR e.amount <= 0 THEN 'amount'
              WHEN c.id IS NULL THEN 'creator' END AS reject_reason
  FROM expenses e LEFT JOIN staff_users c ON c.id = e.created_by)
SELECT j.id, j.reject_reason IS NULL AS accepted, j.reject_reason,
       CASE WHEN j.reject_reason IS NULL AND a.id IS NOT NULL THEN j.approved_by END AS approved_by
FROM j LEFT JOIN staff_users a ON a.id = j.approved_by
"""


def finance_summary(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31", paid_only: bool = False) -> DataFrame:
    """Revenue of all orders, expenses, net profit, margin and client tender totals."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return finance.finance_summary(orders, v.expenses, start, end, paid_only)


_TENDERS = """
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_method IS NULL OR payment_method = '' OR payment_method = 'cash'), 0) AS DECIMAL(18,2)) AS cash_total,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_method = 'card'), 0) AS DECIMAL(18,2)) AS card_total,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_method = 'credit'), 0) AS DECIMAL(18,2)) AS credit_total"""

FINANCE_SUMMARY_SQL = f"""
WITH o AS (
  SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS revenue, {_TENDERS}
  FROM {ORDERS} x WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'),
e AS (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS expenses FROM expenses
      WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT revenue, expenses, CAST(revenue - expenses AS DECIMAL(18,2)) AS net_profit,
       CASE WHEN revenue > 0 THEN {pct_sql("revenue - expenses", "revenue")} ELSE 0 END AS margin,
       cash_total, card_total, credit_total
FROM o, e
"""


def tender_totals(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31", paid_only: bool = False) -> DataFrame:
    """Cash, Card and Credit takings of a range as rows, positive totals only."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return finance.tender_totals(orders, start, end, paid_only)


TENDER_TOTALS_SQL = f"""
WITH t AS (SELECT {_TENDERS} FROM {ORDERS} x
           WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01')
SELECT * FROM (
  SELECT 'Cash' AS tender, cash_total AS amount FROM t UNION ALL
  SELECT 'Card', card_total FROM t UNION ALL
  SELECT 'Credit', credit_total FROM t) WHERE amount > 0
"""


def expenses_by_category(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Expense amount and count per category name."""
    return finance.expenses_by_category(Venue(spark, root).expenses, start, end)


EXPENSES_BY_CATEGORY_SQL = """
SELECT COALESCE(NULLIF(category_name, ''), 'Other') AS category,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS expense_count
FROM expenses WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1
"""


def recent_transactions(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-31", each: int = 5) -> DataFrame:
    """Feed of the newest orders and newest expenses of a range."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return finance.recent_transactions(orders, v.expenses, start, end, each)


def sales_statement(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-31", paid_only: bool = False) -> DataFrame:
    """Order statement of a range: detail rows and one summary row."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return finance.sales_statement(orders, start, end, paid_only)


SALES_STATEMENT_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS} x WHERE created_at >= TIMESTAMP '2024-12-01' AND created_at < TIMESTAMP '2025-01-01')
SELECT 'detail' AS row_type, id AS order_id, CAST(created_at AS DATE) AS sale_date, order_number,
       total_amount AS amount, payment_method, status, NULL AS order_count, NULL AS revenue, NULL AS average,
       NULL AS cash_total, NULL AS card_total, NULL AS credit_total
FROM o
UNION ALL
SELECT 'summary', NULL, NULL, NULL, NULL, NULL, NULL, COUNT(*),
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)),
       COALESCE({avg_sql("SUM(total_amount)", "COUNT(*)")}, 0), {_TENDERS}
FROM o
"""


def expense_statement(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Expense lines, category subtotals and a grand total."""
    return finance.expense_statement(Venue(spark, root).expenses, start, end)


EXPENSE_STATEMENT_SQL = """
WITH e AS (SELECT *, COALESCE(NULLIF(category_name, ''), 'Other') AS category FROM expenses
           WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT 'line' AS row_type, category, id AS expense_id, expense_date, COALESCE(description, 'Expense') AS description,
       COALESCE(payment_method, 'cash') AS payment_method, 'paid' AS status, CAST(amount AS DECIMAL(18,2)) AS amount,
       NULL AS expense_count FROM e
UNION ALL
SELECT 'category', category, NULL, NULL, NULL, NULL, NULL, CAST(SUM(amount) AS DECIMAL(18,2)), COUNT(*) FROM e GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, NULL, NULL, CAST(SUM(amount) AS DECIMAL(18,2)), COUNT(*) FROM e
"""


def profit_statement(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-12-31", paid_only: bool = False) -> DataFrame:
    """Revenue by method, expenses by category, net profit and margin as rows."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return finance.profit_statement(orders, v.expenses, start, end, paid_only)


PROFIT_STATEMENT_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS} x WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'),
e AS (SELECT * FROM expenses WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
r AS (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS t FROM o),
x AS (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS t FROM e)
SELECT 'revenue' AS section, 'Total' AS line, t AS amount FROM r
UNION ALL
SELECT 'revenue', COALESCE(NULLIF(payment_method, ''), 'cash'), CAST(SUM(total_amount) AS DECIMAL(18,2)) FROM o GROUP BY 2
UNION ALL
SELECT 'expenses', 'Total', t FROM x
UNION ALL
SELECT 'expenses', COALESCE(NULLIF(category_name, ''), 'Other'), CAST(SUM(amount) AS DECIMAL(18,2)) FROM e GROUP BY 2
UNION ALL
SELECT 'result', 'Net profit', CAST(r.t - x.t AS DECIMAL(18,2)) FROM r, x
UNION ALL
SELECT 'result', 'Margin', CASE WHEN r.t > 0 THEN {pct_sql("r.t - x.t", "r.t")} ELSE 0 END FROM r, x
"""


PROFIT_AND_LOSS_SQL = f"""
WITH {shifts_cte()},
r AS (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS revenue FROM {ORDERS} o
      WHERE payment_status = 'paid' AND created_at >= TIMESTAMP '2024-01-01' AND created_at <= TIMESTAMP '2024-03-31'),
e AS (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS expenses FROM expenses
      WHERE expense_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
f AS (SELECT CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS DECIMAL(18,2)) AS food_cost FROM stock_movements
      WHERE transaction_type = 'sale' AND created_at >= TIMESTAMP '2024-01-01' AND created_at <= TIMESTAMP '2024-03-31'),
l AS (SELECT CAST(COALESCE(SUM(labor_cost), 0) AS DECIMAL(18,2)) AS labor_cost FROM labor
      WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT revenue, expenses, food_cost, labor_cost,
       CAST(revenue - food_cost - labor_cost AS DECIMAL(18,2)) AS gross_profit,
       CAST(revenue - expenses AS DECIMAL(18,2)) AS net_profit,
       CASE WHEN revenue > 0 THEN {pct_sql("revenue - expenses", "revenue")} ELSE 0 END AS profit_margin
FROM r, e, f, l
"""

DAILY_SALES_ROLLUP_SQL = f"""
WITH {shifts_cte()},
d AS (SELECT CAST(x AS DATE) AS sale_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(x)),
o AS (SELECT CAST(created_at AS DATE) AS sale_date, COUNT(*) AS n, SUM(total_amount) AS rev, SUM(tax) AS tax,
             SUM(total_amount) FILTER (WHERE payment_method = 'cash') AS cash,
             SUM(total_amount) FILTER (WHERE payment_method = 'card') AS card,
             SUM(total_amount) FILTER (WHERE payment_method = 'upi') AS upi
      FROM {ORDERS} x WHERE payment_status = 'paid' GROUP BY 1),
f AS (SELECT CAST(created_at AS DATE) AS sale_date, SUM(COALESCE(total_amount, 0)) AS food
      FROM stock_movements WHERE transaction_type = 'sale' GROUP BY 1)
SELECT d.sale_date, COALESCE(o.n, 0) AS total_orders,
       CAST(COALESCE(o.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(o.tax, 0) AS DECIMAL(18,2)) AS total_tax,
       COALESCE({avg_sql("o.rev", "o.n")}, 0) AS average_order_value,
       CAST(COALESCE(o.cash, 0) AS DECIMAL(18,2)) AS cash_amount,
       CAST(COALESCE(o.card, 0) AS DECIMAL(18,2)) AS card_amount,
       CAST(COALESCE(o.upi, 0) AS DECIMAL(18,2)) AS mobile_amount,
       COALESCE(l.labor_cost, 0) AS labor_cost,
       CAST(COALESCE(f.food, 0) AS DECIMAL(18,2)) AS food_cost,
       CAST(COALESCE(o.rev, 0) - COALESCE(l.labor_cost, 0) - COALESCE(f.food, 0) AS DECIMAL(18,2)) AS profit
FROM d LEFT JOIN o ON o.sale_date = d.sale_date LEFT JOIN (SELECT day, CAST(labor_cost AS DECIMAL(18,2)) AS labor_cost FROM labor) l ON l.day = d.sale_date
LEFT JOIN f ON f.sale_date = d.sale_date
"""

MONTHLY_PROFIT_AND_LOSS_SQL = f"""
WITH {shifts_cte()},
m AS (SELECT CAST(x AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(x)),
r AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(total_amount) AS v FROM {ORDERS} o
      WHERE payment_status = 'paid' GROUP BY 1),
e AS (SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month, SUM(amount) AS v FROM expenses GROUP BY 1),
f AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(COALESCE(total_amount, 0)) AS v
      FROM stock_movements WHERE transaction_type = 'sale' GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, SUM(labor_cost) AS v FROM labor GROUP BY 1),
j AS (SELECT m.month, CAST(COALESCE(r.v, 0) AS DECIMAL(18,2)) AS revenue, CAST(COALESCE(e.v, 0) AS DECIMAL(18,2)) AS expenses,
             CAST(COALESCE(f.v, 0) AS DECIMAL(18,2)) AS food_cost, CAST(COALESCE(l.v, 0) AS DECIMAL(18,2)) AS labor_cost
      FROM m LEFT JOIN r USING (month) LEFT JOIN e USING (month) LEFT JOIN f USING (month) LEFT JOIN l USING (month))
SELECT month, revenue, expenses, food_cost, labor_cost,
       CAST(revenue - food_cost - labor_cost AS DECIMAL(18,2)) AS gross_profit,
       CAST(revenue - expenses AS DECIMAL(18,2)) AS net_profit,
       CASE WHEN revenue > 0 THEN {pct_sql("revenue - expenses", "revenue")} ELSE 0 END AS profit_margin
FROM j ORDER BY month
"""

RECENT_TRANSACTIONS_SQL = f"""
WITH o AS (SELECT * FROM {ORDERS} x WHERE created_at >= TIMESTAMP '2024-12-01' AND created_at < TIMESTAMP '2025-01-01'
           ORDER BY created_at DESC, id DESC LIMIT 5),
e AS (SELECT * FROM expenses WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
      ORDER BY expense_date DESC, id DESC LIMIT 5),
u AS (SELECT 'order' AS kind, id AS source_id, created_at AS "at", 'Order #' || order_number AS description,
             CAST(total_amount AS DECIMAL(18,2)) AS amount, status, 0 AS k FROM o
      UNION ALL
      SELECT 'expense', id, CAST(expense_date AS TIMESTAMP), COALESCE(description, 'Expense'),
             CAST(-amount AS DECIMAL(18,2)), 'paid', 1 FROM e)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "at" DESC, k, source_id DESC) AS INTEGER) AS position,
       kind, source_id, "at", description, amount, status FROM u
"""


DAILY_SALES_REFRESH_SQL = f"""
WITH {shifts_cte()},
d AS (SELECT CAST(created_at AS DATE) AS sale_date FROM pos_orders WHERE payment_status = 'paid'
      UNION SELECT CAST(clock_in AS DATE) FROM shifts
      UNION SELECT CAST(created_at AS DATE) FROM stock_movements WHERE transaction_type = 'sale'),
o AS (SELECT CAST(created_at AS DATE) AS sale_date, COUNT(*) AS n, SUM(total_amount) AS rev, SUM(tax) AS tax,
             SUM(total_amount) FILTER (WHERE payment_method = 'cash') AS cash,
             SUM(total_amount) FILTER (WHERE payment_method = 'card') AS card,
             SUM(total_amount) FILTER (WHERE payment_method = 'upi') AS upi
      FROM {ORDERS} x WHERE payment_status = 'paid' GROUP BY 1),
f AS (SELECT CAST(created_at AS DATE) AS sale_date, SUM(COALESCE(total_amount, 0)) AS food
      FROM stock_movements WHERE transaction_type = 'sale' GROUP BY 1)
SELECT d.sale_date, COALESCE(o.n, 0) AS total_orders,
       CAST(COALESCE(o.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(o.tax, 0) AS DECIMAL(18,2)) AS total_tax,
       COALESCE({avg_sql("o.rev", "o.n")}, 0) AS average_order_value,
       CAST(COALESCE(o.cash, 0) AS DECIMAL(18,2)) AS cash_amount,
       CAST(COALESCE(o.card, 0) AS DECIMAL(18,2)) AS card_amount,
       CAST(COALESCE(o.upi, 0) AS DECIMAL(18,2)) AS mobile_amount,
       COALESCE(l.labor_cost, 0) AS labor_cost,
       CAST(COALESCE(f.food, 0) AS DECIMAL(18,2)) AS food_cost,
       CAST(COALESCE(o.rev, 0) - COALESCE(l.labor_cost, 0) - COALESCE(f.food, 0) AS DECIMAL(18,2)) AS profit,
       CAST(0 AS DECIMAL(18,2)) AS total_tips, CAST(0 AS DECIMAL(18,2)) AS voucher_amount
FROM d LEFT JOIN o ON o.sale_date = d.sale_date LEFT JOIN (SELECT day, CAST(labor_cost AS DECIMAL(18,2)) AS labor_cost FROM labor) l ON l.day = d.sale_date
LEFT JOIN f ON f.sale_date = d.sale_date
WHERE d.sale_date IS NOT NULL
"""

DAILY_SALES_HISTORY_SQL = f"""
SELECT sale_date, total_orders, total_revenue, profit FROM ({DAILY_SALES_REFRESH_SQL}) r
WHERE sale_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
ORDER BY sale_date DESC
"""
