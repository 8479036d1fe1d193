"""Workforce jobs: time clock, schedules, reviews, staff directory and staff sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.domain import day_range, through_midnight
from tablewise.operators import sales, workforce
from tablewise.operators.maintenance import delete_by_key
from tablewise.plans._sql import ORDERS, ratio_sql, shifts_cte
from tablewise.sources.store import ensure_checkpoint_dir, new_snapshot_path, write_and_read, write_parquet
from tablewise.sources.tables import Venue


def shifts_of(v: Venue) -> tuple[DataFrame, DataFrame]:
    """Shifts and refused punches from the service request log."""
    return workforce.pair_shifts(v.requests_of("clock_in", "clock_out"))


def pair_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Pair clock punches into shifts; write the shift table and the refused punches."""
    v = Venue(spark, root)
    shifts, rejected = shifts_of(v)
    path = write_parquet(shifts, new_snapshot_path(spark, f"{v.scope}/shifts"))
    write_parquet(rejected, new_snapshot_path(spark, f"{v.scope}/shift_rejections"))
    return spark.read.parquet(path)


def clocked_in_staff(spark: SparkSession, root: str) -> DataFrame:
    """Staff whose last shift is still open, newest clock-in first."""
    v = Venue(spark, root)
    return workforce.clocked_in_staff(shifts_of(v)[0], v.staff_users)


def slots_of(v: Venue) -> DataFrame:
    return workforce.schedule_admit(v.requests_of("schedule"), v.staff_users)


def schedule_admit(spark: SparkSession, root: str) -> DataFrame:
    """Admit weekly schedule slots in order; write admitted slots as the schedule table."""
    v = Venue(spark, root)
    decided = write_parquet(slots_of(v), new_snapshot_path(spark, f"{v.scope}/schedule_requests"))
    result = spark.read.parquet(decided)
    write_parquet(result.where("admitted"), new_snapshot_path(spark, f"{v.scope}/staff_schedules"))
    return result


def schedule_list(spark: SparkSession, root: str) -> DataFrame:
    """Admitted slots with staff and weekday names."""
    v = Venue(spark, root)
    return workforce.schedule_list(slots_of(v), v.staff_users)


def staff_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per person: schedule count, review count and average rating."""
    v = Venue(spark, root)
    return workforce.staff_cards(v.staff_users, slots_of(v), v.reviews)


def review_list(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with subject and reviewer names, newest first."""
    v = Venue(spark, root)
    return workforce.review_list(v.reviews, v.staff_users)


REVIEW_LIST_SQL = """
SELECT r.id, r.review_date, r.rating, s.full_name AS subject_name, rv.full_name AS reviewer_name, r.feedback
FROM staff_reviews r JOIN staff_users s ON s.id = r.user_id
LEFT JOIN staff_users rv ON rv.id = r.reviewer_id
ORDER BY r.review_date DESC, r.id DESC
"""


def review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average rating and review count for every staff user."""
    v = Venue(spark, root)
    return workforce.review_stats(v.reviews, v.staff_users)


REVIEW_STATS_SQL = f"""
SELECT s.id AS user_id,
       COALESCE({ratio_sql("SUM(r.rating)", "COUNT(r.rating)", 2)}, 0) AS average_rating,
       COUNT(r.id) AS total_reviews
FROM staff_users s LEFT JOIN staff_reviews r ON r.user_id = s.id
GROUP BY s.id
"""


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review figures and metric totals for cashiers, waiters and kitchen staff."""
    v = Venue(spark, root)
    return workforce.review_summary(v.reviews, v.staff_users)


def review_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate review submissions and fill missing metrics."""
    v = Venue(spark, root)
    return workforce.review_ingest(v.reviews, v.staff_users)


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff with role names and headcounts."""
    return workforce.staff_directory(Venue(spark, root).staff_users)


STAFF_DIRECTORY_SQL = """
SELECT id, username, full_name, email,
       CASE role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' WHEN 3 THEN 'cashier' WHEN 4 THEN 'waiter' WHEN 5 THEN 'kitchen' END AS role_name,
       department_id, is_active,
       COUNT(*) OVER () AS headcount_total,
       COUNT(*) FILTER (WHERE is_active) OVER () AS headcount_active
FROM staff_users ORDER BY full_name ASC NULLS LAST, id
"""


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a known role, newest first."""
    return workforce.user_directory(Venue(spark, root).staff_users)


USER_DIRECTORY_SQL = """
SELECT id, username, email,
       CASE role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' WHEN 3 THEN 'cashier' WHEN 4 THEN 'waiter' WHEN 5 THEN 'kitchen' END AS role_name,
       is_active, last_login
FROM staff_users WHERE role_id IN (1, 2, 3, 4, 5)
ORDER BY created_at DESC, id
"""


def staff_search(spark: SparkSession, root: str, term: str = "MIR") -> DataFrame:
    """Literal staff search."""
    return workforce.staff_search(Venue(spark, root).staff_users, term)


STAFF_SEARCH_SQL = """
SELECT id, username, full_name FROM staff_users
WHERE contains(lower(full_name), 'mir') OR contains(lower(email), 'mir')
   OR contains(lower(username), 'mir') OR contains(phone, 'MIR')
"""


def staff_sales_performance(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """Paid-order sales per cashier and waiter (end day counts only at midnight)."""
    v = Venue(spark, root)
    orders = v.orders_where(sales.paid() & through_midnight(F.col("created_at"), start, end))
    return workforce.staff_sales_performance(orders, v.staff_users)


STAFF_SALES_PERFORMANCE_SQL = f"""
SELECT s.id, s.full_name, s.role_id, COUNT(o.id) AS orders_taken,
       CAST(SUM(o.total_amount) AS DECIMAL(18,2)) AS total_sales,
       CASE WHEN COUNT(o.id) > 0 THEN CAST(CAST(SIGN(SUM(o.total_amount)) * ((2 * ABS(CAST(SUM(o.total_amount) * 100 AS HUGEINT)) + COUNT(o.id)) // (2 * COUNT(o.id))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END AS avg_order_value,
       COUNT(DISTINCT CAST(o.created_at AS DATE)) AS days_worked
FROM staff_users s LEFT JOIN (
  SELECT * FROM {ORDERS} x WHERE payment_status = 'paid'
    AND created_at >= TIMESTAMP '2024-01-01' AND created_at <= TIMESTAMP '2024-06-30') o
  ON o.waiter_id = s.id
WHERE s.role_id IN (3, 4)
GROUP BY s.id, s.full_name, s.role_id
ORDER BY total_sales DESC NULLS FIRST, s.id
"""


def staff_sales_snapshot(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-31", n: int = 5) -> DataFrame:
    """Orders and sales of the first staff by name over a period."""
    v = Venue(spark, root)
    orders = v.orders_where(day_range(F.col("created_at"), start, end))
    return workforce.staff_sales_snapshot(orders, v.staff_users, n)


def staff_ingest(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Admit new staff accounts in order with unique username and e-mail."""
    ensure_checkpoint_dir(spark)
    return workforce.staff_ingest(requests, lambda df: df.checkpoint())


def delete_reviews(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Remove reviews by id, report ids not found, and write the next review snapshot."""
    v = Venue(spark, root)
    outcome, remaining = delete_by_key(v.reviews, ids, "id")
    path = write_parquet(outcome, new_snapshot_path(spark, f"{v.scope}/review_deletes"))
    write_parquet(remaining, new_snapshot_path(spark, f"{v.scope}/staff_reviews"))
    return spark.read.parquet(path)


def staff_purge(spark: SparkSession, root: str) -> DataFrame:
    """Purge staff not referenced by orders, expenses or stock movements; write next snapshots."""
    v = Venue(spark, root)
    decided_path = write_parquet(
        workforce.staff_purge(v.staff_users, v.orders, v.expenses, v.stock_movements),
        new_snapshot_path(spark, f"{v.scope}/staff_purge"),
    )
    decided = spark.read.parquet(decided_path)
    gone = decided.where("purged").select(F.col("user_id").alias("id"))
    write_parquet(v.staff_users.join(gone, "id", "left_anti"), new_snapshot_path(spark, f"{v.scope}/staff_users"))
    keep_user = decided.where("purged").select("user_id")
    write_parquet(
        slots_of(v).where("admitted").join(keep_user, "user_id", "left_anti"),
        new_snapshot_path(spark, f"{v.scope}/staff_schedules"),
    )
    write_parquet(
        shifts_of(v)[0].join(keep_user, "user_id", "left_anti"),
        new_snapshot_path(spark, f"{v.scope}/shifts"),
    )
    write_parquet(
        v.reviews.join(keep_user, "user_id", "left_anti"),
        new_snapshot_path(spark, f"{v.scope}/staff_reviews"),
    )
    return decided


def last_login(spark: SparkSession, root: str) -> DataFrame:
    """Move each user's last login to their latest one in the log; write the next staff table.

    The service request log has no login command; a clock-in is the moment a
    staff member signs in at the till, so clock-in punches stand for logins.
    """
    v = Venue(spark, root)
    logins = v.raw("service_requests").where("kind = 'clock_in'").select(F.col("subject_id").alias("user_id"), F.col("ts").alias("at"))
    staff = write_and_read(workforce.last_login(v.staff_users, logins).select(*v.staff_users.columns), f"{v.scope}/staff_users")
    return staff.select(F.col("id").alias("user_id"), "last_login")


def staff_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Total and active staff."""
    return workforce.staff_headcount(Venue(spark, root).staff_users)


STAFF_HEADCOUNT_SQL = "SELECT COUNT(*) AS total_staff, COUNT(*) FILTER (WHERE is_active) AS active_staff FROM staff_users"


def staff_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours worked and labor cost per staff member and month."""
    v = Venue(spark, root)
    return workforce.staff_hours(shifts_of(v)[0], v.staff_users)


PAIR_SHIFTS_SQL = f"""
WITH {shifts_cte()}
SELECT user_id, clock_in_seq, clock_in, clock_out, total_hours, status FROM shifts
"""

CLOCKED_IN_STAFF_SQL = f"""
WITH {shifts_cte()}
SELECT s.user_id, u.full_name, s.clock_in FROM shifts s JOIN staff_users u ON u.id = s.user_id
WHERE s.status = 'active' ORDER BY s.clock_in DESC, s.user_id
"""

STAFF_SALES_SNAPSHOT_SQL = f"""
WITH f AS (SELECT id, full_name FROM staff_users ORDER BY full_name ASC NULLS LAST, id LIMIT 5),
o AS (SELECT waiter_id, COUNT(*) AS n, SUM(total_amount) AS s FROM {ORDERS} x
      WHERE created_at >= TIMESTAMP '2024-12-01' AND created_at < TIMESTAMP '2025-01-01' GROUP BY 1),
j AS (SELECT f.id, f.full_name, COALESCE(o.n, 0) AS orders, CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS sales
      FROM f LEFT JOIN o ON o.waiter_id = f.id)
SELECT * FROM j WHERE orders > 0 OR NOT EXISTS (SELECT 1 FROM j WHERE orders > 0)
"""

REVIEW_SUMMARY_SQL = f"""
WITH m AS (
  SELECT r.*, json_valid(metrics) AS ok,
         CASE WHEN json_valid(metrics) THEN json_extract_string(metrics, '$.orders_processed') END AS op,
         CASE WHEN json_valid(metrics) THEN json_extract_string(metrics, '$.sales_amount') END AS sa
  FROM staff_reviews r),
v AS (
  SELECT user_id, rating, review_date,
         CASE WHEN ok AND regexp_full_match(op, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trunc(CAST(op AS DOUBLE)) ELSE 0 END AS orders,
         CASE WHEN ok AND regexp_full_match(sa, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(sa AS DOUBLE) ELSE 0 END AS sales
  FROM m),
agg AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS rs, COUNT(rating) AS rc, MAX(review_date) AS last_date,
               SUM(orders) AS orders, SUM(sales) AS sales FROM v GROUP BY 1)
SELECT u.id AS user_id, u.full_name, COALESCE(a.n, 0) AS review_count,
       COALESCE({ratio_sql("a.rs", "a.rc", 2)}, 0) AS average_rating,
       a.last_date AS last_review_date, CAST(COALESCE(a.orders, 0) AS BIGINT) AS total_orders,
       CAST(ROUND(COALESCE(a.sales, 0), 2) AS DECIMAL(18,2)) AS total_sales
FROM staff_users u LEFT JOIN agg a ON a.user_id = u.id
WHERE u.role_id IN (3, 4, 5)
ORDER BY average_rating DESC, user_id
"""


STAFF_HOURS_SQL = f"""
WITH {shifts_cte()}
SELECT s.user_id, u.full_name, CAST(date_trunc('month', s.clock_in) AS DATE) AS month,
       COUNT(*) FILTER (WHERE s.status = 'completed') AS completed_shifts,
       COUNT(*) FILTER (WHERE s.status <> 'completed') AS open_shifts,
       CAST(COALESCE(SUM(s.total_hours) FILTER (WHERE s.status = 'completed'), 0) AS DECIMAL(18,2)) AS hours,
       CAST(CAST(COALESCE(SUM(s.total_hours) FILTER (WHERE s.status = 'completed'), 0) AS DECIMAL(18,2))
            * COALESCE(u.hourly_rate, 0) AS DECIMAL(18,2)) AS labor_cost
FROM shifts s LEFT JOIN staff_users u ON u.id = s.user_id
GROUP BY s.user_id, u.full_name, u.hourly_rate, 3
"""

STAFF_PURGE_SQL = f"""
WITH refs AS (
  SELECT waiter_id AS user_id, 'o' AS src, id FROM {ORDERS} x
  UNION ALL SELECT created_by, 'e', id FROM expenses
  UNION ALL SELECT approved_by, 'e', id FROM expenses WHERE approved_by <> COALESCE(created_by, -1)
  UNION ALL SELECT created_by, 'm', id FROM stock_movements),
b AS (SELECT user_id, COUNT(*) AS n FROM refs WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.id AS user_id, b.n IS NULL AS purged, COALESCE(b.n, 0) AS blocking_rows
FROM staff_users u LEFT JOIN b ON b.user_id = u.id
"""

LAST_LOGIN_SQL = """
WITH l AS (SELECT subject_id, MAX(ts) AS at FROM service_requests WHERE kind = 'clock_in' GROUP BY 1)
SELECT u.id AS user_id, CASE WHEN l.at IS NULL THEN u.last_login WHEN u.last_login IS NULL THEN l.at
                              ELSE GREATEST(u.last_login, l.at) END AS last_login
FROM staff_users u LEFT JOIN l ON l.subject_id = u.id
"""


SCHEDULE_ADMIT_SQL = """
WITH RECURSIVE q AS (SELECT DISTINCT * FROM service_requests WHERE kind = 'schedule'),
j AS (SELECT q.*, q.subject_id AS user_id, COALESCE(q.status, '') = 'break' AS is_break,
             (u.id IS NULL OR q.day_of_week IS NULL OR q.day_of_week NOT BETWEEN 0 AND 6
              OR q.start_secs IS NULL OR q.end_secs IS NULL) AS bad
      FROM q LEFT JOIN staff_users u ON u.id = q.subject_id),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, day_of_week ORDER BY ts, seq) AS rn FROM j WHERE NOT bad),
s AS (
  SELECT DISTINCT user_id, day_of_week, CAST(0 AS BIGINT) AS rn,
         CAST([] AS STRUCT(s INTEGER, e INTEGER)[]) AS slots, CAST(NULL AS BOOLEAN) AS ok
  FROM k
  UNION ALL
  SELECT k.user_id, k.day_of_week, k.rn,
         CASE WHEN len(list_filter(s.slots, lambda x: x.s < k.end_secs AND x.e > k.start_secs)) > 0 THEN s.slots
              ELSE list_append(s.slots, {'s': k.start_secs, 'e': k.end_secs}) END,
         len(list_filter(s.slots, lambda x: x.s < k.end_secs AND x.e > k.start_secs)) = 0
  FROM s JOIN k ON k.user_id = s.user_id AND k.day_of_week = s.day_of_week AND k.rn = s.rn + 1)
SELECT k.seq, k.user_id, k.day_of_week, k.start_secs, k.end_secs, k.is_break, s.ok AS admitted,
       CASE WHEN NOT s.ok THEN 'overlap' END AS reject_reason
FROM s JOIN k ON k.user_id = s.user_id AND k.day_of_week = s.day_of_week AND k.rn = s.rn
UNION ALL
SELECT seq, user_id, day_of_week, start_secs, end_secs, is_break, FALSE, 'invalid' FROM j WHERE bad
"""

SCHEDULE_LIST_SQL = f"""
WITH a AS ({SCHEDULE_ADMIT_SQL})
SELECT a.seq, u.full_name, a.day_of_week,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][a.day_of_week + 1] AS day_name,
       a.start_secs, a.end_secs, a.is_break
FROM a JOIN staff_users u ON u.id = a.user_id WHERE a.admitted
ORDER BY u.full_name ASC NULLS LAST, a.day_of_week, a.start_secs, a.seq
"""

STAFF_CARDS_SQL = f"""
WITH a AS ({SCHEDULE_ADMIT_SQL}),
c AS (SELECT user_id, COUNT(*) AS n FROM a WHERE admitted GROUP BY 1),
r AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS rs, COUNT(rating) AS rc FROM staff_reviews GROUP BY 1)
SELECT u.id,
       COALESCE(CASE u.role_id WHEN 1 THEN 'admin' WHEN 2 THEN 'manager' WHEN 3 THEN 'cashier' WHEN 4 THEN 'waiter'
                               WHEN 5 THEN 'kitchen' END, 'Unknown') AS role_name,
       COALESCE(CAST(u.department_id AS VARCHAR), 'Not Assigned') AS department,
       COALESCE(c.n, 0) AS schedule_count, COALESCE(r.n, 0) AS review_count,
       COALESCE({ratio_sql("r.rs", "r.rc", 1, "DECIMAL(4,1)")}, 0) AS average_rating
FROM staff_users u LEFT JOIN c ON c.user_id = u.id LEFT JOIN r ON r.user_id = u.id
"""


def _metric_sql(name: str, default: str) -> str:
    path = f"'$.{name}'"
    number = f"json_type(metrics, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN reason IS NOT NULL THEN NULL "
        f"WHEN json_valid(metrics) AND {number} THEN CAST(json_extract(metrics, {path}) AS DOUBLE) "
        f"ELSE {default} END AS {name}"
    )


REVIEW_INGEST_SQL = f"""
WITH j AS (SELECT r.id, r.metrics,
                  CASE WHEN u.id IS NULL THEN 'unknown_user'
                       WHEN r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 THEN 'rating' END AS reason
           FROM staff_reviews r LEFT JOIN staff_users u ON u.id = r.user_id)
SELECT id, reason IS NULL AS accepted, reason AS reject_reason,
       {_metric_sql("orders_processed", "0.0")}, {_metric_sql("sales_amount", "0.0")},
       {_metric_sql("customer_rating", "0.0")}, {_metric_sql("attendance_percentage", "100.0")}
FROM j
"""
