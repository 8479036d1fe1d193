"""Guest record jobs: merged duplicates, recomputed figures, expired points and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import customers, people
from tablewise.operators.sales import paid
from tablewise.plans._sql import ORDERS, avg_sql
from tablewise.plans.customers import LOYALTY_LEDGER_SQL
from tablewise.sources.store import new_snapshot_path, write_and_read, write_parquet
from tablewise.sources.tables import Venue


def merge_duplicate_guests(spark: SparkSession, root: str) -> DataFrame:
    """Merge guests who share a phone or e-mail; write who went into whom, the next guest table and the orders."""
    v = Venue(spark, root)
    keep = lambda df, name: write_and_read(df, f"{v.scope}/merge_duplicate_guests/{name}")
    moved = people.duplicate_guests(v.guests, keep)
    moved = write_and_read(moved.where("id <> guest_id"), f"{v.scope}/merged_guest_ids")
    write_parquet(people.merged_guests(v.guests, moved), new_snapshot_path(spark, f"{v.scope}/guests"))
    orders = write_and_read(people.moved_orders(v.orders, moved), f"{v.scope}/pos_orders")
    return people.person_totals(v.guests, moved, orders)


MERGE_DUPLICATE_GUESTS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') AS k FROM guests UNION ALL
  SELECT id, 'e' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM guests),
f AS (SELECT k, MIN(id) AS first FROM c WHERE length(k) > 1 GROUP BY 1 HAVING COUNT(DISTINCT id) > 1),
e AS (SELECT DISTINCT c.id AS a, f.first AS b FROM c JOIN f USING (k) WHERE c.id <> f.first),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r AS (SELECT a AS id, a AS other FROM u UNION SELECT r.id, u.b FROM r JOIN u ON u.a = r.other),
p AS (SELECT g.*, COALESCE((SELECT MIN(other) FROM r WHERE r.id = g.id), g.id) AS guest_id FROM guests g),
o AS (SELECT p.guest_id, COUNT(*) AS n FROM {ORDERS} x JOIN p ON p.id = x.customer_id GROUP BY 1),
s AS (SELECT guest_id, COUNT(*) AS merged_count, CAST(SUM(points_balance) AS BIGINT) AS points_balance,
             CAST(SUM(lifetime_points) AS BIGINT) AS lifetime_points FROM p GROUP BY 1)
SELECT guest_id, merged_count, points_balance, lifetime_points,
       CASE WHEN lifetime_points >= 10000 THEN 'platinum' WHEN lifetime_points >= 5000 THEN 'gold'
            WHEN lifetime_points >= 1000 THEN 'silver' WHEN lifetime_points IS NOT NULL THEN 'bronze' END AS tier,
       COALESCE(o.n, 0) AS order_count
FROM s LEFT JOIN o USING (guest_id)
"""


def guest_stats_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every guest's figures from paid orders and write the next guest table."""
    v = Venue(spark, root)
    stats = write_and_read(people.guest_stats(v.guests, v.orders_where(paid())), f"{v.scope}/guest_stats")
    kinds = dict(v.guests.dtypes)
    new = stats.select("id", *(F.col(c).cast(kinds[c]).alias(c) for c in people.GUEST_STATS))
    write_parquet(v.guests.drop(*people.GUEST_STATS).join(new, "id").select(*v.guests.columns), new_snapshot_path(spark, f"{v.scope}/guests"))
    return stats


GUEST_STATS_REFRESH_SQL = f"""
WITH o AS (SELECT customer_id AS id, COUNT(*) AS n, SUM(total_amount) AS s, MAX(created_at) AS t
           FROM {ORDERS} x WHERE payment_status = 'paid' GROUP BY 1),
n AS (SELECT g.id, COALESCE(o.n, 0) AS total_visits, CAST(COALESCE(o.s, 0) AS DECIMAL(18,2)) AS total_spent,
             COALESCE({avg_sql('o.s', 'o.n')}, 0) AS average_order_value, o.t AS last_visit
      FROM guests g LEFT JOIN o USING (id))
SELECT n.*, n.total_visits IS DISTINCT FROM g.total_visits OR n.total_spent IS DISTINCT FROM g.total_spent
            OR n.average_order_value IS DISTINCT FROM g.average_order_value OR n.last_visit IS DISTINCT FROM g.last_visit AS changed
FROM n JOIN guests g USING (id)
"""


def loyalty_expiry(spark: SparkSession, root: str, as_of: str = "2025-01-01", days: int = 365) -> DataFrame:
    """Expire old unused points; append a movement per guest who loses some and write the next accounts."""
    v = Venue(spark, root)
    before = v.requests_of("earn", "redeem").where(F.col("ts") < F.lit(as_of).cast("timestamp_ntz"))
    ledger = write_and_read(customers.loyalty_ledger(v.guests, before), f"{v.scope}/loyalty_requests")
    decided = write_and_read(people.expired_points(v.guests, ledger, as_of, days), f"{v.scope}/loyalty_expiry")
    lost = decided.where("expired_points > 0").select(
        F.lit(None).cast("bigint").alias("seq"), "guest_id", F.lit("expired").alias("kind"),
        F.col("expired_points").alias("points"), F.lit(as_of).cast("timestamp_ntz").alias("at"),
    )
    write_parquet(customers.loyalty_movements(ledger).unionByName(lost), new_snapshot_path(spark, f"{v.scope}/loyalty_movements"))
    accounts = customers.closing_accounts(v.guests, ledger).drop("points_balance")
    balances = decided.select(F.col("guest_id").alias("id"), F.col("balance_after").alias("points_balance"))
    write_parquet(accounts.join(balances, "id"), new_snapshot_path(spark, f"{v.scope}/loyalty_accounts"))
    return decided


# The first-in-first-out rule point by point: every earned lot covers an interval of all points
# in the order they are used up, and what the redemptions don't reach of an old one expires.
LOYALTY_EXPIRY_SQL = f"""
WITH RECURSIVE decided AS ({LOYALTY_LEDGER_SQL}),
r AS (SELECT DISTINCT q.seq, q.ts, q.kind, q.points, d.guest_id FROM service_requests q JOIN decided d USING (seq) WHERE d.accepted),
a AS (SELECT id AS guest_id, COALESCE(points_balance, 0) AS opening, enrolled_at FROM guests WHERE program_id IS NOT NULL),
lots AS (SELECT guest_id, GREATEST(opening, 0) AS points, -1 AS seq, TIMESTAMP '1900-01-01' AS place,
                enrolled_at IS NULL OR enrolled_at < TIMESTAMP '2024-01-02' AS old FROM a
         UNION ALL SELECT guest_id, points, seq, ts, ts < TIMESTAMP '2024-01-02' FROM r WHERE kind = 'earn'),
upto AS (SELECT *, SUM(points) OVER (PARTITION BY guest_id ORDER BY place, seq) AS reach FROM lots),
used AS (SELECT a.guest_id, GREATEST(-a.opening, 0) + COALESCE(SUM(r.points), 0) AS used, a.opening
         FROM a LEFT JOIN r ON r.guest_id = a.guest_id AND r.kind = 'redeem' GROUP BY a.guest_id, a.opening),
left_over AS (SELECT u.guest_id, SUM(GREATEST(0, LEAST(points, reach - used))) FILTER (WHERE old) AS expired FROM upto u JOIN used USING (guest_id) GROUP BY 1),
b AS (SELECT a.guest_id, a.opening + COALESCE(SUM(CASE r.kind WHEN 'earn' THEN r.points ELSE -r.points END), 0) AS balance
      FROM a LEFT JOIN r USING (guest_id) GROUP BY a.guest_id, a.opening)
SELECT guest_id, balance AS balance_before, COALESCE(expired, 0) AS expired_points, balance - COALESCE(expired, 0) AS balance_after
FROM b LEFT JOIN left_over USING (guest_id)
"""


def guest_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many guests of each first month came back in every later month."""
    orders = Venue(spark, root).raw("pos_orders").where(paid() & F.col("customer_id").isNotNull())
    return people.guest_retention(orders)


GUEST_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
           FROM {ORDERS} o WHERE payment_status = 'paid' AND customer_id IS NOT NULL),
c AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, COUNT(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, COUNT(*) AS active_guests,
       cohort_size, COUNT(*) / cohort_size AS share
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
