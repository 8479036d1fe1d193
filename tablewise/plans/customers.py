"""Guest and loyalty jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators import customers
from tablewise.plans._sql import LINES, ORDERS
from tablewise.sources.store import ensure_checkpoint_dir, new_snapshot_path, write_parquet
from tablewise.sources.tables import Venue


def customer_list(spark: SparkSession, root: str, search: str | None = "ka_o", tier: str = "all", vip: bool | None = None) -> DataFrame:
    """Guests matching a pattern over name, phone and e-mail, newest first."""
    return customers.customer_list(Venue(spark, root).guests, search, tier, vip)


CUSTOMER_LIST_SQL = """
SELECT id, full_name, phone, email, points_balance, lifetime_points,
       CASE WHEN program_id IS NOT NULL THEN tier END AS tier, is_vip
FROM guests
WHERE COALESCE(full_name ILIKE '%ka_o%', FALSE) OR COALESCE(phone ILIKE '%ka_o%', FALSE) OR COALESCE(email ILIKE '%ka_o%', FALSE)
ORDER BY created_at DESC, id DESC
"""


def customer_search(spark: SparkSession, root: str, term: str = "Renka") -> DataFrame:
    """Literal guest search."""
    return customers.customer_search(Venue(spark, root).guests, term)


CUSTOMER_SEARCH_SQL = """
SELECT id, full_name, phone FROM guests
WHERE COALESCE(contains(lower(full_name), 'renka'), FALSE) OR COALESCE(contains(phone, 'Renka'), FALSE)
"""


def recent_orders_of(v: Venue, k: int = 10) -> DataFrame:
    return customers.customer_recent_orders(v.orders_where(F.col("customer_id").isNotNull()), v.lines_by_order(), k)


def customer_recent_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest orders of every guest with line counts."""
    return recent_orders_of(Venue(spark, root), k)


CUSTOMER_RECENT_ORDERS_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id DESC) AS rank
           FROM {ORDERS} o WHERE customer_id IS NOT NULL),
n AS (SELECT order_id, COUNT(*) AS n FROM {LINES} l GROUP BY 1)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, id AS order_id, order_number, status, total_amount, created_at,
       COALESCE(n.n, 0) AS item_count
FROM r LEFT JOIN n ON n.order_id = r.id WHERE rank <= 10
"""


def ledger_of(v: Venue, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    return customers.loyalty_ledger(v.guests, v.requests_of("earn", "redeem"), order)


def loyalty_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Apply earn and redeem requests in order; append movements, write accounts and rejections."""
    v = Venue(spark, root)
    path = write_parquet(ledger_of(v), new_snapshot_path(spark, f"{v.scope}/loyalty_requests"))
    decided = spark.read.parquet(path)
    write_parquet(customers.loyalty_movements(decided), new_snapshot_path(spark, f"{v.scope}/loyalty_movements"))
    write_parquet(customers.closing_accounts(v.guests, decided), new_snapshot_path(spark, f"{v.scope}/loyalty_accounts"))
    write_parquet(decided.where(~F.col("accepted")), new_snapshot_path(spark, f"{v.scope}/loyalty_rejections"))
    return decided.select("seq", "guest_id", "accepted", "reject_reason", "balance_after", "lifetime_after", "tier_after")


def history_of(v: Venue, k: int = 20) -> DataFrame:
    return customers.customer_loyalty_history(customers.loyalty_movements(ledger_of(v)), k)


def customer_loyalty_history(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The newest loyalty movements of every guest."""
    return history_of(Venue(spark, root), k)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each guest with account and both histories nested."""
    v = Venue(spark, root)
    return customers.customer_profile(v.guests, recent_orders_of(v), history_of(v))


def loyalty_totals(spark: SparkSession, root: str) -> DataFrame:
    """Guest count, total points and total stored spend."""
    return customers.loyalty_totals(Venue(spark, root).guests)


LOYALTY_TOTALS_SQL = """
SELECT COUNT(*) AS customer_count, CAST(COALESCE(SUM(COALESCE(points_balance, 0)), 0) AS BIGINT) AS total_points,
       CAST(COALESCE(SUM(COALESCE(total_spent, 0)), 0) AS DECIMAL(18,2)) AS total_spent
FROM guests
"""


def tier_progress(spark: SparkSession, root: str) -> DataFrame:
    """Tier progress by current balance for every account."""
    return customers.tier_progress(Venue(spark, root).guests)


TIER_PROGRESS_SQL = """
WITH g AS (SELECT id, points_balance AS b,
                  CASE WHEN points_balance < 1000 THEN 'silver' WHEN points_balance < 5000 THEN 'gold'
                       WHEN points_balance < 10000 THEN 'platinum' END AS nt,
                  CASE WHEN points_balance < 1000 THEN 1000 WHEN points_balance < 5000 THEN 5000
                       WHEN points_balance < 10000 THEN 10000 END AS nx
           FROM guests WHERE points_balance IS NOT NULL)
SELECT id,
       CASE WHEN b >= 10000 THEN 'platinum' WHEN b >= 5000 THEN 'gold' WHEN b >= 1000 THEN 'silver' ELSE 'bronze' END AS balance_tier,
       nt AS next_tier, CAST(nx - b AS BIGINT) AS points_needed,
       CASE WHEN nx IS NOT NULL THEN CAST(CAST(SIGN(b) * ((2 * ABS(CAST(b AS HUGEINT)) * 10000 + nx) // (2 * nx)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) END AS progress
FROM g
"""


def loyalty_accrue(spark: SparkSession, root: str) -> DataFrame:
    """Add earned points per guest at once; append one earned movement per accepted guest."""
    v = Venue(spark, root)
    path = write_parquet(customers.loyalty_accrue(v.guests, v.requests_of("earn")), new_snapshot_path(spark, f"{v.scope}/loyalty_accrual"))
    decided = spark.read.parquet(path)
    write_parquet(
        decided.where("accepted").select("guest_id", F.lit("earned").alias("kind"), F.col("points_added").alias("points")),
        new_snapshot_path(spark, f"{v.scope}/loyalty_movements_accrued"),
    )
    return decided


LOYALTY_ACCRUE_SQL = """
WITH e AS (SELECT subject_id AS guest_id, CAST(SUM(points) AS BIGINT) AS added
           FROM (SELECT DISTINCT * FROM service_requests WHERE kind = 'earn') r WHERE points > 0 GROUP BY 1),
j AS (SELECT e.*, g.id IS NOT NULL AS ok, COALESCE(g.points_balance, 0) + e.added AS bal,
             COALESCE(g.lifetime_points, 0) + e.added AS life
      FROM e LEFT JOIN guests g ON g.id = e.guest_id AND g.program_id IS NOT NULL)
SELECT guest_id, ok AS accepted, CASE WHEN ok THEN added END AS points_added,
       CASE WHEN ok THEN CAST(bal AS BIGINT) END AS points_balance, CASE WHEN ok THEN CAST(life AS BIGINT) END AS lifetime_points,
       CASE WHEN ok THEN CASE WHEN life >= 10000 THEN 'platinum' WHEN life >= 5000 THEN 'gold' WHEN life >= 1000 THEN 'silver' ELSE 'bronze' END END AS tier
FROM j
"""


def customer_ingest(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Admit guest records in order with unique phone and non-empty e-mail."""
    ensure_checkpoint_dir(spark)
    return customers.customer_ingest(requests, lambda df: df.checkpoint())


def loyalty_backfill(spark: SparkSession, root: str, program_id: int = 1) -> DataFrame:
    """Enrol guests without an account into the default programme."""
    return customers.loyalty_backfill(Venue(spark, root).guests, program_id)


LOYALTY_BACKFILL_SQL = """
SELECT id AS guest_id, CAST(1 AS BIGINT) AS program_id, CAST(0 AS BIGINT) AS points_balance,
       CAST(0 AS BIGINT) AS lifetime_points, 'bronze' AS tier
FROM guests WHERE program_id IS NULL
"""


def customer_erase(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Erase guests; write next guest, order and reservation snapshots."""
    from tablewise.plans.floor import reservations_of

    v = Venue(spark, root)
    path = write_parquet(customers.customer_erase(ids, v.orders), new_snapshot_path(spark, f"{v.scope}/guest_erase"))
    decided = spark.read.parquet(path)
    gone = decided.select(F.col("guest_id").alias("id"))
    write_parquet(v.guests.join(gone, "id", "left_anti"), new_snapshot_path(spark, f"{v.scope}/guests"))
    cleared = v.orders.join(gone.select(F.col("id").alias("customer_id"), F.lit(True).alias("_gone")), "customer_id", "left")
    write_parquet(
        cleared.withColumn("customer_id", F.when(F.col("_gone"), F.lit(None)).otherwise(F.col("customer_id"))).drop("_gone"),
        new_snapshot_path(spark, f"{v.scope}/pos_orders"),
    )
    write_parquet(
        reservations_of(v).where("admitted").join(gone.withColumnRenamed("id", "guest_id"), "guest_id", "left_anti"),
        new_snapshot_path(spark, f"{v.scope}/reservations"),
    )
    return decided


def insert_missing_guests(spark: SparkSession, root: str, target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming guests whose phone is new to the target."""
    return customers.insert_missing(target, incoming, "phone", "id")


_TIER = "CASE WHEN {x} >= 10000 THEN 'platinum' WHEN {x} >= 5000 THEN 'gold' WHEN {x} >= 1000 THEN 'silver' ELSE 'bronze' END"

LOYALTY_LEDGER_SQL = f"""
WITH RECURSIVE q AS (SELECT DISTINCT * FROM service_requests WHERE kind IN ('earn', 'redeem')),
k AS (SELECT q.seq, q.kind, q.subject_id AS guest_id, q.points, g.points_balance, g.lifetime_points, g.tier,
             ROW_NUMBER() OVER (PARTITION BY q.subject_id ORDER BY q.ts, q.seq) AS rn
      FROM q JOIN guests g ON g.id = q.subject_id AND g.program_id IS NOT NULL),
l AS (
  SELECT guest_id, CAST(0 AS BIGINT) AS rn, CAST(COALESCE(points_balance, 0) AS BIGINT) AS bal,
         CAST(COALESCE(lifetime_points, 0) AS BIGINT) AS life, CAST(tier AS VARCHAR) AS tier,
         CAST(NULL AS BOOLEAN) AS ok, CAST(NULL AS VARCHAR) AS reason
  FROM (SELECT DISTINCT guest_id, points_balance, lifetime_points, tier FROM k)
  UNION ALL
  SELECT k.guest_id, k.rn,
         CAST(CASE WHEN k.points IS NULL OR k.points <= 0 THEN l.bal
                   WHEN k.kind = 'redeem' AND k.points > l.bal THEN l.bal
                   WHEN k.kind = 'redeem' THEN l.bal - k.points
                   ELSE l.bal + k.points END AS BIGINT),
         CAST(CASE WHEN k.kind = 'earn' AND k.points > 0 THEN l.life + k.points ELSE l.life END AS BIGINT),
         CASE WHEN k.kind = 'earn' AND k.points > 0 THEN {_TIER.format(x="l.life + k.points")} ELSE l.tier END,
         NOT (k.points IS NULL OR k.points <= 0 OR (k.kind = 'redeem' AND k.points > l.bal)),
         CASE WHEN k.points IS NULL OR k.points <= 0 THEN 'invalid'
              WHEN k.kind = 'redeem' AND k.points > l.bal THEN 'insufficient' END
  FROM l JOIN k ON k.guest_id = l.guest_id AND k.rn = l.rn + 1)
SELECT k.seq, k.guest_id, l.ok AS accepted, l.reason AS reject_reason, l.bal AS balance_after,
       l.life AS lifetime_after, l.tier AS tier_after
FROM l JOIN k ON k.guest_id = l.guest_id AND k.rn = l.rn
UNION ALL
SELECT seq, subject_id, FALSE, 'no_account', NULL, NULL, NULL FROM q
WHERE subject_id NOT IN (SELECT id FROM guests WHERE program_id IS NOT NULL)
"""


CUSTOMER_LOYALTY_HISTORY_SQL = f"""
WITH led AS ({LOYALTY_LEDGER_SQL}),
m AS (SELECT led.seq, led.guest_id, CASE WHEN q.kind = 'earn' THEN 'earned' ELSE 'redeemed' END AS kind,
             q.points, q.ts AS "at"
      FROM led JOIN (SELECT DISTINCT seq, kind, points, ts FROM service_requests WHERE kind IN ('earn', 'redeem')) q
        ON q.seq = led.seq
      WHERE led.accepted),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY guest_id ORDER BY "at" DESC, seq DESC) AS rk FROM m)
SELECT guest_id, CAST(rk AS INTEGER) AS rank, seq, kind, points, "at" FROM r WHERE rk <= 20
"""

CUSTOMER_PROFILE_SQL = f"""
WITH ro AS ({CUSTOMER_RECENT_ORDERS_SQL}),
lh AS ({CUSTOMER_LOYALTY_HISTORY_SQL}),
o AS (SELECT customer_id, list({{'order_id': order_id, 'total_amount': total_amount, 'created_at': created_at,
                                 'item_count': item_count}} ORDER BY rank) AS recent_orders FROM ro GROUP BY 1),
p AS (SELECT guest_id, list({{'seq': seq, 'kind': kind, 'points': points, 'at': "at"}} ORDER BY rank) AS loyalty
      FROM lh GROUP BY 1)
SELECT g.id, g.full_name, g.points_balance, g.tier, COALESCE(o.recent_orders, []) AS recent_orders,
       COALESCE(p.loyalty, []) AS loyalty
FROM guests g LEFT JOIN o ON o.customer_id = g.id LEFT JOIN p ON p.guest_id = g.id
"""
