"""Guests and loyalty: directory, searches, histories, the points ledger and guest upkeep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tablewise.functions.domain import TIER_THRESHOLDS, is_blank, tier_of, tier_of_value
from tablewise.operators.folds import Fold, as_int, ordered_fold, value
from tablewise.operators.orders import line_counts
from tablewise.operators.workforce import unique_admission_rounds


def customer_list(guests: DataFrame, search: str | None = None, tier: str = "all", vip: bool | None = None) -> DataFrame:
    """Guests matching a case-insensitive pattern (``%`` and ``_`` stay wildcards), newest first."""
    picked = guests
    if search:
        pattern = f"%{search}%"
        hit = F.lit(False)
        for c in ("full_name", "phone", "email"):
            hit = hit | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        picked = picked.where(hit)
    if tier and tier != "all":
        picked = picked.where(F.col("tier") == tier)
    if vip is not None:
        picked = picked.where(F.col("is_vip") == vip)
    return picked.select(
        "id", "full_name", "phone", "email", "points_balance", "lifetime_points",
        F.when(F.col("program_id").isNotNull(), F.col("tier")).alias("tier"), "is_vip",
        "created_at",
    ).orderBy(F.desc("created_at"), F.desc("id")).drop("created_at")


def customer_search(guests: DataFrame, term: str) -> DataFrame:
    """Literal match: name in any case, or phone as typed."""
    hit = F.coalesce(F.lower(F.col("full_name")).contains(term.lower()), F.lit(False)) | F.coalesce(
        F.col("phone").contains(term), F.lit(False)
    )
    return guests.where(hit).select("id", "full_name", "phone")


def customer_recent_orders(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest orders of every guest with line counts.

    Spark limits each guest to ``k`` rows inside every map partition before
    the window's shuffle, so the house account that names a few percent of
    all orders ships only ``k`` rows per partition.  Lines are counted only for
    the orders that survive the ranking.
    """
    w = Window.partitionBy("customer_id").orderBy(F.desc("created_at"), F.desc("id"))
    top = (
        orders.where(F.col("customer_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    counts = line_counts(lines.join(top.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    return top.join(counts, top.id == counts.order_id, "left").select(
        "customer_id", "rank", F.col("id").alias("order_id"), "order_number", "status", "total_amount",
        "created_at", F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
    )


LOYALTY_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("accepted", BooleanType()),
        StructField("reject_reason", StringType()),
        StructField("balance_after", LongType()),
        StructField("lifetime_after", LongType()),
        StructField("tier_after", StringType()),
    ]
)


class PointsLedger(Fold):
    """Guarded points balance: earn raises balance and lifetime (tier from lifetime);
    a redemption above the balance is refused; refusals change nothing."""

    def begin(self, row):
        return {
            "bal": as_int(row.opening_balance) or 0,
            "life": as_int(row.opening_lifetime) or 0,
            "tier": value(row.opening_tier),
        }

    def step(self, s, row):
        p = as_int(row.points)
        seq = int(row.seq)
        if p is None or p <= 0:
            return [(seq, False, "invalid", s["bal"], s["life"], s["tier"])]
        if row.kind == "redeem":
            if p > s["bal"]:
                return [(seq, False, "insufficient", s["bal"], s["life"], s["tier"])]
            s["bal"] -= p
        else:
            s["bal"] += p
            s["life"] += p
            s["tier"] = tier_of_value(s["life"])
        return [(seq, True, None, s["bal"], s["life"], s["tier"])]


def loyalty_ledger(guests: DataFrame, requests: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Apply earn and redeem requests per guest in order against the opening account.

    Guests without an account are refused ``no_account`` outside the fold.
    """
    accounts = guests.where(F.col("program_id").isNotNull()).select(
        F.col("id").alias("guest_id"),
        F.col("points_balance").alias("opening_balance"),
        F.col("lifetime_points").alias("opening_lifetime"),
        F.col("tier").alias("opening_tier"),
        F.lit(True).alias("_account"),
    )
    base = requests.select("seq", "ts", "kind", F.col("subject_id").alias("guest_id"), "points").join(
        accounts, "guest_id", "left"
    )
    with_account = base.where(F.col("_account").isNotNull())
    decided = ordered_fold(
        with_account.select("guest_id", "ts", "seq", "kind", "points", "opening_balance", "opening_lifetime", "opening_tier"),
        ["guest_id"], list(order), PointsLedger(), LOYALTY_SCHEMA,
    )
    ok = with_account.select("seq", "guest_id", "kind", "points", "ts").join(decided, "seq")
    none = base.where(F.col("_account").isNull()).select(
        "seq", "guest_id", "kind", "points", "ts", F.lit(False).alias("accepted"), F.lit("no_account").alias("reject_reason"),
        F.lit(None).cast("bigint").alias("balance_after"), F.lit(None).cast("bigint").alias("lifetime_after"),
        F.lit(None).cast("string").alias("tier_after"),
    )
    return ok.unionByName(none)


def loyalty_movements(ledger: DataFrame) -> DataFrame:
    """Accepted ledger rows as movements: ``earned`` or ``redeemed`` with positive points."""
    return ledger.where("accepted").select(
        "seq", "guest_id",
        F.when(F.col("kind") == "earn", F.lit("earned")).otherwise(F.lit("redeemed")).alias("kind"),
        F.col("points").cast("bigint").alias("points"), F.col("ts").alias("at"),
    )


def closing_accounts(guests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every loyalty account as the last accepted request of ``ledger`` leaves it."""
    closing = ledger.where("accepted").groupBy("guest_id").agg(
        F.max_by(F.struct("balance_after", "lifetime_after", "tier_after"), F.struct("ts", "seq")).alias("_c")
    )
    return guests.where(F.col("program_id").isNotNull()).join(closing, guests.id == closing.guest_id, "left").select(
        "id", "program_id",
        F.coalesce(F.col("_c.balance_after"), F.col("points_balance")).alias("points_balance"),
        F.coalesce(F.col("_c.lifetime_after"), F.col("lifetime_points")).alias("lifetime_points"),
        F.coalesce(F.col("_c.tier_after"), F.col("tier")).alias("tier"),
    )


def customer_loyalty_history(movements: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest loyalty movements of every guest."""
    w = Window.partitionBy("guest_id").orderBy(F.desc("at"), F.desc("seq"))
    return (
        movements.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("guest_id", "rank", "seq", "kind", "points", "at")
    )


def customer_profile(guests: DataFrame, recent: DataFrame, history: DataFrame) -> DataFrame:
    """Guests with both bounded histories nested in rank order (empty arrays when none)."""
    orders_nested = recent.groupBy(F.col("customer_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "order_id", "total_amount", "created_at", "item_count"))).alias("_o")
    )
    points_nested = history.groupBy(F.col("guest_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "seq", "kind", "points", "at"))).alias("_l")
    )
    recent_orders = F.transform(
        F.coalesce(F.col("_o"), F.array()),
        lambda x: F.struct(x["order_id"].alias("order_id"), x["total_amount"].alias("total_amount"),
                           x["created_at"].alias("created_at"), x["item_count"].alias("item_count")),
    )
    loyalty = F.transform(
        F.coalesce(F.col("_l"), F.array()),
        lambda x: F.struct(x["seq"].alias("seq"), x["kind"].alias("kind"), x["points"].alias("points"), x["at"].alias("at")),
    )
    return (
        guests.select("id", "full_name", "points_balance", "tier")
        .join(orders_nested, "id", "left")
        .join(points_nested, "id", "left")
        .select("id", "full_name", "points_balance", "tier", recent_orders.alias("recent_orders"), loyalty.alias("loyalty"))
    )


def loyalty_totals(guests: DataFrame) -> DataFrame:
    """Guest count, total point balance and total stored spend (nulls as 0)."""
    return guests.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum(F.coalesce(F.col("points_balance"), F.lit(0))), F.lit(0)).cast("bigint").alias("total_points"),
        F.coalesce(F.sum(F.coalesce(F.col("total_spent"), F.lit(0))), F.lit(0)).cast("decimal(18,2)").alias("total_spent"),
    )


def _next_tier(points: Column) -> tuple[Column, Column]:
    """The next tier above ``points`` and its threshold (null at the top tier)."""
    name = F.lit(None).cast("string")
    threshold = F.lit(None).cast("bigint")
    for i in range(len(TIER_THRESHOLDS) - 1, 0, -1):
        nxt, at = TIER_THRESHOLDS[i]
        name = F.when(points < at, F.lit(nxt)).otherwise(name)
        threshold = F.when(points < at, F.lit(at).cast("bigint")).otherwise(threshold)
    return name, threshold


def tier_progress(guests: DataFrame) -> DataFrame:
    """Tier by current balance, next tier, points needed and progress percent."""
    bal = F.col("points_balance")
    nxt, at = _next_tier(bal)
    return guests.where(bal.isNotNull()).select(
        "id",
        tier_of(bal).alias("balance_tier"),
        nxt.alias("next_tier"),
        (at - bal).cast("bigint").alias("points_needed"),
        F.round(bal.cast("decimal(20,0)") * 100 / at.cast("decimal(20,0)"), 2).cast("decimal(10,2)").alias("progress"),
    )


def loyalty_accrue(guests: DataFrame, earnings: DataFrame) -> DataFrame:
    """Add each guest's earned points at once and recompute the tier from lifetime points."""
    sums = earnings.where(F.col("points") > 0).groupBy(F.col("subject_id").alias("guest_id")).agg(
        F.sum("points").cast("bigint").alias("_added")
    )
    accounts = guests.where(F.col("program_id").isNotNull()).select(
        F.col("id").alias("guest_id"), "points_balance", "lifetime_points", F.lit(True).alias("_account")
    )
    joined = sums.join(accounts, "guest_id", "left")
    ok = F.col("_account").isNotNull()
    life = F.coalesce(F.col("lifetime_points"), F.lit(0)) + F.col("_added")
    return joined.select(
        "guest_id",
        ok.alias("accepted"),
        F.when(ok, F.col("_added")).alias("points_added"),
        F.when(ok, F.coalesce(F.col("points_balance"), F.lit(0)) + F.col("_added")).cast("bigint").alias("points_balance"),
        F.when(ok, life).cast("bigint").alias("lifetime_points"),
        F.when(ok, tier_of(life)).alias("tier"),
    )


def customer_ingest(requests: DataFrame, checkpoint) -> DataFrame:
    """Admit guest records in id order unless the phone or a non-empty e-mail is taken.

    ``requests`` has ``request_id``, ``full_name``, ``phone`` and ``email``.
    """
    missing = is_blank(F.col("full_name")) | is_blank(F.col("phone"))
    keyed = requests.select("request_id", "full_name", "phone", F.nullif(F.col("email"), F.lit("")).alias("email_key"))
    candidates = keyed.where(~missing).select("request_id", "phone", "email_key")
    decided = unique_admission_rounds(candidates, ["phone", "email_key"], checkpoint)
    out = keyed.join(decided, "request_id", "left")
    ok = F.coalesce(F.col("admitted"), F.lit(False))
    return out.select(
        "request_id",
        ok.alias("admitted"),
        F.when(missing, F.lit("missing")).when(~ok, F.lit("taken")).alias("reject_reason"),
        F.when(ok, F.substring(F.col("full_name"), 1, 100)).alias("full_name"),
        F.when(ok, F.lit(1)).cast("bigint").alias("program_id"),
        F.when(ok, F.lit(0)).cast("bigint").alias("points_balance"),
        F.when(ok, F.lit("bronze")).alias("tier"),
    )


def loyalty_backfill(guests: DataFrame, program_id: int = 1) -> DataFrame:
    """Enrol every guest without an account into ``program_id`` with zero points."""
    return guests.where(F.col("program_id").isNull()).select(
        F.col("id").alias("guest_id"),
        F.lit(program_id).cast("bigint").alias("program_id"),
        F.lit(0).cast("bigint").alias("points_balance"),
        F.lit(0).cast("bigint").alias("lifetime_points"),
        F.lit("bronze").alias("tier"),
    )


def customer_erase(ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Erase requested guests; count the distinct orders whose guest reference is cleared."""
    refs = orders.join(ids.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").groupBy(
        "customer_id"
    ).agg(F.countDistinct("id").alias("_n"))
    return ids.select(F.col("id").alias("guest_id")).join(
        refs.withColumnRenamed("customer_id", "guest_id"), "guest_id", "left"
    ).select("guest_id", F.lit(True).alias("erased"), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("orders_detached"))


def insert_missing(target: DataFrame, incoming: DataFrame, key: str, order: str = "id") -> DataFrame:
    """Idempotent load: add incoming rows whose natural key is new to the target.

    Among incoming rows sharing a key the one first by ``order`` is taken;
    rows with a null key are never inserted.
    """
    firsts = incoming.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias(order))
    taken = incoming.join(firsts, [key, order], "left_semi")
    new = taken.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return target.unionByName(new.select(*target.columns))

