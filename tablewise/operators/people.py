"""One person, one record: guests recorded more than once, and figures recomputed from their orders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.domain import tier_of, trim_ws
from tablewise.functions.money import average, sum_money, zero

Keep = Callable[[DataFrame, str], DataFrame]


def smallest_reachable(links: DataFrame, keep: Keep) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): root is the smallest id it is connected to.

    Links between roots are contracted round by round.  Every root with a smaller
    neighbour moves under the smallest of them, and the trees this makes are flattened by
    jumping to the parent's parent.  Only local minima stay roots, at most half of those that
    still have links, so a chain of n ids takes about log2(n) rounds.  ``keep`` writes a
    table and returns it read back, which cuts the lineage between rounds.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = keep(links.where("a <> b").select(*ordered("a", "b")).distinct(), "links")
    roots = keep(links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("id"), F.col("a").alias("root")), "roots")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = keep(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("parent")), "parents")
        settled = False
        while not settled:
            above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
            jumped = keep(parents.join(above, "parent"), "parents")
            settled = jumped.where("above <> parent").isEmpty()
            parents = jumped.select("id", F.col("above").alias("parent"))
        under = lambda name: parents.select(F.col("id").alias(name), F.col("parent").alias(f"{name}_root"))
        roots = keep(roots.join(under("root"), "root", "left").select("id", F.coalesce("root_root", "root").alias("root")), "roots")
        moved = links.join(under("a"), "a").join(under("b"), "b").where("a_root <> b_root")
        links = keep(moved.select(*ordered("a_root", "b_root")).distinct(), "links")
    return roots


def phone_key(phone: Column) -> Column:
    """The digits of a phone number, null if there are none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))


def email_key(email: Column) -> Column:
    """An e-mail address without surrounding white space and case, null if empty."""
    return F.nullif(F.lower(trim_ws(email)), F.lit(""))


def duplicate_guests(guests: DataFrame, keep: Keep) -> DataFrame:
    """(id, guest_id) for every guest that shares a phone or e-mail with another, however long the chain.

    ``guest_id`` is the smallest id of the person.  Each value links its guests to the
    smallest of them only, so a phone shared by many guests makes no pairs among them.
    """
    contacts = guests.select("id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), phone_key(F.col("phone")).alias("value")),
        F.struct(F.lit("email").alias("kind"), email_key(F.col("email")).alias("value")),
    )).alias("contact")).where("contact.value is not null").select("id", "contact.kind", "contact.value")
    shared = contacts.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = contacts.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return smallest_reachable(links, keep).withColumnRenamed("root", "guest_id")


def _person(moved: DataFrame, id_column: str) -> DataFrame:
    return moved.select(F.col("id").alias(id_column), "guest_id")


def merged_guests(guests: DataFrame, moved: DataFrame) -> DataFrame:
    """The guest table with one row per person, under the smallest id.

    A field takes the value of the smallest id that has one.  Visits, spend and points are
    summed, the tier follows from the summed lifetime points, and the last visit is the latest.
    """
    known = guests.join(_person(moved, "id"), "id", "left").withColumn("guest_id", F.coalesce("guest_id", "id"))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id")))
    lifetime = F.sum("lifetime_points")
    visits, spent = F.sum("total_visits"), sum_money("total_spent")
    made = {
        "loyalty_points": F.sum("loyalty_points"), "points_balance": F.sum("points_balance"), "lifetime_points": lifetime,
        "total_visits": visits, "total_spent": spent, "average_order_value": F.coalesce(average(F.coalesce(spent, zero()), visits), zero()),
        "tier": F.when(lifetime.isNotNull(), tier_of(lifetime)), "last_visit": F.max("last_visit"), "is_vip": F.bool_or("is_vip"),
        "created_at": F.min("created_at"), "updated_at": F.max("updated_at"), "enrolled_at": F.min("enrolled_at"),
    }
    fields = [f for f in guests.schema.fields if f.name != "id"]
    merged = known.groupBy("guest_id").agg(*(made.get(f.name, first(f.name)).cast(f.dataType).alias(f.name) for f in fields))
    return merged.withColumnRenamed("guest_id", "id").select(*guests.columns)


def moved_orders(orders: DataFrame, moved: DataFrame) -> DataFrame:
    """Orders that name a merged record name the person's remaining one instead."""
    found = orders.join(_person(moved, "customer_id"), "customer_id", "left")
    return found.withColumn("customer_id", F.coalesce("guest_id", "customer_id")).select(*orders.columns)


def person_totals(guests: DataFrame, moved: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person: number of records, summed points, tier and number of orders.

    ``orders`` already name the remaining guests and have no repeats.
    """
    counts = orders.groupBy(F.col("customer_id").alias("guest_id")).agg(F.count("*").alias("order_count"))
    lifetime = F.sum("lifetime_points")
    return (
        guests.join(_person(moved, "id"), "id", "left")
        .groupBy(F.coalesce("guest_id", "id").alias("guest_id"))
        .agg(
            F.count("*").alias("merged_count"),
            F.sum("points_balance").alias("points_balance"),
            lifetime.alias("lifetime_points"),
            F.when(lifetime.isNotNull(), tier_of(lifetime)).alias("tier"),
        )
        .join(counts, "guest_id", "left")
        .withColumn("order_count", F.coalesce("order_count", F.lit(0)))
    )


GUEST_STATS = ["total_visits", "total_spent", "average_order_value", "last_visit"]


def guest_stats(guests: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, spend, average order value and last visit of every guest from their paid ``orders``.

    ``changed`` tells whether one of them differs from what is stored.  Guests without
    orders get zeros and no last visit.
    """
    found = orders.where("customer_id is not null").groupBy(F.col("customer_id").alias("id")).agg(
        F.count("*").alias("total_visits"), sum_money("total_amount").alias("total_spent"), F.max("created_at").alias("last_visit")
    )
    found = found.withColumn("average_order_value", average(F.col("total_spent"), F.col("total_visits")))
    stored = guests.select("id", *(F.col(c).alias(f"_{c}") for c in GUEST_STATS))
    known = stored.join(found, "id", "left")
    for c, kind in (("total_visits", "bigint"), ("total_spent", "decimal(18,2)"), ("average_order_value", "decimal(18,2)")):
        known = known.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(kind))
    same = lambda c: F.col(c).eqNullSafe(F.col(f"_{c}"))
    changed = ~(same(GUEST_STATS[0]) & same(GUEST_STATS[1]) & same(GUEST_STATS[2]) & same(GUEST_STATS[3]))
    return known.select("id", *GUEST_STATS, changed.alias("changed"))


def expired_points(guests: DataFrame, ledger: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Points of every account that were earned more than ``days`` before ``as_of`` and never redeemed.

    ``ledger`` holds the earn and redeem requests before ``as_of`` with their outcome.
    Redemptions use up the opening balance, then earned points from the oldest on.  No
    balance ever falls below zero, so what is used up is a prefix of all points in that
    order, and what is left of the old ones follows from sums alone.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    old = lambda c: F.col(c) < at - F.expr(f"INTERVAL {days} DAYS")
    points = lambda kind: F.when(F.col("kind") == kind, F.col("points"))
    moved = ledger.where("accepted").groupBy("guest_id").agg(
        F.sum(points("earn")).alias("earned"), F.sum(points("redeem")).alias("redeemed"), F.sum(F.when(old("ts"), points("earn"))).alias("old_earned")
    )
    accounts = guests.where("program_id is not null").select(F.col("id").alias("guest_id"), F.coalesce("points_balance", F.lit(0)).alias("opening"), "enrolled_at")
    known = accounts.join(moved, "guest_id", "left").na.fill(0, ["earned", "redeemed", "old_earned"])
    zero_points = F.lit(0).cast("bigint")
    held = F.greatest("opening", zero_points)
    used = F.col("redeemed") + F.greatest(-F.col("opening"), zero_points)
    of_opening = F.when(F.col("enrolled_at").isNull() | old("enrolled_at"), F.greatest(held - used, zero_points)).otherwise(zero_points)
    of_earned = F.greatest(F.col("old_earned") - F.greatest(used - held, zero_points), zero_points)
    known = known.select("guest_id", (F.col("opening") + F.col("earned") - F.col("redeemed")).alias("balance_before"), (of_opening + of_earned).alias("expired_points"))
    return known.withColumn("balance_after", F.col("balance_before") - F.col("expired_points"))


def guest_retention(orders: DataFrame) -> DataFrame:
    """Of the guests whose first paid order fell in a month, how many ordered in each later month.

    ``orders`` are paid orders that name a guest; repeats don't matter.  A guest's months
    are collected once, one entry each, so a guest with a large share of all orders stays small.
    """
    months = orders.groupBy("customer_id").agg(F.array_sort(F.collect_set(F.trunc("created_at", "month"))).alias("months"))
    later = lambda m: F.months_between(m, F.col("months")[0]).cast("int")
    active = months.select(F.col("months")[0].alias("cohort_month"), F.explode(F.transform("months", later)).alias("months_later"))
    counted = active.groupBy("cohort_month", "months_later").agg(F.count("*").alias("active_guests"))
    sizes = months.groupBy(F.col("months")[0].alias("cohort_month")).agg(F.count("*").alias("cohort_size"))
    return counted.join(sizes, "cohort_month").withColumn("share", F.col("active_guests") / F.col("cohort_size"))
