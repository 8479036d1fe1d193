"""Floor and reservations: table status, current orders, occupancy replay and bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.domain import TABLE_STATUSES


def _current_orders(tables: DataFrame, orders: DataFrame) -> DataFrame:
    """Only the orders some table points at: a semi join against the (small) floor plan."""
    refs = tables.where(F.col("current_order_id").isNotNull()).select(F.col("current_order_id").alias("id"))
    return orders.join(refs.distinct(), "id", "left_semi")


def floor_status(tables: DataFrame, orders: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Active tables with waiter and, unless paid, the current order's total, time and line count."""
    active = tables.where(F.col("is_active"))
    current = _current_orders(active, orders).where(
        F.coalesce(F.col("status") != "paid", F.lit(True))
    )
    counts = lines.join(current.select(F.col("id").alias("order_id")), "order_id", "left_semi").groupBy(
        "order_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    shown = current.select(
        F.col("id").alias("order_id"),
        F.col("total_amount").alias("order_total"),
        F.col("created_at").alias("order_time"),
    ).join(counts, "order_id", "left")
    waiters = staff.select(F.col("id").alias("current_waiter_id"), F.col("full_name").alias("waiter_name"))
    return (
        active.join(waiters, "current_waiter_id", "left")
        .join(shown, active.current_order_id == shown.order_id, "left")
        .select(
            F.col("id").alias("table_id"),
            "table_number",
            "status",
            "section",
            "capacity",
            "waiter_name",
            "order_id",
            "order_total",
            "order_time",
            F.when(F.col("order_id").isNotNull(), F.coalesce(F.col("_n"), F.lit(0)))
            .cast("bigint")
            .alias("line_count"),
        )
        .orderBy("table_number")
    )


def table_detail(tables: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Active tables with their current order (any status) nested with its lines, or null."""
    active = tables.where(F.col("is_active"))
    current = _current_orders(active, orders)
    names = menu.select(F.col("id").alias("menu_item_id"), "name")
    order_lines = (
        lines.join(current.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .join(names, "menu_item_id", "left")
        .groupBy("order_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(F.col("id").alias("line_id"), "name", "quantity", "subtotal")
                )
            ).alias("_lines")
        )
    )
    nested = current.join(order_lines, current.id == order_lines.order_id, "left").select(
        F.col("id").alias("_oid"),
        F.struct(
            F.col("id").alias("id"),
            "order_number",
            "status",
            "total_amount",
            F.coalesce(F.col("_lines"), F.array()).alias("lines"),
        ).alias("current_order"),
    )
    return active.join(nested, active.current_order_id == nested._oid, "left").select(
        F.col("id").alias("table_id"), "table_number", "status", "current_order"
    )


def table_order_history(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest orders of every table (per-partition group limits run before the shuffle)."""
    w = Window.partitionBy("table_id").orderBy(F.desc("created_at"), F.desc("id"))
    return (
        orders.where(F.col("table_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("table_id", "rank", F.col("id").alias("order_id"), "order_number", "status", "total_amount", "created_at")
    )


def floor_counts(tables: DataFrame) -> DataFrame:
    """Available and occupied counts among active tables, and their distinct sections (null last)."""
    active = tables.where(F.col("is_active"))
    return active.agg(
        F.count_if(F.col("status") == "available").alias("available_count"),
        F.count_if(F.col("status") == "occupied").alias("occupied_count"),
        F.array_sort(F.collect_set("section")).alias("_sections"),
        F.bool_or(F.col("section").isNull()).alias("_has_null"),
    ).select(
        "available_count",
        "occupied_count",
        F.when(
            F.coalesce(F.col("_has_null"), F.lit(False)),
            F.concat(F.col("_sections"), F.array(F.lit(None).cast("string"))),
        )
        .otherwise(F.col("_sections"))
        .alias("sections"),
    )


def newest_events(orders: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Per table, the last order placed and the last manual change of each kind.

    These are all that the final floor state depends on.  They are maxima, so repeated rows
    don't matter, Spark combines them before the shuffle, and a stream can keep them as its
    state whatever order the rows come in.
    """
    no = lambda kind: F.lit(None).cast(kind)
    order, change = "struct<at:timestamp_ntz,id:bigint,closed_at:timestamp_ntz>", "struct<at:timestamp_ntz,seq:bigint,status:string>"
    closed_at = F.when(F.col("status").isin("paid", "cancelled"), F.col("updated_at"))
    placed = orders.where(F.col("table_id").isNotNull() & (F.col("order_type") == "dine-in")).select(
        "table_id", F.struct(F.col("created_at").alias("at"), "id", closed_at.alias("closed_at")).cast(order).alias("placed"), no(change).alias("changed"),
    )
    manual = status_changes.where(F.col("status").isin(*TABLE_STATUSES)).select(
        F.col("subject_id").alias("table_id"), no(order).alias("placed"), F.struct(F.col("ts").alias("at"), "seq", "status").cast(change).alias("changed"),
    )
    of = lambda *kinds: F.max(F.when(F.col("changed.status").isin(*kinds), F.col("changed")))
    others = [s for s in TABLE_STATUSES if s not in ("available", "occupied")]
    return placed.unionByName(manual).groupBy("table_id").agg(
        F.max("placed").alias("placed"), of("available").alias("freed"), of("occupied").alias("taken"), of(*others).alias("other")
    )


def floor_state(tables: DataFrame, newest: DataFrame) -> DataFrame:
    """Each table's status, order and clock after all events that ``newest`` stands for.

    The last order placed stays current until it is closed or the table is freed by hand.
    Events at the same time apply in the order placed, closed, changed by hand.
    """
    known = tables.join(newest, tables.id == newest.table_id, "left").drop(newest.table_id)
    placed_at = F.col("placed.at")
    after_order = lambda c: F.when(placed_at.isNull() | (F.col(f"{c}.at") >= placed_at), F.col(c))
    known = known.withColumns({c: after_order(c) for c in ("freed", "taken", "other")})
    # Closing an order that was no longer current, as the table had been freed before, does nothing.
    closes = (F.col("placed.closed_at") >= placed_at) & (F.col("freed").isNull() | (F.col("freed.at") >= F.col("placed.closed_at")))
    known = known.withColumn("closed_at", F.when(closes, F.col("placed.closed_at")))

    def event(at: Column, rank: int, seq: Column, status: Column, since: Column) -> Column:
        return F.when(at.isNotNull(), F.struct(at.alias("at"), F.lit(rank).alias("rank"), seq.cast("bigint").alias("seq"), status.alias("status"), since.alias("since")))

    never = F.lit(None).cast("timestamp_ntz")
    order_events = [
        event(placed_at, 1, F.col("placed.id"), F.lit("occupied"), placed_at), event(F.col("closed_at"), 2, F.col("placed.id"), F.lit("available"), never),
        event(F.col("freed.at"), 3, F.col("freed.seq"), F.lit("available"), never), event(F.col("taken.at"), 3, F.col("taken.seq"), F.lit("occupied"), F.col("taken.at")),
    ]
    clock = F.greatest(*order_events)  # nulls are skipped
    status = F.greatest(*order_events, event(F.col("other.at"), 3, F.col("other.seq"), F.col("other.status"), never))
    known = known.withColumn("clock", clock).withColumn("last", status)
    ended = F.col("closed_at").isNotNull() | F.col("freed").isNotNull()
    return known.select(
        F.col("id").alias("table_id"),
        F.when(F.col("last").isNull(), F.col("status")).otherwise(F.col("last.status")).alias("status"),
        F.when(~ended, F.coalesce("placed.id", "current_order_id")).alias("current_order_id"),
        F.when(F.col("clock").isNull(), F.col("occupied_since")).otherwise(F.col("clock.since")).alias("occupied_since"),
        "current_waiter_id",
    )


def table_occupancy(tables: DataFrame, orders: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Each table's final floor state after all orders and manual status changes."""
    return floor_state(tables, newest_events(orders, status_changes))


def table_ingest(tables: DataFrame, requests: DataFrame) -> DataFrame:
    """Create tables with defaults unless the number is already used (retired tables included)."""
    used = tables.select("table_number").distinct().withColumn("_used", F.lit(True))
    first = requests.groupBy("table_number").agg(F.min("request_id").alias("_first"))
    judged = requests.join(first, "table_number").join(used, "table_number", "left")
    taken = F.col("_used").isNotNull() | (F.col("request_id") != F.col("_first"))
    ok = ~taken
    return judged.select(
        "table_number",
        ok.alias("accepted"),
        F.when(taken, F.lit("taken")).alias("reject_reason"),
        F.when(ok, F.col("capacity")).alias("capacity"),
        F.when(ok, F.lit(1)).alias("min_capacity"),
        F.when(ok, F.lit("round")).alias("shape"),
        F.when(ok, F.lit("Main")).alias("section"),
        F.when(ok, F.lit("available")).alias("status"),
        F.when(ok, F.lit(True)).alias("is_active"),
    )


def table_retire(tables: DataFrame, orders: DataFrame) -> DataFrame:
    """Retire every table without an open order (a null status does not block)."""
    open_orders = orders.where(
        F.col("table_id").isNotNull() & F.col("status").isNotNull() & ~F.col("status").isin("paid", "cancelled")
    )
    blockers = open_orders.groupBy("table_id").agg(F.countDistinct("id").alias("_open"))
    joined = tables.join(blockers, tables.id == blockers.table_id, "left")
    retired = F.col("_open").isNull()
    return joined.select(
        F.col("id").alias("table_id"),
        retired.alias("retired"),
        F.when(retired, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        F.coalesce(F.col("_open"), F.lit(0)).cast("bigint").alias("open_orders"),
    )


def reservation_admit(requests: DataFrame) -> DataFrame:
    """Admit bookings in ``(ts, seq)`` order unless a live booking has the same table, date and time.

    Refused bookings block nobody, so among the live requests for one slot the
    first is admitted and every later one clashes.  The first per slot comes
    from a grouped ``min`` that combines map-side, then a join; no per-slot
    sort or fold is needed even for a very busy slot.
    """
    base = requests.select(
        "seq",
        "ts",
        F.col("subject_id").alias("guest_id"),
        F.col("ref_id").alias("table_id"),
        "slot_date",
        "start_secs",
        "party_size",
        F.col("status").alias("_asked"),
    )
    invalid = F.col("slot_date").isNull() | F.col("start_secs").isNull()
    cancelled = F.coalesce(F.col("_asked") == "cancelled", F.lit(False))
    slot = ["table_id", "slot_date", "start_secs"]
    live = base.where(~invalid & ~cancelled & F.col("table_id").isNotNull())
    first = live.groupBy(*slot).agg(F.min(F.struct("ts", "seq")).alias("_first"))
    judged = base.join(first, slot, "left")
    conflict = (
        ~invalid & ~cancelled & F.col("table_id").isNotNull() & (F.col("_first.seq") != F.col("seq"))
    )
    reason = F.when(invalid, F.lit("invalid")).when(conflict, F.lit("conflict"))
    return judged.select(
        "seq",
        "guest_id",
        "table_id",
        "slot_date",
        "start_secs",
        "party_size",
        reason.isNull().alias("admitted"),
        F.when(reason.isNull(), F.when(cancelled, F.lit("cancelled")).otherwise(F.lit("confirmed"))).alias(
            "status"
        ),
        reason.alias("reject_reason"),
    )


def reservation_outcomes(reservations: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Close confirmed bookings before ``as_of``: completed if the guest ordered that day, else a no-show.

    ``orders`` are those not cancelled, repeats allowed.  They are reduced to the smallest id per guest and
    day before the join, so each booking meets at most one row.
    """
    by_day = orders.where("customer_id is not null").groupBy(F.col("customer_id").alias("guest_id"), F.to_date("created_at").alias("slot_date")).agg(F.min("id").alias("order_id"))
    known = reservations.where("status = 'confirmed'").select("seq", "guest_id", "slot_date").join(by_day, ["guest_id", "slot_date"], "left")
    ahead = F.col("slot_date") >= F.lit(as_of).cast("date")
    status = F.when(ahead, "confirmed").when(F.col("order_id").isNotNull(), "completed").otherwise("no-show")
    return known.select("seq", "guest_id", "slot_date", status.alias("status"), F.when(~ahead, F.col("order_id")).alias("order_id"))


def table_sections(tables: DataFrame) -> DataFrame:
    """Distinct sections of active tables in order of their characters, null last."""
    return tables.where("is_active").select("section").distinct().orderBy(F.asc_nulls_last("section"))


def reservation_list(reservations: DataFrame, guests: DataFrame, tables: DataFrame, date: str, status: str | None = None) -> DataFrame:
    """Admitted reservations of a day with guest name, phone and table number."""
    picked = reservations.where(F.col("admitted") & (F.col("slot_date") == F.lit(date).cast("date")))
    if status is not None:
        picked = picked.where(F.col("status") == status)
    people = guests.select(F.col("id").alias("guest_id"), F.col("full_name").alias("guest_name"), F.col("phone").alias("guest_phone"))
    numbers = tables.select(F.col("id").alias("table_id"), "table_number")
    return (
        picked.join(people, "guest_id")
        .join(numbers, "table_id")
        .select("seq", "slot_date", "start_secs", "party_size", "status", "guest_name", "guest_phone", "table_number")
        .orderBy("slot_date", "start_secs", "seq")
    )
