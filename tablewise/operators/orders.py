"""Orders and billing: listings, nested order records, basket pricing and bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tablewise.functions.domain import ORDER_STATUSES
from tablewise.functions.money import money, sum_money, zero
from tablewise.operators.folds import Fold, as_int, ordered_fold, value
from tablewise.operators.sequence import next_value, previous_value

ORDER_REJECT_REASONS = ["empty", "invalid_line", "unknown_item", "unavailable", "duplicate_order"]


def line_counts(lines: DataFrame) -> DataFrame:
    """Number of distinct line rows per order."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))


def order_list(
    orders: DataFrame,
    lines: DataFrame,
    tables: DataFrame,
    staff: DataFrame,
    status: str | None = None,
    start: str | None = None,
    end: str | None = None,
    table_id: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Orders with table number, waiter name and line count, newest first.

    Lines are counted per order before the join, so the join sees one row per
    order instead of every line.
    """
    picked = orders
    if status is not None:
        picked = picked.where(F.col("status") == status)
    if start is not None:
        picked = picked.where(F.col("created_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        picked = picked.where(
            F.col("created_at") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
        )
    if table_id is not None:
        picked = picked.where(F.col("table_id") == table_id)
    numbers = tables.select(F.col("id").alias("table_id"), "table_number")
    waiters = staff.select(F.col("id").alias("waiter_id"), F.col("full_name").alias("waiter_name"))
    counts = line_counts(lines).withColumnRenamed("order_id", "id")
    out = (
        picked.join(counts, "id", "left")
        .join(numbers, "table_id", "left")
        .join(waiters, "waiter_id", "left")
        .select(
            "id",
            "order_number",
            "status",
            "total_amount",
            "created_at",
            "table_number",
            "waiter_name",
            F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        )
        .orderBy(F.desc("created_at"), F.desc("id"))
    )
    return out.limit(limit) if limit else out


def lines_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Only the lines of the given orders, so that no other order's lines are joined and nested."""
    return lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")


def nested_lines(lines: DataFrame, menu: DataFrame, fields: list[Column], known_only: bool = True) -> DataFrame:
    """One array of line structs per order, sorted by line id.

    Each order's array is bounded by that order's own lines; the collect runs
    after a shuffle by order id, so no order's lines meet another's.
    """
    names = menu.select(F.col("id").alias("menu_item_id"), F.col("name"))
    joined = lines.join(names, "menu_item_id", "inner" if known_only else "left")
    return joined.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("id").alias("line_id"), *fields))).alias("lines")
    )


def order_detail(
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    tables: DataFrame,
    staff: DataFrame,
    guests: DataFrame,
) -> DataFrame:
    """Orders with table, waiter, customer name and phone and their nested lines."""
    items = nested_lines(
        lines_of(orders, lines),
        menu,
        [
            F.col("menu_item_id"),
            F.col("name"),
            F.col("quantity"),
            F.col("unit_price"),
            F.col("subtotal"),
            F.col("notes"),
        ],
    )
    numbers = tables.select(F.col("id").alias("table_id"), "table_number")
    waiters = staff.select(F.col("id").alias("waiter_id"), F.col("full_name").alias("waiter_name"))
    people = guests.select(
        F.col("id").alias("customer_id"),
        F.col("full_name").alias("customer_name"),
        F.col("phone").alias("customer_phone"),
    )
    return (
        orders.join(items, orders.id == items.order_id, "left")
        .join(numbers, "table_id", "left")
        .join(waiters, "waiter_id", "left")
        .join(people, "customer_id", "left")
        .select(
            "id",
            "order_number",
            "status",
            "total_amount",
            "table_number",
            "waiter_name",
            "customer_name",
            "customer_phone",
            F.coalesce(F.col("lines"), F.array()).alias("items"),
        )
    )


def _exploded_baskets(requests: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per basket element with its 1-based position and the menu's price and availability."""
    prices = menu.select(
        F.col("id").alias("_mid"), F.col("price").alias("_price"), F.col("is_available").alias("_avail")
    )
    exploded = requests.select("seq", F.posexplode_outer("items").alias("pos", "item"))
    return exploded.join(prices, F.col("item.menu_item_id") == F.col("_mid"), "left")


def price_orders(
    requests: DataFrame, menu: DataFrame, tax_rate: str = "0.10", reused_flag: str | None = None
) -> DataFrame:
    """Price every basket request against the menu, accepting or rejecting whole orders.

    Reasons are checked in order: ``empty``, ``invalid_line`` (null or zero id,
    null quantity or quantity < 1), ``unknown_item``, ``unavailable`` and
    ``duplicate_order`` (the order id already used by a smaller ``seq``).
    Elements of one request come from one input row, so the per-request
    aggregate combines map-side and shuffles a single row per request.
    ``reused_flag`` names a column that already says whether the order id was
    used before (as a stream's keyed state does); otherwise it is derived from
    the smallest ``seq`` per order id in ``requests``.
    """
    item = F.col("item")
    qty = item["quantity"]
    mid = item["menu_item_id"]
    bad_line = item.isNull() | mid.isNull() | (mid == 0) | qty.isNull() | (qty < 1)
    unknown = ~bad_line & F.col("_mid").isNull()
    unavailable = ~bad_line & F.col("_mid").isNotNull() & ~F.coalesce(F.col("_avail"), F.lit(False))
    per_request = (
        _exploded_baskets(requests, menu)
        .where(F.col("pos").isNotNull())
        .groupBy("seq")
        .agg(
            F.bool_or(bad_line).alias("_invalid"),
            F.bool_or(unknown).alias("_unknown"),
            F.bool_or(unavailable).alias("_unavailable"),
            F.sum(qty.cast("decimal(10,0)") * F.col("_price")).alias("_subtotal"),
        )
    )
    judged = requests.join(per_request, "seq", "left")
    if reused_flag is None:
        first_use = requests.groupBy("order_id").agg(F.min("seq").alias("_first_seq"))
        judged = judged.join(first_use, "order_id", "left")
        reused = F.col("seq") > F.col("_first_seq")
    else:
        reused = F.coalesce(F.col(reused_flag), F.lit(False))
    reason = (
        F.when(F.col("items").isNull() | (F.size("items") == 0), F.lit("empty"))
        .when(F.col("_invalid"), F.lit("invalid_line"))
        .when(F.col("_unknown"), F.lit("unknown_item"))
        .when(F.col("_unavailable"), F.lit("unavailable"))
        .when(reused, F.lit("duplicate_order"))
    )
    judged = judged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    subtotal = money("_subtotal")
    tax = F.round(subtotal * F.lit(tax_rate).cast("decimal(4,2)"), 2).cast("decimal(18,2)")
    return judged.select(
        "seq",
        "order_id",
        ok.alias("accepted"),
        "reject_reason",
        F.when(ok, subtotal).alias("subtotal"),
        F.when(ok, tax).alias("tax"),
        F.when(ok, money(subtotal + tax)).alias("total_amount"),
        F.when(ok, F.size("items")).cast("int").alias("line_count"),
        F.coalesce(F.col("order_type"), F.lit("dine-in")).alias("order_type"),
        F.coalesce(F.col("guest_count"), F.lit(1)).cast("int").alias("guest_count"),
        F.coalesce(F.col("server_id"), F.col("requested_by")).alias("waiter_id"),
        F.lit("pending").alias("status"),
        F.lit("unpaid").alias("payment_status"),
    )


def price_order_lines(requests: DataFrame, menu: DataFrame, priced: DataFrame) -> DataFrame:
    """Lines of accepted baskets with the menu price frozen and notes cut to 500 characters."""
    accepted = priced.where("accepted").select("seq")
    return (
        _exploded_baskets(requests.join(accepted, "seq", "left_semi"), menu)
        .join(requests.select("seq", "order_id"), "seq")
        .select(
            "seq",
            "order_id",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.col("item.menu_item_id").alias("menu_item_id"),
            F.col("item.quantity").alias("quantity"),
            F.col("_price").alias("unit_price"),
            money(F.col("item.quantity").cast("decimal(10,0)") * F.col("_price")).alias("subtotal"),
            F.substring(F.coalesce(F.col("item.notes"), F.lit("")), 1, 500).alias("notes"),
            F.lit("pending").alias("status"),
        )
    )


def apply_order_status(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest valid status change per order by ``(ts, seq)``; invalid changes are rejected.

    Returns (one row per order: status, changes_applied, last_change_seq;
    rejected changes with ``bad_status`` or ``unknown_order``).  The latest
    change is found with ``max_by`` in a grouped aggregate, which combines
    partially before the shuffle, so a hot order costs no more than a quiet one.
    """
    known = orders.select(F.col("id").alias("subject_id"), F.lit(True).alias("_known"))
    judged = changes.join(known, "subject_id", "left").withColumn(
        "reject_reason",
        F.when(~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(F.col("_known").isNull(), F.lit("unknown_order")),
    )
    valid = judged.where(F.col("reject_reason").isNull())
    latest = valid.groupBy(F.col("subject_id").alias("id")).agg(
        F.max_by(F.struct("status", "seq"), F.struct("ts", "seq")).alias("_last"),
        F.count(F.lit(1)).alias("changes_applied"),
    )
    result = orders.select("id", F.col("status").alias("_stored")).join(latest, "id", "left").select(
        "id",
        F.coalesce(F.col("_last.status"), F.col("_stored")).alias("status"),
        F.coalesce(F.col("changes_applied"), F.lit(0)).cast("bigint").alias("changes_applied"),
        F.col("_last.seq").alias("last_change_seq"),
    )
    rejected = judged.where(F.col("reject_reason").isNotNull()).select(
        "seq", F.col("subject_id").alias("order_id"), "status", "ts", "reject_reason"
    )
    return result, rejected


def order_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every valid status change with the one before it and the time of the one after it.

    Neighbours are found per order and day, so an order with very many changes is spread
    over tasks.  ``changes`` have no repeats.
    """
    valid = changes.where(F.col("status").isin(*ORDER_STATUSES)).join(orders.select(F.col("id").alias("subject_id")), "subject_id", "left_semi")
    rows = valid.select("seq", F.col("subject_id").alias("order_id"), "status", F.col("actor_id").alias("changed_by"), F.col("ts").alias("created_at"))
    order = ["created_at", "seq"]
    rows = previous_value(rows, ["order_id"], F.to_date("created_at"), order, "status", "previous_status")
    rows = next_value(rows, ["order_id"], F.to_date("created_at"), order, "created_at", "ended_at")
    return rows.select("seq", "order_id", "status", "previous_status", "changed_by", "created_at", "ended_at")


CART_SCHEMA = StructType(
    [
        StructField("cart_id", LongType()),
        StructField("menu_item_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("note", StringType()),
    ]
)


class CartLine(Fold):
    """State of one (cart, item) line through its click events."""

    def begin(self, row):
        return {"cart": int(row.subject_id), "item": int(row.ref_id), "qty": None, "note": None}

    def step(self, s, row):
        kind = row.kind
        if kind == "cart_add":
            if s["qty"] is None:
                s["qty"], s["note"] = 1, None
            else:
                s["qty"] += 1
        elif kind == "cart_delta":
            delta = as_int(row.delta)
            if s["qty"] is not None and delta is not None:
                s["qty"] += delta
        elif kind == "cart_note":
            if s["qty"] is not None:
                s["note"] = value(row.note)
        elif kind == "cart_remove":
            s["qty"], s["note"] = None, None
        if s["qty"] is not None and s["qty"] < 1:
            s["qty"], s["note"] = None, None
        return []

    def end(self, s):
        if s["qty"] is None:
            return []
        return [(s["cart"], s["item"], int(s["qty"]), s["note"])]


def consolidate_carts(events: DataFrame) -> DataFrame:
    """Final basket lines from cart click events, applied per (cart, item) in ``(ts, seq)`` order."""
    keyed = events.where(F.col("subject_id").isNotNull() & F.col("ref_id").isNotNull()).select(
        "subject_id", "ref_id", "ts", "seq", "kind", "delta", "note"
    )
    return ordered_fold(keyed, ["subject_id", "ref_id"], ["ts", "seq"], CartLine(), CART_SCHEMA)


def bill_totals(order_options: DataFrame, lines: DataFrame, tax_rate: str = "0.10") -> DataFrame:
    """Counter bill per order from its lines and bill options.

    ``order_options`` has ``order_id``, ``apply_tax``, ``discount_type``
    (``percent`` or ``amount``) and ``discount_value``.  Tax is charged on
    the pre-discount subtotal; a percentage is capped at 100 and an amount at
    the subtotal; a value that is null or not positive gives no discount.
    """
    subtotals = lines.groupBy("order_id").agg(sum_money("subtotal").alias("_sub"))
    joined = order_options.join(subtotals, "order_id", "left")
    sub = F.coalesce(F.col("_sub"), zero())
    val = F.col("discount_value")
    tax = F.when(F.col("apply_tax"), F.round(sub * F.lit(tax_rate).cast("decimal(4,2)"), 2)).otherwise(0)
    disc = (
        F.when(val.isNull() | (val <= 0), F.lit(0))
        .when(F.col("discount_type") == "percent", sub * F.least(val, F.lit(100)) / 100)
        .otherwise(F.least(val, sub))
    )
    return joined.select(
        "order_id",
        money(sub).alias("subtotal"),
        money(tax).alias("tax"),
        money(F.round(disc, 2)).alias("discount"),
    ).withColumn("total", money(F.col("subtotal") + F.col("tax") - F.col("discount")))


def settle_payments(bills: DataFrame, tenders: DataFrame) -> DataFrame:
    """Check tenders against bills: cash must be non-zero and cover the total."""
    joined = bills.select("order_id", "total").join(tenders, "order_id")
    cash = F.col("method") == "cash"
    received = F.col("received")
    covers = (received > 0) & (received >= F.col("total"))
    return joined.select(
        "order_id",
        "method",
        "total",
        money(received).alias("received"),
        F.when(cash, covers).otherwise(F.lit(True)).alias("accepted"),
        F.when(cash, F.when(covers, money(received - F.col("total")))).otherwise(zero()).alias("change"),
    )


def order_documents(
    orders: DataFrame,
    lines: DataFrame,
    menu: DataFrame,
    tables: DataFrame,
    staff: DataFrame,
    kind: str = "kitchen",
) -> DataFrame:
    """One nested document per order: a kitchen ticket or a bill.

    ``kitchen`` tickets cover open orders (pending or preparing) with names,
    quantities and notes; a ``bill`` covers every order and adds unit prices,
    line subtotals and the order's subtotal, tax, discount and total.
    """
    if kind == "kitchen":
        picked = orders.where(F.col("status").isin("pending", "preparing"))
        fields = [F.col("name"), F.col("quantity"), F.col("notes")]
    elif kind == "bill":
        picked = orders
        fields = [F.col("name"), F.col("quantity"), F.col("notes"), F.col("unit_price"), F.col("subtotal")]
    else:
        raise ValueError(f"unknown document kind {kind!r}")
    open_orders = picked
    tickets = nested_lines(lines_of(picked, lines) if kind == "kitchen" else lines, menu, fields)
    names = ["name", "quantity", "notes"] + (["unit_price", "subtotal"] if kind == "bill" else [])
    ticket_lines = F.transform(
        F.coalesce(F.col("lines"), F.array()),
        lambda x: F.struct(*[x[n].alias(n) for n in names]),
    )
    totals = (
        [F.col("subtotal"), F.col("tax"), F.col("discount"), F.col("total_amount")] if kind == "bill" else []
    )
    numbers = tables.select(F.col("id").alias("table_id"), "table_number")
    servers = staff.select(F.col("id").alias("waiter_id"), "full_name", "username")
    return (
        open_orders.join(tickets, open_orders.id == tickets.order_id, "left")
        .drop("order_id")
        .join(numbers, "table_id", "left")
        .join(servers, "waiter_id", "left")
        .select(
            F.col("id").alias("order_id"),
            "order_number",
            F.when(
                F.col("table_number").isNotNull(),
                F.concat(F.lit("Table "), F.col("table_number").cast("string")),
            )
            .otherwise(F.lit("Takeaway"))
            .alias("table_label"),
            F.coalesce(F.col("full_name"), F.col("username"), F.lit("Staff")).alias("server"),
            ticket_lines.alias("lines"),
            *totals,
        )
    )


def header_rules() -> Column:
    """Failed rule names of an order header: ``status`` and ``total``."""
    status_bad = ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    total_bad = ~F.coalesce(
        F.col("total_amount") == F.col("subtotal") + F.col("tax") - F.col("discount"), F.lit(False)
    )
    return F.array_compact(
        F.array(F.when(status_bad, F.lit("status")), F.when(total_bad, F.lit("total")))
    )


def line_rules() -> Column:
    """Failed rule names of an order line: ``order``, ``menu_item`` and ``quantity``."""
    return F.array_compact(
        F.array(
            F.when(F.col("_order_known").isNull(), F.lit("order")),
            F.when(F.col("_item_known").isNull(), F.lit("menu_item")),
            F.when(~F.coalesce(F.col("quantity") >= 1, F.lit(False)), F.lit("quantity")),
        )
    )


def tag_exports(raw_orders: DataFrame, raw_lines: DataFrame, menu: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct header and line rows with ``copies`` (rows read) and ``failed_rules``.

    Exact repeats are folded into one row per id while counting them, so the
    load statistics and the clean tables come from the same single pass.
    """
    def distinct_with_copies(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c != "id"]
        return df.groupBy("id").agg(
            F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols]
        ).select(*df.columns, "copies")

    headers = distinct_with_copies(raw_orders).withColumn("failed_rules", header_rules())
    header_ids = headers.select(F.col("id").alias("order_id"), F.lit(True).alias("_order_known"))
    items = menu.select(F.col("id").alias("menu_item_id"), F.lit(True).alias("_item_known"))
    lines = (
        distinct_with_copies(raw_lines)
        .join(header_ids, "order_id", "left")
        .join(items, "menu_item_id", "left")
        .withColumn("failed_rules", line_rules())
        .drop("_order_known", "_item_known")
        .select(*raw_lines.columns, "copies", "failed_rules")
    )
    return headers, lines


def load_stats(name: str, tagged: DataFrame) -> DataFrame:
    """rows_read, rows_duplicate, rows_quarantined and rows_written of one export."""
    bad = F.size("failed_rules") > 0
    return tagged.agg(
        F.sum("copies").cast("bigint").alias("rows_read"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("rows_duplicate"),
        F.count_if(bad).alias("rows_quarantined"),
        F.count_if(~bad).alias("rows_written"),
    ).select(F.lit(name).alias("table_name"), "*")
