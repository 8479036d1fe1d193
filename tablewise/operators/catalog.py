"""Menu and stock: listings, searches, margins, stock levels, the stock ledger and item upkeep."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructField, StructType

from tablewise.functions.domain import is_blank, stock_status, trim_ws
from tablewise.functions.money import money, percent, sum_money
from tablewise.operators.folds import Fold, ordered_fold, value


def literal_search(df: DataFrame, term: str, fields: list[str]) -> Column:
    """Case-insensitive literal substring test over ``fields``; null fields never match."""
    low = term.lower()
    hit = F.lit(False)
    for f in fields:
        hit = hit | F.coalesce(F.lower(F.col(f)).contains(low), F.lit(False))
    return hit


# ---------------------------------------------------------------- menu


def menu_list(menu: DataFrame, category: str | None = None, available: bool | None = None, ids: list[int] | None = None) -> DataFrame:
    """Items filtered by exact category name, availability or ids; by category, name and id."""
    picked = menu
    if category is not None:
        picked = picked.where(F.col("category_name") == category)
    if available is not None:
        picked = picked.where(F.col("is_available") == available)
    if ids is not None:
        picked = picked.where(F.col("id").isin(*ids))
    return picked.select("id", "category_name", "name", "price", "is_available").orderBy(
        "category_name", "name", "id"
    )


def menu_search(menu: DataFrame, term: str, fields: list[str], category: str | None = None, status: str | None = None) -> DataFrame:
    """Literal search of the menu over ``fields`` with optional category and active filters."""
    picked = menu.where(literal_search(menu, term, fields))
    if category is not None:
        picked = picked.where(F.col("category_name") == category)
    if status is not None:
        picked = picked.where(F.coalesce(F.col("is_available"), F.lit(False)) == (status == "active"))
    return picked.select("id", "name", "category_name")


def menu_margins(menu: DataFrame) -> DataFrame:
    """Profit and margin of items with a cost and a non-zero price; flags high margins and low stock."""
    profit = F.col("price") - F.col("cost")
    margin = percent(profit, F.col("price"))
    return menu.where((F.col("cost") > 0) & (F.col("price") != 0)).select(
        "id",
        "name",
        "price",
        "cost",
        profit.cast("decimal(10,2)").alias("profit"),
        margin.alias("margin"),
        (margin > 30).alias("high_margin"),
        F.coalesce(F.col("track_inventory") & (F.col("stock_quantity") < 10), F.lit(False)).alias("low_stock"),
    )


def menu_category_counts(menu: DataFrame) -> DataFrame:
    """Item and available counts per category name, plus a total row with a null name."""
    avail = F.count_if(F.coalesce(F.col("is_available"), F.lit(False)))
    named = (
        menu.where(F.col("category_name").isNotNull() & (F.col("category_name") != ""))
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("item_count"), avail.alias("available_count"))
    )
    total = menu.agg(F.count(F.lit(1)).alias("item_count"), avail.alias("available_count")).select(
        F.lit(None).cast("string").alias("category_name"), "item_count", "available_count"
    )
    return named.unionByName(total)


def menu_categories(menu: DataFrame) -> DataFrame:
    """A category list derived from the items: one per category id, named by its lowest-id item."""
    return menu.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.min_by("category_name", "id").alias("category_name"),
        F.col("category_id").cast("int").alias("display_order"),
        F.lit(True).alias("is_active"),
    )


def menu_counts(menu: DataFrame) -> DataFrame:
    """Total and available menu items as one row."""
    return menu.agg(F.count("*").alias("item_count"), F.count_if(F.col("is_available")).alias("available_count"))


def menu_by_category(menu: DataFrame, categories: DataFrame, category_id: int | None = None, available: bool = True) -> DataFrame:
    """Items joined to their active category, by display order and name."""
    picked = menu.where(F.col("is_available") == available) if available is not None else menu
    if category_id is not None:
        picked = picked.where(F.col("category_id") == category_id)
    cats = categories.where("is_active").select("category_id", "display_order")
    return (
        picked.join(cats, "category_id")
        .select("category_id", "display_order", "id", "name", "price")
        .orderBy("display_order", "name", "id")
    )


def menu_ingest(requests: DataFrame) -> DataFrame:
    """Validate new item requests: a name and a non-negative price (0 is valid); cut and default fields."""
    reason = F.when(is_blank(F.col("name")), F.lit("name")).when(
        F.col("price").isNull() | (F.col("price") < 0), F.lit("price")
    )
    judged = requests.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return judged.select(
        "request_id",
        ok.alias("accepted"),
        "reject_reason",
        F.when(ok, F.substring(trim_ws(F.col("name")), 1, 255)).alias("name"),
        F.when(ok, F.substring(F.col("category_name"), 1, 100)).alias("category_name"),
        F.when(ok, F.substring(F.col("description"), 1, 500)).alias("description"),
        F.when(ok, F.col("price")).cast("decimal(10,2)").alias("price"),
        F.when(ok, F.coalesce(F.col("cost"), F.lit(0))).cast("decimal(10,2)").alias("cost"),
        F.when(ok, F.coalesce(F.col("preparation_time"), F.lit(0))).cast("int").alias("preparation_time"),
        F.when(ok, F.coalesce(F.col("tax_rate"), F.lit(10))).cast("decimal(5,2)").alias("tax_rate"),
        F.when(ok, F.lit(True)).alias("is_available"),
    )


def menu_reload(feed: DataFrame, default_prep: int = 10) -> DataFrame:
    """The whole new menu from a compact feed, with the feed's defaults."""
    return feed.select(
        "feed_row",
        "category_name",
        "name",
        "price",
        "is_vegetarian",
        "is_spicy",
        "is_signature",
        F.coalesce(F.col("preparation_time"), F.lit(default_prep)).cast("int").alias("preparation_time"),
        F.lit(True).alias("is_available"),
        F.lit(0).cast("decimal(10,2)").alias("cost"),
        F.lit(10).cast("decimal(5,2)").alias("tax_rate"),
    )


def menu_retire(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Requested items ever ordered become unavailable; the others are deleted."""
    ordered = lines.select(F.col("menu_item_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    flagged = ordered.withColumn("_ordered", F.lit(True))
    return ids.select("id").join(flagged, "id", "left").select(
        "id",
        F.when(F.col("_ordered"), F.lit("deactivated")).otherwise(F.lit("deleted")).alias("action"),
    )


def apply_flag_changes(items: DataFrame, changes: DataFrame, flag: str) -> DataFrame:
    """Apply activate, deactivate and toggle requests (singly or by id list) to a boolean flag.

    ``changes`` has ``ts``, ``seq``, ``ids`` (array) and ``action``.  Per item
    the last absolute value wins, then every later toggle flips it; a toggle
    of a null flag leaves it null.  Both parts are grouped aggregates, so the
    result needs no ordered fold.
    """
    exploded = changes.select("ts", "seq", "action", F.explode("ids").alias("id"))
    absolute = exploded.where(F.col("action").isin("activate", "deactivate"))
    last_set = absolute.groupBy("id").agg(F.max(F.struct("ts", "seq", "action")).alias("_set"))
    toggles = exploded.where(F.col("action") == "toggle").join(last_set, "id", "left").where(
        F.col("_set").isNull() | (F.struct("ts", "seq") > F.struct(F.col("_set.ts"), F.col("_set.seq")))
    ).groupBy("id").agg(F.count(F.lit(1)).alias("_flips"))
    base = items.join(last_set, "id", "left").join(toggles, "id", "left")
    start = F.when(F.col("_set").isNotNull(), F.col("_set.action") == "activate").otherwise(F.col(flag))
    flipped = F.when(F.coalesce(F.col("_flips"), F.lit(0)) % 2 == 1, ~start).otherwise(start)
    return base.withColumn(flag, flipped).drop("_set", "_flips")


# ---------------------------------------------------------------- stock


def inventory_list(inventory: DataFrame, low_stock: bool = False, category_id: int | None = None) -> DataFrame:
    """Stock items with a three-level status, by name."""
    picked = inventory.withColumn("stock_status", stock_status(F.col("quantity"), F.col("reorder_level")))
    if low_stock:
        picked = picked.where(F.col("quantity") <= F.col("reorder_level"))
    if category_id is not None:
        picked = picked.where(F.col("category_id") == category_id)
    return picked.select(
        "id", "item_name", "category_id", "supplier_id", "quantity", "unit", "reorder_level", "unit_cost", "stock_status"
    ).orderBy("item_name", "id")


def stock_report(inventory: DataFrame) -> DataFrame:
    """Stock items with status and severity, most severe first."""
    status = stock_status(F.col("quantity"), F.col("reorder_level"))
    severity = F.when(status == "Low Stock", 1).when(status == "Medium Stock", 2).otherwise(3)
    return inventory.select(
        "id", "item_name", "supplier_id", "quantity", "reorder_level",
        status.alias("stock_status"), severity.cast("int").alias("severity"),
    ).orderBy("severity", "item_name", "id")


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Item count, low-stock count and stock value over items with a cost."""
    return inventory.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(F.col("quantity") <= F.col("reorder_level")).alias("low_stock_items"),
        sum_money(F.col("quantity") * F.col("unit_cost")).alias("total_inventory_value"),
    ).select(
        "total_items",
        F.when(F.col("total_items") > 0, F.col("low_stock_items")).cast("bigint").alias("low_stock_items"),
        "total_inventory_value",
    )


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Stock figures with nulls read as 0, including an out-of-stock count."""
    q = F.coalesce(F.col("quantity"), F.lit(0))
    return inventory.agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if(q <= F.coalesce(F.col("reorder_level"), F.lit(0))).alias("low_stock_items"),
        F.count_if(q <= 0).alias("out_of_stock_items"),
        F.coalesce(sum_money(q * F.coalesce(F.col("unit_cost"), F.lit(0))), F.lit(0).cast("decimal(18,2)")).alias(
            "total_value"
        ),
    )


def inventory_health(inventory: DataFrame, as_of: str) -> DataFrame:
    """Per item: status, value, fill percent against three times the reorder level, expiry."""
    level = F.col("reorder_level")
    fill = F.least(F.lit(100), F.col("quantity") * 100 / (level * 3))
    return inventory.select(
        "id",
        stock_status(F.col("quantity"), level).alias("stock_status"),
        money(F.col("quantity") * F.coalesce(F.col("unit_cost"), F.lit(0))).alias("value"),
        F.when(level.isNotNull() & (level != 0), F.round(fill, 2)).cast("decimal(10,2)").alias("fill_percent"),
        F.coalesce(
            F.lit(as_of).cast("timestamp_ntz") > F.col("expiry_date").cast("timestamp_ntz"), F.lit(False)
        ).alias("expired"),
    )


def recent_purchases(movements: DataFrame, inventory: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest purchase movements of known items."""
    items = inventory.select(F.col("id").alias("inventory_id"), "item_name", "supplier_id")
    order = [F.desc("created_at"), F.desc("id")]
    top = (
        movements.where(F.col("transaction_type") == "purchase")
        .join(items, "inventory_id")
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col("id").alias("movement_id"),
        "item_name", "supplier_id", "quantity", "unit_price", "total_amount", "created_at",
    )


def inventory_detail(inventory: DataFrame, movements: DataFrame, k: int = 20) -> DataFrame:
    """Each item with its ``k`` newest movements nested, newest first."""
    w = Window.partitionBy("inventory_id").orderBy(F.desc("created_at"), F.desc("id"))
    newest = movements.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    nested = newest.groupBy("inventory_id").agg(
        F.sort_array(
            F.collect_list(F.struct("created_at", F.col("id").alias("movement_id"), "transaction_type", "quantity", "total_amount")),
            asc=False,
        ).alias("_m")
    )
    shaped = F.transform(
        F.coalesce(F.col("_m"), F.array()),
        lambda m: F.struct(
            m["movement_id"].alias("movement_id"),
            m["transaction_type"].alias("transaction_type"),
            m["quantity"].alias("quantity"),
            m["total_amount"].alias("total_amount"),
            m["created_at"].alias("created_at"),
        ),
    )
    return inventory.join(nested, inventory.id == nested.inventory_id, "left").select(
        "id", "item_name", "supplier_id", shaped.alias("movements")
    )


LEDGER_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("accepted", BooleanType()),
        StructField("reject_reason", StringType()),
        StructField("balance_after", DecimalType(18, 2)),
    ]
)


class StockBalance(Fold):
    """Guarded stock balance: a subtraction above the balance is refused and changes nothing."""

    def begin(self, row):
        opening = value(row.opening)
        return {"bal": Decimal(0) if opening is None else Decimal(opening)}

    def step(self, s, row):
        q = value(row.quantity)
        if q is None or q <= 0:
            return [(int(row.seq), False, "invalid", s["bal"])]
        q = Decimal(q)
        if row.kind == "stock_subtract":
            if q > s["bal"]:
                return [(int(row.seq), False, "insufficient", s["bal"])]
            s["bal"] -= q
        else:
            s["bal"] += q
        return [(int(row.seq), True, None, s["bal"])]


def stock_ledger(inventory: DataFrame, requests: DataFrame, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Apply add and subtract requests per item in order against opening stock.

    Unknown items are refused without entering the fold.  Each accepted
    request yields a ``purchase`` (add) or ``sale`` (subtract) movement worth
    quantity x unit cost (null cost as 0).
    """
    items = inventory.select(F.col("id").alias("inventory_id"), F.col("quantity").alias("opening"), "unit_cost")
    base = requests.select("seq", "ts", "kind", F.col("subject_id").alias("inventory_id"), "quantity").join(
        items, "inventory_id", "left"
    )
    known = base.where(F.col("opening").isNotNull())
    decided = ordered_fold(
        known.select("inventory_id", "ts", "seq", "kind", "quantity", "opening"),
        ["inventory_id"], list(order), StockBalance(), LEDGER_SCHEMA,
    )
    ok = known.select("seq", "ts", "inventory_id", "kind", "quantity", "unit_cost").join(decided, "seq")
    unknown = base.where(F.col("opening").isNull()).select(
        "seq", "ts", "inventory_id", "kind", "quantity", "unit_cost",
        F.lit(False).alias("accepted"), F.lit("unknown_item").alias("reject_reason"),
        F.lit(None).cast("decimal(18,2)").alias("balance_after"),
    )
    acc = F.col("accepted")
    return ok.unionByName(unknown).select(
        "seq", "inventory_id", "accepted", "reject_reason", "balance_after",
        F.when(acc, F.when(F.col("kind") == "stock_add", "purchase").otherwise("sale")).alias("movement_type"),
        F.when(acc, F.round(F.col("quantity") * F.coalesce(F.col("unit_cost"), F.lit(0)), 2))
        .cast("decimal(18,2)").alias("movement_amount"),
        "quantity", "ts",
    )


def inventory_purge(ids: DataFrame, movements: DataFrame) -> DataFrame:
    """Purge requested items unless a purchase movement references them."""
    per_item = movements.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("transaction_type") == "purchase").alias("_purchases"),
    )
    joined = ids.select("id").join(per_item, ids.id == per_item.inventory_id, "left")
    purged = F.coalesce(F.col("_purchases"), F.lit(0)) == 0
    return joined.select(
        "id",
        purged.alias("purged"),
        F.when(purged, F.coalesce(F.col("_n"), F.lit(0))).otherwise(0).cast("bigint").alias("movements_removed"),
    )


def inventory_ingest(requests: DataFrame) -> DataFrame:
    """Validate new stock items (name, quantity >= 0) with defaults and the opening amount."""
    reason = F.when(is_blank(F.col("item_name")), F.lit("name")).when(
        F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("quantity")
    )
    judged = requests.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    cost = F.coalesce(F.col("unit_cost"), F.lit(0)).cast("decimal(10,2)")
    return judged.select(
        "request_id",
        ok.alias("accepted"),
        "reject_reason",
        F.when(ok, F.col("item_name")).alias("item_name"),
        F.when(ok, F.col("quantity")).cast("decimal(10,2)").alias("quantity"),
        F.when(ok, F.coalesce(F.col("unit"), F.lit("kg"))).alias("unit"),
        F.when(ok, cost).alias("unit_cost"),
        F.when(ok, F.coalesce(F.col("reorder_level"), F.lit(0))).cast("decimal(10,2)").alias("reorder_level"),
        F.when(ok, money(F.col("quantity") * cost)).alias("opening_amount"),
    )


def lookup_lists(menu: DataFrame, expenses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reference lists by name with each value's 1-based position in binary order."""
    values = (
        menu.where(F.col("category_name").isNotNull() & (F.col("category_name") != ""))
        .select(F.lit("menu_category").alias("list"), F.col("category_name").alias("value"))
        .unionByName(
            expenses.where(F.col("category_name").isNotNull()).select(
                F.lit("expense_category").alias("list"), F.col("category_name").alias("value")
            )
        )
        .unionByName(
            inventory.where(F.col("unit").isNotNull()).select(F.lit("stock_unit").alias("list"), F.col("unit").alias("value"))
        )
        .distinct()
    )
    w = Window.partitionBy("list").orderBy("value")
    return values.withColumn("position", F.row_number().over(w))
