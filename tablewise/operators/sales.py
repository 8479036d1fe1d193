"""Sales analytics over order headers and lines.

Every operator takes already typed, de-duplicated DataFrames and returns a
DataFrame; none of them collects rows to the driver.  Facts are filtered and
aggregated before they meet a dimension, so joins see per-day or per-item
rows instead of raw lines wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.domain import capitalize_first, day_range
from tablewise.functions.money import average, money, percent, sum_money, zero


def paid() -> "F.Column":
    """Paid means ``payment_status`` is exactly ``paid`` (no trimming or case folding)."""
    return F.col("payment_status") == "paid"


def _sale_date(col: str = "created_at"):
    return F.to_date(F.col(col)).alias("sale_date")


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Per day of paid orders: count, revenue, tax, average, distinct waiters, tenders.

    ``orders`` must hold each order once.  Only the paid rows are aggregated;
    the aggregate is partial on every executor before its single shuffle.
    """
    settled = orders.where(paid()).select(
        _sale_date(), "total_amount", "tax", "waiter_id", "payment_method"
    )
    method = F.col("payment_method")
    agg = settled.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_money("total_amount").alias("total_revenue"),
        sum_money("tax").alias("total_tax"),
        F.countDistinct("waiter_id").alias("active_staff"),
        F.coalesce(sum_money(F.when(method == "cash", F.col("total_amount"))), zero()).alias(
            "cash_payments"
        ),
        F.coalesce(sum_money(F.when(method == "card", F.col("total_amount"))), zero()).alias(
            "card_payments"
        ),
        F.coalesce(sum_money(F.when(method == "upi", F.col("total_amount"))), zero()).alias(
            "upi_payments"
        ),
    )
    return agg.select(
        "sale_date",
        "total_orders",
        "total_revenue",
        "total_tax",
        average(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
        "active_staff",
        "cash_payments",
        "card_payments",
        "upi_payments",
    )


def paid_item_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of paid orders with the order's sale date (lines without a paid order drop out)."""
    settled = orders.where(paid()).select(F.col("id").alias("order_id"), _sale_date())
    return lines.join(settled, "order_id")


def daily_top_items(orders: DataFrame, lines: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` best-selling item names of paid orders by quantity.

    Items sharing a name merge.  Ranking happens on the per-(day, name)
    aggregate, where Spark inserts a per-partition group limit before the
    window's shuffle.
    """
    names = menu.select(F.col("id").alias("menu_item_id"), "name")
    per_name = (
        paid_item_lines(orders, lines)
        .join(names, "menu_item_id")
        .groupBy("sale_date", "name")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            sum_money("subtotal").alias("total_revenue"),
        )
    )
    w = Window.partitionBy("sale_date").orderBy(F.desc("total_quantity"), F.asc("name"))
    return (
        per_name.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sale_date", "rank", "name", "total_quantity", "total_revenue")
    )


def daily_sales_report(summary: DataFrame, top_items: DataFrame) -> DataFrame:
    """One nested record per paid day: the summary plus its top items in rank order."""
    nested = top_items.groupBy("sale_date").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "name", "total_quantity", "total_revenue"))
        ).alias("ranked")
    )
    items = F.transform(
        F.coalesce(F.col("ranked"), F.array()),
        lambda x: F.struct(
            x["name"].alias("name"),
            x["total_quantity"].alias("total_quantity"),
            x["total_revenue"].alias("total_revenue"),
        ),
    )
    return summary.join(nested, "sale_date", "left").select(
        *[c for c in summary.columns], items.alias("top_items")
    )


def in_month(ts: Column, year: int, month: int) -> Column:
    """Times within one calendar month."""
    first = F.lit(f"{year:04d}-{month:02d}-01")
    return (ts >= first.cast("timestamp_ntz")) & (ts < F.add_months(first.cast("date"), 1).cast("timestamp_ntz"))


def in_recent_months(ts: Column, as_of: str, months: int) -> Column:
    """Times from ``months`` before the day ``as_of`` to the end of that day."""
    day = F.lit(as_of).cast("date")
    return (ts >= F.add_months(day, -months).cast("timestamp_ntz")) & (ts < F.date_add(day, 1).cast("timestamp_ntz"))


def monthly_daily_breakdown(orders: DataFrame, year: int, month: int) -> DataFrame:
    """Paid order count and revenue per day of one month, ascending; empty days absent."""
    ts = F.col("created_at")
    return (
        orders.where(paid() & in_month(ts, year, month))
        .groupBy(F.date_trunc("DAY", ts).cast("timestamp_ntz").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), sum_money("total_amount").alias("revenue"))
        .orderBy("day")
    )


def monthly_sales_summary(orders: DataFrame, year: int, month: int) -> DataFrame:
    """One row for a month of paid orders; counts 0 and money null when empty."""
    ts = F.col("created_at")
    agg = orders.where(paid() & in_month(ts, year, month)).agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_money("total_amount").alias("total_revenue"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "total_orders",
        "total_revenue",
        average(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "unique_customers",
    )


def order_status_kpis(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Count, revenue, average (0 if none) and pending, completed, cancelled counts."""
    s = F.col("status")
    agg = orders.where(day_range(F.col("created_at"), start, end)).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(sum_money("total_amount"), zero()).alias("total_revenue"),
        F.count_if(s.isin("pending", "preparing")).alias("pending_count"),
        F.count_if(s.isin("paid", "served")).alias("completed_count"),
        F.count_if(s == "cancelled").alias("cancelled_count"),
    )
    return agg.select(
        "total_orders",
        "total_revenue",
        F.coalesce(average(F.col("total_revenue"), F.col("total_orders")), zero()).alias(
            "average_order_value"
        ),
        "pending_count",
        "completed_count",
        "cancelled_count",
    )


def sales_trend(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue and order count per day with orders, every status, ascending."""
    return (
        orders.where(day_range(F.col("created_at"), start, end))
        .groupBy(_sale_date())
        .agg(sum_money("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy("sale_date")
    )


def payment_mix(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue per payment method (missing is cash) and its share of the range's revenue."""
    key = F.coalesce(F.nullif(F.col("payment_method"), F.lit("")), F.lit("cash"))
    per_method = (
        orders.where(day_range(F.col("created_at"), start, end))
        .groupBy(key.alias("method_key"))
        .agg(sum_money("total_amount").alias("revenue"))
    )
    total = per_method.agg(F.sum("revenue").alias("_total"))
    divisor = F.when(F.col("_total") == 0, F.lit(1)).otherwise(F.col("_total"))
    return per_method.crossJoin(total).select(
        "method_key",
        capitalize_first(F.col("method_key")).alias("label"),
        "revenue",
        percent(F.col("revenue"), divisor).alias("percent"),
    )


def order_status_distribution(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Order count per stored status; null or empty becomes ``unknown``."""
    status = F.coalesce(F.nullif(F.col("status"), F.lit("")), F.lit("unknown"))
    return (
        orders.where(day_range(F.col("created_at"), start, end))
        .groupBy(status.alias("status"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def period_top_items(
    orders: DataFrame, lines: DataFrame, menu: DataFrame, start: str, end: str, k: int = 5
) -> DataFrame:
    """Top ``k`` menu items by quantity over a range, every order status."""
    in_range = orders.where(day_range(F.col("created_at"), start, end)).select(
        F.col("id").alias("order_id")
    )
    per_item = (
        lines.where(F.col("menu_item_id").isNotNull())
        .join(in_range, "order_id")
        .groupBy("menu_item_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            sum_money("subtotal").alias("total_revenue"),
        )
    )
    top = per_item.orderBy(F.desc("total_quantity"), F.asc("menu_item_id")).limit(k)
    names = menu.select(F.col("id").alias("menu_item_id"), F.col("name").alias("_name"))
    w = Window.orderBy(F.desc("total_quantity"), F.asc("menu_item_id"))
    return (
        top.join(names, "menu_item_id", "left")
        .select(
            F.row_number().over(w).alias("rank"),
            "menu_item_id",
            F.coalesce(
                F.col("_name"), F.concat(F.lit("Item "), F.col("menu_item_id").cast("string"))
            ).alias("name"),
            "total_quantity",
            "total_revenue",
        )
    )


def dashboard_kpis(
    orders: DataFrame,
    tables: DataFrame,
    staff: DataFrame,
    menu: DataFrame,
    as_of: str,
    months: int = 1,
) -> DataFrame:
    """Ten headline figures for the period ``[as_of - months, as_of]``, one row."""
    as_of_date = F.lit(as_of).cast("date")
    today = F.to_date(F.col("created_at")) == as_of_date
    period = orders.where(in_recent_months(F.col("created_at"), as_of, months)).agg(
        F.coalesce(sum_money("total_amount"), zero()).alias("period_revenue"),
        F.count(F.lit(1)).alias("period_orders"),
        F.countDistinct("customer_id").alias("period_customers"),
        F.count_if(F.col("status") == "pending").alias("pending_orders"),
        F.coalesce(sum_money(F.when(today, F.col("total_amount"))), zero()).alias("today_revenue"),
        F.count_if(today).alias("today_orders"),
    )
    floor = tables.agg(
        F.count_if(F.col("is_active") & (F.col("status") == "occupied")).alias("occupied_tables")
    )
    people = staff.agg(F.count_if(F.col("is_active")).alias("active_staff"))
    stock = menu.agg(
        F.count_if(
            F.col("track_inventory") & (F.col("stock_quantity") <= F.col("reorder_level"))
        ).alias("low_stock_items")
    )
    return (
        period.crossJoin(floor)
        .crossJoin(people)
        .crossJoin(stock)
        .select(
            "period_revenue",
            "period_orders",
            F.coalesce(average(F.col("period_revenue"), F.col("period_orders")), zero()).alias(
                "period_average"
            ),
            "period_customers",
            "pending_orders",
            "today_revenue",
            "today_orders",
            "occupied_tables",
            "active_staff",
            "low_stock_items",
        )
    )


def recent_orders(orders: DataFrame, tables: DataFrame, start: str, end: str, k: int = 5) -> DataFrame:
    """The ``k`` newest orders of a range, placed at ``Table <n>`` or ``Takeaway``."""
    order = [F.desc("created_at"), F.desc("id")]
    top = orders.where(day_range(F.col("created_at"), start, end)).orderBy(*order).limit(k)
    numbers = tables.select(F.col("id").alias("table_id"), "table_number")
    w = Window.orderBy(*order)
    return top.join(numbers, "table_id", "left").select(
        F.row_number().over(w).alias("rank"),
        "id",
        "order_number",
        F.when(
            F.col("table_number").isNotNull(),
            F.concat(F.lit("Table "), F.col("table_number").cast("string")),
        )
        .otherwise(F.lit("Takeaway"))
        .alias("place"),
        "total_amount",
        "status",
        "created_at",
    )


def item_daily_sales(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct orders of every item on every day of paid orders.

    Lines are first reduced to one row per (day, item, order), so the distinct
    order count is a plain count and the hot items aggregate partially.
    """
    per_order = (
        paid_item_lines(orders, lines.where(F.col("menu_item_id").isNotNull()))
        .groupBy("sale_date", "menu_item_id", "order_id")
        .agg(F.sum("quantity").alias("q"), F.sum("subtotal").alias("r"))
    )
    per_item = per_order.groupBy("sale_date", "menu_item_id").agg(
        F.sum("q").cast("bigint").alias("quantity"),
        sum_money("r").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    names = menu.select(F.col("id").alias("menu_item_id"), "name")
    return per_item.join(names, "menu_item_id", "left").select(
        "sale_date", "menu_item_id", "name", "quantity", "revenue", "orders"
    )


def approx_daily_guests(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct guests per day with orders, from mergeable HyperLogLog sketches.

    Small counts are kept as lists and are all but exact; larger ones have a standard
    error near 1 % at the default ``precision``.  Days on which no order names a guest
    have 0.  Repeated rows don't change the estimate.
    """
    guests = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision))
    return (
        orders.where(F.col("created_at").isNotNull())
        .groupBy(_sale_date())
        .agg(F.coalesce(guests, F.lit(0)).cast("bigint").alias("approx_guests"))
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid order totals per month.

    ``percentile_approx`` merges bounded quantile sketches per month, so a hot
    month costs no more memory than a quiet one; every value it returns is an
    actual order total.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (
        orders.where(paid())
        .groupBy(F.trunc(F.col("created_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    )
    return agg.select(
        "month",
        "orders",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def sales_export_rows(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of the sales CSV: Date text, Orders and Revenue with two decimals."""
    trend = sales_trend(orders, start, end)
    return trend.select(
        F.date_format("sale_date", "yyyy-MM-dd").alias("Date"),
        F.col("orders").alias("Orders"),
        money("revenue").cast("string").alias("Revenue"),
    ).orderBy("Date")


def category_sales(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Quantity and revenue of paid orders per menu category name and month.

    Lines are reduced per (month, item) before the category is attached, so
    the join sees one row per item and month; items missing from the menu or
    without a category name fall under ``Uncategorised``.
    """
    per_item = (
        paid_item_lines(orders, lines.where(F.col("menu_item_id").isNotNull()))
        .groupBy(F.trunc("sale_date", "month").alias("month"), "menu_item_id")
        .agg(F.sum("quantity").alias("q"), F.sum("subtotal").alias("r"), F.count(F.lit(1)).alias("n"))
    )
    names = menu.select(F.col("id").alias("menu_item_id"), "category_name")
    category = F.coalesce(F.nullif(F.col("category_name"), F.lit("")), F.lit("Uncategorised"))
    return (
        per_item.join(names, "menu_item_id", "left")
        .groupBy("month", category.alias("category"))
        .agg(
            F.sum("q").cast("bigint").alias("quantity"),
            sum_money("r").alias("revenue"),
            F.sum("n").cast("bigint").alias("lines"),
        )
    )
