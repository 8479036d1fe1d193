"""Business vocabulary of the venue: statuses, roles, tiers and stock levels.

The lists below are the values the point-of-sale application itself uses; they
are stated once here and shared by every operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order lifecycle statuses accepted by the order status endpoint.
ORDER_STATUSES = ["pending", "preparing", "ready", "served", "paid", "cancelled"]

# Manual dining-table statuses.
TABLE_STATUSES = ["available", "occupied", "reserved", "cleaning", "maintenance"]

# Role ids and names: 1 admin, 2 manager, 3 cashier, 4 waiter, 5 kitchen.
ROLE_NAMES = {1: "admin", 2: "manager", 3: "cashier", 4: "waiter", 5: "kitchen"}

# Weekday names by day number, 0 being Sunday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Loyalty tiers and the lifetime (or balance) points at which each starts.
TIER_THRESHOLDS = [("bronze", 0), ("silver", 1000), ("gold", 5000), ("platinum", 10000)]

# Commands of the service request log.
REQUEST_KINDS = [
    "stock_add",
    "stock_subtract",
    "earn",
    "redeem",
    "clock_in",
    "clock_out",
    "reserve",
    "schedule",
    "cart_add",
    "cart_delta",
    "cart_note",
    "cart_remove",
    "table_status",
    "order_status",
]


def role_name(role_id: Column) -> Column:
    """Role name of a role id, null for a null or unknown id."""
    expr = F.lit(None).cast("string")
    for rid, name in ROLE_NAMES.items():
        expr = F.when(role_id == rid, F.lit(name)).otherwise(expr)
    return expr


def tier_of(points: Column) -> Column:
    """Tier reached by ``points`` (negative or null points give bronze)."""
    expr = F.lit("bronze")
    for name, threshold in TIER_THRESHOLDS[1:]:
        expr = F.when(points >= threshold, F.lit(name)).otherwise(expr)
    return expr


def tier_of_value(points: int) -> str:
    """Python twin of :func:`tier_of` for stateful folds."""
    tier = "bronze"
    for name, threshold in TIER_THRESHOLDS:
        if points >= threshold:
            tier = name
    return tier


def stock_status(quantity: Column, reorder_level: Column) -> Column:
    """Low at or below the reorder level, Medium up to twice it, else Good.

    A null level compares as unknown and falls through to Good Stock.
    """
    return (
        F.when(quantity <= reorder_level, F.lit("Low Stock"))
        .when(quantity <= reorder_level * 2, F.lit("Medium Stock"))
        .otherwise(F.lit("Good Stock"))
    )


def weekday_name(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day + 1)


def is_blank(col: Column) -> Column:
    """True when null or only white space (tabs and newlines included)."""
    return col.isNull() | (F.regexp_replace(col, r"^\s+|\s+$", "") == "")


def trim_ws(col: Column) -> Column:
    """Trim any white space, not only spaces as Spark's ``trim`` does."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def capitalize_first(col: Column) -> Column:
    """Upper-case the first character and keep the rest unchanged."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def day_range(ts: Column, start: str, end: str) -> Column:
    """``start <= ts < end + 1 day``: both whole days included, pushed to the scan."""
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (
        ts < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    )


def through_midnight(ts: Column, start: str, end: str) -> Column:
    """``start 00:00 <= ts <= end 00:00``: the end day counts only at midnight."""
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts <= F.lit(end).cast("timestamp_ntz"))
