"""Upkeep jobs: load checks, request validation, audit rows, schema upgrades and patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators import maintenance, references
from tablewise.operators.references import REFERENCES
from tablewise.sources.schemas import SCHEMAS
from tablewise.sources.store import new_snapshot_path, write_and_read, write_parquet
from tablewise.sources.tables import Venue, check_schema, load_table

# Recipes and payments come from other systems and are not part of the venue's own load.
VENUE_TABLES = [name for name in SCHEMAS if name not in ("recipes", "recipe_ingredients", "payment_methods", "payments")]


def load_check_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of every named table read with its declared schema (repeats included).

    A file whose columns or types differ from the declared ones is an error.
    """
    names = tables or VENUE_TABLES
    for name in names:
        check_schema(spark.read.parquet(f"{root}/{name}.parquet"), name)
    return maintenance.row_counts({n: load_table(spark, root, n) for n in names})


def validate_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every logged command, repeats included, with the rules it fails."""
    return maintenance.validate_service_requests(Venue(spark, root).raw("service_requests"))


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows that point to nothing, for every reference between the tables."""
    v = Venue(spark, root)
    names = dict.fromkeys([*REFERENCES, *(target for columns in REFERENCES.values() for target in columns.values())])
    return references.reference_audit({name: v.table(name) for name in names})


REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, "
    f"COUNT(*) FILTER (WHERE x.{column} IS NULL) AS null_rows, "
    f"COUNT(x.{column}) FILTER (WHERE x.{column} NOT IN (SELECT id FROM {target})) AS dangling_rows, "
    f"COUNT(DISTINCT x.{column}) FILTER (WHERE x.{column} NOT IN (SELECT id FROM {target})) AS dangling_values "
    f"FROM (SELECT DISTINCT * FROM {name}) x"
    for name, columns in REFERENCES.items() for column, target in columns.items()
)


VALIDATE_SERVICE_REQUESTS_SQL = """
SELECT seq, kind, list_sort(list_filter([
    CASE WHEN kind = 'schedule' AND NOT COALESCE(day_of_week BETWEEN 0 AND 6, FALSE) THEN 'day_of_week' END,
    CASE WHEN kind = 'schedule' AND NOT COALESCE(end_secs > start_secs, FALSE) THEN 'interval' END,
    CASE WHEN NOT COALESCE(kind IN ('stock_add','stock_subtract','earn','redeem','clock_in','clock_out','reserve','schedule',
                                    'cart_add','cart_delta','cart_note','cart_remove','table_status','order_status'), FALSE) THEN 'kind' END,
    CASE WHEN kind IN ('earn','redeem') AND NOT COALESCE(points > 0, FALSE) THEN 'points' END,
    CASE WHEN kind IN ('stock_add','stock_subtract') AND NOT COALESCE(quantity > 0, FALSE) THEN 'quantity' END,
    CASE WHEN kind = 'reserve' AND (slot_date IS NULL OR start_secs IS NULL OR NOT COALESCE(party_size >= 1, FALSE)) THEN 'slot' END,
    CASE WHEN (kind = 'table_status' AND NOT COALESCE(status IN ('available','occupied','reserved','cleaning','maintenance'), FALSE))
           OR (kind = 'order_status' AND NOT COALESCE(status IN ('pending','preparing','ready','served','paid','cancelled'), FALSE)) THEN 'status' END
  ], lambda x: x IS NOT NULL)) AS failed_rules,
  len(list_filter([
    CASE WHEN kind = 'schedule' AND NOT COALESCE(day_of_week BETWEEN 0 AND 6, FALSE) THEN 'day_of_week' END,
    CASE WHEN kind = 'schedule' AND NOT COALESCE(end_secs > start_secs, FALSE) THEN 'interval' END,
    CASE WHEN NOT COALESCE(kind IN ('stock_add','stock_subtract','earn','redeem','clock_in','clock_out','reserve','schedule',
                                    'cart_add','cart_delta','cart_note','cart_remove','table_status','order_status'), FALSE) THEN 'kind' END,
    CASE WHEN kind IN ('earn','redeem') AND NOT COALESCE(points > 0, FALSE) THEN 'points' END,
    CASE WHEN kind IN ('stock_add','stock_subtract') AND NOT COALESCE(quantity > 0, FALSE) THEN 'quantity' END,
    CASE WHEN kind = 'reserve' AND (slot_date IS NULL OR start_secs IS NULL OR NOT COALESCE(party_size >= 1, FALSE)) THEN 'slot' END,
    CASE WHEN (kind = 'table_status' AND NOT COALESCE(status IN ('available','occupied','reserved','cleaning','maintenance'), FALSE))
           OR (kind = 'order_status' AND NOT COALESCE(status IN ('pending','preparing','ready','served','paid','cancelled'), FALSE)) THEN 'status' END
  ], lambda x: x IS NOT NULL)) = 0 AS valid
FROM service_requests
"""


def activity_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows with JSON details for logins, logouts and logged changes."""
    v = Venue(spark, root)
    return maintenance.activity_log_rows(v.requests_of(*maintenance.AUDIT_ACTIONS))


def change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for menu and staff changes, appended to the activity log."""
    v = Venue(spark, root)
    return write_and_read(maintenance.change_audit(v.menu_items, v.staff_users), f"{v.scope}/activity_log")


def conform_schema(spark: SparkSession, root: str, table: str, rows: DataFrame) -> DataFrame:
    """Rows of an older shape of ``table`` upgraded to its declared schema."""
    return maintenance.conform_schema(rows, table)


MENU_PATCH_FIELDS = ["name", "description", "price", "cost", "tax_rate", "is_available", "preparation_time"]
# Explicit nulls reset these menu fields instead of clearing them.
MENU_NULL_DEFAULTS = {"price": 0, "cost": 0, "tax_rate": 10, "preparation_time": 0, "description": ""}


def apply_menu_patches(spark: SparkSession, root: str, patches: DataFrame) -> DataFrame:
    """Apply partial menu updates; write the next menu snapshot and the rejected patches."""
    v = Venue(spark, root)
    nxt, rejected = maintenance.apply_patches(v.menu_items, patches, MENU_PATCH_FIELDS, MENU_NULL_DEFAULTS)
    path = write_parquet(nxt, new_snapshot_path(spark, f"{v.scope}/menu_items"))
    write_parquet(rejected, new_snapshot_path(spark, f"{v.scope}/menu_patch_rejections"))
    return spark.read.parquet(path).select("id", *MENU_PATCH_FIELDS)


GUEST_PATCH_FIELDS = ["full_name", "phone", "email", "is_vip"]


def apply_guest_patches(spark: SparkSession, root: str, patches: DataFrame) -> DataFrame:
    """Apply partial guest updates, refusing phones or e-mails held by another guest."""
    v = Venue(spark, root)
    nxt, outcome = maintenance.apply_unique_patches(v.guests, patches, GUEST_PATCH_FIELDS, ["phone", "email"])
    path = write_parquet(outcome, new_snapshot_path(spark, f"{v.scope}/guest_patches"))
    write_parquet(nxt, new_snapshot_path(spark, f"{v.scope}/guests"))
    return spark.read.parquet(path)


LOAD_CHECK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS record_count FROM {name}" for name in VENUE_TABLES
)


ACTIVITY_LOG_ROWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM service_requests
           WHERE kind IN ('clock_in', 'clock_out', 'order_status', 'table_status', 'stock_add', 'stock_subtract', 'schedule'))
SELECT CASE WHEN kind IN ('clock_in', 'clock_out') THEN subject_id ELSE actor_id END AS user_id,
       CASE kind WHEN 'clock_in' THEN 'LOGIN' WHEN 'clock_out' THEN 'LOGOUT' WHEN 'order_status' THEN 'UPDATE_ORDER_STATUS'
                 WHEN 'table_status' THEN 'UPDATE_TABLE_STATUS' WHEN 'schedule' THEN 'CREATE_SCHEDULE'
                 ELSE 'UPDATE_INVENTORY' END AS action,
       CASE kind WHEN 'clock_in' THEN 'user' WHEN 'clock_out' THEN 'user' WHEN 'order_status' THEN 'order'
                 WHEN 'table_status' THEN 'table' WHEN 'schedule' THEN 'user' ELSE 'inventory' END AS entity_type,
       subject_id AS entity_id,
       '{"seq":' || CAST(seq AS VARCHAR)
         || CASE WHEN status IS NOT NULL THEN ',"status":' || CAST(to_json(status) AS VARCHAR) ELSE '' END
         || CASE WHEN quantity IS NOT NULL THEN ',"quantity":' || CAST(quantity AS VARCHAR) ELSE '' END
         || CASE WHEN day_of_week IS NOT NULL THEN ',"day_of_week":' || CAST(day_of_week AS VARCHAR) ELSE '' END
         || '}' AS details,
       ts AS created_at
FROM r
"""
