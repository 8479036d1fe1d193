"""Check the references between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column by column, the table whose id each reference names.
REFERENCES = {
    "pos_orders": {"table_id": "dining_tables", "customer_id": "guests", "waiter_id": "staff_users"},
    "pos_order_lines": {"order_id": "pos_orders", "menu_item_id": "menu_items"},
    "payments": {"order_id": "pos_orders", "payment_method_id": "payment_methods", "processed_by": "staff_users"},
    "expenses": {"approved_by": "staff_users", "created_by": "staff_users"},
    "stock_movements": {"inventory_id": "inventory", "created_by": "staff_users"},
    "staff_reviews": {"user_id": "staff_users", "reviewer_id": "staff_users"},
    "recipes": {"menu_item_id": "menu_items"},
    "recipe_ingredients": {"recipe_id": "recipes", "inventory_id": "inventory"},
}


def reference_audit(tables: dict[str, DataFrame], references: dict[str, dict[str, str]] = REFERENCES) -> DataFrame:
    """For every reference, the rows without a value and those whose value is no id of the target.

    Each table is read once and gives both its ids and its references.  These are counted per
    target and value, so a guest or waiter named by many rows is one row after the first
    shuffle; whether an id exists shows where ids and references of one target meet.
    """
    rows = None
    for name, table in tables.items():
        held = [F.struct(F.lit(name).alias("target"), F.lit("").alias("source"), F.lit("").alias("column"), F.col("id").alias("value"))]
        held += [
            F.struct(F.lit(target).alias("target"), F.lit(name).alias("source"), F.lit(column).alias("column"), F.col(column).alias("value"))
            for column, target in references.get(name, {}).items()
        ]
        own = table.select(F.explode(F.array(*held)).alias("r")).select("r.*").groupBy("target", "source", "column", "value").agg(F.count("*").alias("n"))
        rows = own if rows is None else rows.unionByName(own)
    used = F.when(F.col("source") != "", F.struct("source", "column", "n"))
    met = rows.groupBy("target", "value").agg(F.bool_or(F.col("source") == "").alias("exists"), F.collect_list(used).alias("uses"))
    missing, dangling = F.col("value").isNull(), F.col("value").isNotNull() & ~F.col("exists")
    counts = met.select("target", "value", "exists", F.explode("uses").alias("use")).groupBy(
        F.col("use.source").alias("table_name"), F.col("use.column").alias("column_name"), F.col("target").alias("target_table")
    ).agg(
        F.sum(F.when(missing, F.col("use.n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(dangling, F.col("use.n")).otherwise(0)).alias("dangling_rows"),
        F.count_if(dangling).alias("dangling_values"),
    )
    every = [(s, c, t) for s, columns in references.items() for c, t in columns.items()]
    names = ["table_name", "column_name", "target_table"]
    listed = counts.sparkSession.createDataFrame(every, ", ".join(f"{n} string" for n in names))
    return listed.join(counts, names, "left").na.fill(0)
