"""Declared schemas of the point-of-sale and back-office exports.

Every table is read with an explicit ``StructType``: nothing is inferred, and a
file whose physical types disagree with the declaration fails the read instead
of silently producing nulls or a zero count.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)
RATE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MENU_ITEMS = _schema(
    ("id", LongType()),
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("price", MONEY),
    ("cost", MONEY),
    ("discounted_price", MONEY),
    ("preparation_time", IntegerType()),
    ("tax_rate", RATE),
    ("is_available", BooleanType()),
    ("discount_allowed", BooleanType()),
    ("track_inventory", BooleanType()),
    ("stock_quantity", IntegerType()),
    ("reorder_level", IntegerType()),
    ("is_vegetarian", BooleanType()),
    ("is_vegan", BooleanType()),
    ("is_gluten_free", BooleanType()),
    ("is_spicy", BooleanType()),
    ("is_signature", BooleanType()),
    ("is_special", BooleanType()),
    ("calories", IntegerType()),
    ("allergens", ArrayType(StringType())),
    ("tags", ArrayType(StringType())),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

DINING_TABLES = _schema(
    ("id", LongType()),
    ("table_number", IntegerType()),
    ("capacity", IntegerType()),
    ("min_capacity", IntegerType()),
    ("status", StringType()),
    ("location", StringType()),
    ("section", StringType()),
    ("shape", StringType()),
    ("position_x", IntegerType()),
    ("position_y", IntegerType()),
    ("is_active", BooleanType()),
    ("current_waiter_id", LongType()),
    ("current_order_id", LongType()),
    ("occupied_since", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

STAFF_USERS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("role_id", LongType()),
    ("department_id", LongType()),
    ("is_active", BooleanType()),
    ("last_login", TimestampNTZType()),
    ("phone", StringType()),
    ("hire_date", DateType()),
    ("hourly_rate", MONEY),
    ("employment_type", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

INVENTORY = _schema(
    ("id", LongType()),
    ("item_name", StringType()),
    ("category_id", LongType()),
    ("supplier_id", LongType()),
    ("quantity", MONEY),
    ("unit", StringType()),
    ("reorder_level", MONEY),
    ("unit_cost", MONEY),
    ("min_quantity", MONEY),
    ("max_quantity", MONEY),
    ("location", StringType()),
    ("expiry_date", DateType()),
    ("batch_number", StringType()),
    ("barcode", StringType()),
    ("notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

GUESTS = _schema(
    ("id", LongType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("loyalty_points", LongType()),
    ("total_visits", IntegerType()),
    ("total_spent", MONEY),
    ("average_order_value", MONEY),
    ("last_visit", TimestampNTZType()),
    ("date_of_birth", DateType()),
    ("is_vip", BooleanType()),
    ("program_id", LongType()),
    ("points_balance", LongType()),
    ("lifetime_points", LongType()),
    ("tier", StringType()),
    ("enrolled_at", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

POS_ORDERS = _schema(
    ("id", LongType()),
    ("order_number", StringType()),
    ("table_id", LongType()),
    ("customer_id", LongType()),
    ("waiter_id", LongType()),
    ("status", StringType()),
    ("order_type", StringType()),
    ("subtotal", MONEY),
    ("tax", MONEY),
    ("discount", MONEY),
    ("total_amount", MONEY),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
    ("special_instructions", StringType()),
    ("guest_count", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

POS_ORDER_LINES = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("menu_item_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("subtotal", MONEY),
    ("status", StringType()),
    ("notes", StringType()),
    ("created_at", TimestampNTZType()),
)

BASKET_ITEM = StructType(
    [
        StructField("menu_item_id", LongType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("notes", StringType(), True),
    ]
)

ORDER_REQUESTS = _schema(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("order_id", LongType()),
    ("table_id", LongType()),
    ("customer_id", LongType()),
    ("server_id", LongType()),
    ("requested_by", LongType()),
    ("order_type", StringType()),
    ("guest_count", IntegerType()),
    ("special_instructions", StringType()),
    ("items", ArrayType(BASKET_ITEM)),
)

EXPENSES = _schema(
    ("id", LongType()),
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("amount", MONEY),
    ("description", StringType()),
    ("expense_date", DateType()),
    ("payment_method", StringType()),
    ("receipt_url", StringType()),
    ("approved_by", LongType()),
    ("created_by", LongType()),
    ("created_at", TimestampNTZType()),
)

STOCK_MOVEMENTS = _schema(
    ("id", LongType()),
    ("inventory_id", LongType()),
    ("transaction_type", StringType()),
    ("quantity", MONEY),
    ("unit_price", MONEY),
    ("total_amount", MONEY),
    ("reference_id", LongType()),
    ("reference_type", StringType()),
    ("notes", StringType()),
    ("created_by", LongType()),
    ("created_at", TimestampNTZType()),
)

SERVICE_REQUESTS = _schema(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("kind", StringType()),
    ("subject_id", LongType()),
    ("ref_id", LongType()),
    ("actor_id", LongType()),
    ("quantity", MONEY),
    ("points", LongType()),
    ("delta", IntegerType()),
    ("party_size", IntegerType()),
    ("slot_date", DateType()),
    ("day_of_week", IntegerType()),
    ("start_secs", IntegerType()),
    ("end_secs", IntegerType()),
    ("status", StringType()),
    ("note", StringType()),
)

STAFF_REVIEWS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("reviewer_id", LongType()),
    ("review_date", DateType()),
    ("rating", IntegerType()),
    ("feedback", StringType()),
    ("metrics", StringType()),
    ("created_at", TimestampNTZType()),
)

RECIPES = _schema(
    ("id", LongType()),
    ("menu_item_id", LongType()),
    ("name", StringType()),
    ("instructions", StringType()),
    ("preparation_time", IntegerType()),
    ("cooking_time", IntegerType()),
    ("serving_size", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

RECIPE_INGREDIENTS = _schema(
    ("id", LongType()),
    ("recipe_id", LongType()),
    ("inventory_id", LongType()),
    ("quantity", MONEY),
    ("unit", StringType()),
    ("waste_percentage", RATE),
    ("created_at", TimestampNTZType()),
)

PAYMENT_METHODS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("fee_percentage", RATE),
    ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()),
)

PAYMENTS = _schema(
    ("id", LongType()),
    ("order_id", LongType()),
    ("payment_method_id", LongType()),
    ("amount", MONEY),
    ("tip_amount", MONEY),
    ("transaction_id", StringType()),
    ("status", StringType()),
    ("notes", StringType()),
    ("processed_by", LongType()),
    ("created_at", TimestampNTZType()),
)

# Every source table of the venue model, by file name.
SCHEMAS: dict[str, StructType] = {
    "menu_items": MENU_ITEMS,
    "dining_tables": DINING_TABLES,
    "staff_users": STAFF_USERS,
    "inventory": INVENTORY,
    "guests": GUESTS,
    "pos_orders": POS_ORDERS,
    "pos_order_lines": POS_ORDER_LINES,
    "order_requests": ORDER_REQUESTS,
    "expenses": EXPENSES,
    "stock_movements": STOCK_MOVEMENTS,
    "service_requests": SERVICE_REQUESTS,
    "staff_reviews": STAFF_REVIEWS,
    "recipes": RECIPES,
    "recipe_ingredients": RECIPE_INGREDIENTS,
    "payment_methods": PAYMENT_METHODS,
    "payments": PAYMENTS,
}

# Column whose equal values mark exact copies in exports that may repeat rows.
COPY_KEYS: dict[str, str] = {
    "pos_orders": "id",
    "pos_order_lines": "id",
    "payments": "id",
    "service_requests": "seq",
}
