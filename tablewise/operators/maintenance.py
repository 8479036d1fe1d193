"""Table upkeep: schema upgrades, load checks, request validation, audit rows and patches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.domain import ORDER_STATUSES, REQUEST_KINDS, TABLE_STATUSES
from tablewise.sources.schemas import SCHEMAS

# Defaults the schema migrations give to columns added after a table's first version.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "menu_items": {
        "category_name": None,
        "discounted_price": None,
        "preparation_time": 10,
        "tax_rate": 10,
        "is_available": True,
        "discount_allowed": True,
        "track_inventory": False,
        "stock_quantity": 0,
        "reorder_level": 0,
        "is_vegetarian": False,
        "is_vegan": False,
        "is_gluten_free": False,
        "is_spicy": False,
        "is_signature": False,
        "is_special": False,
        "calories": None,
        "allergens": None,
        "tags": None,
    },
    "guests": {
        "loyalty_points": 0,
        "total_visits": 0,
        "total_spent": 0,
        "average_order_value": 0,
        "last_visit": None,
        "date_of_birth": None,
        "is_vip": False,
        "program_id": None,
        "points_balance": None,
        "lifetime_points": None,
        "tier": None,
        "enrolled_at": None,
    },
}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Upgrade rows of an older shape of ``table`` to its declared schema.

    Existing columns (and their nulls) are kept and cast to the declared type;
    a missing column is added with its default, or null when it has none.
    """
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, record_count)`` row per named table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("table_name"), "record_count")
        out = one if out is None else out.unionByName(one)
    return out


def fails(cond: Column) -> Column:
    """A failure test that treats an unknown (null) outcome as passing."""
    return F.coalesce(cond, F.lit(False))


def required(col: str) -> Column:
    """Fails when the value is null or only white space."""
    c = F.col(col)
    return c.isNull() | (F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "") == "")


def below(col: str, minimum, inclusive: bool = True) -> Column:
    """Fails when the value is null or under ``minimum`` (or at it when not ``inclusive``)."""
    c = F.col(col)
    return c.isNull() | ((c < minimum) if inclusive else (c <= minimum))


def too_long(col: str, max_chars: int) -> Column:
    return fails(F.length(F.col(col)) > max_chars)


def not_one_of(col: str, values: list[str]) -> Column:
    """Fails unless the value is exactly one of ``values`` (null fails)."""
    return ~fails(F.col(col).isin(*values))


def bad_email(col: str) -> Column:
    """Fails when a present value is not shaped like ``name@domain.tld``."""
    return fails(~F.col(col).rlike(r"^[^\s@]+@[^\s@]+\.[^\s@]+$"))


def empty_array(col: str) -> Column:
    return F.col(col).isNull() | (F.size(F.col(col)) == 0)


def ends_before(start: str, end: str) -> Column:
    return fails(F.col(end) < F.col(start))


def validate_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Tag each row with the sorted names of every rule it fails, and ``valid``.

    Each rule is ``(name, failure test)``; a null test counts as passing.
    Row-local expressions only: no shuffle, whole-stage code generation.
    """
    tags = F.array(*[F.when(fails(cond), F.lit(name)) for name, cond in rules])
    failed = F.array_sort(F.array_distinct(F.array_compact(tags)))
    return df.withColumn("failed_rules", failed).withColumn("valid", F.size("failed_rules") == 0)


def service_request_rules() -> list[tuple[str, Column]]:
    """The rules of the service request log, by name."""
    kind = F.col("kind")
    schedule = kind == "schedule"
    return [
        ("day_of_week", schedule & ~fails(F.col("day_of_week").between(0, 6))),
        ("interval", schedule & ~fails(F.col("end_secs") > F.col("start_secs"))),
        ("kind", not_one_of("kind", REQUEST_KINDS)),
        ("points", kind.isin("earn", "redeem") & below("points", 0, inclusive=False)),
        ("quantity", kind.isin("stock_add", "stock_subtract") & below("quantity", 0, inclusive=False)),
        (
            "slot",
            (kind == "reserve")
            & (F.col("slot_date").isNull() | F.col("start_secs").isNull() | below("party_size", 1)),
        ),
        (
            "status",
            ((kind == "table_status") & not_one_of("status", TABLE_STATUSES))
            | ((kind == "order_status") & not_one_of("status", ORDER_STATUSES)),
        ),
    ]


def validate_service_requests(requests: DataFrame) -> DataFrame:
    """Tag every command with the sorted names of the rules it fails (row-local, no shuffle)."""
    return validate_rows(requests, service_request_rules()).select("seq", "kind", "failed_rules", "valid")


# Audit action and entity for each logged command kind.
AUDIT_ACTIONS = {
    "clock_in": ("LOGIN", "user"),
    "clock_out": ("LOGOUT", "user"),
    "order_status": ("UPDATE_ORDER_STATUS", "order"),
    "table_status": ("UPDATE_TABLE_STATUS", "table"),
    "stock_add": ("UPDATE_INVENTORY", "inventory"),
    "stock_subtract": ("UPDATE_INVENTORY", "inventory"),
    "schedule": ("CREATE_SCHEDULE", "user"),
}


def activity_log_rows(requests: DataFrame) -> DataFrame:
    """Audit rows ``(user_id, action, entity_type, entity_id, details, created_at)`` with JSON details.

    Logins and logouts are the staff member's own actions; other changes are
    attributed to the acting user when the log names one.
    """
    kind = F.col("kind")
    action = F.lit(None).cast("string")
    entity = F.lit(None).cast("string")
    for k, (a, e) in AUDIT_ACTIONS.items():
        action = F.when(kind == k, F.lit(a)).otherwise(action)
        entity = F.when(kind == k, F.lit(e)).otherwise(entity)
    own = kind.isin("clock_in", "clock_out")
    details = F.to_json(
        F.struct(
            F.col("seq").alias("seq"),
            F.col("status").alias("status"),
            F.col("quantity").alias("quantity"),
            F.col("day_of_week").alias("day_of_week"),
        )
    )
    return requests.where(kind.isin(*AUDIT_ACTIONS)).select(
        F.when(own, F.col("subject_id")).otherwise(F.col("actor_id")).alias("user_id"),
        action.alias("action"),
        entity.alias("entity_type"),
        F.col("subject_id").alias("entity_id"),
        details.alias("details"),
        F.col("ts").alias("created_at"),
    )


def change_audit(menu: DataFrame, staff: DataFrame) -> DataFrame:
    """Audit rows for created and updated menu items and updated staff, with the values as JSON.

    The tables keep the current values only, so each change is told with those.
    """

    def rows(table: DataFrame, action: str, entity: str, at: str, *fields) -> DataFrame:
        details = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        return table.select(F.lit(action).alias("action"), F.lit(entity).alias("entity_type"), F.col("id").alias("entity_id"), F.col(at).alias("created_at"), details.alias("details"))

    changed = F.col("updated_at") > F.col("created_at")
    return (
        rows(menu, "CREATE_MENU_ITEM", "menu_item", "created_at", "name", "price")
        .unionByName(rows(menu.where(changed), "UPDATE_MENU_ITEM", "menu_item", "updated_at", "price"))
        .unionByName(rows(staff.where(changed), "UPDATE_USER", "user", "updated_at", "full_name", "email"))
    )


def apply_patches(
    current: DataFrame,
    patches: DataFrame,
    fields: list[str],
    null_defaults: dict[str, object] | None = None,
    mode: str = "present",
) -> tuple[DataFrame, DataFrame]:
    """Partial updates, last write per field wins by ``(ts, seq)``.

    ``patches`` has ``seq``, ``ts``, ``id``, ``set_fields`` (the fields a
    patch carries, so an explicit null is told apart from an absent field) and
    one column per field.  In mode ``present`` an explicit null clears the
    field, or resets it to ``null_defaults[field]`` when given; in mode
    ``coalesce`` a null keeps the current value.  Patches of unknown ids are
    rejected.
    The winning value per field is a ``max_by`` in one grouped aggregate per
    id: no id's history is ever sorted or collected.

    Returns (the next snapshot of ``current``; rejected patches).
    """
    null_defaults = null_defaults or {}
    known = current.select("id", F.lit(True).alias("_known"))
    judged = patches.join(known, "id", "left")
    valid = judged.where(F.col("_known").isNotNull())
    rejected = judged.where(F.col("_known").isNull()).select("seq", "id", F.lit("unknown_id").alias("reject_reason"))
    def carries(f: str) -> Column:
        carried = F.array_contains("set_fields", f)
        return carried & F.col(f).isNotNull() if mode == "coalesce" else carried

    aggs = [
        F.max_by(F.struct(F.col(f).alias("v")), F.when(carries(f), F.struct("ts", "seq"))).alias(f"_p_{f}")
        for f in fields
    ]
    latest = valid.groupBy("id").agg(*aggs)
    types = dict(current.dtypes)
    out = []
    for c in current.columns:
        if c in fields:
            won = F.col(f"_p_{c}.v")
            if c in null_defaults:
                won = F.coalesce(won, F.lit(null_defaults[c]).cast(types[c]))
            out.append(F.when(F.col(f"_p_{c}").isNotNull(), won).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return current.join(latest, "id", "left").select(*out), rejected


def delete_by_key(target: DataFrame, keys: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Remove rows by key and report requested keys that were not found.

    Returns (one row per distinct requested key with ``found``; the remaining
    rows of ``target``).  Both sides are anti or outer equi-joins.
    """
    present = target.select(key).distinct().withColumn("found", F.lit(True))
    outcome = keys.select(key).distinct().join(present, key, "left").select(
        key, F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )
    remaining = target.join(keys.select(key), key, "left_anti")
    return outcome, remaining


def unique_value_claims(current: DataFrame, patches: DataFrame, unique_cols: list[str]) -> DataFrame:
    """Patches that claim a value another row holds in the starting snapshot, with the fields.

    Holders are first reduced to one row per value (count, lowest and highest
    holder id), so a value shared by many rows still meets each patch once:
    another row holds it when there are two holders or the one holder is not
    the patched row.
    """
    claims = None
    for c in unique_cols:
        held = (
            current.where(F.col(c).isNotNull())
            .groupBy(F.col(c).alias("_held"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_lo"), F.max("id").alias("_hi"))
        )
        other = (F.col("_n") > 1) | (F.col("_lo") != F.col("id"))
        hit = (
            patches.where(F.array_contains("set_fields", c) & F.col(c).isNotNull())
            .join(held, F.col(c) == F.col("_held"))
            .where(other)
            .select("seq", F.lit(c).alias("field"))
        )
        claims = hit if claims is None else claims.unionByName(hit)
    return claims.groupBy("seq").agg(F.array_sort(F.collect_set("field")).alias("taken_fields"))


def later_claims(patches: DataFrame, unique_cols: list[str]) -> DataFrame:
    """``seq`` of patches that claim a value which a patch of another row claimed earlier."""
    later = None
    for c in unique_cols:
        claims = patches.where(F.array_contains("set_fields", c) & F.col(c).isNotNull()).select("seq", "id", "ts", F.col(c).alias("_value"))
        first = claims.groupBy("_value").agg(F.min_by("id", F.struct("ts", "seq")).alias("_first"))
        hit = claims.join(first, "_value").where(F.col("id") != F.col("_first")).select("seq")
        later = hit if later is None else later.unionByName(hit)
    return later.distinct()


def apply_unique_patches(
    current: DataFrame, patches: DataFrame, fields: list[str], unique_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`apply_patches`, refusing patches that take a unique value held by another row.

    Claims are judged against the starting snapshot; of the patches it lets
    through, the first by ``(ts, seq)`` to claim a value keeps it for its row and
    those of other rows are refused, so no two rows end with one value.  An
    empty patch is refused too.  Returns (the next snapshot; one outcome row per
    patch).
    """
    claims = unique_value_claims(current, patches, unique_cols)
    judged = patches.join(claims, "seq", "left").withColumn(
        "reject_reason",
        F.when(F.size(F.coalesce(F.col("set_fields"), F.array())) == 0, F.lit("empty"))
        .when(F.col("taken_fields").isNotNull(), F.lit("taken")),
    )
    ok = judged.where(F.col("reject_reason").isNull()).drop("taken_fields", "reject_reason")
    late = later_claims(ok.join(current.select("id"), "id", "left_semi"), unique_cols)
    nxt, unknown = apply_patches(current, ok.join(late, "seq", "left_anti"), fields)
    refused = unknown.select("seq", F.col("reject_reason").alias("_refused")).unionByName(late.withColumn("_refused", F.lit("taken")))
    outcome = (
        judged.select("seq", "id", "reject_reason")
        .join(refused, "seq", "left")
        .select(
            "seq",
            "id",
            F.coalesce(F.col("reject_reason"), F.col("_refused")).alias("reject_reason"),
        )
        .withColumn("accepted", F.col("reject_reason").isNull())
    )
    return nxt, outcome
