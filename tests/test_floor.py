import pytest

from tablewise.plans import floor
from tests.conftest import assert_matches_sql

CASES = [
    ("floor_status", floor.FLOOR_STATUS_SQL, True),
    ("table_order_history", floor.TABLE_ORDER_HISTORY_SQL, False),
    ("table_retire", floor.TABLE_RETIRE_SQL, False),
    ("reservation_admit", floor.RESERVATION_ADMIT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, sql, ordered):
    assert_matches_sql(getattr(floor, name)(spark, root), duck, sql, ordered=ordered)


@pytest.mark.parametrize("name", ["table_detail", "floor_counts", "table_occupancy", "reservation_list"])
def test_runs(spark, root, name):
    assert getattr(floor, name)(spark, root).count() >= 0


def test_table_ingest_refuses_used_numbers(spark, root, duck):
    from pyspark.sql import functions as F

    requests = spark.range(1, 201).select(
        F.col("id").alias("request_id"), F.col("id").cast("int").alias("table_number"), F.lit(4).alias("capacity")
    )
    got = {r.table_number: r.reject_reason for r in floor.table_ingest(spark, root, requests).collect()}
    used = {r[0] for r in duck.execute("SELECT table_number FROM dining_tables").fetchall()}
    assert got == {n: ("taken" if n in used else None) for n in range(1, 201)}
