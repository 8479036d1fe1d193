"""Typed loading of the venue tables.

``Venue`` is the one entry point a job uses to reach its inputs: it reads each
table with its declared schema and offers the de-duplicated views the reports
are defined on.  Exports of orders, order lines and the service request log may
repeat rows; rows equal in their copy key are exact copies, so de-duplicating
on that key alone is exact and hashes one column instead of every column.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablewise.sources.schemas import COPY_KEYS, SCHEMAS


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    ``fmt`` may be ``parquet`` (``<root>/<name>.parquet``), ``csv`` or ``json``
    (``<root>/<name>``).  The declared schema is always applied, so columns are
    pruned and filters pushed into the scan by Catalyst.
    """
    schema = SCHEMAS[name]
    root = root.rstrip("/")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(f"{root}/{name}")
    if fmt == "json":
        return spark.read.schema(schema).json(f"{root}/{name}")
    raise ValueError(f"unsupported format {fmt!r}")


def check_schema(df: DataFrame, name: str) -> None:
    """Raise ValueError unless ``df``, read without a schema, has the columns and types declared for ``name``."""
    found = dict(df.dtypes)
    wrong = [f"{f.name}: {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}" for f in SCHEMAS[name].fields if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name} does not match its schema ({'; '.join(wrong)})")


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per copy key (rows equal in ``key`` are exact copies)."""
    return df.dropDuplicates([key])


class Venue:
    """The venue's tables under one root folder, read lazily and typed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Outputs derived from these tables live under a folder named for the source.
        self.scope = "src-" + hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:12]

    def raw(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    def table(self, name: str, where=None) -> DataFrame:
        """The table with exact repeats kept once where the export may repeat rows.

        ``where`` is applied before de-duplication: copies agree on every
        column, so filtering first is exact, and it keeps the predicate in the
        parquet scan instead of above the de-duplicating aggregate.
        """
        df = self.raw(name)
        if where is not None:
            df = df.where(where)
        key = COPY_KEYS.get(name)
        return distinct_rows(df, key) if key else df

    def orders_where(self, where) -> DataFrame:
        return self.table("pos_orders", where)

    def lines_by_order(self, where=None) -> DataFrame:
        """Order lines, exact repeats once, hash-partitioned by ``order_id``.

        De-duplicating on ``(order_id, id)`` after partitioning by ``order_id``
        needs no second exchange, and the partitioning is reused by the join
        to the order headers, so the lines are shuffled exactly once.
        """
        df = self.raw("pos_order_lines")
        if where is not None:
            df = df.where(where)
        return df.repartition("order_id").dropDuplicates(["order_id", "id"])

    @cached_property
    def menu_items(self) -> DataFrame:
        return self.table("menu_items")

    @cached_property
    def dining_tables(self) -> DataFrame:
        return self.table("dining_tables")

    @cached_property
    def staff_users(self) -> DataFrame:
        return self.table("staff_users")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def guests(self) -> DataFrame:
        return self.table("guests")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("pos_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("pos_order_lines")

    @cached_property
    def order_requests(self) -> DataFrame:
        return self.table("order_requests")

    @cached_property
    def expenses(self) -> DataFrame:
        return self.table("expenses")

    @cached_property
    def stock_movements(self) -> DataFrame:
        return self.table("stock_movements")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("service_requests")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("staff_reviews")

    def requests_of(self, *kinds: str) -> DataFrame:
        """Service requests of the given kinds, exact repeats once.

        The kind filter is applied before de-duplication so that it reaches the
        parquet scan and only the relevant commands are shuffled.
        """
        raw = self.raw("service_requests")
        return distinct_rows(raw.where(raw.kind.isin(*kinds)), "seq")
