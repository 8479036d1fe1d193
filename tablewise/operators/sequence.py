"""Previous and next row of a key without putting the whole key in one window partition.

``lag`` and ``lead`` over ``Window.partitionBy(key)`` send every row of a key
to one task, so one busy key (a staff member, a table) becomes one long task.
Here each key is split into buckets (for example days): the window runs per
``(key, bucket)``, and the first or last row of a bucket is completed from a
small per-bucket table (one row per key and bucket) in which the neighbouring
bucket's edge row is found with a window over buckets.  The result is exact
and stays in Spark's code-generated operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _edges(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, last: bool) -> DataFrame:
    """Per (key, bucket): the value of the bucket's last (or first) row, and the neighbour bucket's."""
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if last else F.min_by
    edge = df.groupBy(*keys, bucket).agg(pick(F.struct(F.col(value).alias("v")), ordering).alias("_edge"))
    w = Window.partitionBy(*keys).orderBy(bucket)
    neighbour = F.lag("_edge").over(w) if last else F.lead("_edge").over(w)
    return edge.select(*keys, bucket, neighbour.alias("_neighbour"))


def previous_value(
    df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, name: str
) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row of the same key in ``order`` (null for the first).

    ``bucket`` must not decrease along ``order`` within a key (a day of an
    ordering timestamp does not).
    """
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    carry = _edges(with_bucket, keys, b, order, value, last=True)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inside = F.lag(F.struct(F.col(value).alias("v"))).over(w)
    return (
        with_bucket.join(carry, [*keys, b])
        .withColumn(name, F.coalesce(inside, F.col("_neighbour"))["v"])
        .drop(b, "_neighbour")
    )


def next_value(
    df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str, name: str
) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the same key in ``order`` (null for the last)."""
    b = "_bucket"
    with_bucket = df.withColumn(b, bucket)
    carry = _edges(with_bucket, keys, b, order, value, last=False)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inside = F.lead(F.struct(F.col(value).alias("v"))).over(w)
    return (
        with_bucket.join(carry, [*keys, b])
        .withColumn(name, F.coalesce(inside, F.col("_neighbour"))["v"])
        .drop(b, "_neighbour")
    )
