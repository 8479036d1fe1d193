"""Link vectors with a high cosine by an epsilon grid order join.

Unit vectors are sorted by the grid cells they fall in along leading principal
directions and cut into blocks of the sorted sequence.  Intervals of the
sequence are joined from large to small: two intervals are split further only
while the boxes around them are near enough to hold a linked pair.  The pairs of
blocks that remain are compared in full in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.components import connected_components
from tablewise.llm.storage import materialize

DIRECTIONS = 8
SAMPLE = 10_000
BLOCK = 1024
INTERVALS = (4096, 256, 16, 1)  # blocks in an interval, from the longest to single blocks


def _principal_directions(classes: DataFrame) -> dict[int, np.ndarray]:
    """Leading directions for each vector length, from at most ``SAMPLE`` vectors.

    They only steer the order: links are exact for any orthonormal directions.
    """
    rows = classes.select("embedding").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()["embedding"]
    found = {}
    for size in {len(v) for v in rows}:
        units = np.array([v for v in rows if len(v) == size], np.float64)
        units /= np.linalg.norm(units, axis=1)[:, None]
        found[size] = np.linalg.svd(np.cov(units.T).reshape(size, size) if len(units) > 1 else np.eye(size))[0][:, :DIRECTIONS]
    return found


def _place(directions: dict[int, np.ndarray], cell: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = np.zeros((batch.num_rows, DIRECTIONS))
            for i, value in enumerate(batch["embedding"]):
                vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                basis = directions.get(len(vector), np.eye(len(vector), min(DIRECTIONS, len(vector))))
                along[i, : basis.shape[1]] = vector @ basis / np.linalg.norm(vector)
            cells = np.floor(along / cell).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(along), pa.list_(pa.float64()))], [*batch.schema.names, "cells", "along"])

    return place


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the blocks of ``BLOCK`` vectors that follow one another in grid order.

    The place of a vector is its place in its partition plus the vectors of the
    partitions before, so blocks are full however many partitions there are.
    """
    order = ["kind", "cells", "id"]
    ranked = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ranked = materialize(ranked.withColumn("part", F.shiftright("place", 33)).drop("cells"), "ranked")
    parts = ranked.groupBy("kind", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("kind").orderBy("part")) - F.col("n")
    starts = parts.select("kind", "part", (before - F.col("first")).alias("shift"))
    return ranked.join(starts, ["kind", "part"]).withColumn("number", F.expr(f"(place + shift) div {BLOCK}")).drop("part", "place", "shift")


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block; the vectors of a block follow one another."""
    name, held = None, []

    def block() -> pa.RecordBatch:
        along = np.array([r[3] for r in held])
        vectors = np.array([r[2] for r in held], np.float64)
        return pa.RecordBatch.from_pylist([{
            "kind": name[0], "number": name[1], "low": along.min(axis=0).tolist(), "high": along.max(axis=0).tolist(),
            "ids": [r[0] for r in held], "copies": [r[1] for r in held], "vectors": vectors.tobytes(),
        }], pa.schema([("kind", pa.string()), ("number", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    for batch in batches:
        for kind, number, *row in zip(*(batch[c].to_pylist() for c in ("kind", "number", "id", "copies", "embedding", "along"))):
            if held and (kind, number) != name:
                yield block()
                held = []
            name = kind, number
            held.append(row)
    if held:
        yield block()


def _near(reach: float) -> Column:
    """Whether the boxes of intervals x and y come within ``reach`` of each other."""
    gap = lambda i: F.greatest(F.lit(0.0), F.expr(f"x.low[{i}] - y.high[{i}]"), F.expr(f"y.low[{i}] - x.high[{i}]"))
    return sum((gap(i) * gap(i) for i in range(DIRECTIONS)), F.lit(0.0)) <= reach * reach + 1e-9


def _block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (kind, x, y) that may hold links, by splitting pairs of sequence intervals."""
    least = F.array(*(F.min(F.col("low")[i]) for i in range(DIRECTIONS))).alias("low")
    most = F.array(*(F.max(F.col("high")[i]) for i in range(DIRECTIONS))).alias("high")
    pairs, longer = None, None
    for length in INTERVALS:
        level = blocks.groupBy("kind", F.expr(f"number div {length}").alias("at")).agg(least, most)
        if pairs is None:
            joined = level.alias("x").join(level.alias("y"), F.expr("x.kind = y.kind"))
        else:
            level = level.withColumn("above", F.expr(f"at div {longer // length}"))
            joined = pairs.alias("p").join(level.alias("x"), F.expr("p.kind = x.kind and p.x = x.above"))
            joined = joined.join(level.alias("y"), F.expr("p.kind = y.kind and p.y = y.above"))
        pairs = joined.where(F.expr("x.at <= y.at") & _near(reach)).select(F.expr("x.kind as kind"), F.expr("x.at as x"), F.expr("y.at as y"))
        longer = length
    return pairs


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, units = [], [], []
                for side in "xy":
                    ids.append(np.array(batch[f"{side}_ids"][row].as_py()))
                    copies.append(np.array(batch[f"{side}_copies"][row].as_py()))
                    vectors = np.frombuffer(batch[f"{side}_vectors"][row].as_py()).reshape(len(ids[-1]), -1)
                    units.append(vectors / np.linalg.norm(vectors, axis=1)[:, None])
                linked = units[0] @ units[1].T >= cosine
                same = ids[0][0] == ids[1][0]
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                counts = [(ids[0], linked @ copies[1])] + ([] if same else [(ids[1], linked.T @ copies[0])])
                # Each linked vector gets the smallest id it reaches inside this pair of blocks.
                reached, before = [ids[0].copy(), ids[1].copy()], -1
                while (now := int(reached[0].sum() + reached[1].sum())) != before:
                    before = now
                    reached[0] = np.minimum(reached[0], np.where(linked, reached[1], 2**63 - 1).min(axis=1))
                    reached[1] = np.minimum(reached[1], np.where(linked, reached[0][:, None], 2**63 - 1).min(axis=0))
                a = np.concatenate([i[n > 0] for i, n in counts])
                n = np.concatenate([n[n > 0] for _, n in counts])
                b = np.concatenate([r[n > 0] for r, (_, n) in zip(reached, counts)])
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], ["a", "b", "n"])

    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors are linked when their labels are equal and their cosine is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable, and the vector that has it is kept.  Vectors that are
    null, zero, or hold null or non-finite components, and those with a null label or
    vec_id, are linked with nothing; so are vectors of different length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    # Equal vectors are one class with a number of copies, however many there are.  The number
    # of components comes first, so a label that holds commas isn't taken for components.
    rows = rows.withColumn("digest", F.when(usable, F.sha2(F.concat_ws(",", F.size("embedding").cast("string"), "label", F.col("embedding").cast("array<string>")), 256)))
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("label").alias("label"))
    classes = materialize(classes, "vectors")

    reach = math.sqrt(max(0.0, 2 - 2 * cosine))
    kind = F.concat_ws("/", F.size("embedding"), "label").alias("kind")
    placed = classes.select("id", "copies", "embedding", kind).mapInArrow(
        _place(_principal_directions(classes), reach or 1e-6), "id long, copies long, embedding array<double>, kind string, cells array<int>, along array<double>"
    )
    placed = materialize(placed, "cells")
    blocks = _numbered(placed).repartition("kind", "number").sortWithinPartitions("kind", "number").mapInArrow(
        _cut_blocks, "kind string, number long, low array<double>, high array<double>, ids array<bigint>, copies array<bigint>, vectors binary"
    )
    blocks = materialize(blocks, "blocks")
    side = lambda s: blocks.select("kind", F.col("number").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in ("ids", "copies", "vectors")))
    pairs = _block_pairs(blocks, reach).join(side("x"), ["kind", "x"]).join(side("y"), ["kind", "y"])
    pairs = pairs.select(*(f"{s}_{c}" for s in "xy" for c in ("ids", "copies", "vectors")))
    found = materialize(pairs.mapInArrow(_compare(cosine), "a long, b long, n long"), "links")

    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = classes.select("digest", "id", "copies").join(counts, "id", "left").join(connected_components(found), "id", "left")
    known = known.select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        rows.select("vec_id", "digest")
        .join(known, "digest", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
