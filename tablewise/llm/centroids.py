"""Cluster vectors around centroids by an equal-average equal-variance search.

Centroids are sorted by the mean of their components.  Each vector starts at the
centroids whose means are next to its own and scans outward.  With d components, sums
s, and spreads u = sqrt(d * sum(x^2) - s^2), a squared distance is at least
((s - s')^2 + (u - u')^2) / d.  The first term ends the scan, as it only grows; both
together spare a centroid the full comparison.  What is left is compared exactly in
whole numbers, so the result is that of comparing every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.whole_vectors import matrices, whole_vectors

LARGEST = 2.0**27  # squared distances of 64 such components still fit in a long
SLACK = 1 + 1e-9  # bounds are computed in doubles


def _spread(x: np.ndarray, sums: np.ndarray) -> np.ndarray:
    exact = x.astype(np.float64)
    return np.sqrt(np.maximum(x.shape[1] * (exact * exact).sum(axis=1) - sums.astype(np.float64) ** 2, 0))


class CentroidSearch:
    """Finds the nearest of some centroids (one row of whole numbers each)."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums = self.centroids.sum(axis=1)
        self.spreads = _spread(self.centroids, self.sums)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance) for every row; ties go to the smaller number."""
        size, last = x.shape[1], len(self.sums) - 1
        sums = x.sum(axis=1)
        spreads = _spread(x, sums)
        best = np.full(len(x), np.iinfo(np.int64).max)
        found = np.full(len(x), last + 1)
        right = np.searchsorted(self.sums, sums)
        left, open_rows = right - 1, np.arange(len(x))
        while len(open_rows):
            at_left, at_right, own = left[open_rows], right[open_rows], sums[open_rows].astype(np.float64)
            below = np.where(at_left >= 0, own - self.sums[np.maximum(at_left, 0)], np.inf)
            above = np.where(at_right <= last, self.sums[np.minimum(at_right, last)] - own, np.inf)
            gap = np.minimum(below, above) ** 2
            reach = size * best[open_rows].astype(np.float64) * SLACK
            going = np.isfinite(gap) & (gap <= reach)
            open_rows, gap, reach = open_rows[going], gap[going], reach[going]
            downward = (below <= above)[going]
            at = np.where(downward, at_left[going], at_right[going])
            left[open_rows[downward]] -= 1
            right[open_rows[~downward]] += 1

            near = gap + (spreads[open_rows] - self.spreads[at]) ** 2 * (2 - SLACK) <= reach
            rows, at = open_rows[near], at[near]
            apart = x[rows] - self.centroids[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[at]
            better = (distance < best[rows]) | (distance == best[rows]) & (number < found[rows])
            best[rows[better]], found[rows[better]] = distance[better], number[better]
        return found, best


def _totals(search: CentroidSearch):
    """Per task and cluster: the sum of every component, then the number of vectors and their summed distance."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = search.centroids.shape
        sums = np.zeros((k, size + 2), np.int64)
        for batch in batches:
            for _, x in matrices(batch, "x"):
                cluster, distance = search.nearest(x)
                order = np.argsort(cluster, kind="stable")
                starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                rows = np.column_stack([x, np.ones(len(x), np.int64), distance])[order]
                sums[cluster[order][starts]] += np.add.reduceat(rows, starts)
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    return total


def _summed(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """What :func:`_totals` says of all tasks together: one row of bounded length per centroid."""
    parts = vectors.select("x").mapInArrow(_totals(CentroidSearch(centroids)), "cluster int, place int, total long")
    sums = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row.cluster, row.place] = int(row.total)
    return sums


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: float = 256, salt: str = "2") -> tuple[DataFrame, DataFrame]:
    """Cluster the rows of ``vectors`` (vec_id, embedding) in whole numbers floor(scale * component).

    Returns (vec_id, cluster, distance), one row per vector that was kept, and (cluster,
    centroid, members, cluster_inertia), one row per centroid.  ``distance`` is squared.  The
    first centroids are the vectors with the smallest sha256 of ``salt:vec_id``, in that
    order; each round moves every centroid that has vectors to the floor of their mean.

    Vectors of another length than ``size`` are left out, as are those that are null or hold
    null, non-finite or huge (see ``LARGEST``) components.  Fewer vectors than ``clusters``
    give as many centroids as there are vectors; an empty table gives two empty results.
    Equal vectors, also under one vec_id, each count; rows without a vec_id start no cluster
    while others can.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale, LARGEST, size)
    first = whole.withColumn("hash", F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256))
    centroids = np.array([r.x for r in first.orderBy(F.asc_nulls_last("hash"), "x").limit(clusters).collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        totals = _summed(whole, centroids)
        centroids = np.array([t[:size] // t[size] if t[size] else c for t, c in zip(totals, centroids)], np.int64)
    totals = _summed(whole, centroids) if len(centroids) else []
    search = CentroidSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch, "x"):
                cluster, distance = search.nearest(x)
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = [(i, c.tolist(), int(t[size]), int(t[size + 1])) for i, (c, t) in enumerate(zip(centroids, totals))]
    return (
        whole.mapInArrow(assign, "vec_id long, cluster int, distance long"),
        spark.createDataFrame(found, "cluster int, centroid array<bigint>, members long, cluster_inertia long"),
    )
