"""Whiten vectors: project them on their principal components, each with variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.spectrum import leading_eigenvectors
from tablewise.llm.whole_vectors import lists_of, matrices, whole_vectors

LARGEST = 2.0**52


@dataclass
class Space:
    """Vectors of one length: their number, centre (whole numbers), and what the centre lacks to n times the mean."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    projection: np.ndarray
    trace: float = 0.0
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.projection

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of (n * x - sums)^2 for each row as exact whole numbers."""
        away = x - self.centre
        largest = self.n * (int(np.abs(away).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * x.shape[1] < 2**63 else object
        scaled = away.astype(kind) * self.n - self.rest.astype(kind)
        return (scaled * scaled).sum(axis=1)


def _exact_gram(x: np.ndarray) -> np.ndarray:
    """x'x in whole numbers: doubles hold it exactly unless components are huge."""
    largest = int(np.abs(x).max(initial=0))
    if largest**2 * len(x) < 2**53:
        exact = x.astype(np.float64)
        return (exact.T @ exact).astype(np.int64)
    return x.astype(object).T @ x.astype(object)


def _added(vectors: DataFrame, measure) -> dict[int, np.ndarray]:
    """The sum over all vectors of ``measure``, which maps a matrix to an array, for each length.

    Every task adds up its own part first; Spark adds the parts place by place, so the
    driver gets one number per place, however many vectors or tasks there are.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for _, x in matrices(batch, "x"):
                own = measure(x).ravel()
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + (own if own.dtype == np.float64 else own.astype(object))
        for size, total in sums.items():
            whole = total.dtype == object
            columns = [pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32())]
            columns += [pa.array([str(v) for v in total] if whole else [None] * len(total), pa.string()), pa.array([None] * len(total) if whole else total, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["size", "place", "whole", "real"])

    parts = vectors.select("x").mapInArrow(part, "size int, place int, whole string, real double")
    rows = parts.groupBy("size", "place").agg(F.sum(F.col("whole").cast("decimal(38,0)")).alias("whole"), F.sum("real").alias("real")).collect()
    sums = {size: np.zeros(sum(r.size == size for r in rows), object) for size in {r.size for r in rows}}
    for r in rows:
        sums[r.size][r.place] = r.real if r.whole is None else int(r.whole)
    return sums


def fit_spaces(whole: DataFrame, components: int) -> dict[int, Space]:
    """Learn the principal components of ``whole`` (x) for every length of its vectors."""
    spaces = {}
    for size, sums in _added(whole, lambda x: np.append(x.astype(object).sum(axis=0), len(x))).items():
        n = int(sums[-1])
        centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums[:-1]], object)
        spaces[size] = Space(n, centre.astype(np.int64), sums[:-1] - n * centre, np.zeros(0), np.zeros((size, 0)))
    centres = {size: s.centre for size, s in spaces.items()}
    for size, gram in _added(whole, lambda x: _exact_gram(x - centres[x.shape[1]])).items():
        space = spaces[size]
        exact = gram.reshape(size, size) * space.n - np.outer(space.rest, space.rest)
        covariance = (exact / space.n**2).astype(np.float64)  # whole numbers up to here: one rounding
        space.rest = space.rest.astype(np.int64)
        space.values, vectors = leading_eigenvectors(covariance, components)
        space.projection = vectors / np.sqrt(space.values)
        space.trace = float(np.trace(covariance))
    found = dict(spaces)

    def whitened_gram(x: np.ndarray) -> np.ndarray:
        w = found[x.shape[1]].whitened(x)
        return w.T @ w

    for size, gram in _added(whole, whitened_gram).items():
        k = len(spaces[size].values)
        spaces[size].identity_error = float(np.abs(gram.astype(np.float64).reshape(k, k) / spaces[size].n - np.eye(k)).max(initial=0))
    return spaces


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: float = 64) -> DataFrame:
    """Whiten ``vectors`` (vec_id, embedding) in whole numbers x = floor(scale * component).

    Returns one row per vector that was kept: vec_id, n (vectors of its length), deviation
    (sum over components of (n * x - sum of x)^2, null where that exceeds a long), whitened
    (one double per principal component), explained (share of the variance of each) and
    identity_error (how far the covariance of the whitened vectors is from the identity).

    Vectors that are null or hold null, non-finite or huge (see ``LARGEST``) components are
    left out.  Vectors of different length are whitened apart.  There are fewer than
    ``components`` if vectors are shorter or vary in fewer directions, and none if all are
    equal.  Repeated rows each count.  An empty table gives an empty result.
    """
    whole = whole_vectors(vectors, scale, LARGEST)
    spaces = fit_spaces(whole, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch, "x"):
                space, count = spaces[x.shape[1]], len(rows)
                deviation = [int(v) if v < 2**63 else None for v in space.deviation(x)]
                explained = np.tile(space.values / (space.trace or 1), (count, 1))
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(rows)), pa.array([space.n] * count, pa.int64()), pa.array(deviation, pa.int64()),
                    lists_of(space.whitened(x), pa.float64()), lists_of(explained, pa.float64()), pa.array([space.identity_error] * count),
                ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(whiten, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
