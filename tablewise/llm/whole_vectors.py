"""Vectors scaled to whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.storage import materialize


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, one row of numbers each) for every length of the lists in ``column``; null lists are left out."""
    lists = batch[column]
    lengths = pc.list_value_length(lists).fill_null(-1).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths >= 0]):
        rows = np.flatnonzero(lengths == size)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)


def lists_of(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of ``matrix`` as an Arrow list column."""
    rows, size = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * size), pa.array(matrix.ravel(), kind))


def whole_vectors(vectors: DataFrame, scale: float, largest: float, size: int | None = None) -> DataFrame:
    """(vec_id, x) with x = floor(scale * component), written to the shared workspace.

    Vectors that are null, or hold null or non-finite components, are left out; so are
    those with a scaled component of ``largest`` or more in absolute value and, if ``size``
    is given, those of another length.  Repeated rows and vec_ids stay as they are.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch, "embedding"):
                if size is not None and matrix.shape[1] != size:
                    continue
                x = np.floor(scale * matrix.astype(np.float64))
                usable = (np.abs(x) < largest).all(axis=1)  # false for NaN, which null components become
                ids = batch["vec_id"].take(pa.array(rows[usable]))
                yield pa.RecordBatch.from_arrays([ids, lists_of(x[usable].astype(np.int64), pa.int64())], ["vec_id", "x"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return materialize(rows.mapInArrow(scaled, "vec_id long, x array<bigint>"), "whole-vectors")
