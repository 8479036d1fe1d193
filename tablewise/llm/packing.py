"""Pack tokenized documents into training sequences of a fixed length.

:func:`cut_documents` turns documents into token pieces that fit a sequence and
:func:`pack_pieces` gives each piece its place by bounded-space best fit: a
fixed number of sequences stays open, a bitset tells which amounts of free
space occur among them, each piece goes where it leaves the least space, and
when too many are open the fullest is closed.  Every Spark partition packs its
own pieces, longest first, so nothing is gathered in one place and at most a
few sequences per partition stay partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.tokens import share_tokenizer, text_encoder

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 32_768
SEPARATOR_ID = 0


def cut_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None, separator: int = SEPARATOR_ID
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids.

    Each document is its ids followed by ``separator``; a null text is empty and
    gives the separator alone.  Documents longer than ``capacity`` are cut so that
    every piece but the first is full.  ``ids`` holds little-endian unsigned
    32-bit integers.  Repeated doc_ids are packed as separate documents.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition.value)
        end = np.uint32(separator).astype("<u4").tobytes()
        for batch in batches:
            doc, piece, start, ids = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                encoded = encode(text.as_py() or "") + end
                total = len(encoded) // 4
                first = total % capacity or capacity
                cuts = [0, *range(first, total + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    doc.append(doc_id), piece.append(n), start.append(a), ids.append(encoded[4 * a : 4 * b])
            yield pa.record_batch(
                [pa.array(doc, batch["doc_id"].type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenSequences:
    """The open sequences of one packer, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.occurring = 0  # bit f is set while some open sequence has f free places
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.occurring ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` (1 to capacity) tokens."""
        fitting = self.occurring >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
        rest = free - length
        if rest:
            if self.open == self.limit:
                self._take((self.occurring & -self.occurring).bit_length() - 1)
            self.by_free[rest].append(sequence)
            self.occurring |= 1 << rest
            self.open += 1
        return sequence, self.capacity - free


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Other columns pass through; columns already named sequence_id or offset are
    replaced.  Sequences are filled from 0 without gaps.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.hint("rebalance").sortWithinPartitions(F.desc("length")).mapInArrow(pack, schema)
