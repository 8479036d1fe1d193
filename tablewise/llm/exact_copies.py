"""Find documents with the same text, white space aside, by Grace hash partitioning.

Texts are compared whole.  Each task first folds the copies among its own rows,
so a group that makes up much of the corpus leaves a few rows per task.  What is
left is shuffled by content hash; a task then keeps contents in an
open-addressing table of bounded size and deals those that don't fit to spill
files by the next bits of the hash, until every part fits.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.storage import materialize

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TABLE_BYTES = 64 << 20
SPILL_FILES = 16


class ContentTable:
    """Open addressing with linear probing: content -> the number it was first stored under."""

    def __init__(self, most_bytes: int):
        self.most_bytes, self.bytes, self.used = most_bytes, 0, 0
        self.slots: list[tuple[int, bytes, int] | None] = [None] * 1024

    def _slot(self, code: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (entry := self.slots[at]) is not None and not (entry[0] == code and entry[1] == content):
            at = (at + 1) & mask
        return at

    def find_or_add(self, code: int, content: bytes, number: int) -> int | None:
        """The number of an equal content; ``number`` if it is new; ``None`` if it is new and the table is full."""
        at = self._slot(code, content)
        if self.slots[at] is not None:
            return self.slots[at][2]
        if self.used and self.bytes + len(content) > self.most_bytes:
            return None
        self.slots[at] = (code, content, number)
        self.used += 1
        self.bytes += len(content) + 100
        if 2 * self.used > len(self.slots):
            entries = [e for e in self.slots if e]
            self.slots = [None] * (2 * len(self.slots))
            for entry in entries:
                self.slots[self._slot(entry[0], entry[1])] = entry
        return number


def group_contents(records: Iterable[tuple[int, int, bytes]], most_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[tuple[int, int]]:
    """For records (number, hash, content): the number and that of the first equal content.

    Records whose content is new while the table is full go to spill files by hash
    and are grouped afterwards, file by file.  Every pass stores at least one
    content, so it ends even if all hashes are equal.
    """
    table, spilled = ContentTable(most_bytes), []
    try:
        for number, code, content in records:
            first = table.find_or_add(code, content, number)
            if first is not None:
                yield number, first
                continue
            if not spilled:
                spilled = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            pickle.dump((number, code, content), spilled[(code >> (60 - 4 * (depth % 15))) % SPILL_FILES], protocol=5)
        del table
        for file in spilled:
            if file.tell():
                file.seek(0)
                yield from group_contents(_records(file), most_bytes, depth + 1)
            file.close()
    finally:
        for file in spilled:
            file.close()


def _records(file) -> Iterator[tuple[int, int, bytes]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _fold_task(most_bytes: int):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        row = TaskContext.get().partitionId() << 40
        table = ContentTable(most_bytes)
        for batch in batches:
            numbers, firsts, chars, digests, contents = [], [], [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                content = text.encode().translate(None, WHITE_SPACE)
                digest = hashlib.sha256(content)
                content = pack(content)
                code = int.from_bytes(digest.digest()[:8], "little")
                first = table.find_or_add(code, content, row)
                if first is None:
                    table = ContentTable(most_bytes)
                    first = table.find_or_add(code, content, row)
                numbers.append(row), firsts.append(first), chars.append(len(text)), digests.append(digest.hexdigest())
                contents.append(content if first == row else None)
                row += 1
            yield pa.record_batch(
                [batch["doc_id"], pa.array(numbers, pa.int64()), pa.array(firsts, pa.int64()), pa.array(chars, pa.int64()), pa.array(digests, pa.string()), pa.array(contents, pa.binary())],
                ["doc_id", "row", "first", "chars", "text_sha256", "content"],
            )

    return fold


def _group_task(most_bytes: int):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (first, int(digest[:16], 16), content)
            for batch in batches
            for first, digest, content in zip(batch["first"].to_pylist(), batch["text_sha256"].to_pylist(), (c.as_py() for c in batch["content"]))
        )
        pairs: list[tuple[int, int]] = []
        for pair in group_contents(records, most_bytes):
            pairs.append(pair)
            if len(pairs) == 50_000:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*pairs)], ["first", "group"])
                pairs = []
        if pairs:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*pairs)], ["first", "group"])

    return group


def mark_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are after deleting ASCII white space; null counts as
    empty, and empty texts form a group.  Of each group the row with the most
    characters in its original text stays, then the smallest doc_id (nulls last),
    then the first row, so exactly one row of a group has ``kept``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _fold_task(table_bytes), f"doc_id {kind}, row long, first long, chars long, text_sha256 string, content binary"
        ),
        "contents",
    )
    groups = materialize(
        rows.where("content is not null")
        .select("first", "text_sha256", "content")
        .repartition("text_sha256")
        .mapInArrow(_group_task(table_bytes), "first long, group long"),
        "content-groups",
    )
    # Sizes and winners are summed per task-local group first: no key holds more than one task's rows.
    better = F.struct("chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"), "doc_id")
    local = rows.groupBy("first").agg(F.count("*").alias("size"), F.max(better).alias("best"))
    whole = local.join(groups, "first").groupBy("group").agg(F.sum("size").alias("group_size"), F.max("best").alias("best"))
    decided = groups.join(whole, "group").select("first", "group_size", "best")
    return rows.drop("content").join(decided, "first").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        "text_sha256",
    )
