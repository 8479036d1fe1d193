"""Remove passages that occur earlier in the corpus, byte by byte.

A window of ``WINDOW`` bytes is removed when the same bytes start earlier.  Every
window contains one anchor: the short run of bytes whose hash is smallest in it.
Equal windows have equal anchors, so only texts around anchors that occur more
than once need comparing, and an anchor whose whole surroundings are repeated is
settled by their hash alone.  What remains are places where copies begin to
differ: their windows, suffixes cut at ``WINDOW`` bytes, are put in order by a merge
sort.  Two suffixes are compared at the end of their common extension, which a binary
search over prefix polynomial hashes finds.  The order is then verified byte by byte.
An anchor with very many different surroundings is not held
in one task: its windows are spread by a 128-bit digest of their own bytes, and each
is repeated when the same digest has an earlier place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.storage import materialize

WINDOW = 100
ANCHOR = 32
CHUNK_BYTES = 2_000_000
HELD_PLACES = 20_000
BLOCK = 1 << 16

_CODES = np.random.default_rng(19770301).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class PrefixHashes:
    """Polynomial hashes of any part of ``data`` modulo 2**64, from one pass over it."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(1 << len(data).bit_length(), base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers[0][: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * _powers[1][starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def common_extension(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """How many bytes, ``most`` at most, the suffixes at ``a`` and ``b`` have in common."""
        sums, inverse = self.sums, _powers[1]
        sums_a, sums_b, inverse_a, inverse_b = sums[a], sums[b], inverse[a], inverse[b]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        for _ in range(most.bit_length()):
            middle = (low + high + 1) >> 1
            same = (sums[a + middle] - sums_a) * inverse_a == (sums[b + middle] - sums_b) * inverse_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _first_smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key in every run of ``width`` keys."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :])


def anchors_of(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of the texts that lie in ``data`` between successive ``bounds``.

    Each anchor has its text's number, its position there, the first and last start of
    the windows it stands for, its hash and the hash of all these windows together.
    """
    empty = np.zeros(0, np.int64)
    lengths = np.diff(bounds)
    if len(data) < WINDOW or lengths.max() < WINDOW:
        return {k: empty for k in ("text", "position", "first", "last", "anchor", "around")}
    hashes = PrefixHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    runs = hashes.of(places, places + ANCHOR)
    keys = (runs & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    chosen = (_first_smallest(keys, WINDOW - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), np.maximum(lengths - WINDOW + 1, 0))
    counts = np.maximum(lengths - WINDOW + 1, 0)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[text]
    chosen = chosen[starts]
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    position, text = chosen[new], text[new]
    around = hashes.of(first, last + WINDOW) ^ ((position - first) * 4096 + last - first).astype(np.uint64)
    at = bounds[text]
    return {"text": text, "position": position - at, "first": first - at, "last": last - at, "anchor": runs[position].view(np.int64), "around": around.view(np.int64)}


_PLACES = "doc_id long, position long, first long, last long, anchor long, around long, settled boolean"


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    ids, texts, size = [], [], 0
    for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
        text = (value.as_py() or "").encode()
        ids.append(doc_id), texts.append(text)
        size += len(text)
        if size > CHUNK_BYTES:
            yield np.array(ids), texts
            ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids), texts


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts in _chunks(batch):
            found = anchors_of(np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])])
            doc = ids[found.pop("text")] if len(found["text"]) else found.pop("text")
            order = np.lexsort((found["position"], doc))
            doc, found = doc[order], {k: v[order] for k, v in found.items()}
            # Surroundings seen earlier in this chunk are settled here.  They travel under a key of
            # their own, so a passage that is everywhere doesn't gather in one task.
            pairs = np.rec.fromarrays([found["anchor"], found["around"]])
            settled = np.ones(len(doc), bool)
            settled[np.unique(pairs, return_index=True)[1]] = False
            settled[1:] &= (np.diff(doc) != 0) | (np.diff(found["position"]) != 0)  # a repeated row isn't earlier
            found["anchor"][settled] = doc[settled] * 1_000_003 + found["position"][settled]
            yield pa.record_batch([pa.array(doc, pa.int64()), *(pa.array(v) for v in found.values()), pa.array(settled)], ["doc_id", *found, "settled"])


def _settle(batches: Iterator[pa.RecordBatch], most: int = HELD_PLACES) -> Iterator[pa.RecordBatch]:
    """For places sorted by (anchor, doc_id, position): those repeated entirely, and those to compare.

    Places of an anchor with more than ``most`` different surroundings are marked as
    frequent and passed on as they come.
    """
    names = ["doc_id", "position", "first", "last", "anchor"]

    def marked(table: pa.Table, ask: np.ndarray, frequent: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*(pa.array(table[n].to_numpy()) for n in names), pa.array(ask), pa.array(frequent)], [*names, "ask", "frequent"])

    def settle(table: pa.Table) -> pa.RecordBatch:
        c = {name: table[name].to_numpy() for name in table.column_names}
        live = np.flatnonzero(~c["settled"])
        again = np.zeros(len(live), bool)
        if len(live):
            again[1:] = (np.diff(c["anchor"][live]) == 0) & (np.diff(c["doc_id"][live]) == 0) & (np.diff(c["position"][live]) == 0)
            live = live[~again]  # a repeated row is the same place, not an earlier one
        settled = c["settled"].copy()
        ask = np.zeros(len(settled), bool)
        if len(live):
            anchor = c["anchor"][live]
            order = np.lexsort((np.arange(len(live)), c["around"][live], anchor))
            repeat = np.r_[False, (np.diff(anchor[order]) == 0) & (np.diff(c["around"][live][order]) == 0)]
            settled[live[order[repeat]]] = True
            rest = np.sort(order[~repeat])
            same = np.diff(anchor[rest]) == 0
            ask[live[rest[np.r_[False, same] | np.r_[same, False]]]] = True
        keep = settled | ask
        return marked(table.filter(pa.array(keep)), ask[keep], np.zeros(keep.sum(), bool))

    def fold(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Of one anchor's places: the first with each surroundings, and the repeated ones."""
        same = np.r_[False, (np.diff(table["doc_id"].to_numpy()) == 0) & (np.diff(table["position"].to_numpy()) == 0)]
        settled = table["settled"].to_numpy()
        live = np.flatnonzero(~same & ~settled)
        first = np.zeros(len(same), bool)
        first[live[np.unique(table["around"].to_numpy()[live], return_index=True)[1]]] = True
        return first, ~first & (~same | settled)

    held: pa.Table | None = None
    common, seen, edge = None, np.zeros(0, np.int64), (0, 0)
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if common is not None:
            more = table.slice(0, int(np.searchsorted(table["anchor"].to_numpy(), common, side="right")))
            if more:
                later = (more["doc_id"].to_numpy() != edge[0]) | (more["position"].to_numpy() != edge[1])  # a repeated row isn't later
                again = more["settled"].to_numpy() | (np.isin(more["around"].to_numpy(), seen) & later)
                yield marked(more, np.zeros(len(again), bool), ~again)
            table = table.slice(more.num_rows)
            if not table:
                continue
            common = None
        table = pa.concat_tables([held, table]) if held else table
        anchors = table["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0  # the last group may go on
        if cut:
            yield settle(table.slice(0, cut))
        held = table.slice(cut)
        if held.num_rows > most:
            first, again = fold(held)
            if again.any():
                yield marked(held.filter(pa.array(again)), np.zeros(again.sum(), bool), np.zeros(again.sum(), bool))
            held = held.filter(pa.array(first))
            if held.num_rows > most:
                yield marked(held, np.zeros(len(held), bool), np.ones(len(held), bool))
                common, seen = held["anchor"][0].as_py(), held["around"].to_numpy()
                edge = (held["doc_id"][-1].as_py(), held["position"][-1].as_py())
                held = None
    if held:
        yield settle(held)


def _show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each place to compare."""
    for batch in batches:
        columns = {n: [] for n in ("anchor", "doc_id", "position", "first", "bytes")}
        for doc_id, value, asked in zip(batch["doc_id"].to_pylist(), batch["text"], batch["asked"]):
            text = (value.as_py() or "").encode()
            for place in asked.as_py():
                columns["anchor"].append(place["anchor"]), columns["doc_id"].append(doc_id), columns["position"].append(place["position"])
                columns["first"].append(place["first"]), columns["bytes"].append(text[place["first"] : place["last"] + WINDOW])
        yield pa.record_batch([*(pa.array(columns[n], pa.int64()) for n in ("anchor", "doc_id", "position", "first")), pa.array(columns["bytes"], pa.binary())], list(columns))


def _show_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every window of the places that ``_show`` gives."""
    for shown in batches:
        for at in range(0, shown.num_rows, 2000):
            batch = shown.slice(at, 2000)
            parts = batch["bytes"].to_pylist()
            counts = np.array([len(p) - WINDOW + 1 for p in parts])
            digests = [hashlib.blake2b(p[i : i + WINDOW], digest_size=16).digest() for p in parts for i in range(len(p) - WINDOW + 1)]
            inside = np.arange(len(digests)) - np.repeat(np.cumsum(counts) - counts, counts)
            doc_id, position, first = (np.repeat(batch[n].to_numpy(), counts) for n in ("doc_id", "position", "first"))
            yield pa.record_batch([pa.array(digests, pa.binary()), *map(pa.array, (doc_id, position, first + inside))], ["digest", "doc_id", "position", "start"])


def _compare_windows(shown: DataFrame) -> DataFrame:
    """The bytes to remove around frequent anchors: each window is compared with its earliest place."""
    windows = materialize(shown.mapInArrow(_show_windows, "digest binary, doc_id long, position long, start long"), "windows")
    earliest = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(earliest, "digest").where(F.struct("doc_id", "start") > F.col("earliest"))
    # All windows of a place hold its anchor, so what they cover together has no gap.
    return again.groupBy("doc_id", "position").agg(F.min("start").alias("start"), (F.max("start") + WINDOW).alias("end")).drop("position")


def _compare(data: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 as the window at ``a`` sorts before, with or after that at ``b``."""
    signs = np.zeros(len(a), np.int64)
    for at in range(0, len(a), BLOCK):
        i, j = a[at : at + BLOCK], b[at : at + BLOCK]
        length = hashes.common_extension(i, j, WINDOW)
        end = np.minimum(length, WINDOW - 1)
        signs[at : at + BLOCK] = np.where(length < WINDOW, np.sign(data[i + end].astype(np.int64) - data[j + end]), 0)
    return signs


def _merge_sort(data: np.ndarray, starts: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stable order of the windows at ``starts`` within their groups.

    A window's group takes the ``size`` places from ``first`` on.  All groups merge
    their runs together: a window's place is its rank in its own run plus the
    number of windows before it in the other run.
    """
    hashes = PrefixHashes(data)
    order, place = np.arange(len(starts)), np.arange(len(starts))
    width = 1
    while len(live := np.flatnonzero(size > width)):
        rank = place[live] - first[live]
        run = rank // width
        other = first[live] + (run ^ 1) * width
        low, high = np.zeros(len(live), np.int64), np.clip(first[live] + size[live] - other, 0, width)
        mine = starts[order[live]]
        for _ in range(width.bit_length()):
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) >> 1
            sign = _compare(data, hashes, starts[order[other[open_] + middle]], mine[open_])
            before = sign < (run[open_] & 1)  # of equal windows, those of the left run come first
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        order[first[live] + (run >> 1) * 2 * width + rank % width + low] = order[live]
        width *= 2
    return order


def _verify(data: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether windows ``a`` and ``b`` have equal bytes, and whether they are out of order."""
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    equal, wrong = np.zeros(len(a), bool), np.zeros(len(a), bool)
    for at in range(0, len(a), BLOCK):
        x, y = (windows[starts[i[at : at + BLOCK]]] for i in (a, b))
        differs = x != y
        place = differs.argmax(axis=1)
        row = np.arange(len(place))
        equal[at : at + BLOCK] = ~differs[row, place]
        wrong[at : at + BLOCK] = x[row, place] > y[row, place]
    return equal, wrong | (equal & (a >= b))


def repeated_windows(groups: np.ndarray, offsets: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Part number and start of every window that an earlier part of its group has too.

    ``offsets`` are the anchor's places inside the parts: equal windows have equal ones,
    so only windows with the same anchor at the same place are sorted together.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.array([len(p) for p in parts])
    counts = lengths - WINDOW + 1
    part = np.repeat(np.arange(len(parts)), counts)
    inside = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.lexsort((part, offsets[part] - inside, groups[part]))
    part, inside = part[order], inside[order]
    new = np.r_[True, (np.diff(groups[part]) != 0) | (np.diff(offsets[part] - inside) != 0)]
    edges = np.r_[np.flatnonzero(new), len(part)]
    size, first = np.repeat(np.diff(edges), np.diff(edges)), np.repeat(edges[:-1], np.diff(edges))
    starts = inside + (np.cumsum(lengths) - lengths)[part]
    order = _merge_sort(data, starts, first, size)
    later = np.flatnonzero(~new)
    equal, wrong = _verify(data, starts, order[later - 1], order[later])
    for at in np.unique(first[later[wrong]]):  # different bytes had equal hashes: this group is sorted by its bytes
        members = np.arange(at, at + size[at])
        order[members] = sorted(members, key=lambda i: data[starts[i] : starts[i] + WINDOW].tobytes())
    if wrong.any():
        equal, _ = _verify(data, starts, order[later - 1], order[later])
    found = order[later[equal]]
    return part[found], inside[found]


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For places sorted by (anchor, doc_id, position): the bytes to remove around them."""

    def resolve(table: pa.Table) -> pa.RecordBatch:
        c = {n: table[n].to_numpy() for n in ("anchor", "doc_id", "position", "first")}
        new = np.r_[True, (np.diff(c["anchor"]) != 0) | (np.diff(c["doc_id"]) != 0) | (np.diff(c["position"]) != 0)]
        table, c = table.filter(pa.array(new)), {n: x[new] for n, x in c.items()}
        part, inside = repeated_windows(c["anchor"], c["position"] - c["first"], table["bytes"].to_pylist())
        # All windows of a place hold its anchor, so what they cover together has no gap.
        low, high = np.full(table.num_rows, 2**62), np.full(table.num_rows, -1)
        np.minimum.at(low, part, inside)
        np.maximum.at(high, part, inside)
        hit = high >= 0
        return pa.record_batch([pa.array(x[hit]) for x in (c["doc_id"], c["first"] + low, c["first"] + high + WINDOW)], ["doc_id", "start", "end"])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 10_000):
            held.append(batch.slice(at, 10_000))
            rows += held[-1].num_rows
            if rows >= 20_000:
                table = pa.Table.from_batches(held).combine_chunks()
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield resolve(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                rows -= cut
    if rows:
        yield resolve(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, spans = [], [], []
        for value, found in zip(batch["text"], batch["spans"]):
            text = (value.as_py() or "").encode()
            merged: list[list[int]] = []
            for span in found.as_py() or ():
                if merged and span["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["end"])
                else:
                    merged.append([span["start"], span["end"]])
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if merged else text)
            sizes.append(len(text)), spans.append(merged)
        rest = [n for n in batch.schema.names if n not in ("text", "spans")]
        whole = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*(batch[n] for n in rest), whole, pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64())))], [*rest, "text" if as_text else "kept_bytes", "n_bytes", "removed"]
        )


def remove_repeats(docs: DataFrame, as_text: bool = False, held_places: int = HELD_PLACES) -> DataFrame:
    """Replace ``text`` by ``kept_bytes``, ``n_bytes`` and ``removed`` ([start, end) spans of its UTF-8 bytes).

    A byte is removed when it is covered by a string of 100 bytes that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Strings are judged on the input and don't cross documents.  Null texts count as
    empty.  ``doc_id`` is a whole number; rows that share one count as one document
    and should have equal texts, and rows without one are left whole.  With ``as_text``
    the rest is returned as ``text``, without the bytes of characters cut in two.
    ``held_places`` bounds the places a task compares at once; the result is the same.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and octet_length(text) >= 100")
    places = texts.mapInArrow(_find_anchors, _PLACES).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "position")
    places = materialize(places.mapInArrow(lambda batches: _settle(batches, held_places), "doc_id long, position long, first long, last long, anchor long, ask boolean, frequent boolean"), "places")

    def show(chosen: DataFrame) -> DataFrame:
        asked = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "position", "first", "last")).alias("asked"))
        return texts.join(asked, "doc_id").mapInArrow(_show, "anchor long, doc_id long, position long, first long, bytes binary")

    found = show(places.where("ask")).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "position").mapInArrow(_resolve, "doc_id long, start long, end long")
    frequent = places.where("frequent")
    if not frequent.isEmpty():
        found = found.union(_compare_windows(show(frequent)))
    spans = found.union(places.where("not ask and not frequent").select("doc_id", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end")))
    spans = materialize(spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")), "spans")
    rest = [f for f in docs.schema.fields if f.name not in ("text", "spans", "kept_bytes", "n_bytes", "removed")]
    joined = docs.select(*(f.name for f in rest), "text").join(spans.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").drop("_id")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest) + ("text string" if as_text else "kept_bytes binary")
    return joined.mapInArrow(lambda batches: _cut(batches, as_text), schema + ", n_bytes long, removed array<array<bigint>>")
