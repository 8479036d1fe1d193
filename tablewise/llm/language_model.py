"""Score texts with a hierarchical Pitman-Yor language model.

Words are customers of the restaurant of the word before them, chosen by its hash.  The
number of these restaurants grows with the known words, by the power of two thirds, as
all tasks share their totals.  Their tables send customers to one shared parent, whose
base is uniform over the known words and one unknown.  Seatings are sampled by Gibbs sweeps: the customers who eat one
dish in one restaurant are taken out together and seated again given all others, as
the last sweep left them.  Probabilities depend on a seating only through its number of
tables, so this number is drawn from its conditional distribution.  The predictive
probabilities of the later sweeps are averaged.

Tokens are dealt to buckets by word, so a bucket has all counts of its words.  A
sweep is a function of these counts, the totals of earlier sweeps and a fixed
seed, so nothing but the totals (one number per restaurant) leaves a bucket and
a lost task gives the same seating again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.shingles import word_hashes
from tablewise.llm.storage import materialize

FEWEST_CONTEXT_BITS = 16
SWEEPS = 4
BURN_IN = 2
EXACT_CUSTOMERS = 128
CHUNK_BYTES = 4_000_000
MERGED_CELLS = 4_000_000
END = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Restaurant:
    discount: float
    strength: float


CONTEXT = Restaurant(0.8, 2.0)
PARENT = Restaurant(0.6, 10.0)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some documents; word, context and document of each of their tokens."""

    def chunk() -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
        words = np.concatenate([part for h in hashes for part in (h, [END])]).astype(np.uint64)
        before = (np.r_[END, words[:-1]] >> np.uint64(32)).astype(np.uint32)
        return ids, words, before, np.repeat(np.arange(len(ids), dtype=np.uint16), [len(h) + 1 for h in hashes])

    for batch in batches:
        ids, hashes, size = [], [], 0
        for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = (value.as_py() or "").encode()
            ids.append(doc_id), hashes.append(word_hashes(text))
            size += len(text)
            if size > CHUNK_BYTES or len(ids) == 1 << 16:
                yield chunk()
                ids, hashes, size = [], [], 0
        if ids:
            yield chunk()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one at a time: each is large."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


_PARTS = ("ids", "docs", "words", "runs", "before", "doc")


def _deal_tokens(buckets: int):
    """Tokens of a group of documents by bucket, sorted by word.

    A bucket gets the places in the group of the documents that have tokens there; the
    ids of the whole group go to the first bucket only.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, before, doc in _chunks(batches):
            place = words % np.uint64(buckets)
            order = np.lexsort((words, place))
            words, before, doc = words[order], before[order], doc[order]
            edges = np.searchsorted(place[order], np.arange(buckets + 1))
            whole = np.array(ids, np.int64).tobytes()
            group = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little", signed=True)
            found = []
            for bucket, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    new = np.flatnonzero(np.r_[True, words[a + 1 : b] != words[a : b - 1]])
                    runs = np.diff(np.r_[new, b - a]).astype(np.uint32)
                    used = np.bincount(doc[a:b], minlength=len(ids)) > 0
                    inside = (np.cumsum(used) - 1).astype(np.uint16)[doc[a:b]]
                    docs = np.flatnonzero(used).astype(np.uint16)
                    found.append((bucket, group, None if found else whole, *(x.tobytes() for x in (docs, words[a:b][new], runs, before[a:b], inside))))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), [pa.int32(), pa.int64()] + 6 * [pa.binary()])], ["bucket", "group", *_PARTS])

    return deal


def _tokens(part: dict) -> tuple[np.ndarray, ...]:
    """Documents of a part; word, context and document of each token."""
    docs, words, runs, before, doc = (np.frombuffer(part[n], k) for n, k in zip(_PARTS[1:], (np.uint16, np.uint64, np.uint32, np.uint32, np.uint16)))
    return docs, np.repeat(words, runs), before, doc


_COUNTS = {"known": np.uint64, "cells": np.uint32, "context": np.uint32, "counts": np.int64}


def _merge(words: np.ndarray, context: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the counts of equal words in equal contexts; the result is in order."""
    order = np.lexsort((context, words))
    words, context = words[order], context[order]
    new = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (context[1:] != context[:-1])][: len(words)])
    return words[new], context[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _count_row(bucket: int, words: np.ndarray, context: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    known, cells = np.unique(words, return_counts=True)
    columns = [np.asarray(x, k).tobytes() for x, k in zip((known, cells, context, counts), _COUNTS.values())]
    return pa.record_batch([pa.array([bucket], pa.int32()), pa.array([len(known)], pa.int64()), *(pa.array([c], pa.binary()) for c in columns)], ["bucket", "n_words", *_COUNTS])


def _count_tokens(buckets: int):
    """Counts of words by context in a group of documents, by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, before, _ in _chunks(batches):
            words, context, counts = _merge(words, before, np.ones(len(words), np.int64))
            place = words % np.uint64(buckets)
            order = np.argsort(place, kind="stable")
            edges = np.searchsorted(place[order], np.arange(buckets + 1))
            for bucket, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    yield _count_row(bucket, *(x[order[a:b]] for x in (words, context, counts)))

    return count


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket: the counts of its words by context.

    Counts are added up whenever those not yet added outgrow the sums.
    """
    bucket, held, waiting = None, [], 0

    def merged() -> tuple[np.ndarray, ...]:
        return _merge(*(np.concatenate(column) for column in zip(*held)))

    for batch in batches:
        for row in _rows(batch):
            if row["bucket"] != bucket and held:
                yield _count_row(bucket, *merged())
                held, waiting = [], 0
            bucket = row["bucket"]
            known, cells, context, counts = (np.frombuffer(row[n], k) for n, k in _COUNTS.items())
            held.append((np.repeat(known, cells), context, counts))
            waiting += len(context)
            if waiting > max(MERGED_CELLS, len(held[0][0])):
                held, waiting = [merged()], 0
    if held:
        yield _count_row(bucket, *merged())


@lru_cache
def _log_seatings(discount: float) -> np.ndarray:
    """Logarithm of the weight of all seatings of n customers at t tables, by n and t."""
    found = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    found[1, 1] = 0
    tables = np.arange(1, EXACT_CUSTOMERS + 1)
    for n in range(1, EXACT_CUSTOMERS):
        found[n + 1, 1:] = np.logaddexp(found[n, :-1], found[n, 1:] + np.log(np.maximum(n - discount * tables, 1e-300)))
    return found


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Number of tables of groups of ``customers`` who eat the same dish, each further table having ``weight``.

    The chance of t tables is in proportion to weight ** t times the weight of all
    seatings at t tables.  Up to ``EXACT_CUSTOMERS`` it is computed for every t; of larger
    groups, the mean and variance come from a saddle point, where customers are many
    enough for it to be near.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    order = np.argsort(customers, kind="stable")
    edges = np.searchsorted(customers[order], np.arange(2, EXACT_CUSTOMERS + 2))
    for n, (a, b) in enumerate(zip(edges, edges[1:]), start=2):
        chances = _log_seatings(discount)[n, 1 : n + 1]
        step = (1 << 20) // n
        for at in range(a, b, step):
            some = order[at : min(at + step, b)]
            logs = chances + np.log(weight[some])[:, None] * np.arange(1, n + 1)
            sums = np.exp(logs - logs.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[some] = 1 + (sums[:, :-1] < random.random(len(some))[:, None] * sums[:, -1:]).sum(axis=1)
    many = order[edges[-1] :]
    if len(many):
        n, w = customers[many].astype(np.float64), weight[many]
        low, high = np.full(len(many), -700.0), np.zeros(len(many))
        for _ in range(60):  # log y, where w (1 - y) y ** (discount - 1) = n
            y = (low + high) / 2
            more = np.log(w) + np.log(-np.expm1(y)) + (discount - 1) * y > np.log(n)
            low, high = np.where(more, y, low), np.where(more, high, y)
        mean = -w / discount * np.expm1(discount * low)
        share = np.clip(n / (1 + (1 - discount) * np.expm1(-low)) / mean, 1e-6, 1)
        tables[many] = np.minimum(1 + random.binomial(np.rint(mean / share).astype(np.int64), share), n)
    return tables


@dataclass
class Totals:
    """What a sweep leaves: tables of every context restaurant, customers and tables of the parent."""

    tables: np.ndarray
    customers: float
    parent_tables: float


class Seating:
    """The restaurants as one bucket sees them: all customers of its words."""

    def __init__(self, row: dict, bits: int, words: int):
        known, cells, context, counts = (np.frombuffer(row[n], k) for n, k in _COUNTS.items())
        cells = np.repeat(np.arange(len(known)), cells) << bits | context >> np.uint32(32 - bits)
        new = np.flatnonzero(np.diff(cells, prepend=-1))
        self.bucket, self.known, self.outcomes = row["bucket"], known, words + 1
        self.cells, self.counts = cells[new], np.add.reduceat(counts, new)
        self.word, self.context = self.cells >> bits, self.cells & ((1 << bits) - 1)
        self.tables = np.ones(len(new))
        self.parent_tables = np.ones(len(known))

    def parent_customers(self) -> np.ndarray:
        return np.bincount(self.word, self.tables, len(self.known))

    def parent(self, totals: Totals) -> tuple[np.ndarray, float]:
        """The parent's probability of each known word, and of an unknown one."""
        base = (PARENT.strength + PARENT.discount * totals.parent_tables) / self.outcomes
        whole = PARENT.strength + totals.customers
        return (self.parent_customers() - PARENT.discount * self.parent_tables + base) / whole, base / whole

    def sweep(self, totals: Totals, number: int) -> None:
        """Seat every group again; a group keeps one table, so the others are all tables but its further ones."""
        random = np.random.default_rng([number, self.bucket])
        further = self.tables - 1
        customers = self.parent_customers()
        base = (PARENT.strength + PARENT.discount * totals.parent_tables) / self.outcomes
        eaten = (customers - PARENT.discount * self.parent_tables)[self.word] * (1 - further / customers[self.word])
        parent = (eaten + base) / (PARENT.strength + totals.customers - further)
        weight = (CONTEXT.strength + CONTEXT.discount * (totals.tables[self.context] - further)) * parent
        self.tables = draw_tables(self.counts, weight, CONTEXT.discount, random)
        others = totals.parent_tables - self.parent_tables + 1
        weight = (PARENT.strength + PARENT.discount * others) / self.outcomes
        self.parent_tables = draw_tables(self.parent_customers().astype(np.int64), weight, PARENT.discount, random)


def _sweep(totals: list[Totals], bits: int, words: int):
    """Seat all customers as often as there are totals; returns the sums of the last seating."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                seating = Seating(row, bits, words)
                for number, last in enumerate(totals):
                    seating.sweep(last, number)
                tables = np.bincount(seating.context, seating.tables, 1 << bits)
                counts = np.bincount(seating.context, seating.counts, 1 << bits)
                used = np.flatnonzero(counts)
                context = np.r_[used, -1]  # the parent's tables travel as context -1
                yield pa.record_batch(
                    [pa.array(context), pa.array(np.r_[tables[used], seating.parent_tables.sum()]), pa.array(np.r_[counts[used], 0].astype(np.float64))],
                    ["context", "tables", "customers"],
                )

    return sweep


def _score(totals: list[Totals], customers: np.ndarray, bits: int, words: int):
    """Log probabilities of the tokens of each document that are in a bucket."""

    def seated(row: dict) -> tuple:
        seating = Seating(row, bits, words)
        seen, parents = np.zeros(len(seating.cells)), []
        for number, last in enumerate(totals[:-1]):
            seating.sweep(last, number)
            if number >= BURN_IN or number == len(totals) - 2:
                now = totals[number + 1]
                known, unknown = seating.parent(now)
                seen += seating.counts - CONTEXT.discount * seating.tables
                passed = (CONTEXT.strength + CONTEXT.discount * now.tables) / (CONTEXT.strength + customers)
                parents.append((passed, np.r_[known, unknown]))
        seen /= len(parents) * (CONTEXT.strength + customers[seating.context])
        base = np.log10(np.r_[np.bincount(seating.word, seating.counts, len(seating.known)), 0] + 0.5)
        return seating.known, seating.cells, seen, parents, base

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = None
        for batch in batches:
            for row in _rows(batch):
                if row["bucket"] != bucket:  # a bucket's counts, if it has any, come before its tokens
                    bucket = row["bucket"]
                    known, cells, seen, parents, base = seated({**row, **{n: row[n] or b"" for n in _COUNTS}})
                if row["known"] is not None:
                    continue
                docs, word, context, doc = _tokens(row)
                context = (context >> np.uint32(32 - bits)).astype(np.int64)
                code = np.searchsorted(known, word)
                if len(known):
                    code[known[np.minimum(code, len(known) - 1)] != word] = len(known)
                chance = sum(share[context] * parent[code] for share, parent in parents) / len(parents)
                if len(cells):
                    cell = code << bits | context
                    at = np.minimum(np.searchsorted(cells, cell), len(cells) - 1)
                    chance = chance + np.where(cells[at] == cell, seen[at], 0)
                sums = [np.bincount(doc, x, len(docs)) for x in (np.log10(chance), base[code], code < len(known))]
                sums.append(np.bincount(doc, minlength=len(docs)))
                columns = [pa.array([x], pa.binary()) for x in (row["ids"], row["docs"], np.array(sums, np.float64).tobytes())]
                yield pa.record_batch([pa.array([row["group"]], pa.int64()), *columns], ["group", "ids", "docs", "sums"])

    return score


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sums that the buckets return for the same group of documents; the row with its ids comes first."""

    def rows() -> pa.RecordBatch:
        score, base, known, tokens = whole
        columns = [pa.array(ids), pa.array(score), pa.array(base), pa.array(known.astype(np.int64)), pa.array(tokens.astype(np.int64))]
        return pa.record_batch(columns, ["doc_id", "score", "base", "n_known", "n_tokens"])

    group, ids, whole = None, None, None
    for batch in batches:
        for row in _rows(batch):
            if row["group"] != group:
                if group is not None:
                    yield rows()
                group, ids = row["group"], np.frombuffer(row["ids"], np.int64)
                whole = np.zeros((4, len(ids)))
            whole[:, np.frombuffer(row["docs"], np.uint16)] += np.frombuffer(row["sums"]).reshape(4, -1)
    if group is not None:
        yield rows()


def score_texts(docs: DataFrame, learn: Column, buckets: int | None = None) -> DataFrame:
    """Score every document, learning from those for which ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  Tokens are
    the words of the text (ASCII letters lower-cased, split at ASCII white space) and one
    end.  ``score`` is the log10 probability of the tokens under the model and
    ``base_score`` that under smoothed counts of single tokens.  Null texts count as
    empty; rows that share a doc_id are scored together, rows without one not at all.
    Perplexity is 10 to the power -score / n_tokens.
    """
    spark = docs.sparkSession
    buckets = buckets or max(16, int(spark.conf.get("spark.sql.shuffle.partitions")) * 5 // 4)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn.alias("learn"))
    counts = "bucket int, n_words long, " + ", ".join(f"{n} binary" for n in _COUNTS)
    counted = rows.where("learn").mapInArrow(_count_tokens(buckets), counts)
    counted = counted.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_gather, counts)
    counted = materialize(counted, "word-counts")

    words = counted.agg(F.sum("n_words")).first()[0] or 0
    bits = max(FEWEST_CONTEXT_BITS, -(-2 * words.bit_length() // 3))
    totals: list[Totals] = []
    customers = np.zeros(1 << bits)
    for _ in range(SWEEPS + 1):
        sums = counted.mapInArrow(_sweep(totals, bits, words), "context long, tables double, customers double")
        found = sums.groupBy("context").agg(F.sum("tables").alias("tables"), F.sum("customers").alias("customers")).toPandas().set_index("context")
        parent_tables, found = float(found["tables"].get(-1, 0)), found[found.index >= 0]
        tables = np.zeros(1 << bits)
        tables[found.index], customers[found.index] = found["tables"], found["customers"]
        totals.append(Totals(tables, float(tables.sum()), parent_tables))

    learned = int(customers.sum())
    # Each bucket's tokens come behind its counts, so they are scored one part at a time.
    dealt = rows.mapInArrow(_deal_tokens(buckets), "bucket int, group long, " + ", ".join(f"{n} binary" for n in _PARTS))
    tokens = counted.drop("n_words").unionByName(dealt, allowMissingColumns=True).repartition(buckets, "bucket")
    scored = tokens.sortWithinPartitions("bucket", F.col("known").isNull()).mapInArrow(_score(totals, customers, bits, words), "group long, ids binary, docs binary, sums binary")
    scored = scored.repartition("group").sortWithinPartitions("group", F.col("ids").isNull()).mapInArrow(_add_up, "doc_id long, score double, base double, n_known long, n_tokens long")
    sums = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    whole = float(np.log10(learned + 0.5 * (words + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * whole).alias("base_score"), "score")
