"""Link documents with similar word sets by a chosen-path set similarity join.

Every document carries minwise tokens: the first of its shingles in each of 128
random orders.  A tree branches documents by the value of a few tokens chosen at
each node, so similar documents stay together; expected branches times
similarity is one at the threshold, which keeps a pair alive however deep the
tree grows.  Nodes with few documents are compared exhaustively on whole
shingle sets, larger ones branch again.  The deeper a tree, the likelier it parts a
pair, so documents of large nodes get further trees of their own.  At a threshold of
80 percent a pair that just reaches it is missed in one of ten thousand cases at most,
at every depth (by the odds of branching, for 128 independent tokens).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.components import connected_components
from tablewise.llm.shingles import MINWISE_TOKENS, minwise_tokens, set_digest, shingle_set, similarity_forest
from tablewise.llm.storage import materialize

TREES = 14
FURTHER_TREES = 26
FIRST_DEPTH = 4
LAST_DEPTH = 10
NODE_DOCUMENTS = 4096
NODE_SHINGLES = 2_000_000


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, tokens = [], [], []
            for value in batch["text"]:
                shingles = shingle_set(value.as_py(), words)
                counts.append(len(shingles))
                digests.append(set_digest(shingles) if len(shingles) else None)
                tokens.append(minwise_tokens(shingles).view(np.int32) if len(shingles) else None)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "digest", "tokens"],
            )

    return describe


def _branches(percent: int) -> Column:
    """Children of column ``node`` for a document with ``tokens``: 100 / percent of them on average."""

    def child(which: int) -> Column:
        chosen = F.element_at("tokens", (F.pmod(F.xxhash64("node", F.lit(which)), F.lit(MINWISE_TOKENS)) + 1).cast("int"))
        return F.xxhash64("node", F.lit(which), chosen)

    second = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(10_000)) < int(1_000_000 / percent) - 10_000
    return F.explode(F.when(second, F.array(child(1), child(2))).otherwise(F.array(child(1))))


def _roots(tokens: DataFrame, trees: range) -> DataFrame:
    return tokens.select("id", "n_shingles", "tokens", F.explode(F.array(*(F.xxhash64(F.lit(f"tree {t}")) for t in trees))).alias("node"))


def _grow(rows: DataFrame, levels: int, percent: int) -> DataFrame:
    for _ in range(levels):
        rows = rows.select("id", "n_shingles", "tokens", _branches(percent).alias("node"))
    return rows.select("id", "n_shingles", "node")


def _link_groups(words: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = similarity_forest(sets, percent) if len(sets) > 1 else []
            return pa.record_batch([pa.array([ids[p[side]] for p in pairs], pa.int64()) for side in (0, 1)], ["a", "b"])

        for batch in batches:
            for key, doc_id, text in zip(batch["group"].to_pylist(), batch["id"].to_pylist(), batch["text"]):
                if key != group:
                    yield links()
                    group, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text.as_py(), words))
        yield links()

    return link


def _compare(groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each group (group, id), on whole sets."""
    rows = groups.join(texts, "id").repartition("group").sortWithinPartitions("group")
    return rows.select("group", "id", "text").mapInArrow(_link_groups(words, percent), "a long, b long")


def _node_groups(tokens: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Nodes to compare as (group, id): small ones, and those still large at the last depth."""
    fits = F.expr(f"n = 2 or n <= {NODE_DOCUMENTS} and weight <= {NODE_SHINGLES}")
    level, small, large = _grow(_roots(tokens, range(TREES)), FIRST_DEPTH, percent), [], None
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1, 2):
        level = materialize(level, "level")
        sizes = level.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), F.min("id").alias("least"), F.sum(F.xxhash64("id") % 2**40).alias("members"))
        # Trees find the same documents again and again: of compared nodes with the same members one is
        # enough.  Nodes that branch again all stay, as each is another chance for a pair to stay together.
        own = F.lit(None).cast("long") if depth == LAST_DEPTH else F.when(~fits, F.col("node"))
        sizes = materialize(sizes.where("n > 1").groupBy("n", "weight", "least", "members", own.alias("own")).agg(F.min("node").alias("node")), "nodes")
        small.append(level.join(sizes.where(fits), "node").select(F.col("node").alias("group"), "id"))
        large = level.join(sizes.where(~fits), "node").select("node", "id", "n", "weight", "least")
        if depth == LAST_DEPTH or sizes.where(~fits).isEmpty():
            break
        level = _grow(large.select("node", "id").join(tokens, "id"), 2, percent)
        if depth == FIRST_DEPTH:
            crowded = tokens.join(large.select("id").distinct(), "id", "left_semi")
            level = level.union(_grow(_roots(crowded, range(TREES, TREES + FURTHER_TREES)), depth + 2, percent))
    groups = small[0]
    for more in small[1:]:
        groups = groups.union(more)
    return groups, large


def _blocks(large: DataFrame) -> DataFrame:
    return large.withColumn("blocks", F.ceil(F.greatest(F.col("n") / (NODE_DOCUMENTS // 2), F.col("weight") / (NODE_SHINGLES // 2)))).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``docs`` has an integer doc_id and a text; ASCII letters are lower-cased and words
    are runs of characters other than ASCII white space.  Documents are linked when
    100 * intersection >= percent * union of their sets of ``words``-word shingles (the
    whole text when it is shorter).  Texts without words are linked with nothing.
    ``component_id`` is the smallest doc_id reachable by links, and the document that
    has it is kept.  Rows that share a doc_id count as copies of one document; a row
    without doc_id has no component and isn't kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, digest binary, tokens array<int>"), "sets")
    classes = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    classes = materialize(classes.where("id is not null"), "classes")
    tokens = classes.select("id", "n_shingles", "tokens").dropDuplicates(["id"])
    texts = texts.withColumnRenamed("doc_id", "id").where("id is not null")

    groups, large = _node_groups(tokens, percent)
    # Nodes that stay large hold documents that are much alike.  Each block of them is compared
    # together with one common document, which usually connects them all ...
    blocks = _blocks(large)
    centres = blocks.select("node", F.col("least").alias("id"), "block").distinct()
    blocks = blocks.select("node", "id", "block").union(centres).distinct()
    groups = groups.union(blocks.select(F.xxhash64("node", "block").alias("group"), "id"))
    links = materialize(_compare(groups, texts, words, percent), "links")
    found = materialize(connected_components(links), "components")
    # ... and where it doesn't, every two blocks are compared.
    part = F.coalesce("component", "id")
    apart = large.join(found, "id", "left").groupBy("node").agg(F.min(part).alias("low"), F.max(part).alias("high")).where("low < high")
    rest = _blocks(large.join(apart.select("node"), "node"))
    if not rest.isEmpty():
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        pairs = rest.select("node", "id", "block", other.alias("other"))
        pairs = pairs.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "id")
        links = links.union(_compare(pairs, texts, words, percent))
        found = materialize(connected_components(links), "components")

    named = classes.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
