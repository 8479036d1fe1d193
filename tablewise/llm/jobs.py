"""Corpus jobs: each takes (spark, root), reads a table under ``root`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.centroids import cluster_vectors
from tablewise.llm.chat import format_conversations, read_conversations
from tablewise.llm.exact_copies import mark_copies
from tablewise.llm.language import fit_language_model, identify_language
from tablewise.llm.language_model import score_texts
from tablewise.llm.near_copies import near_copy_groups
from tablewise.llm.packing import cut_documents, pack_pieces
from tablewise.llm.private_data import KINDS, find_private_data, fit_tagger
from tablewise.llm.private_examples import labelled_examples
from tablewise.llm.quality import fit_quality_model, score_quality
from tablewise.llm.repeats import remove_repeats
from tablewise.llm.trie_bpe import decode_ids, encode_texts
from tablewise.llm.vector_links import link_vectors
from tablewise.llm.whitening import whiten_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id, so that a document never changes sides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit integers.
    """
    pieces = cut_documents(_table(spark, root, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"))
    digests = encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)})
    return decode_ids(digests).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return mark_copies(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles, and the one kept of each."""
    return near_copy_groups(_table(spark, root, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 100 bytes that start earlier, and a digest of the rest."""
    found = remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with a cosine of at least 0.93: links, groups, and the one kept of each."""
    return link_vectors(_table(spark, root, "embeddings"), cosine=0.93)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of four folds in five."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", (_fold(5) == 0).alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model learned from four folds in five."""
    scored = score_texts(_table(spark, root, "documents"), learn=_fold(5) != 1)
    return scored.withColumn("held_out", _fold(5) == 1)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels of three folds in four."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (_fold(4) == 2).alias("held_out"))
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(_fold(4) != 2)
    return score_quality(docs, fit_quality_model(docs, labels)).drop("text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: turns and learned text as digests."""
    read = read_conversations(format_conversations(turns))
    turn_text = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turn_text, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's nearest of 40 centroids after five rounds, with the spread of its cluster and of all."""
    assigned, centroids = cluster_vectors(_table(spark, root, "embeddings"))
    told = centroids.select(
        "cluster",
        "cluster_inertia",
        F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on its 32 leading principal components, each scaled to variance one."""
    found = whiten_vectors(_table(spark, root, "embeddings"))
    places = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
    return places.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much the strict patterns find, and all places, also those the tagger adds.

    Places are told as kind:start:end, joined by commas.
    """
    tagger = fit_tagger(labelled_examples(spark))
    found = find_private_data(_table(spark, root, "documents").select("doc_id", "text"), tagger)
    strict = F.filter("spans", lambda s: s["strict"])
    told = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(told(strict), 256).alias("base_sha256"), told("spans").alias("spans"))
