"""Prepare the ``documents`` table for training: filter, remove copies and repeats, pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and returns
a DataFrame; all but the last return the columns of ``docs``.  :func:`run` applies
them to the documents under a folder and writes every result to the shared
workspace, where the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.exact_copies import mark_copies
from tablewise.llm.language import UNKNOWN, fit_language_model, identify_language
from tablewise.llm.near_copies import near_copy_groups
from tablewise.llm.packing import cut_documents, pack_pieces
from tablewise.llm.repeats import remove_repeats
from tablewise.llm.storage import materialize
from tablewise.session import ship_code

KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key that is unique and never null: doc_id if it is both, else the row's number."""
    own = F.col("doc_id").cast("long")
    rows, ids = docs.agg(F.count("*"), F.count_distinct(own)).first()
    return docs.withColumn(KEY, own if rows == ids else F.monotonically_increasing_id())


def _keep(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` (doc_id as key, kept) keeps."""
    kept = decided.where("kept").select(F.col("doc_id").alias(KEY))
    return docs.join(kept, KEY, "left_semi").drop(KEY)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col(KEY).alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those that are null or have no letter.

    Languages are learned from the rows that have one; if none has, all documents stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    found = identify_language(docs, model, names=("_language", "_language_score"))
    return found.where(F.col("_language") != UNKNOWN).drop("_language", "_language_score")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those whose texts are equal, white space aside."""
    docs = _keyed(docs)
    return _keep(docs, mark_copies(_texts(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % equal five-word shingles."""
    docs = _keyed(docs)
    return _keep(docs, near_copy_groups(_texts(docs), words=5, percent=80))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that occurs earlier out of the texts.

    Documents of which nothing but white space is left go; a column n_chars is brought
    up to date.
    """
    # The operator sees the key and the text only; the other columns travel whole, whatever their names.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    keyed = _keyed(docs).select(F.col(KEY).alias("doc_id"), "text", others)
    found = remove_repeats(keyed, as_text=True)
    changed = F.size("removed") > 0
    found = found.where(~changed | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.select(*(new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in sequences of 2048 tokens."""
    return pack_pieces(cut_documents(docs))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; returns the packed pieces."""
    ship_code(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
