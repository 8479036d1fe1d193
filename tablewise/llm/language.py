"""Identify the language of texts by their words, and by letter groups where a word is unknown.

A known word counts with the logarithm of its frequency in each language.  An
unknown word falls back to the longest letter groups (five letters down to one)
that are known.  The model is learned from a bounded number of labelled
documents per language, so its size doesn't grow with the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.storage import materialize

DOCUMENTS_PER_LANGUAGE = 2000
LONGEST_GROUP = 5
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def _letter_groups(word: str, size: int) -> list[str]:
    word = f" {word} "
    return [word[i : i + size] for i in range(len(word) - size + 1)]


class Rates:
    """Smoothed log frequency of every item in every language."""

    def __init__(self, items: pa.Table, languages: list[str]):
        """``items``: (lang, item, count) rows."""
        codes, names = pd.factorize(items["item"].to_pandas())
        counts = np.full((len(names), len(languages)), 0.5)
        np.add.at(counts, (codes, np.searchsorted(languages, items["lang"].to_pandas().to_numpy(str))), items["count"].to_numpy())
        self.places = {name: place for place, name in enumerate(names)}
        self.logs = np.log(counts / (counts.sum(axis=0) + 0.5)).astype(np.float32)


class LanguageModel:
    """Words, and letter groups of one length each, with their rates per language."""

    def __init__(self, words: pa.Table, groups: pa.Table):
        self.languages = sorted(set(words["lang"].to_pylist()))
        sizes = pc.utf8_length(groups["item"])
        self.words = Rates(words, self.languages)
        self.groups = {n: Rates(groups.filter(pc.equal(sizes, n)), self.languages) for n in range(1, LONGEST_GROUP + 1)}

    def rate(self, word: str) -> np.ndarray:
        """Log frequencies of a word, by its longest known letter groups if it is unknown itself."""
        place = self.words.places.get(word)
        if place is not None:
            return self.words.logs[place]
        for size in range(min(LONGEST_GROUP, len(word) + 2), 0, -1):
            table = self.groups[size]
            known = [table.places[g] for g in _letter_groups(word, size) if g in table.places]
            if known:
                return table.logs[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def _counted(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    found = [(lang, item, n) for lang, items in counts.items() for item, n in items.items()]
    if found:
        yield pa.record_batch([pa.array(column) for column in zip(*found)], ["lang", "item", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts[lang].update(_WORD.findall(text.as_py().lower()))
        yield from _counted(counts)


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "item", "count"))):
            for size in range(1, LONGEST_GROUP + 1):
                for group in _letter_groups(word, size):
                    counts[lang][group] += n
        yield from _counted(counts)


def fit_language_model(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang); rows without text or lang are passed over.

    At most ``per_language`` documents of each language are used, chosen by a hash of
    their ids; all their words and letter groups count, whole and however rare.
    """
    rows = labelled.where("text is not null and lang is not null")
    # A share of a little more than enough is taken first, so that no task ranks all documents of a language.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    shares = F.broadcast(rows.groupBy("lang").agg((F.lit(1_500_000.0 * per_language) / F.count("*")).alias("share")))
    order = Window.partitionBy("lang").orderBy(mark, F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").join(shares, "lang").where(mark <= F.col("share"))
    chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    chosen = F.broadcast(chosen.select("doc_id").distinct())  # at most per_language ids for each language
    added = lambda found: found.groupBy("lang", "item").agg(F.sum("n").alias("count"))
    words = rows.join(chosen, "doc_id", "left_semi").select("lang", "text").mapInArrow(_count_words, "lang string, item string, n long")
    words = materialize(added(words), "language-words")
    return LanguageModel(words.toArrow(), added(words.mapInArrow(_count_groups, "lang string, item string, n long")).toArrow())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and a score (0 to 1) of every whole text as columns ``names``.

    Columns that already have these names are replaced.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    the model knows no language.  The score is the chosen language's share after
    weighing the average evidence of the words; of equally likely languages the first by
    name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(*names)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        places: dict[str, int] = {}
        rates = np.empty((300_000, max(1, len(known.languages))), np.float32)
        for batch in batches:
            languages, scores = [], []
            for value in batch[text]:
                words = _WORD.findall((value.as_py() or "").lower())
                if not known.languages or not any(map(str.isalpha, chain.from_iterable(words))):
                    languages.append(UNKNOWN), scores.append(0.0)
                    continue
                total = np.zeros(len(known.languages))
                for at in range(0, len(words), 100_000):
                    part = words[at : at + 100_000]
                    new = [w for w in set(part) if w not in places]
                    if len(places) + len(new) > len(rates):
                        places.clear()
                        new = set(part)
                    for word in new:
                        rates[len(places)] = known.rate(word)
                        places[word] = len(places)
                    total += rates[[places[w] for w in part]].sum(axis=0, dtype=np.float64)
                weight = np.exp((total - total.max()) / math.sqrt(len(words)))
                languages.append(known.languages[int(total.argmax())]), scores.append(float(weight.max() / weight.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, *names])

    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    return docs.mapInArrow(identify, schema)
