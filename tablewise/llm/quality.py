"""Rank documents by quality with a Bradley-Terry model learned from preference pairs.

A document's strength is a weighted sum of features of its text: which bytes it
uses, how words, lines and repetitions look.  The weights make the logistic
loss on the feature differences of all (better, worse) pairs small.  Strengths are
mapped to scores so that the cut lies at the quantile of the worse documents'
share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.storage import materialize

CUT = 0.7
OUTERMOST = 8  # standardised features are cut off here
GRID = 4096  # places for strengths on each side of zero
RIDGE = 1e-3

_LETTERS = np.array([97 <= b | 32 <= 122 or b >= 128 for b in range(256)])
_SIGNS = [b for b in range(33, 127) if not _LETTERS[b] and not 48 <= b <= 57]


def text_features(text: str | None) -> np.ndarray:
    """Features of a whole text; a null text counts as empty."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    size, n = max(1, len(raw)), max(1, len(words))
    upper, digits, letters = counts[65:91].sum(), counts[48:58].sum(), counts[_LETTERS].sum()
    shape = [
        upper / max(1, letters),
        digits / size,
        letters / size,
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        min(len(raw) / n, 40) / 10,
        np.log1p(len(words)) / 10,
        len(words) < 5,
        not words,
    ]
    return np.concatenate([np.log1p(100 * counts[_SIGNS] / n), shape])


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float  # the strength at the chosen quantile
    scale: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.spread, -OUTERMOST, OUTERMOST)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``CUT`` at the strength that divides the classes."""
        strength = self.standard(features) @ self.weights
        return 1 / (1 + np.exp(-np.clip((strength - self.cut) * self.scale + np.log(CUT / (1 - CUT)), -500, 500)))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features(v.as_py()) for v in batch["text"]]
        yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])


def _sums(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all ``rows`` of ``measure``, which maps features and labels to ``size`` numbers.

    Every task adds up its own part, so neither a task nor the driver holds all rows.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(np.stack(batch["features"].to_numpy(zero_copy_only=False)), batch["label"].to_numpy())
        places = np.flatnonzero(total)
        yield pa.record_batch([pa.array(places, pa.int32()), pa.array(total[places])], ["place", "value"])

    found = rows.mapInArrow(part, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total[found["place"]] = found["value"]
    return total


def _at_rank(values: DataFrame, rank: int) -> float:
    """The ``value`` at a rank, from 0 in ascending order, found by counting in ever smaller ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        part = F.floor((F.col("value") - low) / (high - low) * 999)
        ranges = values.where(F.col("value").between(low, high)).groupBy(part.alias("part"))
        for r in ranges.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy("part").collect():
            if rank < r.n:
                low, high = r.low, r.high
                break
            rank -= r.n
    return low


def fit_preferences(rows: DataFrame) -> QualityModel:
    """Bradley-Terry weights from all pairs of a row labelled 1 and one labelled 0.

    ``rows`` holds features and label.  How often a row loses against the other class depends
    on its strength only, so each step counts the strengths of both classes on a fine grid and
    then adds up what every row contributes: the work grows with the rows, not with their pairs.
    With one class only, every document gets the same score on that class's side of the cut.
    """
    width = len(text_features(""))
    found = _sums(rows, lambda f, label: np.concatenate([[(label == 0).sum(), (label == 1).sum()], f.sum(axis=0), (f * f).sum(axis=0)]), 2 + 2 * width)
    sizes, n = found[:2], max(1, found[:2].sum())
    centre = found[2 : 2 + width] / n
    spread = np.sqrt(np.maximum(found[2 + width :] / n - centre**2, 0)) + 0.05
    # Rounded, as sums of doubles depend on the order in which tasks end.
    model = QualityModel(centre.round(9), spread.round(9), np.zeros(width), -1.0 if sizes[1] or not sizes[0] else 1.0, 1.0)
    if not sizes.all():
        return model
    for _ in range(100):  # Newton steps on the mean logistic loss with a small ridge
        step = _newton_step(rows, model, sizes)
        model.weights = model.weights - step
        if np.abs(step).max() < 1e-6:
            break
    model.weights = model.weights.round(9)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(model.standard(np.stack(batch["features"].to_numpy(zero_copy_only=False))) @ model.weights)], ["value"])

    values = materialize(rows.mapInArrow(strengths, "value double"), "quality-strengths")
    model.cut = (_at_rank(values, int(sizes[0]) - 1) + _at_rank(values, int(sizes[0]))) / 2
    return model


def _newton_step(rows: DataFrame, model: QualityModel, sizes: np.ndarray) -> np.ndarray:
    """What to take from the weights, by the slope and curvature of the loss over all pairs.

    The slope is that of all pairs; the curvature takes the two rows of a pair as independent,
    which changes the number of steps but not where they end.
    """
    width = len(model.weights)
    reach = max(1e-9, OUTERMOST * np.abs(model.weights).sum())  # no strength lies beyond
    grid = np.linspace(-reach, reach, 2 * GRID + 1)

    def count(features: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Rows of each class by strength, shared between the two nearest places of the grid."""
        at = np.clip((model.standard(features) @ model.weights / reach + 1) * GRID, 0, 2 * GRID)
        place = np.minimum(at.astype(int), 2 * GRID - 1)
        share, place = at - place, place + label * len(grid)
        return np.bincount(place, 1 - share, 2 * len(grid)) + np.bincount(place + 1, share, 2 * len(grid))

    worse, better = _sums(rows, count, 2 * len(grid)).reshape(2, -1) / sizes[:, None]
    chance = 1 / (1 + np.exp(-np.clip(np.linspace(-2 * reach, 2 * reach, 4 * GRID + 1), -500, 500)))
    # By strength: the mean chance that a pair with the other class is ranked wrongly, and its slope.
    wrong = np.convolve(better, chance, "valid"), np.convolve(worse, chance[::-1], "valid")
    bends = [np.convolve(other, chance * (1 - chance), "valid") for other in (better, worse)]

    def slopes(features: np.ndarray, label: np.ndarray) -> np.ndarray:
        x = model.standard(features)
        strength, total = x @ model.weights, []
        for kind in (0, 1):
            own, at = x[label == kind], strength[label == kind]
            bend = np.interp(at, grid, bends[kind]) / sizes[kind]
            total += [np.interp(at, grid, wrong[kind]) / sizes[kind] @ own, bend @ own, [bend.sum()], ((own * bend[:, None]).T @ own).ravel()]
        return np.concatenate(total)

    parts = _sums(rows, slopes, 2 * (2 * width + 1 + width**2)).reshape(2, -1)
    (low, high), (u, v) = parts[:, :width], parts[:, width : 2 * width]
    slope = low - high + RIDGE * model.weights
    curve = parts[:, 2 * width + 1 :].sum(axis=0).reshape(width, width) - (np.outer(u, v) + np.outer(v, u)) / parts[0, 2 * width]
    return np.linalg.solve(curve + RIDGE * np.eye(width), slope)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) mark.

    Null labels are passed over.  Without any label all documents score on the upper side of the cut.
    """
    marked = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    texts = docs.select("doc_id", "text")
    # Features are much smaller than texts, so these meet the labels.
    features = texts.mapInArrow(_features_of, T.StructType([texts.schema["doc_id"], T.StructField("features", T.ArrayType(T.DoubleType()))]))
    return fit_preferences(materialize(features.join(marked, "doc_id").select("features", "label"), "quality-features"))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.7 on) for every whole text.

    Columns of these names are replaced; null texts count as empty.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack([text_features(v.as_py()) for v in batch[text]]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= CUT).astype(np.int32))], [*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(score, schema)
