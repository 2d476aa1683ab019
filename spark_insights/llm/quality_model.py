"""A quality classifier: an additive model with pairwise interactions.

Boosting cycles over the features. Each step fits one shallow tree to a single feature's
bins, so the sum of all steps is one lookup table per feature; the strongest pairs of
features then get a two-dimensional table each. Scoring looks up a bin per table and adds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_insights.llm.text_stats import document_stats
from spark_insights.llm.words import slices

#: Rows a model is fitted on at most, taken in the order of a hash of their id.
TRAINING_ROWS = 20_000
FEATURES = ("log_words", "word_length", "symbols", "digits", "upper", "stops", "beyond_ascii",
            "line_words", "dup_lines", "repeat_words", "distinct_words")


def quality_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: sizes and shares that don't depend on who wrote it."""
    s = document_stats(texts)
    words, chars, lines = (np.maximum(s[c], 1) for c in ("n_words", "n_chars", "n_lines"))
    return np.column_stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / chars, s["n_digits"] / chars,
        s["n_upper"] / chars, s["n_stops"] / words, s["n_beyond_ascii"] / chars, np.log1p(s["n_words"] / lines),
        s["n_dup_lines"] / lines, s["n_repeat_words"] / words, s["n_distinct_words"] / words])


def _grow(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: Newton steps per leaf, each split where it gains most."""
    step = gain.sum() / (weight.sum() + 1.0)
    if depth == 0 or len(gain) < 2:
        return np.full(len(gain), step)
    left_gain, left_weight = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
    right_gain, right_weight = gain.sum() - left_gain, weight.sum() - left_weight
    at = int(np.argmax(left_gain**2 / (left_weight + 1.0) + right_gain**2 / (right_weight + 1.0))) + 1
    return np.concatenate([_grow(gain[:at], weight[:at], depth - 1), _grow(gain[at:], weight[at:], depth - 1)])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives the probability of label 1."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            out += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            out += table[bins[:, i], bins[:, j]]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(x))))


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1,
                 max_bins: int = 32, n_pairs: int = 5) -> AdditiveModel:
    """Fit by cyclic boosting. Without rows or with one class the tables stay flat."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, max_bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    margin = model.margin(bins)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], v, len(table)) for v in residual())
            step = rate * _grow(g, h, 2)
            table += step
            margin += step[bins[:, i]]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        flat = bins[:, i] * shape[1] + bins[:, j]
        g, h = (np.bincount(flat, v, shape[0] * shape[1]).reshape(shape) for v in residual())
        return g, h

    def strength(pair: tuple[int, int]) -> float:
        g, h = cells(*pair)
        return float((g**2 / (h + 1.0)).sum())

    chosen = sorted(itertools.combinations(range(x.shape[1]), 2), key=strength, reverse=True)[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(rounds // 5):
        for (i, j), table in model.pairs.items():
            g, h = cells(i, j)
            rows = _grow(g.sum(axis=1), h.sum(axis=1), 1)
            step = np.zeros_like(table)
            for value in np.unique(rows):
                side = rows == value
                step[side] = rate * _grow(g[side].sum(axis=0), h[side].sum(axis=0), 1)
            table += step
            margin += step[bins[:, i], bins[:, j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AdditiveModel:
    """Fit on at most ``TRAINING_ROWS`` labelled documents; rows without a label or text are skipped."""
    picked = labels.select("doc_id", F.col(label).alias("label")).dropna() \
        .orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = quality_features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.float64()), *map(pa.array, rows.T)], ["label", *FEATURES])

    rows = docs.select("doc_id", "text").dropna().join(picked, "doc_id").select("text", "label") \
        .mapInArrow(features, ", ".join(f"{c} double" for c in ("label", *FEATURES))).toPandas()
    rows = rows.sort_values([*rows.columns]).to_numpy()
    return fit_additive(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` (any columns) with ``score``, the probability of good quality.

    Every row is scored on its whole text; null and empty texts score as texts of no words.
    An existing column named ``score`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.score(quality_features(part.column("text"))))], [*part.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add("score", "double"))
