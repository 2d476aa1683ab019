"""Quality rules on document statistics, joined by an isolation forest.

Two fixed rules reject very short and mostly repeated texts. The forest judges the rest:
it splits the statistics at random values, and documents that few splits set apart from
all others are anomalous. The verdict's threshold comes from all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_insights.llm.storage import materialise
from spark_insights.llm.text_stats import document_stats
from spark_insights.llm.words import slices
from spark_insights.operators.evaluation import score_counts

TREES, ROWS_PER_TREE = 200, 256
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def rule_values(counts: np.ndarray) -> np.ndarray:
    """How far each row goes beyond what ordinary text shows, from its ``COUNTS``.

    Ordinary are words of 3 to 10 characters, a symbol per ten words, three in ten lines
    repeated and a fifth of the words in repeated windows. Ordinary rows are all alike
    then, and splits fall only among the excesses.
    """
    words, lines = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 5], 1)
    length = counts[:, 1] / words
    excess = [np.maximum(3 - length, length - 10), counts[:, 2] / words - 0.1,
              counts[:, 3] / lines - 0.3, counts[:, 4] / words - 0.2]
    return np.maximum(np.column_stack(excess), 0)


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass
class IsolationForest:
    """Trees as complete binary heaps: ``feature`` is -1 at leaves, whose ``depth`` counts."""

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    rows_per_tree: int
    threshold: float = np.inf

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly between 0 and 1: higher for rows that random splits isolate sooner."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value, depth in zip(self.feature, self.value, self.depth, strict=True):
            at = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                f = feature[at]
                at = np.where(f < 0, at, 2 * at + 1 + (x[rows, f] >= value[at]))
            total += depth[at]
        return 2.0 ** (-total / max(len(self.feature), 1) / max(float(_expected_depth(np.array(self.rows_per_tree))), 1.0))


def grow_forest(x: np.ndarray, seed: int = 7) -> IsolationForest:
    """Random trees over samples of ``x``; without rows every score is the same."""
    rng, size = np.random.default_rng(seed), min(ROWS_PER_TREE, max(len(x), 1))
    levels = int(np.ceil(np.log2(ROWS_PER_TREE)))
    nodes = 2 ** (levels + 1) - 1
    forest = IsolationForest(np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes)), size)
    for tree in range(TREES if len(x) else 0):
        waiting = [(0, 0, x[rng.choice(len(x), size, replace=False)])]
        while waiting:
            node, level, rows = waiting.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            open_features = np.flatnonzero(low < high)
            if level == levels or not len(open_features):
                forest.depth[tree, node] = level + float(_expected_depth(np.array(len(rows))))
                continue
            f = rng.choice(open_features)
            value = high[f] - rng.random() * (high[f] - low[f])
            right = rows[:, f] >= value
            forest.feature[tree, node], forest.value[tree, node] = f, value
            waiting += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return forest


def calibrate(scored: DataFrame) -> float:
    """The ``anomaly`` from which rows are rejected: it best separates bad from good ones by ``label``.

    Sensitivity and specificity count alike, so the share of bad rows doesn't matter. With
    one class only, nothing is rejected.
    """
    counts = score_counts(scored, F.col("label") > 0, "anomaly")
    good, bad = counts.agg(F.sum("pos"), F.sum("neg")).first()
    if not good or not bad:
        return np.inf
    benefit = (F.col("neg_above") + F.col("neg")) / bad - (F.col("pos_above") + F.col("pos")) / good
    best = counts.agg(F.max_by("t", F.struct(benefit, "t"))).first()[0]
    below = counts.where(F.col("t") < best).agg(F.max("t")).first()[0]
    return best if below is None else (best + below) / 2


def rule_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns but ``text``) with the ``COUNTS`` of each whole text; null has none."""
    docs = docs.drop(*COUNTS)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                stats = document_stats(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(stats[c], pa.int64()) for c in COUNTS)], [*kept, *COUNTS])

    schema = docs.select(*kept).schema
    for c in COUNTS:
        schema = schema.add(c, "long")
    return docs.mapInArrow(run, schema)


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality") -> IsolationForest:
    """Grow the forest on labelled documents and set its threshold from all of them.

    A tree takes ``ROWS_PER_TREE`` random rows, as the method wants it, so the driver gets
    enough rows to give each tree others. All labelled rows are scored where they are.
    Texts are counted before labels are joined, so only counts are exchanged.
    """
    labelled = labels.select("doc_id", F.col(label).alias("label")).dropna()
    counted = materialise(rule_counts(docs.select("doc_id", "text")).join(labelled, "doc_id"), "rule-counts")
    drawn = counted.where(f"n_words >= {MIN_WORDS} and 100 * n_repeat_words <= {MAX_REPEAT_PERCENT} * n_words") \
        .orderBy(F.xxhash64("doc_id"), "label", *COUNTS).limit(TREES * ROWS_PER_TREE).select("label", *COUNTS).toPandas()
    forest = grow_forest(rule_values(drawn.sort_values([*drawn.columns])[[*COUNTS]].to_numpy()))
    forest.threshold = calibrate(_judge(counted, forest).where("not base_failed"))
    return forest


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Rows that the fixed rules reject: too few words, or mostly repeated ones."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def _judge(counted: DataFrame, forest: IsolationForest) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            failed, anomaly = base_failed(counts), forest.score(rule_values(counts))
            kept = ~failed & (anomaly < forest.threshold)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), pa.array(anomaly), pa.array(kept)],
                                             [*batch.schema.names, "base_failed", "anomaly", "kept"])

    schema = T.StructType([*counted.schema.fields]).add("base_failed", "boolean").add("anomaly", "double").add("kept", "boolean")
    return counted.mapInArrow(run, schema)


def apply_rules(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """``docs`` without its text, with ``COUNTS``, ``base_failed``, ``anomaly`` and ``kept``.

    Null and empty texts have no words and fail the fixed rules. Repeated rows are judged
    alike. Existing columns with one of these names are replaced.
    """
    return _judge(rule_counts(docs.drop("base_failed", "anomaly", "kept")), forest)
