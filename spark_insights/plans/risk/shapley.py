"""Exact Shapley values of the risk model's features, and the ranking of risk factors.

What a tree predicts with only some features known is the mean over its leaves: a split on a
known feature follows the record, one on an unknown feature goes both ways in proportion to
the training rows. A leaf's share of that is a product with one factor per feature on its path,
so its Shapley values need only the few features there, not all orders of all features.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import factorial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.plans.risk.model import risk_scoring
from spark_insights.plans.risk.records import FEATURES
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table


class Leaf(NamedTuple):
    """A leaf's weighted value, and per feature on its path the interval that leads there and the share of training rows that took it."""

    value: float
    path: dict[int, tuple[float, float, float]]


def model_leaves(model) -> list[Leaf]:
    """All leaves of a boosted classifier. MLlib's probability is the logistic function of twice the trees' sum."""
    leaves = []
    for tree, weight in zip(model._java_obj.trees(), model.treeWeights, strict=True):
        todo = [(tree.rootNode(), {})]
        while todo:
            node, path = todo.pop()
            if node.getClass().getSimpleName() == "LeafNode":
                leaves.append(Leaf(2 * weight * node.prediction(), path))
                continue
            feature, cut, rows = node.split().featureIndex(), node.split().threshold(), node.impurityStats().count()
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, part in ((node.leftChild(), (low, min(high, cut))), (node.rightChild(), (max(low, cut), high))):
                todo.append((child, {**path, feature: (*part, share * child.impurityStats().count() / rows)}))
    return leaves


def base_value(leaves: list[Leaf]) -> float:
    """The mean prediction with nothing known."""
    return float(sum(leaf.value * np.prod([share for *_, share in leaf.path.values()]) for leaf in leaves))


def shapley_values(x: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """Each feature's mean effect over all orders of learning the features, for every row of ``x``."""
    out = np.zeros(x.shape)
    for value, path in leaves:
        known = {f: ((x[:, f] > low) & (x[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
        for feature in path:
            others, effect = [f for f in path if f != feature], np.zeros(len(x))
            for size in range(len(path)):
                chance = factorial(size) * factorial(len(others) - size) / factorial(len(path))
                for first in combinations(others, size):
                    rest = np.prod([path[f][2] for f in others if f not in first])
                    effect += chance * rest * np.prod([known[f] for f in first], axis=0) if first else chance * rest
            out[:, feature] += value * effect * (known[feature] - path[feature][2])
    return out


def explain_margins(records: DataFrame, leaves: list[Leaf], features: list[str]) -> DataFrame:
    """``contributions`` in the order of ``features``, ``base_value`` and their sum, the ``margin``, per record."""
    base = base_value(leaves)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = shapley_values(batch[features].to_numpy(float), leaves)
            yield pd.DataFrame({"request_id": batch["request_id"], "contributions": list(values), "base_value": base, "margin": base + values.sum(axis=1)})

    return records.select("request_id", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]) \
        .mapInPandas(run, "request_id long, contributions array<double>, base_value double, margin double")


def rank_factors(explained: DataFrame, features: list[str]) -> DataFrame:
    """Mean and mean absolute contribution of every feature, the strongest first."""
    means = [F.struct(F.lit(f).alias("feature"), F.avg(F.col("contributions")[i]).alias("mean_contribution"),
                      F.avg(F.abs(F.col("contributions")[i])).alias("mean_abs_contribution")) for i, f in enumerate(features)]
    rows = explained.agg(F.array(*means).alias("means"), F.count(F.lit(1)).alias("n_requests"), F.avg("base_value").alias("base_value"),
                         F.avg("margin").alias("mean_margin")).select(F.explode("means").alias("m"), "n_requests", "base_value", "mean_margin")
    # One row per feature: the ranking fits one task whatever the number of requests.
    rank = F.row_number().over(Window.orderBy(F.col("m.mean_abs_contribution").desc(), "m.feature"))
    return rows.select("m.feature", rank.alias("rank"), "m.mean_contribution", "m.mean_abs_contribution", "n_requests", "base_value", "mean_margin")


def risk_factor_ranking_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Explain every valid request by the fitted risk model, write that to ``<out>/explained``, and rank the features."""
    out = out or scratch_path(spark, "risk-factors")
    frame, model, _ = risk_scoring(read_table(spark, root, "risk_requests"))
    explain_margins(frame, model_leaves(model), FEATURES).write.parquet(f"{out}/explained")
    return rank_factors(spark.read.parquet(f"{out}/explained"), FEATURES)
