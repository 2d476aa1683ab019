"""Shapley values against all orders of the features, and correlations over videos."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from spark_insights.plans.risk.shapley import base_value, explain_margins, model_leaves, rank_factors, shapley_values
from spark_insights.plans.videos.correlation import correlations


def test_shapley_values_match_all_orders(spark):
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(200, 4)), 2)
    label = ((x[:, 0] > 0) ^ (x[:, 1] + x[:, 2] > 0.3)).astype(float)
    rows = [(i, *map(float, r), float(y), [float(v) for v in r]) for i, (r, y) in enumerate(zip(x, label, strict=True))]
    df = spark.createDataFrame(rows, "request_id long, a double, b double, c double, d double, label double, v array<double>") \
        .withColumn("features", array_to_vector("v"))
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1).fit(df)
    leaves, names = model_leaves(model), ["a", "b", "c", "d"]

    def expected(row: np.ndarray, known: set[int]) -> float:
        """The trees' mean with some features known, from MLlib's own nodes."""
        def walk(node) -> float:
            if node.getClass().getSimpleName() == "LeafNode":
                return node.prediction()
            sides, split = (node.leftChild(), node.rightChild()), node.split()
            if split.featureIndex() in known:
                return walk(sides[int(row[split.featureIndex()] > split.threshold())])
            return sum(walk(s) * s.impurityStats().count() for s in sides) / node.impurityStats().count()
        return sum(2 * w * walk(t.rootNode()) for t, w in zip(model._java_obj.trees(), model.treeWeights, strict=True))

    got = shapley_values(x[:6], leaves)
    for row, values in zip(x[:6], got, strict=True):
        want = np.zeros(4)
        for order in permutations(range(4)):
            for i, f in enumerate(order):
                want[f] += (expected(row, {*order[:i + 1]}) - expected(row, {*order[:i]})) / 24
        assert np.allclose(values, want)
    assert base_value(leaves) == pytest.approx(expected(x[0], set()))

    explained = explain_margins(df, leaves, names)
    chance = {r["request_id"]: r["p"] for r in model.transform(df).select("request_id", vector_to_array("probability")[1].alias("p")).collect()}
    for r in explained.collect():
        p = chance[r["request_id"]]
        assert r["margin"] == pytest.approx(np.log(p / (1 - p)))
        assert r["base_value"] + sum(r["contributions"]) == pytest.approx(r["margin"])
    ranked = rank_factors(explained, names).collect()
    sizes = [r["mean_abs_contribution"] for r in ranked]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4] and sizes == sorted(sizes, reverse=True) and sizes[0] > 0
    assert ranked[0]["base_value"] + sum(r["mean_contribution"] for r in ranked) == pytest.approx(ranked[0]["mean_margin"])


def test_correlations_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    data = np.column_stack([rng.normal(size=(30, 2)), np.ones(30)])
    data[:, 1] += data[:, 0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, flat double")
    got = {(r["x"], r["y"]): r["r"] for r in correlations(df, ["a", "b", "flat"]).collect()}
    assert got["a", "b"] == got["b", "a"] == pytest.approx(np.corrcoef(data[:, 0], data[:, 1])[0, 1])
    assert got["a", "a"] == got["b", "b"] == 1
    assert len(got) == 9 and all(v is None for k, v in got.items() if "flat" in k)
    assert all(r["r"] is None and r["n"] == 1 for r in correlations(df.limit(1), ["a", "b"]).collect())
    assert all(r["r"] is None and r["n"] == 0 for r in correlations(df.limit(0), ["a", "b"]).collect())
