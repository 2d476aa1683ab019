"""Cross-validation with many classes, forecast models and recommenders, each compared on held-out rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from spark_insights.plans.clickstream.recommender_comparison import balanced_weights, compare_recommenders
from spark_insights.plans.clickstream.models import ITEM_NUMERIC
from spark_insights.plans.prices.compare import MODELS, Autoregression, compare_forecasts
from spark_insights.plans.text.crossval import label_crossval, labelled_vectors


def test_folds_agree_with_their_predictions(spark, tmp_path):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 4)) * 3
    rows = [(i, [5, 7, 9][i % 3], (centres[i % 3] + rng.normal(size=4)).tolist()) for i in range(90)]
    rows.append((90, 11, [0.0] * 4))
    df = spark.createDataFrame(rows, "vec_id long, label int, x array<double>").select("vec_id", "label", array_to_vector("x").alias("features"))
    metrics = label_crossval(df, str(tmp_path / "out")).collect()
    predictions = spark.read.parquet(str(tmp_path / "out" / "predictions")).collect()
    assert len(metrics) == 5 * 4 * 4 and len(predictions) == 91
    classes, folds = [5, 7, 9, 11], defaultdict(list)
    for r in predictions:
        assert math.isclose(sum(r["probabilities"]), 1) and r["predicted"] == classes[int(np.argmax(r["probabilities"]))]
        folds[r["fold"]].append(r)
        if r["actual"] == 11:
            assert r["probabilities"][3] == 0
    assert sorted(map(len, folds.values())) == [18, 18, 18, 18, 19]
    for r in metrics:
        held = folds[r["fold"]]
        assert r["n"] == sum(p["actual"] == r["actual"] and p["predicted"] == r["predicted"] for p in held)
        assert r["accuracy"] == pytest.approx(sum(p["actual"] == p["predicted"] for p in held) / len(held))
        chances = [min(max(p["probabilities"][classes.index(p["actual"])], 1e-15), 1 - 1e-15) for p in held]
        assert r["log_loss"] == pytest.approx(-sum(map(math.log, chances)) / len(held))
    assert sum(r["n"] for r in metrics if r["actual"] == r["predicted"]) > 75


def test_only_whole_labelled_vectors_are_used(spark):
    rows = [(1, [1.0, 2.0], 1), (2, None, 1), (3, [1.0, None], 1), (4, [math.nan, 1.0], 1), (5, [1.0, math.inf], 1), (6, [1.0], 1), (7, [1.0, 2.0], None)]
    got = labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 2)
    assert [r["vec_id"] for r in got.collect()] == [1]


def test_differences_are_undone():
    """A line with a yearly pattern on top goes on exactly."""
    values = np.array([2.0 * t + [0, 5, 1, 7][t % 4] for t in range(60)])
    assert np.allclose(Autoregression([1, 4], [1]).forecast(values[:40], 20), values[40:])
    assert np.allclose(Autoregression([1], [1, 2, 3, 4]).forecast(values[:40], 20), values[40:])
    assert np.allclose(MODELS["seasonal"].forecast(np.full(30, 5.0), 4), 5.0)
    assert MODELS["ar"].least() == 7 and MODELS["seasonal"].least() == 26


def test_models_need_enough_bars(spark, tmp_path):
    day = dt.date(2026, 1, 1)
    sizes = {"ONE": 1, "FEW": 5, "SHORT": 20, "LONG": 100}
    bars = [(t, day + dt.timedelta(i), 50.0 + 3 * i + [0, 9][i % 2]) for t, n in sizes.items() for i in range(n)]
    rows = {(r["ticker"], r["model"]): r for r in compare_forecasts(
        spark.createDataFrame(bars, "ticker string, trade_date date, close double"), str(tmp_path / "out")).collect()}
    assert len(rows) == 12
    assert {k for k, r in rows.items() if r["rmse"] is None} == {("ONE", m) for m in MODELS} | {("FEW", "ar"), ("FEW", "seasonal"), ("SHORT", "seasonal")}
    assert (rows["FEW", "last_close"]["n_train"], rows["FEW", "last_close"]["n_test"]) == (4, 1)
    assert {k for k, r in rows.items() if r["best"]} >= {("FEW", "last_close"), ("SHORT", "ar")}
    assert sum(r["best"] for r in rows.values()) == 3
    assert rows["LONG", "ar"]["rmse"] < 1e-6 < rows["LONG", "last_close"]["rmse"]
    actual, last = [50.0 + 3 * i + [0, 9][i % 2] for i in range(80, 100)], 50.0 + 3 * 79 + 9
    assert rows["LONG", "last_close"]["mae"] == pytest.approx(sum(abs(x - last) for x in actual) / 20)


def test_weights_balance_classes(spark):
    rows = balanced_weights(spark.createDataFrame([(float(i == 0),) for i in range(5)], "label double"), "label").collect()
    assert {r["label"]: r["weight"] for r in rows} == {1.0: 2.5, 0.0: 0.625}


def test_recommenders_share_their_sessions(spark, tmp_path):
    """In these made-up sessions the first of four items is bought, which recency ranks last."""
    features = [c for c in ITEM_NUMERIC if c not in ("recency", "click_ratio", "is_first")]
    rows = [(s, i, int(i == 0), int(i == 0), i / 3, 0.25, *[1.0] * len(features)) for s in range(60) for i in range(4)]
    schema = "session long, item_id long, was_purchased int, is_first int, recency double, click_ratio double, " + ", ".join(f"{c} double" for c in features)
    out = str(tmp_path / "out")
    got = {r["method"]: tuple(r)[1:] for r in compare_recommenders(spark.createDataFrame(rows, schema), out).collect()}
    assert got == {"model": (12, 12, 1.0, 1), "recency": (12, 0, 0.0, 0)}
    recs = spark.read.parquet(f"{out}/recommendations").collect()
    assert len(recs) == 2 * 12 * 2 and len({r["session"] for r in recs}) == 12
    top = spark.read.parquet(f"{out}/importances").orderBy("rank").first()
    assert top["feature"] in ("is_first", "recency")
    assert spark.read.parquet(f"{out}/item_metrics").first()["auc"] == 1.0
