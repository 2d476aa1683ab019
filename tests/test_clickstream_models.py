"""Purchase models learn a planted signal and keep their hold-outs whole.

The click and buy rows are built here: buying sessions click more items over a longer
span than non-buying ones, and within a buying session the last clicked item is the
one bought, so any working model must rank well above chance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spark_insights.plans.clickstream import models
from spark_insights.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 4, 1, 8, 0, 0)


def _logs(spark, n_sessions=240):
    clicks, buys = [], []
    for s in range(n_sessions):
        buyer = s % 3 == 0
        n = 6 + s % 5 if buyer else 1 + s % 3
        gap = 60 if buyer else 5
        for i in range(n):
            clicks.append((s, T0 + dt.timedelta(hours=s, seconds=gap * i), 1000 + (s * 7 + i) % 40,
                           "S" if i == 0 and s % 4 == 0 else str(1 + i % 12)))
        # An exact repeat and a click with a null category.
        clicks.append(clicks[-1])
        clicks.append((s, T0 + dt.timedelta(hours=s, seconds=gap * n), 1000 + s % 40, None))
        if buyer:
            buys.append((s, T0 + dt.timedelta(hours=s, seconds=gap * n + 30), 1000 + s % 40, 2.5, 1))
    return (spark.createDataFrame(clicks, SCHEMAS["click_log"]),
            spark.createDataFrame(buys, SCHEMAS["buy_log"]))


def test_purchase_model_comparison_beats_chance(spark, scratch):
    clicks, buys = _logs(spark)
    result = models.purchase_model_comparison(clicks, buys, scratch).collect()
    assert sorted(r["model"] for r in result) == sorted(
        ["logistic_regression", "random_forest", "gradient_boosting", "neural_network"])
    assert len({r["n_test"] for r in result}) == 1
    for r in result:
        for c in ("accuracy", "auc", "precision", "recall", "f1"):
            assert 0.0 <= r[c] <= 1.0
        assert r["auc"] > 0.8, r
    training = spark.read.parquet(f"{scratch}/training")
    n_buy = training.where("label = 1").count()
    assert training.where("label = 0").count() == n_buy == 80
    test = training.where("split = 'test'")
    assert test.count() == result[0]["n_test"] == 32
    assert test.join(training.where("split = 'train'"), "session", "left_semi").count() == 0


def test_model_recommendations_rank_clicked_items(spark, scratch):
    clicks, buys = _logs(spark)
    recs = models.model_recommendations(clicks, buys, scratch)
    rows = recs.collect()
    assert rows and all(r["rank"] in (1, 2) for r in rows)
    clicked = {(r["session"], r["item_id"]) for r in clicks.collect()}
    assert all((r["session"], r["item_id"]) in clicked for r in rows)
    by_session = {}
    for r in rows:
        by_session.setdefault(r["session"], {})[r["rank"]] = r["probability"]
        assert 0.0 <= r["probability"] <= 1.0
    assert all(p.get(2, 0.0) <= p[1] for p in by_session.values())
    assert len({r["hit_rate"] for r in rows}) == 1
    assert rows[0]["hit_rate"] > 0.5
    # Held-out sessions are about a fifth of the buying sessions, taken whole.
    assert len(by_session) == 16
    assert recs.select("session", "rank").distinct().count() == recs.count()
    assert recs.where(F.col("probability").isNull()).count() == 0
