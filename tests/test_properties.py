"""Jobs whose result has no single SQL statement, checked by invariants and by
brute-force recomputation on small inputs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_insights.operators import sampling
from spark_insights.operators.linear import fisher_direction, principal_components
from spark_insights.plans.bookings import prepare as bookings
from spark_insights.plans.clickstream import features, reports
from spark_insights.plans.prices import series
from spark_insights.plans.risk import model as risk
from spark_insights.sources import read_buys, read_clicks
from spark_insights.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_sample_sessions_keeps_whole_sessions(spark, root):
    clicks = read_clicks(spark, root)
    sample = reports.sample_sessions(clicks, n=25, seed=3)
    per = {r["session"]: r["count"] for r in sample.groupBy("session").count().collect()}
    assert len(per) == min(25, clicks.select("session").distinct().count())
    full = {r["session"]: r["count"] for r in
            clicks.join(sample.select("session").distinct(), "session", "left_semi").groupBy("session").count().collect()}
    assert per == full
    again = reports.sample_sessions(clicks, n=25, seed=3).select("session").distinct().collect()
    assert sorted(r[0] for r in again) == sorted(per)


def test_balanced_sessions_has_equal_classes(spark, root):
    sessions = features.session_features(read_clicks(spark, root), read_buys(spark, root))
    bal = reports.balanced_sessions(sessions)
    counts = {r["is_buy"]: r["count"] for r in bal.groupBy("is_buy").count().collect()}
    smaller = min(r["count"] for r in sessions.groupBy("is_buy").count().collect())
    assert counts == {0: smaller, 1: smaller}
    assert bal.select("session").distinct().count() == bal.count()


def test_balanced_bookings_under_and_over(spark, root):
    raw = bookings.read_bookings(spark, root)
    out = bookings.balanced_bookings(raw)
    sizes = {r["attended"]: r["count"] for r in raw.groupBy("attended").count().collect()}
    under = {r["attended"]: r["count"] for r in out.where("mode = 'under'").groupBy("attended").count().collect()}
    over = {r["attended"]: r["count"] for r in out.where("mode = 'over'").groupBy("attended").count().collect()}
    assert set(under.values()) == {min(sizes.values())}
    assert set(over.values()) == {max(sizes.values())}
    # Oversampled copies come from the minority class and name real bookings.
    copies = out.where("mode = 'over' AND draw > 0")
    assert copies.join(raw, ["booking_id", "attended"], "left_anti").count() == 0


def test_booking_folds_are_near_equal_per_class(spark, root):
    folds = bookings.booking_folds(bookings.read_bookings(spark, root), k=5)
    rows = folds.groupBy("attended", "fold").count().collect()
    for cls in {r["attended"] for r in rows}:
        sizes = [r["count"] for r in rows if r["attended"] == cls]
        assert max(sizes) - min(sizes) <= 1
    assert folds.select("booking_id").distinct().count() == folds.count()


def test_split_is_stratified_and_disjoint(spark):
    df = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(203)], "id long, y int")
    out = sampling.split(df, "id", 11, 0.2, stratify="y")
    tests = {r["y"]: r["count"] for r in out.where("split = 'test'").groupBy("y").count().collect()}
    assert tests == {1: int(np.ceil(51 * 0.2)), 0: int(np.ceil(152 * 0.2))}
    assert out.count() == 203


def _random_frame(spark, n=300, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) @ np.array([[2.0, 0.3, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.2]])
    y = (x[:, 0] + rng.normal(scale=1.0, size=n) > 0).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y int"), x, y


def test_principal_components_match_numpy(spark):
    df, x, _ = _random_frame(spark)
    comps, ratios, _ = principal_components(df, ["a", "b", "c"], 2)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    for i in range(2):
        v = vecs[:, order[i]]
        assert abs(abs(float(np.dot(v, comps[i]))) - 1.0) < 1e-9
        assert ratios[i] == pytest.approx(vals[order[i]] / vals.sum(), rel=1e-9)


def test_fisher_direction_matches_numpy(spark):
    df, x, y = _random_frame(spark)
    w = fisher_direction(df, ["a", "b", "c"], "y")
    sw = sum(np.cov(x[y == k], rowvar=False, bias=True) * (y == k).sum() for k in (0, 1))
    want = np.linalg.solve(sw, x[y == 1].mean(axis=0) - x[y == 0].mean(axis=0))
    want /= np.linalg.norm(want)
    assert np.allclose(w, want, atol=1e-9)


def test_price_forecast_covers_every_test_bar(spark, small):
    clean = series.clean_bars(read_table(spark, small, "price_bars"))
    result = series.price_forecast(clean).collect()
    n_bars = {r["ticker"]: r["count"] for r in clean.groupBy("ticker").count().collect()}
    assert {r["ticker"] for r in result} == set(n_bars)
    for r in result:
        assert r["n_train"] + r["n_test"] == n_bars[r["ticker"]]
        if r["mae"] is not None:
            assert 0 <= r["mae"] <= r["rmse"]
    forecasts = series.ar_forecasts(clean)
    assert forecasts.count() == sum(r["n_test"] for r in result)
    assert forecasts.where(F.col("forecast").isNull()).count() == 0


def test_risk_contributions_add_up_to_the_margin(spark, small):
    frame, model, scores = risk.risk_scoring(read_table(spark, small, "risk_requests"))
    sums = risk.explain(frame, model).groupBy("request_id").agg(F.sum("contribution").alias("total"))
    joined = sums.join(scores.select("request_id", "margin", "probability"), "request_id").collect()
    assert joined
    for r in joined:
        assert r["total"] == pytest.approx(r["margin"], abs=1e-6)
        assert 0.0 <= r["probability"] <= 100.0


def test_compare_models_reports_and_picks_best(spark):
    rows = [("good", 1, 0.9), ("good", 1, 0.8), ("good", 0, 0.2), ("good", 0, 0.6),
            ("flat", 1, 0.5), ("flat", 0, 0.5), ("flat", 1, 0.5), ("flat", 0, 0.5)]
    from spark_insights.operators.evaluation import compare_models

    scored = spark.createDataFrame(rows, "model string, y int, p double")
    got = {r["model"]: r for r in compare_models(scored, "y", "p", ["flat", "good"]).collect()}
    assert got["good"]["auc"] == pytest.approx(1.0)
    assert got["flat"]["auc"] == pytest.approx(0.5)
    assert got["good"]["accuracy"] == pytest.approx(0.75)
    assert got["good"]["precision"] == pytest.approx(2 / 3)
    assert got["flat"]["recall"] == pytest.approx(1.0)
    assert (got["good"]["best"], got["flat"]["best"]) == (1, 0)
    assert {r["n_test"] for r in got.values()} == {4}
