"""Array, matrix and sampling operators against NumPy and exact counts on built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_insights.operators import sampling, stats
from spark_insights.operators.vectors import (
    LEAKY_SLOPE,
    identity,
    matmul,
    matrix_add,
    to_cells,
    transpose,
)
from spark_insights.plans.text.vectors import embedding_activations, embedding_gram


def _vectors(spark, n=40, d=6, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d)).astype(np.float32)
    x[:, 3] = 2.5  # a constant position: its deviation is 0
    rows = [(i, [float(v) for v in x[i]], i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), x.astype(float)


def _dense(cells, shape):
    out = np.zeros(shape)
    for r in cells.collect():
        out[r["i"], r["j"]] = r["v"]
    return out


def test_activations_match_numpy(spark):
    df, x = _vectors(spark)
    got = {r["vec_id"]: r for r in embedding_activations(df).collect()}
    std = x.std(axis=0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1.0), 0.0)
    for i in range(len(x)):
        r = got[i]
        assert np.allclose(r["z"], z[i], atol=1e-9)
        assert np.allclose(r["sigmoid"], 1 / (1 + np.exp(-z[i])), atol=1e-12)
        assert np.allclose(r["tanh"], np.tanh(z[i]), atol=1e-12)
        assert np.allclose(r["relu"], np.maximum(z[i], 0), atol=1e-12)
        assert np.allclose(r["leaky_relu"], np.where(z[i] > 0, z[i], LEAKY_SLOPE * z[i]), atol=1e-12)
        e = np.exp(z[i] - z[i].max())
        assert np.allclose(r["softmax"], e / e.sum(), atol=1e-12)


def test_matrix_operations_match_numpy(spark):
    df, x = _vectors(spark)
    cells = to_cells(df, "vec_id", "embedding")
    assert np.allclose(_dense(embedding_gram(df), (6, 6)), x.T @ x, atol=1e-6)
    assert np.allclose(_dense(transpose(cells), (6, 40)), x.T, atol=1e-6)
    assert np.allclose(_dense(matrix_add(cells, 2.0), (40, 6)), x + 2.0, atol=1e-6)
    eye = identity(spark, 6)
    assert np.allclose(_dense(matmul(cells, eye), (40, 6)), x, atol=1e-6)
    # A sparse operand: missing cells count as zero in a sum.
    sparse = cells.where("i % 3 = 0")
    want = x + np.where((np.arange(40) % 3 == 0)[:, None], x, 0.0)
    assert np.allclose(_dense(matrix_add(cells, sparse), (40, 6)), want, atol=1e-6)


def test_stratified_sample_is_exact_per_stratum(spark):
    rows = [(i, "a" if i % 10 < 7 else ("b" if i % 10 < 9 else None)) for i in range(1005)]
    df = spark.createDataFrame(rows, "id bigint, s string")
    out = sampling.stratified_sample(df, "id", "s", 0.1, seed=3)
    sizes = {r["s"]: r["count"] for r in df.groupBy("s").count().collect()}
    got = {r["s"]: r["count"] for r in out.groupBy("s").count().collect()}
    assert got == {k: int(np.floor(v * 0.1 + 0.5)) for k, v in sizes.items()}
    again = sampling.stratified_sample(df.repartition(7), "id", "s", 0.1, seed=3)
    assert sorted(r[0] for r in again.select("id").collect()) == sorted(r[0] for r in out.select("id").collect())


def test_sample_rows_exact_size(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "id bigint")
    assert sampling.sample_rows(df, "id", 37, seed=2).count() == 37
    assert sampling.sample_rows(df, "id", 1000, seed=2).count() == 300


def test_value_counts_and_box_summary(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("y", None), (None, 4.0), ("x", 100.0), ("y", 3.0)],
                               "k string, v double")
    counts = {r["k"]: (r["count"], r["share"]) for r in stats.value_counts(df, "k").collect()}
    assert counts == {"x": (3, pytest.approx(0.6)), "y": (2, pytest.approx(0.4))}
    box = {r["k"]: r for r in stats.box_summary(df.where(F.col("k").isNotNull()), "v", "k").collect()}
    x = np.array([1.0, 2.0, 100.0])
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    assert (box["x"]["q1"], box["x"]["median"], box["x"]["q3"]) == pytest.approx((q1, med, q3))
    assert box["x"]["whisker_lo"] == 1.0 and box["x"]["whisker_hi"] == 100.0 and box["x"]["n_out"] == 0
    assert box["y"]["median"] == 3.0
