"""Small dense linear algebra on aggregated moments.

Second moments of ``d`` features are one aggregate of ``d (d + 1) / 2`` sums, whatever
the row count; only that ``d x d`` matrix reaches the driver, where NumPy solves it.
Projections go back into the plan as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_sums(df: DataFrame, cols: Sequence[str], by: str | None = None) -> dict:
    """Count, sums and cross-product sums of ``cols`` over complete rows, per ``by`` value."""
    cols = list(cols)
    complete = df.where(F.lit(True) if not cols else
                        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}")
                                             for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}"))
    rows = (complete.groupBy(by) if by else complete.groupBy()).agg(*aggs).collect()
    out = {}
    d = len(cols)
    for r in rows:
        key = r[by] if by else None
        s = np.array([r[f"s{i}"] or 0.0 for i in range(d)])
        p = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                p[i, j] = p[j, i] = r[f"p{i}_{j}"] or 0.0
        out[key] = (r["n"], s, p)
    return out


def dot(weights: Sequence[float], cols: Sequence[str]) -> Column:
    expr = F.lit(0.0)
    for w, c in zip(weights, cols):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def principal_components(df: DataFrame, cols: Sequence[str], k: int = 2):
    """Top-``k`` eigenvectors of the covariance of ``cols`` and explained-variance ratios.

    Each component is signed so that its largest-magnitude loading is positive.
    """
    (n, s, p), = moment_sums(df, cols).values()
    mean = s / n
    cov = p / n - np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for i in range(k):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = vals.sum()
    ratios = [float(vals[i] / total) if total > 0 else None for i in range(k)]
    return comps, ratios, mean


def fisher_direction(df: DataFrame, cols: Sequence[str], label: str) -> np.ndarray:
    """Unit vector along ``inverse(Sw) (m1 - m0)`` from per-class moments."""
    per = moment_sums(df, cols, by=label)
    sw = np.zeros((len(cols), len(cols)))
    means = {}
    for key, (n, s, p) in per.items():
        m = s / n
        means[key] = m
        sw += p - n * np.outer(m, m)
    w = np.linalg.solve(sw, means[1] - means[0])
    return w / np.linalg.norm(w)
