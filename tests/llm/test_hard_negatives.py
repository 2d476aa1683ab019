"""Hard negatives against a search of all pairs, on small clustered vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_insights.llm import hard_negatives as module
from spark_insights.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string, vector string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters, equal vectors, ties, and rows that must take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 7))
    made = [(i, (centres[i % 12] + rng.normal(scale=0.2 if i % 5 else 0, size=7)).astype(np.float32).tolist(), int(i * 7 % 4)) for i in range(400)]
    odd = [(500, None, 1), (510, [1.0] * 7, None), (None, [1.0] * 7, 1), (520, [1.0, None, *[0.5] * 5], 2), (530, [math.nan] * 7, 1),
           (540, [math.inf] * 7, 1), (550, [1.0] * 3, 1), (560, [], 1), (20, [9.0] * 7, 3), (570, [0.0] * 7, 1), (580, [1e30] * 7, 2)]
    return [(*r, "clash", "clash", "clash") for r in [*made, *odd, made[7]]]


def brute_force(rows: list[tuple]) -> set[tuple]:
    kept: dict[int, tuple] = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or vector is None or len(vector) != 7 or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [max(min(math.floor(256 * x), module.LARGEST), -module.LARGEST) for x in vector]
        kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    out = set()
    for a, (label, vector) in kept.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, own) for i, (own, v) in kept.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and -80 * p <= -100 * x[0] <= -100 * p][:5]
            out |= {(a, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_matches_a_search_of_all_pairs(spark, rows, monkeypatch, small_parts):
    if small_parts:
        monkeypatch.setattr(module, "ANCHORS_PER_PASS", 15)
        monkeypatch.setattr(module, "CODEBOOK_ROWS", 50)
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == brute_force(rows)


def test_cells_are_left_out_once_windows_are_certain(rows):
    import pyarrow as pa

    use = [r for r in rows[:400]]
    vectors = np.array([r[1] for r in use]) * 256 // 1
    books = [module.fit_codebook(vectors[:, :3], 12), module.fit_codebook(vectors[:, 3:], 12)]
    table = pa.table({"id": [r[0] for r in use], "label": [r[2] for r in use], "vector": [v.astype(int).tolist() for v in vectors],
                      "first": module.nearest(vectors[:, :3], books[0]), "second": module.nearest(vectors[:, 3:], books[1])})
    cells = module.Cells(table, books)
    seen = []
    visit = cells.visit
    cells.visit = lambda vector: (seen.append(1) or cell for cell in visit(vector))
    best = [[]]
    cells.search(module.Query(0, use[0][2], vectors[0].astype(int), [(np.inf, -np.inf)]), True, best, 5)
    assert len(best[0]) == 5
    assert len(seen) < len(list(visit(vectors[0]))) / 2


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
