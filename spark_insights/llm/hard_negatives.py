"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Rows lie in the cells of an inverted multi-index: each half of the vectors has a codebook of
its own, and a cell holds the rows with one code in either half. Codes also have a radius, so
the anchor's product with a code plus its length times the radius bounds every product with
a member's half. A heap visits cells by descending sum of their two half bounds, and the
search ends once no cell left can change any of the anchor's windows. Results are exact.

Anchors are searched in passes of a bounded number, each over the whole written index, so
neither side is ever shuffled to the other and no pair of rows is written unless it counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.llm.storage import materialise

#: Rows that the codebooks are fitted on, at most twice this; all rows are indexed.
CODEBOOK_ROWS = 16_384
#: Anchors held by every task of a pass, and rows that a task searches at once.
ANCHORS_PER_PASS, ROWS_AT_ONCE = 16_384, 65_536
#: Larger scaled components count as this, so that scores of up to 1,024 dimensions fit 64 bits.
LARGEST = 1 << 26


class Query(NamedTuple):
    """An anchor and its windows: the highest and lowest score that each accepts."""

    id: int
    label: int
    vector: np.ndarray
    windows: list[tuple[float, float]]


def fit_codebook(rows: np.ndarray, size: int, turns: int = 8) -> np.ndarray:
    """Centres of ``rows`` by k-means from evenly spread starting rows."""
    book = rows[np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int)].astype(float)
    for _ in range(turns):
        code = nearest(rows, book)
        count = np.bincount(code, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, code, rows)
        book[count > 0] = sums[count > 0] / count[count > 0, None]
    return book


def nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(axis=1) - 2 * (rows @ book.T), axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class Cells:
    """Some rows of the index by cell, with the radius that each half code has among them."""

    def __init__(self, rows: pa.Table, books: list[np.ndarray]) -> None:
        rows = rows.sort_by([("first", "ascending"), ("second", "ascending"), ("id", "ascending")]).combine_chunks()
        self.ids, self.labels, codes = rows["id"].to_numpy(), rows["label"].to_numpy(), [rows[c].to_numpy() for c in ("first", "second")]
        vectors = _matrix(rows["vector"].combine_chunks())
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())
        self.whole, self.exact = vectors, vectors.astype(float)
        self.half = books[0].shape[1]
        self.codes, self.centres, self.radii, places = [], [], [], []
        for book, code, part in zip(books, codes, (self.exact[:, :self.half], self.exact[:, self.half:]), strict=True):
            found, place = np.unique(code, return_inverse=True)
            radius = np.zeros(len(found))
            np.maximum.at(radius, place, np.sqrt(((part - book[code]) ** 2).sum(axis=1)))
            self.centres.append(book[found])
            self.radii.append(radius)
            places.append(place)
        cell = places[0] * len(self.radii[1]) + places[1]
        self.starts = np.searchsorted(cell, np.arange(len(self.radii[0]) * len(self.radii[1]) + 1)).tolist()

    def visit(self, vector: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells by descending bound: what their rows score at most, their first row and their end."""
        halves = vector[:self.half].astype(float), vector[self.half:].astype(float)
        bounds, order = [], []
        for half, centres, radii in zip(halves, self.centres, self.radii, strict=True):
            bound = centres @ half + np.sqrt(half @ half) * radii
            order.append(np.argsort(-bound, kind="stable").tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (first, second), width = bounds, len(bounds[1])
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = order[0][i] * width + order[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield 1 - bound + 1e-9 * abs(bound), self.starts[cell], self.starts[cell + 1]
            if j + 1 < width:
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, query: Query, same_label: bool, best: list[list[tuple[int, int]]], most: int) -> None:
        """Add this part's rows to ``best``: per window the ``most`` first of (negated score, id)."""
        exact = self.length * np.sqrt((query.vector.astype(float) ** 2).sum()) < 2 ** 53
        vectors, vector = (self.exact, query.vector.astype(float)) if exact else (self.whole, query.vector)
        floors = [max(low, -kept[-1][0]) if len(kept) == most else low for kept, (_, low) in zip(best, query.windows, strict=True)]
        for bound, start, end in self.visit(query.vector):
            if bound < min(floors):
                return
            scores = vectors[start:end] @ vector
            wanted = (self.labels[start:end] == query.label) == same_label
            wanted &= (scores >= min(floors)) & (self.ids[start:end] != query.id)
            if not wanted.any():
                continue
            found, ids = scores[wanted], self.ids[start:end][wanted]
            for w, (high, low) in enumerate(query.windows):
                inside = (found <= high) & (found >= floors[w])
                if inside.any():
                    new = zip((-found[inside]).astype(np.int64).tolist(), ids[inside].tolist(), strict=True)
                    best[w] = sorted([*best[w], *new])[:most]
                    if len(best[w]) == most:
                        floors[w] = max(low, -best[w][-1][0])


def _search(queries: list[Query], same_label: bool, most: int, books: list[np.ndarray]) -> Callable:
    """A task's share of every window: its rows' ``most`` best for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[[] for _ in q.windows] for q in queries]

        def look(held: list[pa.RecordBatch]) -> None:
            cells = Cells(pa.Table.from_batches(held), books)
            for query, kept in zip(queries, best, strict=True):
                cells.search(query, same_label, kept, most)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
                look(held)
                held = []
        if held:
            look(held)
        rows = [(q.id, w, i, -s) for q, kept in zip(queries, best, strict=True) for w, found in enumerate(kept) for s, i in found]
        for at in range(0, len(rows), ROWS_AT_ONCE):
            columns = zip(*rows[at:at + ROWS_AT_ONCE], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "id", "score"])
    return run


def _assign(books: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, half = _matrix(batch.column("vector")), books[0].shape[1]
                codes = [pa.array(nearest(v, b).astype(np.int32)) for v, b in zip((vectors[:, :half], vectors[:, half:]), books, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *codes], [*batch.schema.names, "first", "second"])
    return run


def _best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best of all tasks' finds for each anchor's window, with their rank."""
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: F.Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score nearly as high.

    Vectors are compared as whole numbers, ``floor(scale * x)``, and a score is the inner
    product with the anchor; equal scores go by the smaller id. An anchor's positives are
    its ``positives`` best other rows of the same label. A negative scores at most as much
    as the positive and at least ``least_percent`` % of it, so positives with a score below
    zero have none. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. ``is_anchor`` is a condition on columns of ``rows``.

    Rows take no part if their id, label or vector is null, if a component is null or not
    finite, or if the vector is not as long as most are. Of rows that repeat an id, the one
    with the smallest label and vector counts. Other columns are ignored, whatever their names.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    shape = rows.agg(F.count("*").alias("n"), F.mode(F.size("row.vector"), True).alias("size")).first()
    rows = rows.where(F.size("row.vector") == (shape["size"] or 0)).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")

    sampled = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (CODEBOOK_ROWS << 30) // max(shape["n"], 1)
    sample = rows.where(sampled).select("vector").limit(2 * CODEBOOK_ROWS).toArrow()["vector"].combine_chunks()
    sample = _matrix(sample) if len(sample) and shape["size"] else np.zeros((1, shape["size"] or 0))
    half, size = sample.shape[1] // 2, int(min(1024, max(4, (shape["n"] / 128) ** 0.5)))
    books = [fit_codebook(sample[:, :half], size), fit_codebook(sample[:, half:], size)]
    index = materialise(
        rows.mapInArrow(_assign(books), "id long, label long, vector array<long>, anchor boolean, first int, second int")
        .repartitionByRange("first", "second", "id"), "vector-cells")

    found = "anchor_id long, window long, id long, score long"
    anchors, results = index.where("anchor").select("id", "label", "vector"), []
    passes = max(1, -(-anchors.count() // ANCHORS_PER_PASS))
    for turn in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow()
        vectors = _matrix(own["vector"].combine_chunks()) if len(own) else []
        queries = [Query(i, label, v, [(np.inf, -np.inf)])
                   for i, label, v in zip(own["id"].to_pylist(), own["label"].to_pylist(), vectors, strict=True)]
        near = materialise(_best(index.mapInArrow(_search(queries, True, positives, books), found), positives), "positives")
        scores: dict[int, list[int]] = {}
        for anchor, score in near.select("anchor_id", "score").distinct().orderBy("anchor_id", "score").toArrow().to_pandas().itertuples(index=False):
            scores.setdefault(anchor, []).append(score)
        windows = [q._replace(windows=[(s, -(-least_percent * s // 100)) for s in scores[q.id]]) for q in queries if q.id in scores]
        place = F.dense_rank().over(Window.partitionBy("anchor_id").orderBy("score")) - 1
        hard = _best(index.mapInArrow(_search(windows, False, negatives, books), found), negatives)
        results.append(materialise(
            near.select("anchor_id", place.cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(hard, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                                        "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.unionByName, results)
