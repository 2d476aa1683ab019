"""Benchmark passages in documents, found by multi-pattern search that skips most words.

The patterns are all 13-word windows of the benchmark items (a shorter item is one
pattern). A text is scanned by the last two words of a possible window: a shift table
tells how many words no window can end within, so most positions are never looked at.
Where the shift is zero, a hash bucket of patterns with that ending gives the candidates,
and a direct comparison of all words confirms them.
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
from spark_insights.llm.words import ALPHANUMERIC, find_words, mix, slices, span_hashes, text_bytes

WINDOW = 13
#: Benchmark text that one pass over the documents searches for; more text takes more passes.
BYTES_PER_PASS = 8 << 20


@dataclass
class Patterns:
    """Distinct word sequences of one length with their shift table and buckets.

    ``owners[owned[p]:owned[p + 1]]`` are the items that pattern ``p`` comes from.
    """

    words: np.ndarray
    shift: np.ndarray
    bucket: np.ndarray
    owned: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        length = words.shape[1]
        table = 1 << max(16, int(len(words) * length * 4).bit_length())
        block = min(2, length)
        key = _ending(words.ravel(), np.arange(length - 1, words.size, length), block, table)
        words, which = np.unique(np.column_stack([key.astype(np.uint64), words]), axis=0, return_inverse=True)
        order = np.lexsort((items, which.ravel()))
        key, words = words[:, 0].astype(np.int64), np.ascontiguousarray(words[:, 1:])
        shift = np.full(table, length - block + 1, np.int64)
        for end in range(block - 1, length):
            np.minimum.at(shift, _ending(words.ravel(), np.arange(end, words.size, length), block, table), length - 1 - end)
        return cls(words, shift, np.searchsorted(key, np.arange(table + 1)),
                   np.searchsorted(which.ravel()[order], np.arange(len(words) + 1)), items[order])

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last-word positions and pattern numbers of all occurrences within single texts."""
        length, table = self.words.shape[1], len(self.shift)
        block, lane = min(2, length), 512
        size = np.maximum(np.diff(first) - length + 1, 0)
        lanes = -(-size // lane)
        number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(first[:-1] + length - 1, lanes) + number * lane
        stop = np.minimum(at + lane, np.repeat(first[1:], lanes))
        ends, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at):
            key = _ending(codes, at, block, table)
            shift = self.shift[key]
            here, low = at[shift == 0], self.bucket[key[shift == 0]]
            high = self.bucket[key[shift == 0] + 1]
            while len(here):
                same = (codes[here[:, None] + np.arange(1 - length, 1)] == self.words[low]).all(axis=1)
                ends.append(here[same])
                found.append(low[same])
                more = low + 1 < high
                here, low, high = here[more], low[more] + 1, high[more]
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate(ends), np.concatenate(found)


def _ending(codes: np.ndarray, at: np.ndarray, block: int, table: int) -> np.ndarray:
    key = codes[at] * np.uint64(3)
    if block == 2:
        key = key + mix(codes[at - 1])
    return (mix(key) & np.uint64(table - 1)).astype(np.int64)


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, ALPHANUMERIC)
    return span_hashes(data, words.starts, words.ends, fold_case=True), words.first


def compile_patterns(texts: list[str | None], window: int = WINDOW) -> list[Patterns]:
    """Patterns of every length that the items' texts call for; items are numbered in order."""
    codes, first = _word_codes(pa.array(texts, pa.large_string()))
    length = np.minimum(np.diff(first), window)
    out = []
    for n in np.unique(length[length > 0]):
        items = np.flatnonzero(length == n)
        count = np.diff(first)[items] - n + 1
        item = np.repeat(items, count)
        start = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        out.append(Patterns.build(codes[start[:, None] + np.arange(n)], item))
    return out


def _scan(patterns: list[Patterns], ids: list[str | None], last: bool):
    names = np.array(ids, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, first = _word_codes(part.column("text"))
                texts, delta = part.num_rows, np.zeros(len(codes) + 1, np.int64)
                pairs = [np.zeros(0, np.int64)]
                for p in patterns:
                    ends, found = p.search(codes, first)
                    np.add.at(delta, ends - p.words.shape[1] + 1, 1)
                    np.add.at(delta, ends + 1, -1)
                    size = np.diff(p.owned)[found]
                    own = np.repeat(p.owned[found] + size - np.cumsum(size), size) + np.arange(size.sum())
                    text = np.searchsorted(first, ends, "right") - 1
                    pairs.append(np.unique(np.repeat(text, size) * len(names) + p.owners[own]))
                hit, pairs = np.cumsum(delta[:-1]) > 0, np.unique(np.concatenate(pairs))
                spots, items = part.column("hit_at").to_pylist(), part.column("items").to_pylist()
                places, at = np.flatnonzero(hit), np.searchsorted(np.flatnonzero(hit), first)
                for t in np.flatnonzero(np.diff(at)):
                    spots[t] = np.union1d(spots[t], places[at[t]:at[t + 1]] - first[t]).astype(np.int32)
                for pair in pairs:
                    if (name := names[pair % len(names)]) is not None:
                        items[pair // len(names)].append(name)
                columns = {"text": part.column("text")} if not last else {}
                columns |= {"n_words": pa.array(np.diff(first), pa.int64()), "hit_at": pa.array(spots, pa.list_(pa.int32())),
                            "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in part.schema.names if c not in
                                                  ("text", "n_words", "hit_at", "items")} | columns)
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 5, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Which documents hold passages of the ``benchmark`` (``item_id``, ``text``).

    Returns ``docs`` (any columns, without ``text``) with ``n_words``, ``hit_at`` (positions
    of the words inside benchmark windows), ``n_hit``, ``items`` (ascending ids of items
    found) and ``contaminated`` (at least ``percent`` % of the words are hit). Existing
    columns with these names are replaced.

    Words are runs of digits, letters and characters beyond ASCII; A-Z equal a-z. Null or
    empty documents have no words and are clean; null or empty items are never found. An
    item without an id still marks words but isn't listed; repeated ids are listed once.
    """
    blocks: list[list] = [[]]
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if size + len(row[1]) > bytes_per_pass and blocks[-1]:
            blocks.append([])
            size = 0
        blocks[-1].append(row)
        size += len(row[1])
    kept = [c for c in docs.columns if c not in ("text", "n_words", "hit_at", "items", "n_hit", "contaminated")]
    state = docs.select(*kept, "text", F.array().cast("array<int>").alias("hit_at"), F.array().cast("array<string>").alias("items"))
    for n, block in enumerate(blocks):
        last = n == len(blocks) - 1
        schema = T.StructType(docs.select(*kept, *([] if last else ["text"])).schema.fields)
        schema = schema.add("n_words", "long").add("hit_at", T.ArrayType(T.IntegerType())).add("items", T.ArrayType(T.StringType()))
        scan = _scan(compile_patterns([r[1] for r in block]), [r[0] for r in block], last)
        state = state.mapInArrow(scan, schema)
        state = state if last else materialise(state, "contamination")
    n_hit = F.size("hit_at").cast("long")
    return state.withColumn("items", F.array_sort(F.array_distinct("items"))).withColumn("n_hit", n_hit) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
