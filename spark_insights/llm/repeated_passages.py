"""Removal of word passages that occur more than once, found by doubling window lengths.

Windows of a quarter of the wanted length are compared first. Only those repeated
somewhere are extended to half the length, and only those still repeated to the full one,
so unique text leaves the search early. At the first level it is enough to compare the
windows with the smallest hash among their neighbours: every full window holds one of
these, and equal full windows hold equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_insights.llm.storage import discard, materialise
from spark_insights.llm.words import Words, find_words, mix, slices, span_hashes, text_bytes


def extend(codes: np.ndarray, by: int) -> np.ndarray:
    """Hashes of windows ``by`` words longer, each from the two shorter ones that cover it."""
    out = np.zeros_like(codes)
    out[:len(codes) - by] = mix(codes[:len(codes) - by] * np.uint64(0x9E3779B97F4A7C15) + codes[by:])
    return out


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Per position the best of it and the next ``width - 1``; the end repeats the last value."""
    out, have = x, 1
    while have < width:
        step = min(have, width - have)
        out = best(out, np.concatenate([out[step:], np.full(min(step, len(out)), out[-1] if len(out) else 0, x.dtype)]))
        have += step
    return out


def _levels(length: int) -> tuple[int, int, int]:
    half = -(-length // 2)
    return -(-half // 2), half, length


def _windows(texts: pa.Array, length: int) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """The words, their window hashes at each level, and how many words each text has left."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    codes, have, levels = span_hashes(data, words.starts, words.ends), 1, []
    for goal in _levels(length):
        while have < goal:
            step = min(have, goal - have)
            codes, have = extend(codes, step), have + step
        levels.append(codes)
    return words, levels, words.first[1:][words.text_index()] - np.arange(len(codes))


def _anchors(length: int):
    short, half, _ = _levels(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, (low, middle, _), left = _windows(part.column("text"), length)
                if not len(low):
                    continue
                span = length - short + 1
                smallest = np.where(left >= length, _slide(low, span, np.minimum), 0)
                at = np.flatnonzero((_slide(smallest[::-1], span, np.maximum)[::-1] == low) & (low > 0))
                text = words.text_index()[at]
                before = at - (half - short)
                ahead = np.where(left[at] >= half, middle[at], np.uint64(0))
                behind = np.where(before >= words.first[text], middle[np.maximum(before, 0)], np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32)),
                     pa.array(low[at].view(np.int64)), *(pa.array((c >> np.uint64(32)).astype(np.uint32).view(np.int32)) for c in (ahead, behind))],
                    ["key", "at", "short", "ahead", "behind"])
    return run


def _full_windows(length: int):
    """Windows whose smallest short window is one of the text's ``anchors``."""
    span = length - _levels(length)[0] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, levels, left = _windows(part.column("text"), length)
                anchors = part.column("anchors")
                places = anchors.flatten().to_numpy() + np.repeat(words.first[:-1], anchors.value_lengths().to_numpy())
                shared = np.full_like(levels[0], np.iinfo(np.uint64).max)
                shared[places] = levels[0][places]
                at = np.flatnonzero((_slide(shared, span, np.minimum) == _slide(levels[0], span, np.minimum)) & (left >= length))
                text = words.text_index()[at]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array(levels[2][at].view(np.int64)),
                     pa.array((at - words.first[text]).astype(np.int32))], ["key", "full", "at"])
    return run


def repeated(*codes: str) -> F.Column:
    """Whether other rows have the same ``codes``; the last one is 0 where there is no window."""
    return (F.col(codes[-1]) != 0) & (F.count("*").over(Window.partitionBy(*codes)) > 1)


def repeated_around(rows: DataFrame, code: str) -> DataFrame:
    """Rows whose ``code`` others share together with ``ahead`` or ``behind``.

    Rows dealt by ``code`` serve all counts, so they are exchanged once.
    """
    again = rows.repartition(code).withColumn("again", repeated(code)).where("again")
    return again.withColumn("again", repeated(code, "ahead")).withColumn("again", F.col("again") | repeated(code, "behind")).where("again").drop("again")


def join_words(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends = words.starts[kept], words.ends[kept]
    first = np.searchsorted(np.flatnonzero(kept), words.first)
    followed = np.ones(len(starts), np.int64)
    followed[first[1:][first[1:] > first[:-1]] - 1] = 0
    size = ends - starts + followed
    offsets = np.concatenate([[0], np.cumsum(size)])
    spaced = np.append(data, np.uint8(0x20))
    take = np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])
    take[offsets[1:][followed > 0] - 1] = len(data)
    out = spaced[take]
    return pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(offsets[first].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _remove(length: int, others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                data, offsets = text_bytes(part.column("text"))
                words, found = find_words(data, offsets), part.column("found")
                lengths = np.nan_to_num(found.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                places = found.flatten().to_numpy() + np.repeat(words.first[:-1], lengths)
                delta = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(delta, places, 1)
                np.add.at(delta, places + length, -1)
                removed = np.cumsum(delta[:-1]) > 0
                gone = np.bincount(words.text_index()[removed], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), join_words(data, words, ~removed),
                     pa.array(np.diff(words.first), pa.int64()), pa.array(gone, pa.int64())], [*others, "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without passages that occur elsewhere.

    Every word inside a window of ``length`` words (4 at least) is removed if the same
    words also start at another place, in any document or the same one; all occurrences
    go. Windows are judged on the input, not on what is left. ``text`` becomes the kept
    words joined by one space; ``n_words`` and ``n_removed`` count before and removed.

    Null and empty texts have no words and end as empty texts. Rows that repeat an id with
    another text are documents of their own; exact repeats of a row repeat each other.
    Existing columns named ``n_words`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "key", "found")
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    texts = keyed.select("key", "text")
    anchors = texts.mapInArrow(_anchors(length), "key long, at int, short long, ahead int, behind int")
    places = materialise(repeated_around(anchors, "short").groupBy("key").agg(F.collect_set("at").alias("anchors")), "places")
    discard()
    # With ``at`` last, its leading zeros and the next row's key compress as one.
    full = texts.join(places, "key").mapInArrow(_full_windows(length), "key long, full long, at int")
    found = materialise(full.withColumn("again", repeated("full")).where("again").groupBy("key").agg(F.collect_set("at").alias("found")), "found")
    discard(places)
    others = [c for c in docs.columns if c != "text"]
    schema = T.StructType(docs.select(*others).schema.fields).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return keyed.join(found, "key", "left").drop("key").mapInArrow(_remove(length, others), schema).select(*docs.columns, "n_words", "n_removed")
