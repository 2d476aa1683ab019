"""Removal of long repeated byte strings, found with merged Burrows-Wheeler transforms.

Each text is cut into overlapping pieces around sampled anchors, so that equal strings
always lie in pieces with equal anchors. Only pieces whose anchor occurs again, with the
same text before or after it, are looked at, and equal pieces count once. Anchors with very
many different pieces, as at the edges of a common passage, have them cut into shorter ones
that share more than the anchor. The different pieces of an anchor go into shards;
each shard's suffixes are sorted once, and the shards' transforms are merged by refining
their interleave character by character. After as many steps as the strings are long,
the suffixes that never separated are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_insights.llm.repeated_passages import repeated_around
from spark_insights.llm.storage import discard, materialise
from spark_insights.llm.words import byte_windows, slices, text_bytes

_SHARD_BYTES = 1 << 18
#: Groups of more different pieces than this are split.
_GROUP_PIECES = 1024
_KEY = "struct<doc: long, text: long>"


def _slide_min(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _cuts(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share an anchor: text, first start, number, place and three hashes.

    The anchor of a window is its quarter-length string with the smallest hash. At least half
    of a window's other bytes lie on one side of it, so equal windows also have equal strings
    that reach so far ahead of the anchor, or so far behind it. The last two hashes are of
    these strings; 0 stands for one that the text has no room for. The place counts from the
    first start that a window with this anchor can have.
    """
    data, offsets = text_bytes(texts)
    quarter, bits = length // 4, np.uint64(max(len(data), 1).bit_length())
    hashes = byte_windows(data, quarter)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 3
    best = _slide_min(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64), length - quarter + 1)
    text = np.searchsorted(offsets, np.arange(len(best)), "right") - 1
    inside = np.arange(len(best)) + length <= offsets[text + 1]
    new = np.ones(len(best), bool)
    new[1:] = (best[1:] != best[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    at = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.append(new[1:], True) | ~np.append(inside[1:], False))
    ends = ends[inside[ends]]
    anchor = (best[at] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    side = -(-(length - quarter) // 2)
    longer = byte_windows(data, quarter + side)
    ahead = np.where(anchor + quarter + side <= offsets[text[at] + 1], longer[np.minimum(anchor, len(longer) - 1)], np.uint64(0))
    behind = np.where(anchor - side >= offsets[text[at]], longer[np.maximum(anchor - side, 0)], np.uint64(0))
    return text[at], at - offsets[text[at]], ends - at + 1, at - anchor + length - quarter, hashes[anchor], ahead, behind


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                text, at, n, place, anchor, *sides = _cuts(part.column("text"), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int16)), pa.array(place.astype(np.int16)), pa.array(anchor.view(np.int64)),
                     *(pa.array((c >> np.uint64(32)).astype(np.uint32).view(np.int32)) for c in sides)],
                    ["id", "at", "n", "place", "anchor", "ahead", "behind"])
    return run


def _cut(texts: DataFrame, cuts: DataFrame, length: int) -> DataFrame:
    """The pieces of ``texts`` that ``cuts`` name by ``id``, with their bytes and a hash of these."""
    by_text = cuts.groupBy("id").agg(F.collect_set(F.struct("at", "n", "place", "anchor")).alias("cuts"))
    piece = F.substring(F.col("text").cast("binary"), F.col("c.at") + 1, F.col("c.n") + length - 1)
    return texts.join(by_text, "id").select("id", "key", "text", F.explode("cuts").alias("c")) \
        .select("id", "key", "c.*", piece.alias("piece")).withColumn("code", F.xxhash64("piece"))


def sort_out_copies(pieces: DataFrame) -> DataFrame:
    """Pieces that equal an earlier one (``copy``), and first ones whose anchor has different pieces."""
    anchor, place = Window.partitionBy("anchor"), F.struct("key", "at")
    return pieces.repartition("anchor").withColumn("copy", place != F.min(place).over(Window.partitionBy("anchor", "code"))) \
        .withColumn("several", F.min("code").over(anchor) != F.max("code").over(anchor)).where("copy or several").drop("several")


def _split(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Cut pieces into parts of up to ``width`` windows, grouped by the bytes that all windows of a part share.

    Parts begin at multiples of ``width`` from the first place, so equal windows always
    lie in parts of one group. In parts of one window, the shared bytes are the window.
    """
    part = F.explode(F.sequence(F.floor(F.col("place") / width), F.floor((F.col("place") + F.col("n") - 1) / width))).alias("part")
    begin = F.greatest(F.col("place").cast("long"), F.col("part") * width)
    rows = pieces.select("*", part).withColumn("begin", begin).withColumn("skip", (F.col("begin") - F.col("place")).cast("int")) \
        .withColumn("size", (F.least(F.col("place") + F.col("n"), (F.col("part") + 1) * width) - F.col("begin")).cast("int"))
    shared = F.substring(F.col("piece"), ((F.col("part") + 1) * width - F.col("place")).cast("int"), F.lit(length - width + 1))
    return rows.select("key", (F.col("at") + F.col("skip")).alias("at"), F.col("size").cast("short").alias("n"), F.col("begin").cast("short").alias("place"),
                       F.xxhash64("anchor", "part", shared).alias("anchor"), F.substring(F.col("piece"), F.col("skip") + 1, F.col("size") + length - 1).alias("piece")) \
        .withColumn("code", F.xxhash64("piece"))


def group_pieces(pieces: DataFrame, length: int) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Pieces that equal an earlier one, and groups of at most ``_GROUP_PIECES`` different ones.

    Larger groups are split, into parts half as long each time. Also returns the tables
    written for this, to discard once both results are used.
    """
    copies, groups, written, width = [], [], [], length - length // 4 + 1
    while True:
        firsts = materialise(pieces.groupBy("anchor", "code").agg(F.min(F.struct("key", "at", "n", "place", "piece")).alias("first"))
                             .select("anchor", "code", "first.*"), "firsts")
        places = firsts.select("anchor", "code", F.struct("key", "at").alias("first"))
        copies.append(pieces.drop("piece").join(places, ["anchor", "code"]).where(F.struct("key", "at") != F.col("first")).select("key", "at", "n"))
        several = materialise(firsts.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1"), "several")
        groups.append(firsts.join(several.where(F.col("_n") <= _GROUP_PIECES).drop("_n"), "anchor").select("anchor", "piece", "key", "at"))
        written += [firsts, several]
        large = several.where(F.col("_n") > _GROUP_PIECES).drop("_n")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, copies), reduce(DataFrame.unionByName, groups), written
        width = -(-width // 2)
        pieces = materialise(_split(firsts.join(large, "anchor"), length, width), "parts")
        written.append(pieces)


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """Suffix order of ``data`` by doubling ranks; each 0 byte ends a piece and is smaller than later ones."""
    rank = data.astype(np.int64) + len(data)
    rank[data == 0] = np.arange((data == 0).sum())
    step = 1
    while True:
        pair = rank * (len(data) + 257 + rank.max()) + np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64)) if step < len(data) else rank
        order = np.argsort(pair, kind="stable")
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.append(False, np.diff(pair[order]) != 0))
        if rank[order[-1]] == len(data) - 1 or step >= len(data):
            return order
        step *= 2


def repeated_intervals(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' transforms for ``length`` characters.

    Returns each suffix's place in the shards' concatenation, in merged order, and whether
    it differs within ``length`` characters from the one before.
    """
    orders = [sort_suffixes(s) for s in shards]
    sizes = np.array([len(s) for s in shards])
    base = np.cumsum(sizes) - sizes
    before = np.concatenate([np.roll(s, 1)[o] for s, o in zip(shards, orders, strict=True)])
    # Sorting by lane takes linear time for numbers of up to 16 bits.
    lane, differs = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), sizes), np.zeros(sizes.sum(), bool)
    for _ in range(length):
        place = np.empty(len(lane), np.int64)
        place[np.argsort(lane, kind="stable")] = np.arange(len(lane))
        character, group = before[place], np.cumsum(differs)
        order = np.argsort(character, kind="stable")
        lane, character, group = lane[order], character[order], group[order]
        differs = np.append(False, (np.diff(character) != 0) | (np.diff(group) != 0))
    place = np.empty(len(lane), np.int64)
    place[np.argsort(lane, kind="stable")] = np.arange(len(lane))
    return (np.concatenate(orders) + np.repeat(base, sizes))[place], differs


def _later_copies(length: int):
    """For the pieces of one bucket of anchors: starts whose string begins earlier elsewhere."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["anchor", "doc", "at"], ignore_index=True)
        # UTF-8 never uses the byte 0xFF, so adding 1 frees 0 to end pieces.
        raw = [np.append(np.frombuffer(p, np.uint8) + np.uint8(1), np.uint8(0)) for p in pieces["piece"]]
        sizes = np.array([len(r) for r in raw])
        owner, data = np.repeat(np.arange(len(raw)), sizes), np.concatenate(raw)
        first = np.cumsum(sizes) - sizes
        cuts = np.flatnonzero(np.diff(np.append(-1, np.cumsum(sizes) // _SHARD_BYTES)))
        shards = np.split(data, first[cuts[cuts > 0]])
        place, differs = repeated_intervals([s for s in shards if len(s)], length)
        group, piece = np.cumsum(differs), owner[place]
        start = place - first[piece]
        whole = start + length < sizes[piece]
        group, piece, start = group[whole], piece[whole], start[whole]
        order = np.lexsort((pieces["at"].to_numpy()[piece] + start, pieces["doc"].to_numpy()[piece], group))
        later = np.append(False, np.diff(group[order]) == 0)
        piece, start = piece[order][later], start[order][later]
        return pd.DataFrame({"key": pieces["key"].to_numpy()[piece], "at": (pieces["at"].to_numpy()[piece] + start).astype(np.int32), "n": np.int16(1)})
    return run


def _remove(length: int, others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                data, offsets = text_bytes(part.column("text"))
                found = part.column("found")
                text = np.repeat(np.arange(len(found)), np.nan_to_num(found.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                at = found.flatten().field("at").to_numpy() + offsets[text]
                delta = np.zeros(len(data) + 1, np.int32)
                np.add.at(delta, at, 1)
                np.add.at(delta, at + found.flatten().field("n").to_numpy() + length - 1, -1)
                gone = np.cumsum(delta[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = offsets[:-1][offsets[:-1] < offsets[1:]]
                begins[heads] = gone[heads]
                removed, spans, kept = (np.append(0, np.cumsum(x))[offsets] for x in (gone, begins, ~gone))
                left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), left.cast(pa.binary()), *(pa.array(x, pa.int64()) for x in (np.diff(offsets), np.diff(removed), np.diff(spans)))],
                    [*others, "kept", "n_bytes", "n_removed", "n_spans"])
    return run


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with the bytes left after removing strings of ``length`` bytes that start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one; the
    first occurrence stays. Matches may overlap, never cross documents, and are judged on
    the input. ``text`` gives way to ``kept`` (binary, as cuts may split characters),
    ``n_bytes`` before, ``n_removed`` and ``n_spans`` (runs removed).

    Null and empty texts have no bytes. A null id counts as the smallest. Rows that repeat
    an id with other texts are ordered by a hash of the text; exact repeats of a row count
    as one document and are cut alike. Existing columns with these names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "key", "found")
    keyed = docs.withColumn("key", F.struct(F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("text")))
    texts = keyed.select(F.xxhash64("key").alias("id"), "key", "text")
    anchors = texts.select("id", "text").mapInArrow(_anchors(length), "id long, at int, n short, place short, anchor long, ahead int, behind int")
    shared = materialise(repeated_around(anchors, "anchor").select("id", "at", "n", "place", "anchor"), "shared")
    discard()
    # Most pieces are copies, which their hashes tell; only the bytes of the others are kept.
    sorted_out = materialise(sort_out_copies(_cut(texts, shared, length).drop("piece")), "places")
    discard(shared)
    pieces = materialise(_cut(texts, sorted_out.where("not copy"), length).drop("id"), "pieces")
    discard()
    copies, apart, written = group_pieces(pieces, length)
    copies = copies.unionByName(sorted_out.where("copy").select("key", "at", "n"))
    # Buckets are small but take long to sort, so tasks must not be merged by their size in bytes.
    buckets = apart.count() // 4096 + 1
    later = apart.withColumn("doc", F.col("key.doc")).withColumn("bucket", F.pmod("anchor", F.lit(buckets))) \
        .withColumn("key", F.to_json("key")).repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_later_copies(length), "key string, at int, n short") \
        .withColumn("key", F.from_json("key", _KEY))
    found = materialise(copies.unionByName(later).groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("found")), "found")
    discard(sorted_out, pieces, *written)
    others = [c for c in docs.columns if c != "text"]
    schema = T.StructType(docs.select(*others).schema.fields).add("kept", "binary")
    for c in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(c, "long")
    return keyed.join(found, "key", "left").drop("key").mapInArrow(_remove(length, others), schema)
