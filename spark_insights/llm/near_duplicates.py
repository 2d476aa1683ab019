"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document is the set of its distinct word shingles. Its sketch has one coordinate per
bin: in each round every shingle is hashed to a bin and a value, and a bin keeps the
smallest value of the earliest round that reached it. The last rounds offer every shingle
to one fixed bin each, so all bins fill; two sketches agree in a coordinate with a
probability equal to the sets' Jaccard similarity, and agreements concentrate as if the
coordinates were independent samples without replacement.

Documents that share a band of coordinates are candidates. Only connectivity matters, so
candidates first meet one member of their band, then a random one, and only those still
apart meet each other; every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.llm.graph import components
from spark_insights.llm.storage import materialise
from spark_insights.llm.words import find_words, mix, slices, span_hashes, text_bytes

BINS = 128
#: Numbers of 64 parities each that go with a shingle set.
PARITIES = 8


def band_count(percent: int) -> int:
    """The fewest bands of which similar enough sets share one, but for one pair in ten million."""
    for width in (4, 2, 1):
        if (1 - (percent / 100) ** width) ** (BINS // width) <= 1e-7:
            return BINS // width
    raise ValueError(f"sketches of {BINS} coordinates can't find sets that are only {percent} % similar")


def least_equal_bits(percent: int) -> int:
    """Fewer equal sketch bits than this rule a link out.

    Sketches keep one bit per bin; unrelated bits agree half the time. Sets at 0.8 agree in
    115 bits on average, with a deviation of 3.4; the bound lies 6.8 deviations lower.
    """
    equal = (1 + percent / 100) / 2
    return int(BINS * equal - 6.8 * (BINS * equal * (1 - equal)) ** 0.5)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as ascending 52-bit numbers, and each text's first one.

    A text with fewer words than a shingle has one shingle, its whole sequence; a text
    without words has none.
    """
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    codes, text = span_hashes(data, found.starts, found.ends, fold_case=True), found.text_index()
    left = found.first[1:][text] - np.arange(len(codes))
    width = np.minimum(left, words)
    shingle = np.zeros(len(codes), np.uint64)
    for i in range(words):
        at = np.minimum(np.arange(len(codes)) + i, max(len(codes) - 1, 0))
        shingle = np.where(i < width, mix(shingle * np.uint64(31) + codes[at] + np.uint64(i + 1)), shingle)
    whole = np.arange(len(codes)) == found.first[:-1][text]
    use = (left >= words) | whole
    keys = np.unique((text[use].astype(np.uint64) << np.uint64(52)) | (shingle[use] >> np.uint64(12)))
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), first


def sketch(shingles: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates per text; texts without shingles keep the maximum."""
    empty = np.uint64(2**64 - 1)
    out = np.full((len(first) - 1) * bins, empty)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    value_bits, bin_shift = np.uint64((1 << 48) - 1), np.uint64(64 - (bins - 1).bit_length())
    for turn in range(2 * bins):
        x = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        own = (x >> bin_shift).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, text * bins + own, np.uint64(turn << 48) | (x & value_bits))
        open_texts = (out.reshape(-1, bins) == empty).any(axis=1)
        more = open_texts[text]
        shingles, text = shingles[more], text[more]
        if not len(text):
            break
    return out.reshape(-1, bins)


def parities(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, whether each of ``64 * PARITIES`` hash buckets holds an odd number of shingles.

    A bucket whose parity differs between two texts holds at least one shingle that only
    one of them has, so the number of such buckets never exceeds that of these shingles.
    """
    size = 64 * PARITIES
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bucket = (mix(shingles + np.uint64(0x3D)) % np.uint64(size)).astype(np.int64)
    odd = np.bincount(text * size + bucket, minlength=(len(first) - 1) * size) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sketches(words: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, first = shingle_sets(part.column("text"), words)
                rows = sketch(shingles, first)
                count = np.diff(first)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(seed)))])
                        for seed in (0x51, 0xA7)]
                odd = np.arange(BINS // bands, dtype=np.uint64) * np.uint64(2) + np.uint64(0x9E3779B1)
                band = mix((mix(rows).reshape(len(count), bands, -1) * odd).sum(axis=2)
                           + np.arange(bands, dtype=np.uint64))
                bits = np.packbits((mix(rows) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(count, pa.int64()),
                    *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                    pa.FixedSizeListArray.from_arrays(band.view(np.int64).ravel(), bands).cast(pa.list_(pa.int64())),
                    pa.array(bits[:, 0]), pa.array(bits[:, 1])],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "bits_a", "bits_b"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, first = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), shingles.view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(parities(shingles, first), PARITIES).cast(pa.list_(pa.int64()))],
                    ["id", "shingles", "parities"])
    return run


def _alike(a: str, b: str, percent: int) -> F.Column:
    unequal = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in ("bits_a", "bits_b"))
    return unequal <= BINS - least_equal_bits(percent)


def _across(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of differently labelled documents that can still be similar enough.

    With every set's shingles in one order, rarest first, similar sets must share one of
    their first few: as many as may be missing from the other set, and one more. Texts
    that have only a common line or template in common don't, so they never meet. Of those
    that meet, pairs whose parities prove too many unshared shingles go at once.
    """
    docs = apart.select("id", "label", "bits_a", "bits_b").distinct()
    rows = materialise(docs.join(sets, "id").select("id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")), "shingles")
    rarity = rows.groupBy("shingle").agg(F.count("*").alias("found"), F.min("label").alias("low"), F.max("label").alias("high"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("found", "shingle"))
    first = rows.join(rarity, "shingle").withColumn("place", place) \
        .where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("low") < F.col("high"))) \
        .select("id", "n", "shingle").join(docs, "id").join(sets.select("id", "parities"), "id")
    first = materialise(first.select("shingle", F.struct("id", "label", "n", "bits_a", "bits_b", "parities").alias("x")), "rarest")
    other = first.select("shingle", F.col("x").alias("y"))
    near_size = (100 * F.col("x.n") >= percent * F.col("y.n")) & (100 * F.col("y.n") >= percent * F.col("x.n"))
    unshared = sum(F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(PARITIES))
    few_unshared = (100 + percent) * unshared <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
    return first.join(other, (first.shingle == other.shingle) & (F.col("x.label") < F.col("y.label")) & near_size & _alike("x", "y", percent) & few_unshared) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets are at least ``percent`` % similar.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is the row's own id).
    Words are separated by white space and compared without regard to the case of A-Z.

    Null or empty texts have no shingles and link to nothing. A row with a null id links
    to nothing and is kept. Rows that repeat an id count as one document, linked by any of
    its texts. Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = materialise(docs.mapInArrow(
        _sketches(words, band_count(percent)), "id long, n_shingles long, set_a long, set_b long, bands array<long>, bits_a long, bits_b long"),
        "sketches")
    classes = materialise(
        sketches.where("id is not null and n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"),
             F.first("bits_a").alias("bits_a"), F.first("bits_b").alias("bits_b")), "classes")
    banded = classes.select("id", "bits_a", "bits_b", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")) \
        .where("low < high").select("band")
    members = materialise(banded.join(shared, "band"), "banded")
    sets = materialise(
        docs.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_sets(words), "id long, shingles array<long>, parities array<long>")
        .distinct().join(classes.select("id", "n_shingles"), "id")
        .where(F.size("shingles") == F.col("n_shingles")).select("id", "shingles", "parities"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a") \
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - shared
        return materialise(both.where(100 * shared >= percent * union).select("a", "b"), "confirmed")

    def apart(links: DataFrame | None) -> DataFrame:
        """Members of bands that confirmed links have not yet joined into one component."""
        labelled = members.withColumn("label", F.col("id")) if links is None else members.join(
            components(links).withColumnsRenamed({"node": "id", "component": "label"}), "id", "left") \
            .withColumn("label", F.coalesce("label", "id"))
        still = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
            .where("low < high").select("band")
        return labelled.join(still, "band")

    def with_heads(rows: DataFrame, order: F.Column) -> DataFrame:
        heads = rows.groupBy("band").agg(F.min_by(F.struct("id", "label", "bits_a", "bits_b"), order).alias("head"))
        rows = rows.select("band", F.struct("id", "label", "bits_a", "bits_b").alias("own"))
        return rows.join(heads, "band").where((F.col("own.label") != F.col("head.label")) & _alike("own", "head", percent)) \
            .select(F.col("own.id").alias("a"), F.col("head.id").alias("b"))

    links = confirmed(with_heads(apart(None), F.col("id")).groupBy("a").agg(F.min("b").alias("b")))
    links = links.unionByName(confirmed(with_heads(apart(links), F.xxhash64("band", "id")).distinct()))
    links = links.unionByName(confirmed(_across(apart(links), sets, percent)))

    same_id = sketches.where("id is not null and n_shingles > 0").join(
        classes.select("set_a", "set_b", "n_shingles", F.col("id").alias("class_id")), ["set_a", "set_b", "n_shingles"])
    component = components(links.unionByName(same_id.select(F.col("id").alias("a"), F.col("class_id").alias("b")).where("a != b")))
    return sketches.select("id", "n_shingles").join(component.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
