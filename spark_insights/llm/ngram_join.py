"""Documents linked by the Jaccard similarity of their word n-grams: an exact grouped prefix join.

With all n-grams in one order, rarest first, two similar sets must share one of their first
few, their prefixes. Documents with equal sets count once, and those with equal size, number
of n-grams of their own and shared part of the prefix form one group. Groups that share a
prefix n-gram are compared by what these three rule out; only the rest is expanded to its
members, whose full sets then decide.

Most documents resemble no other. Counting a fixed part of the n-grams over all documents
proves that for most of them, and counting all n-grams of the rest for nearly all others, so
that few full sets are ever joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.llm.graph import components
from spark_insights.llm.near_duplicates import PARITIES, parities
from spark_insights.llm.storage import discard, materialise
from spark_insights.llm.words import find_words, mix, slices, span_hashes, text_bytes

#: One n-gram in so many is counted to prove documents unlike all others.
COUNTED = 2


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text as ascending 52-bit numbers, and each text's first one.

    A text with fewer words has one n-gram, its whole sequence; one without words has none.
    """
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    codes, text = span_hashes(data, found.starts, found.ends, fold_case=True), found.text_index()
    left = found.first[1:][text] - np.arange(len(codes))
    gram = np.zeros(len(codes), np.uint64)
    for i in range(words):
        gram[:len(codes) - i] += np.where(left[:len(codes) - i] > i, mix(codes[i:] + np.uint64(i + 1)), np.uint64(0))
    use = (left >= words) | (np.arange(len(codes)) == found.first[:-1][text])
    keys = np.sort((text[use].astype(np.uint64) << np.uint64(52)) | (mix(gram[use]) >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), first


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values.view(np.int64))


def _sets(words: int, whole: bool):
    """Per text the set's size and 64-bit name, with the counted part of its n-grams or all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = ngram_sets(part.column("text"), words)
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(0x5E7)))])
                name = mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))
                columns = [part.column("id"), pa.array(np.diff(first), pa.int64()), pa.array(name.view(np.int64))]
                if whole:
                    odd = pa.FixedSizeListArray.from_arrays(parities(grams, first), PARITIES).cast(pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*columns, _lists(grams, first), odd], ["id", "n", "name", "grams", "parities"])
                else:
                    counted = grams % np.uint64(COUNTED) == 0
                    before = np.concatenate([[0], np.cumsum(counted)])
                    yield pa.RecordBatch.from_arrays([*columns, _lists(grams[counted], before[first])], ["id", "n", "name", "grams"])
    return run


def _prefix(n: F.Column, percent: int) -> F.Column:
    """So many n-grams that a similar set can't lack them all."""
    return n - F.ceil(n * percent / 100) + 1


def _few_unshared(unshared: F.Column, n: F.Column, percent: int) -> F.Column:
    """Whether two sets of ``n`` n-grams in total may have so many that only one of them holds."""
    return (100 + percent) * unshared <= (100 - percent) * n


def _own(counted: DataFrame) -> DataFrame:
    """How many of the listed n-grams of each set no other set holds.

    Most n-grams are rare, so they are dealt before they are counted: counts of each task's
    own rows would merge few of them and make every row larger.
    """
    owners = counted.select("name", F.explode("grams").alias("gram")).repartition("gram").groupBy("gram").agg(F.min("name").alias("name"), F.max("name").alias("other"))
    return owners.where("name = other").groupBy("name").agg(F.count("*").alias("own"))


def _candidates(names: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """Sets that may resemble another one: too few n-grams are known to be theirs alone."""
    return names.join(own, "name", "left").withColumn("own", F.coalesce("own", F.lit(0))).where(F.col("own") < _prefix(F.col("n"), percent))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's group, with what its members have in common: ``n``, ``own`` and ``prefix``.

    ``own`` counts n-grams that no other set holds. They come first in every prefix but
    match nothing, so ``prefix`` lists only the shared ones after them.
    """
    rows = sets.select("name", "n", F.explode("grams").alias("gram"))
    shared = rows.join(rows.groupBy("gram").agg(F.count("*").alias("found")).where("found > 1"), "gram")
    by_set = Window.partitionBy("name")
    placed = shared.select("name", "n", "gram", F.row_number().over(by_set.orderBy("found", "gram")).alias("place"),
                           (F.col("n") - F.count("*").over(by_set)).alias("own"))
    prefixes = placed.where(F.col("place") + F.col("own") <= _prefix(F.col("n"), percent)) \
        .groupBy("name", "n", "own").agg(F.array_sort(F.collect_list("gram")).alias("prefix"))
    return prefixes.select("name", F.xxhash64("n", "own", "prefix").alias("group"), "n", "own", "prefix")


def _may_match(x: str, y: str, percent: int) -> F.Column:
    """Whether the sizes and own n-grams of two groups leave room for a link."""
    unshared = F.greatest(F.col(f"{x}.own") + F.col(f"{y}.own"), F.abs(F.col(f"{x}.n") - F.col(f"{y}.n")))
    return _few_unshared(unshared, F.col(f"{x}.n") + F.col(f"{y}.n"), percent)


def _near_centre(members: DataFrame, percent: int) -> DataFrame:
    """One or two pairs ``(a, b)`` per set: with one of its own group, and of the group most like a common original.

    That is, among groups with a prefix n-gram in common, the one with the fewest n-grams of
    its own. Most copies of a text link to it, which leaves few pairs to compare later.
    """
    groups = members.groupBy("group").agg(F.min("name").alias("first"), F.first("n").alias("n"), F.first("own").alias("own"), F.first("prefix").alias("prefix"))
    posted = groups.select(F.explode("prefix").alias("gram"), F.struct("own", "group", "n", "first").alias("x"))
    centres = posted.groupBy("gram").agg(F.min("x").alias("y"))
    chosen = posted.join(centres, "gram").where((F.col("x.group") != F.col("y.group")) & _may_match("x", "y", percent)) \
        .groupBy("x.group").agg(F.min("y").alias("y")).select("group", F.col("y.first").alias("b"))
    heads = groups.select("group", F.col("first").alias("b")).unionByName(chosen)
    return members.select("group", F.col("name").alias("a")).join(heads, "group").where("a != b").select("a", "b")


def _across(members: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of differently labelled sets that may still be similar enough.

    Groups, here of one label each, are paired first: by sizes, own n-grams, and the parities
    in which all members agree. Members then need parities of their own that leave room.
    """
    parity = [F.col("parities")[i] for i in range(PARITIES)]
    groups = members.groupBy("group", "label").agg(
        F.first("n").alias("n"), F.first("own").alias("own"), F.first("prefix").alias("prefix"),
        F.array(*map(F.bit_and, parity)).alias("all"), F.array(*map(F.bit_or, parity)).alias("any"))
    posted = groups.select(F.explode("prefix").alias("gram"), F.struct("label", "group", "n", "own", "all", "any").alias("x"))
    apart = posted.groupBy("gram").agg(F.min("x.label").alias("low"), F.max("x.label").alias("high")).where("low < high").select("gram")
    posted = materialise(posted.join(apart, "gram"), "posted-groups")

    def differ(x_all: str, x_any: str, y_all: str, y_any: str) -> F.Column:
        """Parities that are sure to differ, where ``all`` or none (not ``any``) of a side's members have them."""
        sides = [[F.col(a)[i].bitwiseAND(F.bitwise_not(F.col(b)[i])) for i in range(PARITIES)] for a, b in ((x_all, y_any), (y_all, x_any))]
        return sum(F.bit_count(a.bitwiseOR(b)) for a, b in zip(*sides, strict=True))

    close = _may_match("x", "y", percent) & _few_unshared(differ("x.all", "x.any", "y.all", "y.any"), F.col("x.n") + F.col("y.n"), percent)
    pairs = posted.join(posted.select("gram", F.col("x").alias("y")), "gram").where((F.col("x.label") < F.col("y.label")) & close) \
        .select("x", "y").distinct()
    sides = [members.select(F.struct("label", "group").alias(s), F.struct("name", "n", "parities").alias(f"of_{s}")) for s in ("x", "y")]
    pairs = pairs.select(F.struct("x.label", "x.group").alias("x"), F.struct("y.label", "y.group").alias("y"), F.col("y").alias("to"))
    one = pairs.join(sides[0], "x").where(
        _few_unshared(differ("of_x.parities", "of_x.parities", "to.all", "to.any"), F.col("of_x.n") + F.col("to.n"), percent)).select("y", "of_x")
    unshared = differ("of_x.parities", "of_x.parities", "of_y.parities", "of_y.parities")
    return one.join(sides[1], "y").where(_few_unshared(unshared, F.col("of_x.n") + F.col("of_y.n"), percent)) \
        .select(F.col("of_x.name").alias("a"), F.col("of_y.name").alias("b"))


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """Components of documents whose word n-gram sets are at least ``percent`` % similar.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id`` (the smallest id that links lead to, its own included). Words are
    separated by white space and compared without regard to the case of A-Z.

    Null or empty texts have empty sets and link to nothing, and neither do rows with a null
    id. Rows that repeat an id count as one document, linked by any of its texts. Other
    columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = materialise(docs.mapInArrow(_sets(words, False), "id long, n long, name long, grams array<long>"), "counted-ngrams")
    filled = counted.where("n > 0 and id is not null")
    names = materialise(filled.groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n")), "set-names")
    chosen = materialise(_candidates(names, _own(filled), percent), "candidates")
    whole = docs.join(chosen.select("id"), "id", "left_semi").mapInArrow(
        _sets(words, True), "id long, n long, name long, grams array<long>, parities array<long>")
    likely = materialise(whole.join(chosen.select("id", "name"), ["id", "name"]), "likely-sets")
    others = likely.select("name", F.filter("grams", lambda gram: gram % COUNTED != 0).alias("grams"))
    own = _own(others).unionByName(chosen.select("name", "own")).groupBy("name").agg(F.sum("own").alias("own"))
    left = _candidates(chosen.drop("own"), own, percent).select("name")
    sets = materialise(likely.join(left, "name", "left_semi").dropDuplicates(["name"]), "ngram-sets")
    discard(likely)
    members = materialise(_groups(sets, percent).join(sets.select("name", "parities"), "name"), "group-members")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("name").alias("a"), F.col("grams").alias("of_a")), "a") \
            .join(sets.select(F.col("name").alias("b"), F.col("grams").alias("of_b")), "b")
        common = F.size(F.array_intersect("of_a", "of_b"))
        return materialise(both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), "ngram-links")

    links = confirmed(_near_centre(members, percent))
    labels = components(links).select(F.col("node").alias("name"), F.col("component").alias("label"))
    labelled = materialise(members.join(labels, "name", "left").withColumn("label", F.coalesce("label", "name")), "labelled-members")
    links = links.unionByName(confirmed(_across(labelled, percent)))

    same_id = filled.groupBy("id").agg(F.min("name").alias("a"), F.max("name").alias("high")).where("a < high").select("id", "a") \
        .join(filled.select("id", F.col("name").alias("b")), "id").select("a", "b")
    found = components(links.unionByName(same_id)).withColumnRenamed("node", "name").join(names, "name")
    lowest = found.select("name", F.col("component")).join(found.groupBy("component").agg(F.min("id").alias("low")), "component").select("name", "low")
    linked = names.join(lowest, "name", "left").select("name", F.coalesce("low", "id").alias("low"))
    own = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("low")).otherwise(F.col("id"))
    result = materialise(counted.select("id", "n", "name").join(linked, "name", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), own.alias("component_id")), "ngram-components")
    discard(counted, names, chosen, sets, members, labelled)
    return result
