"""Mixing sources to target weights, with exact word budgets and no text in any shuffle.

Every document gets a hash-random key. Per source, the key space is cut into ranges of a
few thousand documents; prefix sums over the ranges' word counts find the one range in
which the source's budget ends, and prefix sums inside it find the document. What remains
is one row per source - whole epochs, the key to stop at, and how much of that document
to take - which every document is compared with where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
_ROWS_PER_RANGE = 4096
_ADDED = ("size", "source_size", "target", "taken")


def _targets(sources: DataFrame, weights: tuple[int, ...], percent: int, most_epochs: int) -> DataFrame:
    """Split the total budget by weight; no source passes its cap, and others share its excess.

    With sources in order of cap per weight, the common level is the largest of those that
    result from capping ever more of them.
    """
    everything = Window.partitionBy()
    ordered = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1)) \
        .withColumn("cap", most_epochs * F.col("source_size").cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    level = (F.sum("source_size").over(everything) * (percent / 100)
             - F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")) \
        / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return ordered.withColumn("level", level).withColumn("level", F.max("level").over(everything)) \
        .withColumn("target", F.least("cap", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = 150,
                most_epochs: int = 2, seed: int = 11) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` for every row.

    ``size`` is the text's number of words, ``target`` its source's budget and ``taken``
    the words of this document that the mix uses, repeats included. Sources in code-point
    order (null last) weigh ``weights``, repeating; together they get ``percent`` % of all
    words, none more than ``most_epochs`` times its own size. Whole epochs come first;
    the last, partial one ends inside the document where the budget does.

    Null and empty texts have size 0 and nothing taken. The order depends on id, text and
    ``seed`` alone, so reruns agree. Repeated rows share a key; if the budget ends among
    them, each gives an equal part, rounded down. Existing columns with one of the four
    names are replaced.
    """
    docs = docs.drop(*_ADDED, "_key")
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialise(docs.select("source", key.alias("key"), size.alias("size")), "sizes")
    sources = materialise(_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights, percent, most_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .withColumn("ranges", F.ceil(F.col("rows") / _ROWS_PER_RANGE)).drop("cap", "level", "weight", "rows"), "sources")

    same_source = sized.source.eqNullSafe(sources.source)
    ranged = sized.join(sources, same_source).select(
        "rank", "rest", "key", "size",
        F.shiftright(F.shiftrightunsigned("key", 33) * F.col("ranges"), 31).alias("range"))
    # Ascending ranges of the unsigned key; inside one, keys compare without their sign too.
    before = F.coalesce(F.sum("words").over(Window.partitionBy("rank").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_range = ranged.groupBy("rank", "range").agg(F.sum("size").alias("words")).withColumn("before", before) \
        .join(sources.select("rank", "rest"), "rank").where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
    order = F.shiftrightunsigned("key", 1)
    inside = ranged.drop("rest").join(last_range.drop("words"), ["rank", "range"]) \
        .groupBy("rank", "before", "rest", order.alias("stop")).agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    so_far = F.col("before") + F.coalesce(F.sum("words").over(
        Window.partitionBy("rank").orderBy("stop").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stops = inside.withColumn("so_far", so_far).where((F.col("so_far") < F.col("rest")) & (F.col("rest") <= F.col("so_far") + F.col("words"))) \
        .select("rank", "stop", F.floor((F.col("rest") - F.col("so_far")) / F.col("copies")).alias("part"))
    plan = materialise(sources.join(stops, "rank", "left").select(
        F.col("source").alias("_source"), "source_size", "target", "epochs", "stop", "part"), "mix")

    at = F.shiftrightunsigned("_key", 1)
    extra = F.when(at < F.col("stop"), F.col("size")).when(at == F.col("stop"), F.least("size", "part")).otherwise(0)
    return docs.withColumn("_key", key).withColumn("size", size).join(plan, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("long")).select(*docs.columns, *_ADDED)


def take_mixed(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as it is taken, the last copy cut after its last word.

    Takes the result of ``mix_sources`` and returns its columns without the added ones.
    """
    turn = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    left = F.col("taken") - (F.col("_turn") - 1) * F.col("size")
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")).otherwise(F.col("text"))
    return mixed.where("taken > 0").withColumn("_turn", turn).withColumn("text", text).drop(*_ADDED, "_turn")
