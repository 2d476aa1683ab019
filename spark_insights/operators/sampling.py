"""Seeded sampling, balancing, splits and folds without a global sort.

Every row gets a repeatable draw ``u`` (see ``uniform_hash``). Exact "the k smallest
draws per class" selections use a ranged row number: rows are bucketed by the high
bits of ``u``, the small table of bucket counts gives each bucket's offset, and the row
number is computed inside buckets only. No window ever holds a whole class, so a class
with a third of all rows is still spread over thousands of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.functions import uniform_hash

U_BITS = 52
BUCKET_BITS = 14


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null, so a null class or stratum keeps its rows."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__nk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__nk_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"__nk_{k}" for k in keys])


def with_draw(df: DataFrame, key: str | Sequence[str], seed: int, name: str = "u") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(name, uniform_hash(seed, *keys))


def ranked_draws(df: DataFrame, by: Sequence[str], u: str, tiebreak: Sequence[str],
                 rank_col: str = "draw_rank") -> DataFrame:
    """Row number (from 1) of each row within its ``by`` group, ordered by ``u`` then ``tiebreak``.

    Computed as bucket offset plus a row number within the bucket; the bucket count
    table has at most ``2^BUCKET_BITS`` rows per group.
    """
    by = list(by)
    bucketed = df.withColumn("__b", F.shiftright(F.col(u), U_BITS - BUCKET_BITS))
    counts = bucketed.groupBy(*by, "__b").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "__b", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__off"))
    within = Window.partitionBy(*by, "__b").orderBy(F.col(u), *[F.col(c) for c in tiebreak])
    ranked = join_on_keys(bucketed, offsets, [*by, "__b"])
    return ranked.withColumn(rank_col, (F.col("__off") + F.row_number().over(within)).cast("bigint")) \
        .drop("__b", "__off")


def class_sizes(df: DataFrame, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("class_size"))


def undersample(df: DataFrame, key: str, target: str, seed: int, ratio: float = 1.0) -> DataFrame:
    """Keep ``floor(ratio * minority size)`` rows of every class, those with the smallest draws."""
    drawn = with_draw(df, key, seed, "__u")
    keep = class_sizes(df, target).select(F.floor(F.min("class_size") * F.lit(ratio))).scalar()
    ranked = ranked_draws(drawn, [target], "__u", [key], "__r")
    return ranked.where(F.col("__r") <= keep).drop("__u", "__r")


def oversample(df: DataFrame, key: str, target: str, seed: int) -> DataFrame:
    """All rows (``draw`` 0) plus draws with replacement from each smaller class up to the
    largest class size (``draw`` 1, 2, ...).

    Draw ``j`` of class ``c`` picks the row whose rank in ``c`` is
    ``hash(seed, c, j) mod size(c) + 1``; the draws are generated per class from a
    range and joined to the ranked rows, so no row list passes through the driver.
    """
    spark = df.sparkSession
    sizes = class_sizes(df, target).collect()  # one row per class: bounded
    largest = max((r["class_size"] for r in sizes), default=0)
    ranked = ranked_draws(with_draw(df, key, seed, "__u"), [target], "__u", [key], "__r")
    parts = []
    for r in sizes:
        need = largest - r["class_size"]
        if need <= 0:
            continue
        # The draw numbers of one class are a distributed range, never one task's list.
        parts.append(spark.range(1, need + 1).select(
            F.lit(r[target]).cast(df.schema[target].dataType).alias(target),
            F.lit(r["class_size"]).alias("class_size"),
            F.col("id").alias("draw")))
    original = df.withColumn("draw", F.lit(0))
    if not parts:
        return original
    draws = parts[0]
    for p in parts[1:]:
        draws = draws.unionByName(p)
    draws = draws.withColumn(
        "__r", (F.pmod(uniform_hash(f"{seed}:draw", target, "draw"), F.col("class_size")) + 1).cast("bigint"))
    picked = join_on_keys(draws, ranked, [target, "__r"]).drop("class_size")
    return original.unionByName(picked.select(*df.columns, F.col("draw").cast("int").alias("draw")))


def split(df: DataFrame, key: str, seed: int, test_size: float, stratify: str | None = None,
          name: str = "split") -> DataFrame:
    """Label rows 'test' (the first ``ceil(n * test_size)`` draws of each stratum) or 'train'."""
    by = [stratify] if stratify else []
    if not by:
        df = df.withColumn("__all", F.lit(0))
        by = ["__all"]
    ranked = ranked_draws(with_draw(df, key, seed, "__u"), by, "__u", [key], "__r")
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    out = join_on_keys(ranked, sizes, by).withColumn(
        name, F.when(F.col("__r") <= F.ceil(F.col("__n") * F.lit(test_size)), "test").otherwise("train"))
    return out.drop("__u", "__r", "__n", "__all")


def assign_folds(df: DataFrame, key: str, seed: int, k: int = 5, stratify: str | None = None,
                 name: str = "fold") -> DataFrame:
    """Shuffled folds 0..k-1 whose sizes differ by at most one (within each stratum)."""
    by = [stratify] if stratify else []
    if not by:
        df = df.withColumn("__all", F.lit(0))
        by = ["__all"]
    ranked = ranked_draws(with_draw(df, key, seed, "__u"), by, "__u", [key], "__r")
    return ranked.withColumn(name, ((F.col("__r") - 1) % k).cast("int")).drop("__u", "__r", "__all")


def sample_entities(df: DataFrame, entity: str, n: int, seed: int) -> DataFrame:
    """All rows of ``min(n, entities)`` entities with the smallest draws (a seeded, uniform choice)."""
    keys = df.select(entity).distinct()
    chosen = with_draw(keys, entity, seed, "__u").orderBy("__u", entity).limit(n).select(entity)
    return df.join(F.broadcast(chosen), entity, "left_semi")


def time_split(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], train: float = 0.8,
               name: str = "split") -> DataFrame:
    """Within each series, the first ``floor(n * train)`` rows are 'train', the rest 'test'."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    return df.withColumn(
        name, F.when(F.row_number().over(w) <= F.floor(n * F.lit(train)), "train").otherwise("test"))


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: those with the smallest draws."""
    ranked = ranked_draws(with_draw(df, key, seed, "__u"), [], "__u", [key], "__r")
    return ranked.where(F.col("__r") <= n).drop("__u", "__r")


def stratified_sample(df: DataFrame, key: str, strata: str, fraction: float, seed: int) -> DataFrame:
    """``round(fraction * size)`` rows (half up) of every stratum, by smallest seeded draws.

    Unlike ``DataFrame.sampleBy`` the size per stratum is exact, and the choice is the same
    on every run and any partitioning.
    """
    ranked = ranked_draws(with_draw(df, key, seed, "__u"), [strata], "__u", [key], "__r")
    sizes = df.groupBy(strata).agg(F.round(F.count(F.lit(1)) * F.lit(float(fraction))).alias("__keep"))
    return join_on_keys(ranked, sizes, [strata]).where(F.col("__r") <= F.col("__keep")) \
        .drop("__u", "__r", "__keep")
