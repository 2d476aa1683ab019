"""Descriptive statistics over long ``(measure, value)`` tables.

Statistics are computed for many measures at once: wide inputs are unpivoted to
``(measure, value)`` and aggregated with one ``groupBy("measure")``. Quantiles are
exact (linear interpolation between order statistics, as in most statistics
packages) but never hold a group's values in one task: distinct values are counted,
cut into ranges of about equal size, and ranked inside ranges with offsets from the
small table of range totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.operators.relational import broadcast_if_few, in_ranges


def long_measures(df: DataFrame, columns: dict[str, Column | str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` ({measure name: column}) into ``(measure, value double)`` rows."""
    pairs = [F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value")
                      if isinstance(c, str) else c.cast("double").alias("value"))
             for name, c in columns.items()]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("__m")).select(*keep, "__m.measure", "__m.value")


def value_ranks(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Distinct values per group with ``cnt``, cumulative counts ``before`` and ``upto``, and the group's ``total``.

    Rows with equal values collapse to one row first; a value's rows occupy the 0-based
    ranks ``before .. upto - 1`` of its group's sorted values.
    """
    by = list(by)
    if not by:
        return value_ranks(df.withColumn("__all", F.lit(0)), ["__all"], value).drop("__all")
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    counts = in_ranges(counts, [*by, value])
    totals = counts.groupBy(*by, "__range").agg(F.sum("cnt").alias("__t"))
    group = Window.partitionBy(*by)
    prior = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "__range", F.coalesce(F.sum("__t").over(prior), F.lit(0)).alias("__off"),
                            F.sum("__t").over(group).alias("total"))
    inside = Window.partitionBy(*by, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("__off") + F.sum("cnt").over(inside)
    return counts.join(offsets, [*by, "__range"], "inner") \
        .select(*by, value, "cnt", (upto - F.col("cnt")).alias("before"), upto.alias("upto"), "total")


def exact_quantiles(df: DataFrame, by: Sequence[str], qs: Sequence[float], value: str = "value",
                    names: Sequence[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles ``qs`` of ``value`` per group (nulls ignored)."""
    by = list(by)
    names = list(names or [f"q{int(q * 100)}" for q in qs])
    if not by:
        return exact_quantiles(df.withColumn("__all", F.lit(0)), ["__all"], qs, value, names).drop("__all")
    return ranked_quantiles(value_ranks(df, by, value), by, qs, value, names)


def ranked_quantiles(ranks: DataFrame, by: Sequence[str], qs: Sequence[float], value: str, names: Sequence[str]) -> DataFrame:
    """As ``exact_quantiles``, from the result of ``value_ranks``."""
    aggs = []
    for q, name in zip(qs, names):
        pos = (F.col("total") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("before") <= lo) & (lo < F.col("upto"))
        at_hi = (F.col("before") <= hi) & (hi < F.col("upto"))
        aggs += [F.max(F.when(at_lo, F.col(value))).alias(f"__lo_{name}"),
                 F.max(F.when(at_hi, F.col(value))).alias(f"__hi_{name}"),
                 F.max(pos - lo).alias(f"__f_{name}")]
    agg = ranks.groupBy(*by).agg(*aggs)
    return agg.select(*by, *[(F.col(f"__lo_{m}") + F.col(f"__f_{m}") * (F.col(f"__hi_{m}") - F.col(f"__lo_{m}")))
                             .alias(m) for m in names])


def describe(long_df: DataFrame, by: str = "measure") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group."""
    base = long_df.where(F.col("value").isNotNull()).groupBy(by).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long_df, [by], [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    return base.join(qs, by, "inner").select(by, "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def modes(long_df: DataFrame, by: str = "measure") -> DataFrame:
    """Every value tied for the highest count in its group."""
    counts = long_df.where(F.col("value").isNotNull()).groupBy(by, "value").agg(F.count(F.lit(1)).alias("count"))
    top = counts.groupBy(by).agg(F.max("count").alias("count"))
    return counts.join(top, [by, "count"], "left_semi").select(by, "value", "count")


def smallest_mode(long_df: DataFrame, by: str = "measure") -> DataFrame:
    """The smallest of the most frequent values per group, with its count."""
    counts = long_df.where(F.col("value").isNotNull()).groupBy(by, "value").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.groupBy(by).agg(
        F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("mode"),
        F.max("cnt").alias("mode_count"))


def central_tendency(long_df: DataFrame, by: str = "measure") -> DataFrame:
    base = long_df.groupBy(by).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd_pop"))
    med = exact_quantiles(long_df, [by], [0.5], names=["median"])
    return base.join(med, by, "inner").select(
        by, "mean", "median", F.when(F.col("mean") != 0, F.col("median") / F.col("mean")).alias("ratio"), "sd_pop")


def _box(long_df: DataFrame, k: float, by: str) -> DataFrame:
    """Quartiles, fences, counts outside and whisker ends, all from one table of distinct values."""
    ranks = value_ranks(long_df, [by])
    fences = broadcast_if_few(ranked_quantiles(ranks, [by], [0.25, 0.5, 0.75], "value", ["q1", "median", "q3"])
                              .withColumn("iqr", F.col("q3") - F.col("q1"))
                              .withColumn("lower", F.col("q1") - k * F.col("iqr"))
                              .withColumn("upper", F.col("q3") + k * F.col("iqr")))
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    agg = ranks.join(fences, by).groupBy(by).agg(
        F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("n_out"), F.sum("cnt").alias("__n"),
        F.min(F.when(~outside, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(~outside, F.col("value"))).alias("whisker_hi"))
    return agg.join(fences, by)


def iqr_outliers(long_df: DataFrame, k: float = 1.5, by: str = "measure") -> DataFrame:
    """Quartiles, fences at ``k * IQR``, values strictly outside, and the whisker ends."""
    return _box(long_df, k, by).select(
        by, "q1", "q3", "iqr", "lower", "upper", "n_out",
        (F.lit(100.0) * F.col("n_out") / F.col("__n")).alias("pct_out"), "whisker_lo", "whisker_hi")


def shape_moments(long_df: DataFrame, by: str = "measure") -> DataFrame:
    """Population skewness and bias-corrected skewness and excess kurtosis, in one aggregate."""
    m = long_df.where(F.col("value").isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.skewness("value").alias("g1"), F.kurtosis("value").alias("g2"))
    n = F.col("n").cast("double")
    g1, g2 = F.col("g1"), F.col("g2")
    return m.select(
        by, "n",
        g1.alias("skew_pop"),
        F.when(F.col("n") >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew"),
        F.when(F.col("n") >= 4, (n - 1) * ((n + 1) * g2 + 6) / ((n - 2) * (n - 3))).alias("kurtosis"))


def pearson_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, over rows where both are present.

    One aggregate computes the co-moment sums of all pairs; r is null for fewer than two
    rows or a constant column (never a division error).
    """
    aggs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            key = f"{i}_{columns.index(y)}"
            xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
            aggs += [F.regr_count(ys, xs).alias(f"n_{key}"), F.regr_sxx(ys, xs).alias(f"sxx_{key}"),
                     F.regr_syy(ys, xs).alias(f"syy_{key}"), F.regr_sxy(ys, xs).alias(f"sxy_{key}")]
    row = df.agg(*aggs)
    pairs = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = (i, j) if i <= j else (j, i)
            key = f"{a}_{b}"
            n, sxx, syy, sxy = (F.col(f"{p}_{key}") for p in ("n", "sxx", "syy", "sxy"))
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), n.cast("bigint").alias("n"),
                                  r.alias("r")))
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values with their average 1-based rank (ties share the mean rank)."""
    ranks = value_ranks(df, by, value)
    return ranks.select(*by, value, ((F.col("before") + 1 + F.col("upto")) / 2.0).alias("rank"))


def equal_width_histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts and density in ``bins`` equal-width bins between the minimum and maximum.

    A bin holds ``lo <= x < hi``; the last also holds the maximum. When all values are
    equal the first bin holds them all and densities are null. Empty bins are listed.
    """
    spark = values.sparkSession
    v = values.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    lo0 = v.select(F.min("x")).scalar()
    hi0 = v.select(F.max("x")).scalar()
    total = v.select(F.count(F.lit(1))).scalar()
    width = (hi0 - lo0) / F.lit(float(bins))
    idx = F.when(width > 0, F.least(F.floor((F.col("x") - lo0) / width) + 1, F.lit(bins))) \
        .otherwise(F.lit(1)).cast("int")
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return out.select(
        "bin",
        (lo0 + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, hi0).otherwise(lo0 + F.col("bin") * width).alias("hi"),
        "n",
        F.when(width > 0, F.col("n") / (total * width)).alias("density"),
    ).where(total > 0)


def right_closed_bins(value: Column, edges: Column) -> Column:
    """1-based bin of ``value`` for sorted distinct ``edges``: bin 1 is [e0, e1], bin k is (e_{k-1}, e_k].

    Null for null values and values outside [e0, e_last].
    """
    inside = (value >= F.element_at(edges, 1)) & (value <= F.element_at(edges, -1))
    k = F.greatest(F.size(F.filter(edges, lambda e: e < value)), F.lit(1))
    return F.when(value.isNotNull() & inside, k).cast("int")


def gaussian_kde_on_grid(df: DataFrame, by: str, value: str, points: int) -> DataFrame:
    """Gaussian kernel density per class at ``points`` grid points spanning the overall range.

    Bandwidth ``s * n^(-1/5)`` per class. The grid is a small broadcast table; each value
    contributes to every grid point through one partial aggregate, so the work is
    ``rows * points``, generated per row and summed by a partial aggregate.
    """
    v = df.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("x"))
    bw = v.groupBy(by).agg(
        (F.stddev_samp("x") * F.pow(F.count(F.lit(1)).cast("double"), -0.2)).alias("h"))
    lo, hi = v.select(F.min("x")).scalar(), v.select(F.max("x")).scalar()
    xs = v.join(broadcast_if_few(bw), by, "inner").select(by, "x", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    gx = lo + (hi - lo) * F.col("i") / F.lit(float(points - 1))
    contrib = xs.select(
        by, "i", gx.alias("gx"),
        (F.exp(-F.pow((gx - F.col("x")) / F.col("h"), 2) / 2.0)
         / (F.col("h") * math.sqrt(2 * math.pi))).alias("k"))
    return contrib.groupBy(by, "i").agg(F.first("gx").alias("x"), F.avg("k").alias("density")) \
        .select(by, (F.col("i") + 1).cast("int").alias("point"), "x", "density")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value of ``col`` (shares of the non-null rows).

    The per-value counts are a partial aggregate, so a value holding most rows costs one
    counter per task; the total comes from the small table of counts.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()  # a scalar subquery, evaluated in the plan
    return counts.select(col, F.col("count").cast("bigint"), (F.col("count") / total).alias("share"))


def box_summary(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Box-plot numbers of ``value`` per group of ``by``: whisker ends (the most extreme
    values inside the ``k * IQR`` fences), interpolated quartiles and median, and the count
    of values outside the fences."""
    long = df.select(F.col(by).alias("group"), F.col(value).cast("double").alias("value"))
    return _box(long, k, "group").select(
        F.col("group").alias(by), "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_out")
