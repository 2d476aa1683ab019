"""Booking cleaning, profiling, crosstabs, encoding, bins and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.operators import features as feat
from spark_insights.operators import sampling, stats
from spark_insights.operators.relational import broadcast_if_few
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

SEED = 42
# Ceilings applied after parsing (values above become the ceiling).
CAPS = {"months_as_member": 100, "days_before": 20, "weight": 140}
BOOKING_COLUMNS = ["booking_id", "months_as_member", "weight", "days_before", "day_of_week", "time",
                   "category", "attended"]
NUMERIC_FEATURES = ["months_as_member", "weight", "days_before"]
CATEGORICAL_FEATURES = ["day_of_week", "time", "category"]


def read_bookings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bookings")


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Parse text fields, fill missing weights by category mean, then cap extremes.

    ``days_before`` keeps the integer before the first white space ('8 days' -> 8);
    ``day_of_week`` keeps its first three characters; category '-' becomes 'Other'.
    """
    parsed = raw.select(
        "booking_id", "months_as_member", "weight",
        F.expr("try_cast(regexp_extract(days_before, '^\\\\s*(\\\\S+)', 1) AS BIGINT)").alias("days_before"),
        F.substring("day_of_week", 1, 3).alias("day_of_week"),
        "time",
        F.when(F.col("category") == "-", F.lit("Other")).otherwise(F.col("category")).alias("category"),
        "attended")
    filled = feat.fill_group_mean(parsed, "weight", "category", 0)
    return filled.select(
        "booking_id",
        feat.cap(F.col("months_as_member"), CAPS["months_as_member"]).alias("months_as_member"),
        feat.cap(F.col("weight"), float(CAPS["weight"])).alias("weight"),
        feat.cap(F.col("days_before"), CAPS["days_before"]).alias("days_before"),
        "day_of_week", "time", "category", "attended")


def attendance_crosstab(clean: DataFrame) -> DataFrame:
    """Bookings per (feature, value, attended) and their share of that value's bookings."""
    tagged = clean.select("attended", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in ("category", "day_of_week", "time")])).alias("f")).select("f.feature", "f.value", "attended")
    counts = tagged.groupBy("feature", "value", "attended").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("feature", "value"))
    return counts.select("feature", "value", "attended", "n", (F.col("n") / total).alias("rate"))


def encode_bookings(clean: DataFrame) -> DataFrame:
    """One-hot time and category, cyclical weekday and log membership, per booking."""
    cats = feat.levels(clean, "category")
    return clean.select(
        "booking_id",
        *feat.one_hot(F.col("time"), ["AM", "PM"], "time_"),
        *feat.one_hot(F.col("category"), cats, "cat_"),
        *feat.cyclical(F.col("day_of_week"), feat.WEEKDAYS, "dow"),
        feat.log_positive(F.col("months_as_member")).alias("log_months"),
        "attended")


def sigma_bounds(raw: DataFrame, cols=("months_as_member", "weight"), k: float = 3.0) -> DataFrame:
    """Mean +- k sample deviations per column and the count of values strictly outside."""
    long = stats.long_measures(raw, {c: c for c in cols}).where(F.col("value").isNotNull())
    s = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                   F.stddev_samp("value").alias("sd"))
    b = broadcast_if_few(s.select("measure", "n", "mean", "sd", (F.col("mean") - k * F.col("sd")).alias("lower"),
                                  (F.col("mean") + k * F.col("sd")).alias("upper")))
    out = long.join(b.select("measure", "lower", "upper"), "measure").groupBy("measure").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outside"))
    return b.join(out, "measure").select(F.col("measure").alias("column"), "n", "mean", "sd", "lower", "upper",
                                         "n_outside")


def balanced_bookings(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Undersampled ('under') and oversampled ('over') booking sets, tagged by mode."""
    base = raw.select("booking_id", "attended")
    under = sampling.undersample(base, "booking_id", "attended", seed).withColumn("draw", F.lit(0))
    over = sampling.oversample(base, "booking_id", "attended", seed)
    return under.withColumn("mode", F.lit("under")).unionByName(over.withColumn("mode", F.lit("over"))) \
        .select("mode", "booking_id", "attended", F.col("draw").cast("int"))


def booking_folds(raw: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    return sampling.assign_folds(raw.select("booking_id", "attended"), "booking_id", seed, k, "attended")


def quartile_edges(df: DataFrame, cols) -> DataFrame:
    """Per feature: sorted distinct edges (min, interpolated quartiles, max) of its non-null values."""
    long = stats.long_measures(df, {c: c for c in cols})
    q = stats.exact_quantiles(long, ["measure"], [0.25, 0.5, 0.75], names=["q1", "q2", "q3"])
    mm = long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return broadcast_if_few(q.join(mm, "measure").select(
        F.col("measure").alias("feature"),
        F.array_distinct(F.array("lo", "q1", "q2", "q3", "hi")).alias("edges")))


def quantile_bins(raw: DataFrame, col: str = "weight") -> DataFrame:
    """Right-closed quartile bin of each booking's raw ``col`` (null stays null)."""
    edges = quartile_edges(raw, [col])
    return raw.withColumn("feature", F.lit(col)).join(edges, "feature", "left").select(
        "booking_id", col, stats.right_closed_bins(F.col(col), F.col("edges")).alias("bin"))


def binned_features(clean: DataFrame) -> DataFrame:
    """Long ``(booking_id, attended, feature, bin)``: quartile bins for numbers, values for text."""
    edges = quartile_edges(clean, NUMERIC_FEATURES)
    long = clean.select("booking_id", "attended", F.explode(F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"),
                   F.lit(None).cast("string").alias("v")) for c in NUMERIC_FEATURES],
        *[F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("x"),
                   F.col(c).cast("string").alias("v")) for c in CATEGORICAL_FEATURES])).alias("f")) \
        .select("booking_id", "attended", "f.*")
    joined = long.join(edges, "feature", "left")
    binned = F.when(F.col("edges").isNotNull(),
                    stats.right_closed_bins(F.col("x"), F.col("edges")).cast("string")).otherwise(F.col("v"))
    return joined.select("booking_id", "attended", "feature", binned.alias("bin"))


def class_density(raw: DataFrame, points: int = 50) -> DataFrame:
    return stats.gaussian_kde_on_grid(raw, "attended", "weight", points)


# Jobs ----------------------------------------------------------------------------------

def booking_cleaning_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    clean = clean_bookings(read_bookings(spark, root))
    out = out or scratch_path(spark, "bookings-clean")
    if out:
        clean.write.parquet(out)
        return spark.read.parquet(out)
    return clean


def booking_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return feat.profile(read_bookings(spark, root))


def attendance_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    return attendance_crosstab(clean_bookings(read_bookings(spark, root)))


def booking_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_bookings(clean_bookings(read_bookings(spark, root)))


def booking_sigma_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return sigma_bounds(read_bookings(spark, root))


def balanced_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return balanced_bookings(read_bookings(spark, root))


def booking_folds_job(spark: SparkSession, root: str) -> DataFrame:
    return booking_folds(read_bookings(spark, root))


def quantile_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return quantile_bins(read_bookings(spark, root))


def class_density_job(spark: SparkSession, root: str) -> DataFrame:
    return class_density(read_bookings(spark, root))


def booking_weight_boxes_job(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of cleaned booking weight for attended and not attended bookings."""
    from spark_insights.operators.stats import box_summary

    return box_summary(clean_bookings(read_bookings(spark, root)), "weight", "attended")
