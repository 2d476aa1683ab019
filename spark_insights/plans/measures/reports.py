"""Descriptive statistics over the raw measures of bookings and price bars.

The measures of several tables are unpivoted into one long ``(measure, value)``
table so that every statistic is a single grouped aggregate over all measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions import round_half_even
from spark_insights.operators import stats
from spark_insights.sources.tables import read_table


def raw_measures(spark: SparkSession, root: str) -> DataFrame:
    """``bookings.months_as_member``, ``bookings.weight``, ``price_bars.close`` and
    ``price_bars.volume`` as one long table (raw rows, nulls kept)."""
    b = stats.long_measures(read_table(spark, root, "bookings"),
                            {"bookings.months_as_member": "months_as_member", "bookings.weight": "weight"})
    p = stats.long_measures(read_table(spark, root, "price_bars"),
                            {"price_bars.close": "close", "price_bars.volume": "volume"})
    return b.unionByName(p)


def booking_measures(spark: SparkSession, root: str) -> DataFrame:
    return stats.long_measures(read_table(spark, root, "bookings"),
                               {"months_as_member": "months_as_member", "weight": "weight"})


def pearson_skewness(values: DataFrame) -> DataFrame:
    """Mode and median skewness on raw and natural-log values (``value`` column).

    The mode is the smallest of the most frequent values; ``s`` is the sample deviation.
    """
    long = values.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("measure"), F.col("value").alias("value")),
        F.struct(F.lit("log").alias("measure"), F.when(F.col("value") > 0, F.ln("value")).alias("value")),
    )).alias("m")).select("m.*")
    base = long.groupBy("measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("s"))
    mode = stats.smallest_mode(long)
    med = stats.exact_quantiles(long, ["measure"], [0.5], names=["median"])
    out = base.join(mode, "measure").join(med, "measure")
    return out.select(
        F.col("measure").alias("scale"), "mean", "mode", "median", "s",
        F.when(F.col("s") != 0, (F.col("mean") - F.col("mode")) / F.col("s")).alias("mode_skew"),
        F.when(F.col("s") != 0, 3 * (F.col("mean") - F.col("median")) / F.col("s")).alias("median_skew"))


def rank_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson and Spearman (Pearson of average ranks) correlation over rows with both values."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    rx = stats.average_ranks(both, "x").withColumnRenamed("rank", "rx")
    ry = stats.average_ranks(both, "y").withColumnRenamed("rank", "ry")
    ranked = both.join(rx, "x").join(ry, "y")
    pearson = stats.pearson_pairs(both, ["x", "y"]).where("x = 'x' AND y = 'y'").select("n", "r")
    spearman = stats.pearson_pairs(ranked, ["rx", "ry"]).where("x = 'rx' AND y = 'ry'").select("r")
    return pearson.select("n", F.col("r").alias("pearson"), spearman.select("r").scalar().alias("spearman"))


def describe_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(raw_measures(spark, root))


def measure_modes_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.modes(booking_measures(spark, root)).withColumnRenamed("measure", "column")


def central_tendency_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.central_tendency(raw_measures(spark, root))


def iqr_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.iqr_outliers(raw_measures(spark, root))


def shape_moments_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.shape_moments(raw_measures(spark, root))


def pearson_skewness_job(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "bookings").select(F.col("months_as_member").cast("double").alias("value"))
    return pearson_skewness(raw)


def rank_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_correlation(read_table(spark, root, "price_bars"), "close", "volume")


# Body-mass bands: upper BMI bound (inclusive) and label, in order; above the last is 'obese'.
BMI_BANDS = [(18.5, "underweight"), (24.9, "normal_weight"), (29.9, "overweight"), (None, "obese")]
POUNDS_PER_KG = 2.2


def bmi_report(bodies: DataFrame, height_cm: str = "height_cm", weight_lb: str = "weight_lb") -> DataFrame:
    """Count and mean BMI (4 places) per weight band and overall; empty bands are listed.

    One ``rollup`` gives the per-band rows and the overall row in one aggregate.
    """
    bmi = (F.col(weight_lb) / POUNDS_PER_KG) / F.pow(F.col(height_cm) / 100.0, 2)
    band = None
    for upper, label in BMI_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        else:
            band = (F.when(F.col("bmi") <= upper, F.lit(label)) if band is None
                    else band.when(F.col("bmi") <= upper, F.lit(label)))
    scored = bodies.where(F.col(height_cm).isNotNull() & F.col(weight_lb).isNotNull()) \
        .select(bmi.alias("bmi")).withColumn("band", band)
    agg = scored.rollup("band").agg(F.count(F.lit(1)).alias("n"), F.avg("bmi").alias("mean"),
                                    F.grouping("band").alias("g"))
    spark = bodies.sparkSession
    bands = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(BMI_BANDS)] + [(len(BMI_BANDS), "all")],
                                  "pos int, band string")
    rows = agg.select(F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("band")).alias("band"), "n", "mean")
    return bands.join(rows, "band", "left").select(
        "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        round_half_even(F.col("mean"), 4).alias("mean_bmi"), "pos").orderBy("pos").drop("pos")


def event_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each event type in the event log (the class balance of its kinds)."""
    return stats.value_counts(read_table(spark, root, "events", ["event_type"]), "event_type")


ORDER_SAMPLE_FRACTION = 0.1
ORDER_SAMPLE_SEED = 7


def stratified_order_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the orders of every priority, exact in size per priority and repeatable."""
    from spark_insights.operators.sampling import stratified_sample

    orders = read_table(spark, root, "orders")
    return stratified_sample(orders, "o_orderkey", "o_orderpriority", ORDER_SAMPLE_FRACTION, ORDER_SAMPLE_SEED)
