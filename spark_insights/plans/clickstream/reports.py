"""Reports over the click and buy logs: rankings, category shares, calendar parts,
conversion breakdowns, histograms, correlations, samples and score evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions import recode_category, seconds_between, weekday_name
from spark_insights.operators import evaluation, sampling, stats
from spark_insights.operators.relational import top_k, top_n_per_group
from spark_insights.plans.clickstream.features import session_features, session_item_features, session_timing
from spark_insights.plans.clickstream.recommend import recency_score
from spark_insights.sources import read_buys, read_clicks

SAMPLE_SEED = 42
SAMPLE_SESSIONS = 1000


def top_bought_items(buys: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items by purchase rows and by total quantity, ties to the smaller item."""
    per_item = buys.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("rows"),
                                           F.sum("qty").cast("double").alias("qty"))
    long = per_item.select("item_id", F.explode(F.array(
        F.struct(F.lit("rows").alias("measure"), F.col("rows").alias("value")),
        F.struct(F.lit("qty").alias("measure"), F.col("qty").alias("value")))).alias("m")) \
        .select("m.measure", "item_id", "m.value")
    top = top_n_per_group(long, ["measure"], [F.col("value").desc_nulls_last(), F.col("item_id")], k)
    return top.select("measure", F.col("rank").cast("int"), "item_id", "value")


def top_item_prices(buys: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct (item, price) pairs, ties to the smaller item."""
    pairs = buys.select("item_id", "price").distinct()
    top = top_k(pairs, [F.col("price").desc_nulls_last(), F.col("item_id")], k)
    return top.select(F.col("rank").cast("int"), "item_id", "price")


def click_category_counts(clicks: DataFrame) -> DataFrame:
    """Rows and share of all rows per recoded category."""
    counts = clicks.groupBy(recode_category("category").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("category", "n", (F.col("n") / total).alias("share"))


def click_time_parts(clicks: DataFrame) -> DataFrame:
    """Calendar parts of every click and seconds since its session's first click."""
    first = clicks.groupBy("session").agg(F.min("ts").alias("__start"))
    return clicks.join(first, "session").select(
        "session", "ts", "item_id",
        F.weekday("ts").alias("weekday"), weekday_name("ts").alias("weekday_name"),
        F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour"), F.minute("ts").alias("minute"),
        seconds_between("__start", "ts").alias("since_start"))


def conversion_breakdown(sessions: DataFrame) -> DataFrame:
    """Sessions, buying sessions, buy ratio and mean dwell per day part and per weekday.

    Both dimensions come from one pass: each session row is tagged with its two
    ``(dimension, value)`` pairs and aggregated once.
    """
    tagged = sessions.select("is_buy", "dwell_seconds", F.explode(F.array(
        F.struct(F.lit("day_part").alias("dimension"), F.col("day_part").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), F.col("weekday").cast("string").alias("value")),
    )).alias("d")).select("d.dimension", "d.value", "is_buy", "dwell_seconds")
    agg = tagged.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if(F.col("is_buy") == 1).alias("n_buying"),
        F.avg("dwell_seconds").alias("mean_dwell"))
    return agg.select("dimension", "value", "n_sessions", "n_buying",
                      (F.col("n_buying") / F.col("n_sessions")).alias("buy_ratio"), "mean_dwell")


CORRELATED_FEATURES = ["dwell_seconds", "n_clicks", "clicks_per_second", "n_items", "n_raw_categories",
                       "n_categories", "first_pop", "last_pop", "is_buy"]


def sample_sessions(clicks: DataFrame, n: int = SAMPLE_SESSIONS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every click of ``min(n, sessions)`` sessions chosen by a seeded uniform draw."""
    return sampling.sample_entities(clicks, "session", n, seed).select("session", "ts", "item_id", "category")


def balanced_sessions(sessions: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Equally many buying and non-buying sessions (the smaller class size), by seeded draw."""
    return sampling.undersample(sessions.select("session", "is_buy"), "session", "is_buy", seed)


# Jobs ----------------------------------------------------------------------------------

def top_bought_items_job(spark: SparkSession, root: str) -> DataFrame:
    return top_bought_items(read_buys(spark, root))


def top_item_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return top_item_prices(read_buys(spark, root))


def click_category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return click_category_counts(read_clicks(spark, root))


def click_time_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return click_time_parts(read_clicks(spark, root))


def conversion_by_day_part_job(spark: SparkSession, root: str) -> DataFrame:
    return conversion_breakdown(session_features(read_clicks(spark, root), read_buys(spark, root)))


def dwell_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.equal_width_histogram(session_timing(read_clicks(spark, root)), "dwell_seconds", 20)


def session_feature_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    sessions = session_features(read_clicks(spark, root), read_buys(spark, root))
    return stats.pearson_pairs(sessions, CORRELATED_FEATURES)


def sample_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_sessions(read_clicks(spark, root))


def balanced_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return balanced_sessions(session_features(read_clicks(spark, root), read_buys(spark, root)))


def _scored_items(spark: SparkSession, root: str) -> DataFrame:
    feats = session_item_features(read_clicks(spark, root), read_buys(spark, root))
    return feats.select("was_purchased", recency_score(feats).alias("score"))


def recency_score_roc_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.roc_curve(_scored_items(spark, root), "was_purchased", "score")


def recency_score_best_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    roc = evaluation.roc_curve(_scored_items(spark, root), "was_purchased", "score")
    return evaluation.best_threshold(roc)


def recency_score_pr_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.pr_curve(_scored_items(spark, root), "was_purchased", "score")


def recency_score_report_job(spark: SparkSession, root: str) -> DataFrame:
    scored = _scored_items(spark, root)
    return evaluation.binary_report(scored, "was_purchased", (F.col("score") >= 0.5).cast("int"))


def recency_score_log_loss_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.log_loss(_scored_items(spark, root), "was_purchased", "score")



