"""Stored video statistics responses: parsing, latest counts, engagement and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators import stats
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

RESPONSE_SCHEMA = ("items array<struct<statistics: struct<viewCount: string, likeCount: string, "
                   "commentCount: string>>>, _corrupt_record string")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body once; ``ok`` says whether it is JSON holding at least one item."""
    parsed = responses.withColumn(
        "j", F.from_json("body", RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"}))
    ok = F.col("j").isNotNull() & F.col("j._corrupt_record").isNull() & (F.size("j.items") >= 1)
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def _count(field: str):
    return F.coalesce(F.expr(f"try_cast(trim(j.items[0].statistics.{field}) AS BIGINT)"), F.lit(0)).cast("bigint")


def flatten_stats(responses: DataFrame) -> DataFrame:
    """Typed view, like and comment counts of every parsable response (absent counts are 0)."""
    p = parse_responses(responses).where("ok")
    return p.select("video_id", "fetched_at", _count("viewCount").alias("views"),
                    _count("likeCount").alias("likes"), _count("commentCount").alias("comments"))


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses that are null, empty, not JSON or hold no items."""
    return parse_responses(responses).where(~F.col("ok")).select("video_id", "fetched_at", "body")


def latest_stats(flat: DataFrame) -> DataFrame:
    """Each video's most recent statistics (on equal times, the larger view count).

    ``max_by`` is a partial aggregate, so a video fetched many times costs one candidate
    per task rather than a sorted window.
    """
    best = flat.groupBy("video_id").agg(F.max_by(F.struct("fetched_at", "views", "likes", "comments"),
                                                 F.struct("fetched_at", "views", "likes", "comments")).alias("b"))
    return best.select("video_id", "b.*")


def dense_rank_desc(df: DataFrame, col: str, name: str) -> DataFrame:
    """Dense rank by ``col`` descending (1 highest) without a single-partition window: the
    rank is the number of distinct larger values plus one, from ranked distinct values."""
    distinct = df.select(col).distinct()
    ranks = stats.value_ranks(distinct.withColumnRenamed(col, "value"), [], "value")
    n = distinct.select(F.count(col)).scalar()
    table = ranks.select(F.col("value").alias(col), (n - F.col("upto") + 1).cast("int").alias(name))
    return df.join(table, col, "left")


def engagement_report(latest: DataFrame) -> DataFrame:
    """Latest counts with like rate, engagement and a dense rank by views."""
    views = F.col("views")
    out = latest.select(
        "video_id", "fetched_at", "views", "likes", "comments",
        F.when(views != 0, 100.0 * F.col("likes") / views).otherwise(F.lit(0.0)).alias("like_rate"),
        F.when(views != 0, 100.0 * (F.col("likes") + F.col("comments")) / views).alias("engagement"))
    return dense_rank_desc(out, "views", "views_rank").select(
        "video_id", "fetched_at", "views", "likes", "comments", "like_rate", "engagement", "views_rank")


def extremes(report: DataFrame) -> DataFrame:
    """The most and the least viewed video (ties to the smaller id) and the fetch minute."""
    row = F.struct("video_id", "views", "likes", "comments", F.minute("fetched_at").alias("minute"))
    best = report.agg(F.min_by(row, F.struct(-F.col("views"), F.col("video_id"))).alias("mx"),
                      F.min_by(row, F.struct(F.col("views"), F.col("video_id"))).alias("mn"))
    both = best.select(F.explode(F.array(
        F.struct(F.lit("max").alias("which"), F.col("mx").alias("r")),
        F.struct(F.lit("min").alias("which"), F.col("mn").alias("r")))).alias("x"))
    return both.where(F.col("x.r").isNotNull()).select("x.which", "x.r.*")


def views_histogram(report: DataFrame, bins: int = 20) -> DataFrame:
    positive = report.where(F.col("views") > 0).select(F.log10("views").alias("v"))
    return stats.equal_width_histogram(positive, "v", bins).select("bin", "lo", "hi", "n")


def report_from(spark: SparkSession, root: str) -> DataFrame:
    return engagement_report(latest_stats(flatten_stats(read_table(spark, root, "video_responses"))))


def video_stats_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_stats(read_table(spark, root, "video_responses"))


def video_engagement_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    report = report_from(spark, root)
    out = out or scratch_path(spark, "video-engagement")
    if out:
        quarantined(read_table(spark, root, "video_responses")).write.parquet(f"{out}/quarantine")
        report.write.parquet(f"{out}/latest")
        return spark.read.parquet(f"{out}/latest")
    return report


def video_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return extremes(report_from(spark, root))


def video_views_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return views_histogram(report_from(spark, root))
