"""Comment sentiment from a term valence list, per comment, per video and by polarity.

The valence list is small (a vocabulary), so it is turned into a map literal and each
comment is scored by array expressions in place: no shuffle and no Python per row. A
list too large for a literal is joined instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions.text import (
    NEGATION_FACTOR,
    NEGATIONS,
    ngrams,
    punctuation_stripped_tokens,
    without_stop_words,
    word_tokens,
)
from spark_insights.operators import stats
from spark_insights.operators.relational import top_k, top_n_per_group
from spark_insights.plans.videos.engagement import report_from
from spark_insights.sources.tables import read_table

POSITIVE, NEGATIVE = 0.05, -0.05


def _valences(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Matched terms and their summed valence per distinct comment text; a negation before a term turns it."""
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    tokens = comments.select("comment_id", "text").distinct().withColumn("tokens", punctuation_stripped_tokens(F.col("text")))
    weighted = F.transform("tokens", lambda t, i: F.struct(t.alias("term"), F.when(
        (i > 0) & F.array_contains(negations, F.try_element_at("tokens", i)), F.lit(NEGATION_FACTOR)).otherwise(1.0).alias("weight")))
    terms = tokens.select("comment_id", "text", F.explode(weighted).alias("t")).select("comment_id", "text", "t.*")
    sums = terms.join(lexicon.select("term", "valence"), "term").groupBy("comment_id", "text") \
        .agg(F.count("*").alias("n_terms"), F.sum(F.col("valence") * F.col("weight")).alias("s"))
    return comments.select("comment_id", "video_id", "text").join(sums, ["comment_id", "text"], "left") \
        .fillna({"n_terms": 0, "s": 0.0})


def comment_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per comment: matched terms, summed valence (negated terms times -0.74) and the
    normalised score ``s / sqrt(s^2 + 15)``; null text gives null s and score."""
    v = _valences(comments, lexicon)
    s = F.when(F.col("text").isNotNull(), F.col("s"))
    return v.select("comment_id", "video_id",
                    F.when(F.col("text").isNotNull(), F.col("n_terms")).otherwise(F.lit(0)).cast("int")
                    .alias("n_terms"),
                    s.alias("s"),
                    F.when(F.col("text").isNotNull(),
                           F.when(F.col("n_terms") > 0, F.col("s") / F.sqrt(F.col("s") * F.col("s") + 15.0))
                           .otherwise(F.lit(0.0))).alias("score"))


def sentiment_by_video(scored: DataFrame, report: DataFrame, k: int = 10) -> DataFrame:
    per = scored.where(F.col("score").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("score").alias("mean_score"))
    top = top_k(per, [F.col("mean_score").desc(), F.col("video_id")], k).select("video_id", F.lit(1).alias("top10"))
    out = per.join(report.select("video_id", "views", "likes"), "video_id", "left").join(top, "video_id", "left")
    return out.select("video_id", "n_scored", "mean_score", "views", "likes",
                      F.coalesce("top10", F.lit(0)).cast("int").alias("top10"))


def polarity_summary(scored: DataFrame) -> DataFrame:
    s = scored.where(F.col("score").isNotNull())
    pol = F.when(F.col("score") > POSITIVE, "positive").when(F.col("score") < NEGATIVE, "negative") \
        .otherwise("neutral")
    counts = s.groupBy(pol.alias("polarity")).agg(F.count(F.lit(1)).alias("n"))
    spark = scored.sparkSession
    classes = spark.createDataFrame([("positive",), ("neutral",), ("negative",)], "polarity string")
    total = s.select(F.count(F.lit(1))).scalar()
    mean = s.select(F.avg("score")).scalar()
    median = stats.exact_quantiles(s.select(F.col("score").alias("value")), [], [0.5], names=["m"]) \
        .select("m").scalar()
    return classes.join(counts, "polarity", "left").select(
        "polarity", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(total > 0, 100.0 * F.coalesce("n", F.lit(0)) / total).alias("pct"),
        mean.alias("overall_mean"), median.alias("overall_median"))


def top_ngrams(texts: DataFrame, col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` most frequent word pairs and triples (ties to the smaller text)."""
    toks = texts.where(F.col(col).isNotNull()).select(without_stop_words(word_tokens(F.col(col))).alias("t"))
    grams = toks.select(F.explode(F.concat(
        F.transform(ngrams(F.col("t"), 2), lambda g: F.struct(F.lit(2).alias("n"), g.alias("ngram"))),
        F.transform(ngrams(F.col("t"), 3), lambda g: F.struct(F.lit(3).alias("n"), g.alias("ngram"))),
    )).alias("g")).select("g.*")
    counts = grams.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count"))
    top = top_n_per_group(counts, ["n"], [F.col("count").desc(), F.col("ngram")], k)
    return top.select(F.col("n").cast("int"), F.col("rank").cast("int"), "ngram", "count")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return comment_sentiment(read_table(spark, root, "video_comments"), read_table(spark, root, "sentiment_terms"))


def comment_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return _scored(spark, root)


def sentiment_by_video_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_by_video(_scored(spark, root), report_from(spark, root))


def sentiment_polarity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return polarity_summary(_scored(spark, root))


def comment_top_ngrams_job(spark: SparkSession, root: str) -> DataFrame:
    return top_ngrams(read_table(spark, root, "video_comments"))
