"""Does kinder talk go with more views and likes? Correlations over all videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.plans.videos.sentiment import sentiment_by_video_job

MEASURES = ["mean_score", "n_scored", "views", "likes"]


def correlations(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Pearson's ``r`` of every ordered pair of ``measures``, from one pass over ``rows``.

    ``n`` counts the rows. ``r`` is null with fewer than two rows or without any variance.
    Rows must hold all measures.
    """
    cells, varies = [], {m: (F.min(m) < F.max(m)) for m in measures}
    for i, x in enumerate(measures):
        for j, y in enumerate(measures):
            low, high = (F.col(measures[k]).cast("double") for k in sorted((i, j)))
            r = F.try_divide(F.covar_pop(low, high), F.stddev_pop(low) * F.stddev_pop(high))
            r = F.lit(1.0) if x == y else F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
            cells.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.count(F.lit(1)).alias("n"), F.when(varies[x] & varies[y], r).alias("r")))
    return rows.agg(F.array(*cells).alias("cells")).select(F.explode("cells").alias("c")).select("c.*")


def sentiment_engagement_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return correlations(sentiment_by_video_job(spark, root).where("views is not null"), MEASURES)
