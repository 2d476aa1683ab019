"""Compare model-based with recency-based item recommendations on the same held-out sessions."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators import evaluation, sampling
from spark_insights.operators.relational import top_n_per_group
from spark_insights.plans.clickstream.features import session_item_features
from spark_insights.plans.clickstream.models import ITEM_NUMERIC
from spark_insights.plans.clickstream.recommend import recency_score
from spark_insights.session import cut_lineage, scratch_path
from spark_insights.sources import read_buys, read_clicks

SEED = 42
TEST_SHARE = 0.2


def balanced_weights(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` with a ``weight`` that lets every class count as much as the others together.

    A row weighs all rows over the number of classes times the rows of its own class.
    """
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    weight = F.lit(None).cast("double")
    for value, n in sizes.items():
        weight = F.when(F.col(label) == value, sum(sizes.values()) / (len(sizes) * n)).otherwise(weight)
    return rows.withColumn("weight", weight)


def compare_recommenders(items: DataFrame, out: str, n: int = 2, seed: int = SEED) -> DataFrame:
    """Hit rates of both methods' ``n`` best clicked items per held-out session.

    ``items`` are session-item features. A fifth of the sessions is held out whole. Writes the
    fitted trees to ``<out>/model``, ranked ``<out>/importances``, the item model's held-out
    ``<out>/item_metrics`` and ``<out>/item_report``, and ``<out>/recommendations``.
    """
    spark = items.sparkSession
    sessions = sampling.split(items.select("session").distinct(), "session", seed, TEST_SHARE)
    data = items.select("session", "item_id", "was_purchased", recency_score(items).alias("recency_score"),
                        *[F.col(c).cast("double").alias(f"x_{c}") for c in ITEM_NUMERIC]).join(sessions, "session")
    data = VectorAssembler(inputCols=[f"x_{c}" for c in ITEM_NUMERIC], outputCol="features", handleInvalid="keep").transform(data) \
        .select("session", "item_id", "features", "recency_score", "split", F.col("was_purchased").cast("double").alias("label"))
    data = cut_lineage(data)
    model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, maxDepth=4, stepSize=0.1, seed=seed) \
        .fit(balanced_weights(data.where("split = 'train'"), "label"))
    model.write().save(f"{out}/model")
    ranked = sorted(zip(ITEM_NUMERIC, model.featureImportances.toArray().tolist(), strict=True), key=lambda x: (-x[1], x[0]))
    spark.createDataFrame([(r, f, v) for r, (f, v) in enumerate(ranked, 1)], "rank int, feature string, importance double") \
        .write.parquet(f"{out}/importances")

    held = cut_lineage(model.transform(data.where("split = 'test'")).select(
        "session", "item_id", "label", "recency_score", vector_to_array("probability")[1].alias("probability")))
    evaluation.classifier_metrics(held, "label", "probability").withColumn("auc", evaluation.roc_auc(held, "label", "probability")) \
        .write.parquet(f"{out}/item_metrics")
    evaluation.binary_report(held, "label", (F.col("probability") >= 0.5).cast("int")).write.parquet(f"{out}/item_report")

    parts = [top_n_per_group(held.select(F.lit(method).alias("method"), "session", "item_id", "label", F.col(score).alias("score")),
                             ["session"], [F.col("score").desc(), F.col("item_id")], n)
             for method, score in (("model", "probability"), ("recency", "recency_score"))]
    parts[0].unionByName(parts[1]).write.parquet(f"{out}/recommendations")
    hits = spark.read.parquet(f"{out}/recommendations").groupBy("method", "session").agg(F.max("label").alias("hit"))
    rates = hits.groupBy("method").agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("hit").cast("long").alias("n_hits"))
    rates = rates.withColumn("hit_rate", F.col("n_hits") / F.col("n_sessions"))
    best = rates.agg(F.max_by("method", F.struct("n_hits", "method"))).scalar()
    return rates.withColumn("best", (F.col("method") == best).cast("int"))


def recommender_comparison_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    items = session_item_features(read_clicks(spark, root), read_buys(spark, root))
    return compare_recommenders(items, out or scratch_path(spark, "recommender-comparison"))
