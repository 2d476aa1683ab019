"""Purchase models over clickstream features.

* ``purchase_model_comparison``: session-level purchase classifiers on a balanced,
  encoded table, compared on a stratified hold-out.
* ``model_recommendations``: an item-level purchase model that ranks each held-out
  buying session's clicked items, with the hit rate of its top two.

Fitting uses MLlib estimators, which train over the partitions of the data; only fitted
parameters and a handful of metrics reach the driver. Inputs are checkpointed before
fitting so that iterative trainers re-read a materialised table, not the click log.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions import DAY_PART_EDGES, uniform_hash
from spark_insights.operators import evaluation, sampling
from spark_insights.operators.features import one_hot
from spark_insights.operators.relational import top_n_per_group
from spark_insights.plans.clickstream.features import session_features, session_item_features
from spark_insights.plans.clickstream.recommend import hit_rate
from spark_insights.session import cut_lineage, scratch_path
from spark_insights.sources import read_buys, read_clicks

SEED = 42
TEST_SHARE = 0.2
SESSION_NUMERIC = ["dwell_seconds", "n_clicks", "clicks_per_second", "n_items", "n_raw_categories",
                   "n_categories", "special_offer", "first_pop", "last_pop", "hour", "day"]
# Weekday numbers as Spark's ``weekday`` gives them (0 = Monday .. 6 = Sunday).
WEEKDAYS = list(range(7))
DAY_PARTS = [label for _, _, label in DAY_PART_EDGES]
# Counts and durations with long right tails enter on a log scale (``log1p``).
LOG_SCALED = ["dwell_seconds", "n_clicks", "clicks_per_second", "n_items", "n_raw_categories", "n_categories"]
ITEM_NUMERIC = ["n_clicks", "category", "click_pop", "buy_pop", "is_first", "is_last", "click_ratio",
                "special_offer", "recency"]


def balance_sessions(sessions: DataFrame, seed: int = SEED) -> DataFrame:
    """Every buying session plus as many non-buying ones (all of them if fewer), by seeded draw."""
    n_buy = sessions.where(F.col("is_buy") == 1).select(F.count(F.lit(1))).scalar()
    drawn = sampling.with_draw(sessions.where(F.col("is_buy") == 0), "session", seed, "__u")
    others = sampling.ranked_draws(drawn, [], "__u", ["session"], "__r") \
        .where(F.col("__r") <= n_buy).drop("__u", "__r")
    return sessions.where(F.col("is_buy") == 1).unionByName(others)


def encode_sessions(sessions: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric session features (long-tailed ones as ``log1p``), one-hot weekday and day part,
    and ``label`` from ``is_buy``."""
    weekday = one_hot(F.col("weekday"), WEEKDAYS, "weekday")
    part = one_hot(F.col("day_part"), DAY_PARTS, "day_part", name=lambda v: v.lower().replace(" ", "_"))

    def numeric(c):
        x = F.col(c).cast("double")
        return (F.log1p(x) if c in LOG_SCALED else x).alias(c)

    encoded = sessions.select("session", F.col("is_buy").cast("double").alias("label"),
                              *[numeric(c) for c in SESSION_NUMERIC],
                              *weekday, *part)
    cols = [c for c in encoded.columns if c not in ("session", "label")]
    return encoded, cols


def _pipeline(cols: list[str], model) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw_features", handleInvalid="keep"),
                            StandardScaler(inputCol="raw_features", outputCol="features",
                                           withMean=True, withStd=True),
                            model])


def purchase_classifiers(n_features: int, n_train: int, seed: int = SEED) -> dict:
    """The four compared model kinds, by name."""
    return {
        "logistic_regression": LogisticRegression(
            featuresCol="features", labelCol="label", regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
            standardization=False, maxIter=200),
        "random_forest": RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=100, maxDepth=10, minInstancesPerNode=5,
            seed=seed),
        # At most 200 rounds of shallow trees: boosting stops early once the held-back
        # tenth of the training rows stops improving.
        "gradient_boosting": GBTClassifier(
            featuresCol="features", labelCol="label", maxIter=200, stepSize=0.1, maxDepth=3,
            minInstancesPerNode=5, seed=seed, validationIndicatorCol="is_validation", validationTol=0.001),
        "neural_network": MultilayerPerceptronClassifier(
            featuresCol="features", labelCol="label", layers=[n_features, 32, 16, 2], maxIter=100, seed=seed),
    }


def purchase_model_comparison(clicks: DataFrame, buys: DataFrame, out: str, seed: int = SEED) -> DataFrame:
    """Fit the four classifiers on 80% of balanced sessions and report test metrics per model.

    Writes the balanced, encoded table to ``<out>/training``, each fitted pipeline to
    ``<out>/models/<name>`` and the metrics to ``<out>/metrics``.
    """
    balanced = balance_sessions(cut_lineage(session_features(clicks, buys)), seed)
    encoded, cols = encode_sessions(balanced)
    data = sampling.split(encoded, "session", seed, TEST_SHARE, stratify="label")
    data = data.withColumn("is_validation",
                           (F.pmod(uniform_hash(f"{seed}:validation", "session"), 10) == 0))
    data.write.parquet(f"{out}/training")
    data = data.sparkSession.read.parquet(f"{out}/training")
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    n_train = train.count()
    preds = []
    for name, model in purchase_classifiers(len(cols), n_train, seed).items():
        fitted = _pipeline(cols, model).fit(train)
        fitted.write().save(f"{out}/models/{name}")
        preds.append(fitted.transform(test).select(
            F.lit(name).alias("model"), "label", vector_to_array("probability")[1].alias("p")))
    scored = preds[0]
    for p in preds[1:]:
        scored = scored.unionByName(p)
    scored = cut_lineage(scored)
    names = list(purchase_classifiers(len(cols), n_train, seed))
    result = evaluation.compare_models(scored, "label", "p", names).drop("best")
    result.write.parquet(f"{out}/metrics")
    return data.sparkSession.read.parquet(f"{out}/metrics")


def model_recommendations(clicks: DataFrame, buys: DataFrame, out: str, n: int = 2,
                          seed: int = SEED) -> DataFrame:
    """Top ``n`` clicked items by predicted purchase probability for held-out buying sessions.

    Whole sessions are held out (20% of buying sessions by seeded draw), so no session
    contributes rows to both training and scoring. The fitted model is saved to
    ``<out>/model``; every row carries the hit rate over the held-out sessions.
    """
    items = session_item_features(clicks, buys)
    sessions = sampling.split(items.select("session").distinct(), "session", seed, TEST_SHARE)
    data = items.join(sessions, "session").select(
        "session", "item_id", F.col("was_purchased").cast("double").alias("label"), "split",
        *[F.col(c).cast("double").alias(c) for c in ITEM_NUMERIC])
    data = cut_lineage(data)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=ITEM_NUMERIC, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=50, maxDepth=5, stepSize=0.1,
                      seed=seed)]).fit(data.where("split = 'train'"))
    model.write().save(f"{out}/model")
    held = data.where("split = 'test'")
    scored = model.transform(held).select("session", "item_id", vector_to_array("probability")[1].alias("probability"))
    top = top_n_per_group(scored, ["session"], [F.col("probability").desc(), F.col("item_id")], n)
    recs = cut_lineage(top.select("session", F.col("rank").cast("int"), "item_id", "probability"))
    held_buys = buys.join(held.select("session").distinct(), "session", "left_semi")
    rate = hit_rate(recs, held_buys).select("hit_rate").scalar()
    return recs.withColumn("hit_rate", F.lit(rate).cast("double"))


# Jobs ----------------------------------------------------------------------------------

def purchase_model_comparison_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "purchase-models")
    return purchase_model_comparison(read_clicks(spark, root), read_buys(spark, root), out)


def model_recommendations_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "item-purchase-model")
    return model_recommendations(read_clicks(spark, root), read_buys(spark, root), out)
