"""Save a fitted risk model with its feature order, and score new requests with the saved one.

A saved model is a folder with MLlib's own model files and a small table of feature names in
the order that the model expects. Scoring reads both and matches features by name, so
records may lack features, bring unknown ones or hold them in any order.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.plans.risk.records import FEATURES, LABELS, conform_wide, validate
from spark_insights.session import cut_lineage, scratch_path
from spark_insights.sources.tables import read_table

SEED = 42


def with_vector(records: DataFrame, features: list[str]) -> DataFrame:
    """``records`` with a ``features`` vector in the given order; absent and null features are 0."""
    values = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in records.columns else F.lit(0.0) for f in features]
    named = records.select("request_id", *[c for c in ("label",) if c in records.columns], *[v.alias(f"f{i}") for i, v in enumerate(values)])
    return VectorAssembler(inputCols=[f"f{i}" for i in range(len(features))], outputCol="features").transform(named) \
        .drop(*[f"f{i}" for i in range(len(features))])


def save_risk_model(labelled: DataFrame, features: list[str], path: str, seed: int = SEED) -> None:
    """Fit boosted trees on ``features`` and ``label`` (1: ill) and save them with the feature order."""
    data = cut_lineage(with_vector(labelled, features))
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=50, maxDepth=4, stepSize=0.1, seed=seed).fit(data)
    model.write().save(f"{path}/model")
    labelled.sparkSession.createDataFrame(list(enumerate(features)), "position int, feature string").coalesce(1) \
        .write.parquet(f"{path}/feature_order")


def load_risk_model(spark: SparkSession, path: str) -> tuple[GBTClassificationModel, list[str]]:
    """The model saved below ``path`` and the names of its features in order."""
    order = spark.read.parquet(f"{path}/feature_order").orderBy("position").collect()
    return GBTClassificationModel.load(f"{path}/model"), [r["feature"] for r in order]


def score_with_saved_model(records: DataFrame, path: str) -> DataFrame:
    """``probability`` (percent) and ``prediction`` for each record, by the model saved below ``path``."""
    model, features = load_risk_model(records.sparkSession, path)
    percent = 100.0 * vector_to_array("probability")[1]
    return model.transform(with_vector(records, features)).select(
        "request_id", percent.alias("probability"), F.when(percent >= 50.0, "CAD").otherwise("Normal").alias("prediction"))


def risk_new_request_scoring_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and save a model on requests with a known outcome, then score the other valid ones with it.

    A payload that was sent repeatedly trains once. Writes ``<out>/model``,
    ``<out>/feature_order`` and ``<out>/scores``.
    """
    out = out or scratch_path(spark, "risk-service")
    valid = validate(read_table(spark, root, "risk_requests")).where("status = 'ok'")
    known = F.coalesce(F.col("Cath").isin(*LABELS), F.lit(False))
    firsts = valid.where(known).groupBy(F.sha2("payload", 256)).agg(F.min("request_id").alias("request_id")).select("request_id")
    labels = valid.where(known).select("request_id", (F.col("Cath") == "CAD").cast("double").alias("label")).join(firsts, "request_id", "left_semi")
    save_risk_model(conform_wide(valid.where(known)).join(labels, "request_id"), FEATURES, out)
    score_with_saved_model(conform_wide(valid.where(~known)), out).write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
