"""How well feature vectors tell their labels apart, by cross-validation."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.crossval import fit_classes, fold_metrics, out_of_fold
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

DIMENSIONS = 64


def labelled_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Rows with a label and a whole vector of finite numbers, as ``vec_id``, ``label`` and ``features``."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.col("label").isNotNull() & (F.size("embedding") == dimensions) & finite).select(
        "vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))


def label_crossval(rows: DataFrame, out: str) -> DataFrame:
    """Five-fold confusion counts, log loss and accuracy.

    Writes every row's class probabilities to ``<out>/predictions``, the log loss's mean and
    population deviation over the folds to ``<out>/summary``, and a model fitted on all rows
    to ``<out>/model``.
    """
    spark = rows.sparkSession
    predictions, classes = out_of_fold(rows, "vec_id")
    predictions.write.parquet(f"{out}/predictions")
    metrics = fold_metrics(spark.read.schema(predictions.schema).parquet(f"{out}/predictions"), classes)
    metrics.write.parquet(f"{out}/metrics")
    metrics = spark.read.schema(metrics.schema).parquet(f"{out}/metrics")
    metrics.select("fold", "log_loss").distinct().agg(
        F.avg("log_loss").alias("mean_log_loss"), F.stddev_pop("log_loss").alias("deviation")).write.parquet(f"{out}/summary")
    if len(classes) > 1:
        fit_classes(rows, classes).write().save(f"{out}/model")
    return metrics


def embedding_label_crossval_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return label_crossval(labelled_vectors(read_table(spark, root, "embeddings")), out or scratch_path(spark, "label-crossval"))
