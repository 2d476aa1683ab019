"""Cross-validation of a classifier with any number of classes, and its metrics.

Folds are dealt by seeded draws. Every row is predicted once, by the model fitted on the
other folds, so the metrics of all folds together cover the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.operators.sampling import assign_folds
from spark_insights.session import cut_lineage


def class_index(label: str, classes: list[int]) -> F.Column:
    """The place of ``label`` among ``classes``, from 0."""
    return (F.array_position(F.array(*map(F.lit, classes)), F.col(label)) - 1).cast("double")


def fit_classes(train: DataFrame, classes: list[int]):
    """A softmax regression of ``label`` on ``features``; probabilities are in the order of ``classes``."""
    return LogisticRegression(featuresCol="features", labelCol="class", family="multinomial", maxIter=50, regParam=0.1) \
        .fit(train.withColumn("class", class_index("label", classes)))


def out_of_fold(rows: DataFrame, key: str, folds: int = 5, seed: int = 42) -> tuple[DataFrame, list[int]]:
    """``key``, ``fold``, ``actual``, ``predicted`` and ``probabilities`` of each row, and all classes.

    ``rows`` have a vector ``features`` and an integer ``label``; the list of distinct labels
    must fit the driver, as a fitted model does anyway. A class that no training row has gets
    probability 0. The predicted class is the likeliest, on ties the smallest.
    """
    dealt = cut_lineage(assign_folds(rows.select(key, "features", "label"), key, seed, folds))
    sizes = {(r["label"], r["fold"]): r["count"] for r in dealt.groupBy("label", "fold").count().collect()}
    classes = sorted({label for label, _ in sizes})
    parts = []
    for fold in range(folds):
        held = dealt.where(F.col("fold") == fold)
        known = sorted({label for label, other in sizes if other != fold})
        if len(known) > 1:
            scored = fit_classes(dealt.where(F.col("fold") != fold), known).transform(held).withColumn("p", vector_to_array("probability"))
        else:
            scored = held.withColumn("p", F.array(F.lit(1.0)))
        # Without any training rows every class is as likely as the others.
        chances = [F.col("p")[known.index(c)] if c in known else F.lit(0.0 if known else 1.0 / len(classes)) for c in classes]
        parts.append(scored.select(key, "fold", F.col("label").alias("actual"), (F.array(*chances) if chances else F.array().cast("array<double>")).alias("probabilities")))
    best = F.array_position("probabilities", F.array_max("probabilities")).cast("int")
    names = F.array(*map(F.lit, classes)) if classes else F.array().cast("array<int>")
    return reduce(DataFrame.unionByName, parts).select(key, "fold", "actual", F.try_element_at(names, best).alias("predicted"), "probabilities"), classes


def fold_metrics(predictions: DataFrame, classes: list[int], folds: int = 5, eps: float = 1e-15) -> DataFrame:
    """Confusion counts of every fold and pair of classes, zeros included, with the fold's log loss and accuracy.

    The loss takes the actual class's probability, clipped to ``[eps, 1 - eps]``.
    """
    spark = predictions.sparkSession
    chance = F.col("probabilities")[class_index("actual", classes).cast("int")] if classes else F.lit(None).cast("double")
    loss = -F.ln(F.least(F.greatest(chance, F.lit(eps)), F.lit(1 - eps)))
    per_fold = predictions.groupBy("fold").agg(F.avg(loss).alias("log_loss"), F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    counts = predictions.groupBy("fold", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(f, a, p) for f in range(folds) for a in classes for p in classes], "fold int, actual int, predicted int")
    return grid.join(counts, ["fold", "actual", "predicted"], "left").join(per_fold, "fold").select(
        "fold", "actual", "predicted", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "log_loss", "accuracy")
