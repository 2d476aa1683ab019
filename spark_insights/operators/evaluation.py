"""Evaluation over prediction tables: curves, areas, reports and errors.

Curves are built from counts per distinct score. Cumulative counts use a ranged
running sum (ranges of equally many scores, with offsets from a small table of totals), so the
number of distinct scores never has to fit in one task. Areas use the per-score counts
directly: the trapezoid between two consecutive curve points depends only on the
cumulative counts before and after one score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.operators.relational import in_ranges

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_counts(df: DataFrame, label, score) -> DataFrame:
    """Positives and negatives per distinct score, with counts at scores strictly above."""
    counts = df.select(_col(score).cast("double").alias("t"), _col(label).cast("int").alias("y")) \
        .where(F.col("t").isNotNull() & F.col("y").isNotNull()) \
        .groupBy("t").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))
    counts = in_ranges(counts, ["t"])
    totals = counts.groupBy("__range").agg(F.sum("pos").alias("__p"), F.sum("neg").alias("__q"))
    prior = Window.orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", F.coalesce(F.sum("__p").over(prior), F.lit(0)).alias("__op"),
                            F.coalesce(F.sum("__q").over(prior), F.lit(0)).alias("__oq"))
    inside = Window.partitionBy("__range").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(offsets, "__range", "inner").select(
        "t", "pos", "neg",
        (F.col("__op") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_above"),
        (F.col("__oq") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_above"))


def roc_curve(df: DataFrame, label, score) -> DataFrame:
    """``(threshold, fpr, tpr, auc)``: one row per distinct score (positive when score >= t) and
    a first row at (0, 0) with a null threshold. ``auc`` is the trapezoid area, null when a
    class is absent."""
    sc = score_counts(df, label, score)
    P = sc.select(F.sum("pos")).scalar()
    N = sc.select(F.sum("neg")).scalar()
    tp, fp = F.col("pos_above") + F.col("pos"), F.col("neg_above") + F.col("neg")
    auc = sc.select(F.when((P > 0) & (N > 0),
                           F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)) / (P * N))).scalar()
    points = sc.select(F.col("t").alias("threshold"),
                       F.when(N > 0, fp / N).alias("fpr"), F.when(P > 0, tp / P).alias("tpr"))
    origin = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                             F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points).withColumn("auc", auc)


def best_threshold(roc: DataFrame) -> DataFrame:
    """The threshold with the largest ``tpr - fpr``; the highest threshold wins ties."""
    pts = roc.where(F.col("threshold").isNotNull()).withColumn("j", F.col("tpr") - F.col("fpr"))
    best = pts.agg(F.max_by(F.struct("threshold", "tpr", "fpr", "j"),
                            F.struct("j", "threshold")).alias("b"))
    return best.select("b.threshold", "b.tpr", "b.fpr", "b.j").where(F.col("threshold").isNotNull())


def pr_curve(df: DataFrame, label, score) -> DataFrame:
    """``(threshold, precision, recall, area)``: one row per distinct score plus a first row at
    recall 0, precision 1; ``area`` is the trapezoid area over increasing recall."""
    sc = score_counts(df, label, score)
    P = sc.select(F.sum("pos")).scalar()
    tp, fp = F.col("pos_above") + F.col("pos"), F.col("neg_above") + F.col("neg")
    prev_tp, prev_fp = F.col("pos_above"), F.col("neg_above")
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(F.lit(1.0))
    step = F.when(P > 0, F.col("pos") / P * (prec + prev_prec) / 2.0).otherwise(F.lit(0.0))
    area = sc.select(F.when(P > 0, F.sum(step))).scalar()
    points = sc.select(F.col("t").alias("threshold"), prec.alias("precision"),
                       F.when(P > 0, tp / P).alias("recall"))
    origin = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                             F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return origin.unionByName(points).withColumn("area", area)


def roc_auc(df: DataFrame, label, score) -> Column:
    """Trapezoid ROC area as a scalar subquery column."""
    sc = score_counts(df, label, score)
    P = sc.select(F.sum("pos")).scalar()
    N = sc.select(F.sum("neg")).scalar()
    return sc.select(F.when((P > 0) & (N > 0),
                            F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)) / (P * N))).scalar()


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def binary_report(df: DataFrame, label, predicted) -> DataFrame:
    """Per-class tp/fp/fn/support/precision/recall/F1 for classes 0 and 1, then 'macro',
    'weighted' and 'accuracy' rows (count columns null there)."""
    y, p = _col(label).cast("int"), _col(predicted).cast("int")
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp1"), F.count_if((y == 0) & (p == 1)).alias("fp1"),
               F.count_if((y == 1) & (p == 0)).alias("fn1"), F.count_if((y == 0) & (p == 0)).alias("tn1"))
    rows = []
    for cls, tp, fp, fn in (("0", "tn1", "fn1", "fp1"), ("1", "tp1", "fp1", "fn1")):
        prec = _safe_div(F.col(tp), F.col(tp) + F.col(fp))
        rec = _safe_div(F.col(tp), F.col(tp) + F.col(fn))
        rows.append(F.struct(F.lit(cls).alias("class"), F.col(tp).cast("bigint").alias("tp"),
                             F.col(fp).cast("bigint").alias("fp"), F.col(fn).cast("bigint").alias("fn"),
                             (F.col(tp) + F.col(fn)).cast("bigint").alias("support"),
                             prec.alias("precision"), rec.alias("recall"),
                             _safe_div(2 * prec * rec, prec + rec).alias("f1")))
    per_class = c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    summary = per_class.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("n"),
        (F.sum(F.col("tp")) / F.sum("support")).alias("acc"))
    null = F.lit(None).cast("bigint")
    srows = [
        F.struct(F.lit("macro").alias("class"), null.alias("tp"), null.alias("fp"), null.alias("fn"),
                 null.alias("support"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1")),
        F.struct(F.lit("weighted").alias("class"), null.alias("tp"), null.alias("fp"), null.alias("fn"),
                 null.alias("support"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1")),
        F.struct(F.lit("accuracy").alias("class"), null.alias("tp"), null.alias("fp"), null.alias("fn"),
                 F.col("n").cast("bigint").alias("support"), F.col("acc").alias("precision"),
                 F.col("acc").alias("recall"), F.col("acc").alias("f1")),
    ]
    return per_class.unionByName(summary.select(F.explode(F.array(*srows)).alias("r")).select("r.*"))


def log_loss(df: DataFrame, label, probability, eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy with clipped probabilities, and accuracy at 0.5."""
    p = F.least(F.greatest(_col(probability).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = _col(label).cast("int")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(y == 1, -F.ln(p)).otherwise(-F.ln(1 - p))).alias("log_loss"),
        F.avg(((p >= 0.5).cast("int") == y).cast("double")).alias("accuracy"))


def classifier_metrics(df: DataFrame, label: str, probability: str, threshold: float = 0.5,
                       by: list[str] | None = None) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 at ``probability >= threshold``, per group."""
    by = by or []
    y, pred = F.col(label).cast("int"), (F.col(probability) >= threshold).cast("int")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"), F.count_if((y == 0) & (pred == 0)).alias("tn"))
    prec = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(*by, ((F.col("tp") + F.col("tn")) / F.col("n_test")).alias("accuracy"),
                      prec.alias("precision"), rec.alias("recall"),
                      _safe_div(2 * prec * rec, prec + rec).alias("f1"), F.col("n_test").cast("bigint"))


def forecast_errors(df: DataFrame, actual: str, predicted: str, by: list[str]) -> DataFrame:
    """Count, mean absolute error and root mean squared error per group."""
    e = F.col(predicted) - F.col(actual)
    return df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


def compare_models(scored: DataFrame, label: str, probability: str, models: Sequence[str],
                   by: str = "model", threshold: float = 0.5) -> DataFrame:
    """One row per model: accuracy, ROC area, precision, recall and F1 of class 1 at
    ``probability >= threshold``, the test size, and ``best`` = 1 for the highest area
    (first listed model on ties).

    ``models`` names the values of ``by`` to report (a short, known list); each area is
    computed over that model's rows with the bucketed ranking of ``score_counts``.
    """
    metrics = classifier_metrics(scored, label, probability, threshold, by=[by])
    rows = [metrics.where(F.col(by) == name).select(
        by, "accuracy", roc_auc(scored.where(F.col(by) == name), label, probability).alias("auc"),
        "precision", "recall", "f1", "n_test", F.lit(i).alias("__order")) for i, name in enumerate(models)]
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    top = table.agg(F.min_by("__order", F.struct(-F.coalesce(F.col("auc"), F.lit(-1.0)), F.col("__order"))))
    return table.withColumn("best", (F.col("__order") == top.scalar()).cast("int")).drop("__order")
