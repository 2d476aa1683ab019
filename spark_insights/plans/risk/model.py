"""Train a boosted risk classifier, score every valid request, and explain the margins.

Explanations are exact path attributions for the tree ensemble: walking each tree from
its root to the leaf a record reaches, the change in node value at every split is
credited to the split's feature. The root values (times tree weights) give the base,
and base plus contributions equals the model's raw margin for that record. The trees
are a small table shipped to the tasks; records are processed in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.sampling import split
from spark_insights.plans.risk.records import FEATURES, conform_wide, validate
from spark_insights.session import cut_lineage, scratch_path
from spark_insights.sources.tables import read_table

SEED = 42
HOLDOUT_SHARE = 0.2


def labelled_frame(valid: DataFrame, seed: int = SEED) -> DataFrame:
    """Conformed features with label, a holdout flag for an exact fifth of the labelled payloads,
    and a flag for the first copy of each resubmitted payload (so it trains once)."""
    label = F.when(F.col("Cath") == "CAD", 1.0).when(F.col("Cath") == "Normal", 0.0)
    known = valid.select("request_id", F.sha2("payload", 256).alias("__digest"), label.alias("label"))
    # One row per payload, by partial aggregates: a payload resubmitted very often is one
    # counter per task, and its join side is split by adaptive skew handling.
    payloads = known.groupBy("__digest").agg(F.min("request_id").alias("__first"), F.max("label").alias("__label"))
    drawn = split(payloads.where("__label is not null").select("__digest"), "__digest", seed, HOLDOUT_SHARE)
    held = drawn.where("split = 'test'").select("__digest", F.lit(1).alias("holdout"))
    flagged = known.join(payloads.join(held, "__digest", "left"), "__digest").select(
        "request_id", "label", F.coalesce("holdout", F.lit(0)).alias("holdout"), (F.col("request_id") == F.col("__first")).alias("first_copy"))
    return conform_wide(valid).join(flagged, "request_id")


def fit_risk_model(frame: DataFrame, seed: int = SEED):
    train = frame.where(F.col("label").isNotNull() & (F.col("holdout") == 0) & F.col("first_copy"))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=50, maxDepth=4, stepSize=0.1,
                         seed=seed).fit(data)


def score(frame: DataFrame, model) -> DataFrame:
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(frame)
    pred = model.transform(data)
    p = vector_to_array("probability")[1]
    return pred.select("request_id", (100.0 * p).alias("probability"),
                       F.when(100.0 * p >= 50.0, "CAD").otherwise("Normal").alias("prediction"),
                       F.col("holdout").cast("int").alias("holdout"), "label",
                       vector_to_array("rawPrediction")[1].alias("margin"))


def tree_table(model) -> list[dict]:
    """Nodes of every tree: id, feature, threshold, children and value (small: the model size)."""
    trees = []
    jtrees = model._java_obj.trees()
    weights = list(model.treeWeights)
    for t, jt in enumerate(jtrees):
        stack = [(jt.rootNode(), 0)]
        next_id = 1
        rows = {}
        while stack:
            node, nid = stack.pop()
            internal = node.getClass().getSimpleName() == "InternalNode"
            row = {"value": node.prediction(), "feature": -1, "threshold": 0.0, "left": -1, "right": -1}
            if internal:
                row["feature"] = node.split().featureIndex()
                row["threshold"] = node.split().threshold()
                row["left"], row["right"] = next_id, next_id + 1
                stack.append((node.leftChild(), next_id))
                stack.append((node.rightChild(), next_id + 1))
                next_id += 2
            rows[nid] = row
        trees.append({"weight": weights[t], "nodes": [rows[i] for i in range(len(rows))]})
    return trees


def explain(frame: DataFrame, model) -> DataFrame:
    """Rows ``(request_id, feature, contribution)`` plus one ``feature = '(base)'`` row per request;
    their sum is the request's raw margin."""
    trees = tree_table(model)
    n_feat = len(FEATURES)
    base = float(sum(t["weight"] * t["nodes"][0]["value"] for t in trees))

    def attribute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[FEATURES].to_numpy(dtype=float)
            contrib = np.zeros((len(pdf), n_feat))
            for t in trees:
                nodes, w = t["nodes"], t["weight"]
                feat = np.array([n["feature"] for n in nodes])
                thr = np.array([n["threshold"] for n in nodes])
                left = np.array([n["left"] for n in nodes])
                right = np.array([n["right"] for n in nodes])
                val = np.array([n["value"] for n in nodes])
                cur = np.zeros(len(pdf), dtype=int)
                while True:
                    active = feat[cur] >= 0
                    if not active.any():
                        break
                    rows = np.nonzero(active)[0]
                    f = feat[cur[rows]]
                    go_left = x[rows, f] <= thr[cur[rows]]
                    nxt = np.where(go_left, left[cur[rows]], right[cur[rows]])
                    np.add.at(contrib, (rows, f), w * (val[nxt] - val[cur[rows]]))
                    cur[rows] = nxt
            out = pd.DataFrame({
                "request_id": np.repeat(pdf["request_id"].to_numpy(), n_feat + 1),
                "feature": np.tile(np.array(["(base)"] + FEATURES, dtype=object), len(pdf)),
                "contribution": np.column_stack([np.full(len(pdf), base), contrib]).ravel(),
            })
            yield out

    cols = frame.select("request_id", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FEATURES])
    return cols.mapInPandas(attribute, "request_id long, feature string, contribution double")


def risk_scoring(requests: DataFrame, out: str | None = None, seed: int = SEED):
    valid = validate(requests).where("status = 'ok'")
    frame = cut_lineage(labelled_frame(valid, seed))
    model = fit_risk_model(frame, seed)
    scores = score(frame, model)
    if out:
        model.write().save(f"{out}/model")
        frame.sparkSession.createDataFrame([(i, f) for i, f in enumerate(FEATURES)], "position int, feature string") \
            .write.parquet(f"{out}/feature_order")
        scores.write.parquet(f"{out}/scores")
    return frame, model, scores


def risk_scoring_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    _, _, scores = risk_scoring(read_table(spark, root, "risk_requests"), out or scratch_path(spark, "risk-model"))
    return scores.select("request_id", "probability", "prediction", "holdout")


def risk_explanations_job(spark: SparkSession, root: str) -> DataFrame:
    frame, model, _ = risk_scoring(read_table(spark, root, "risk_requests"))
    return explain(frame, model)
