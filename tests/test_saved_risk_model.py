"""Scoring with a saved risk model, and the hold-out of the scoring job."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spark_insights.plans.risk import serving
from spark_insights.plans.risk.model import labelled_frame
from spark_insights.plans.risk.records import validate


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> str:
    """A model of two made-up measures: the outcome is ill where the first exceeds the second."""
    path = str(tmp_path_factory.mktemp("risk") / "service")
    rows = [(i, float(i * 7 % 50), float(i * 11 % 50), float(i * 7 % 50 > i * 11 % 50)) for i in range(300)]
    serving.save_risk_model(spark.createDataFrame(rows, "request_id long, pressure double, age double, label double"), ["pressure", "age"], path)
    return path


def scores(df, path) -> dict:
    return {r["request_id"]: (r["probability"], r["prediction"]) for r in serving.score_with_saved_model(df, path).collect()}


def test_features_are_matched_by_name(spark, saved):
    assert serving.load_risk_model(spark, saved)[1] == ["pressure", "age"]
    rows = spark.createDataFrame([(1, 45.0, 5.0), (2, 5.0, 45.0), (3, 45.0, 5.0), (4, 40.0, None)], "request_id long, pressure double, age double")
    got = scores(rows, saved)
    assert got == scores(rows, saved)
    assert got[1] == got[3] and got[1][1] == "CAD" and got[1][0] > 50
    assert got[2][1] == "Normal" and got[2][0] < 50
    turned = rows.select(F.lit("x").alias("unknown"), "age", "pressure", "request_id")
    assert scores(turned, saved) == got
    assert scores(rows.where("request_id = 2"), saved)[2] == got[2]
    lacking, zero = rows.select("request_id", "pressure"), rows.withColumn("age", F.lit(0.0))
    assert scores(lacking, saved) == scores(zero, saved)


def test_new_requests_are_the_valid_ones_without_outcome(spark, small, scratch):
    from spark_insights.sources.tables import read_table

    got = serving.risk_new_request_scoring_job(spark, small, f"{scratch}/out")
    valid = validate(read_table(spark, small, "risk_requests")).where("status = 'ok'")
    want = {r["request_id"] for r in valid.where("Cath is null or Cath not in ('CAD', 'Normal')").collect()}
    rows = got.collect()
    assert {r["request_id"] for r in rows} == want and len(rows) == len(want) > 0
    assert all(0 <= r["probability"] <= 100 and (r["prediction"] == "CAD") == (r["probability"] >= 50) for r in rows)


def test_an_exact_fifth_of_labelled_payloads_is_held_out(spark):
    when = dt.datetime(2026, 3, 1)
    rows = [(i, when, json.dumps({"Age": 30 + i % 43, "Cath": ["CAD", "Normal", "unclear"][i % 3]})) for i in range(400)]
    frame = labelled_frame(validate(spark.createDataFrame(rows, "request_id long, received_at timestamp, payload string"))).collect()
    payload = {i: p for i, _, p in rows}
    labelled = {payload[r["request_id"]] for r in frame if r["label"] is not None}
    held = {payload[r["request_id"]] for r in frame if r["holdout"] == 1}
    assert len(frame) == 400 and held < labelled
    assert len(held) == -(-len(labelled) // 5)
    assert sum(r["first_copy"] for r in frame) == len(set(payload.values()))
