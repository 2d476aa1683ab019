"""Scrape-log outcomes, request checks and forecasts on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from spark_insights.plans.prices.series import window_forecaster
from spark_insights.plans.risk.records import validate
from spark_insights.plans.text.scrape_log import classify_records


def test_each_error_kind_gives_its_parts(spark):
    # Made-up log records with the messages that Python and HTTP clients write.
    lines = ["7\n7\npage\nHTTP Error 404: Not Found",
             "8\n8\n'charmap' codec can't encode characters in position 12-15: character maps to <undefined>",
             "9\n9\n'ascii' codec can't decode byte 0xe2 in position 40: ordinal not in range(128)",
             "10\n10\nconnection lost", "11\nall went well", "12", None]
    rows = {r["id"]: r for r in classify_records(spark.createDataFrame([(x,) for x in lines], "record string")).collect()}
    parts = ("error_kind", "http_status", "codec", "stopped_at", "first_position", "last_position")
    assert tuple(rows["7"][p] for p in parts) == ("http", 404, None, None, None, None)
    assert tuple(rows["8"][p] for p in parts) == ("codec", None, "charmap", None, 12, 15)
    assert tuple(rows["9"][p] for p in parts) == ("codec", None, "ascii", "0xe2", 40, 40)
    assert tuple(rows["10"][p] for p in parts) == ("other", None, None, None, None, None)
    assert rows["10"]["message"] == "connection lost"
    assert [rows[i]["status"] for i in ("11", "12", None)] == ["succeeded"] * 3
    assert (rows["7"]["n_failed"], rows["7"]["n_succeeded"]) == (4, 3)


@pytest.mark.parametrize(("payload", "errors"), [
    ('{"Age": 99999999999}', ["Age"]), ('{"BMI": "5d"}', ["BMI"]), ('{"BMI": "1f"}', ["BMI"]),
    ('{"BMI": "NaN"}', ["BMI"]), ('{"Age": 4.5}', ["Age"]), ('{"Age": " 61 ", "BMI": "2.5e1"}', [])])
def test_bad_numbers_are_errors_of_their_field(spark, payload, errors):
    requests = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), payload)], "request_id long, received_at timestamp, payload string")
    row = validate(requests).first()
    assert (row["errors"], row["status"]) == (errors, "invalid" if errors else "ok")


def test_flat_ticker_is_forecast_to_stay(spark):
    day = dt.date(2026, 1, 1)
    bars = [(t, day + dt.timedelta(i), 5.0 if t == "FLAT" else 10.0 + i % 7) for t in ("FLAT", "WAVE") for i in range(80)]
    rows = {r["ticker"]: r for r in window_forecaster(spark.createDataFrame(bars, "ticker string, trade_date date, close double")).collect()}
    assert set(rows) == {"FLAT", "WAVE"}
    assert rows["FLAT"]["n_test"] > 0 and rows["FLAT"]["mae"] == 0
