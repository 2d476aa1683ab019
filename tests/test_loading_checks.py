"""Text import, missing values and rule-checked loads on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from spark_insights.operators import rules
from spark_insights.operators.missing import clear_missing, missing_report
from spark_insights.plans.clickstream.text_logs import import_text_logs
from spark_insights.plans.shop.loading import load_appointments


def test_text_logs_keep_fields_and_set_bad_lines_aside(spark, tmp_path):
    when = "2026-03-01T10:00:00.123456Z"
    clicks = [f"1,{when},10,S", f'1,{when},10," a,""b"""', f"1,{when},10,S", f'2,{when},11,"two\nlines"', f"3,{when},12,", f"4,{when},13,\" 07\"",
              "5", "x,2026-03-01T10:00:00.000000Z,1,S", f"6,{when},,S", "7,yesterday,1,S"]
    (tmp_path / "clicks").write_text("\n".join(clicks) + "\n", encoding="utf-8")
    (tmp_path / "buys").write_text(f"1,{when},10,0.1,2\n1,{when},10,much,2\n,{when},10,1.5,2\n", encoding="utf-8")
    out = str(tmp_path / "out")
    rows = import_text_logs(spark, str(tmp_path / "clicks"), str(tmp_path / "buys"), out).collect()
    at = dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert Counter(map(tuple, rows)) == Counter([
        ("click", 1, at, 10, "S", None, None), ("click", 1, at, 10, "S", None, None), ("click", 1, at, 10, ' a,"b"', None, None),
        ("click", 2, at, 11, "two\nlines", None, None), ("click", 3, at, 12, None, None, None), ("click", 4, at, 13, " 07", None, None),
        ("buy", 1, at, 10, None, 0.1, 2), ("buy", 1, at, 10, None, None, 2)])
    bad = [r["line"] for r in spark.read.parquet(f"{out}/malformed/click_log").collect()]
    assert sorted(bad) == sorted(["5", "x,2026-03-01T10:00:00.000000Z,1,S", f"6,{when},,S", "7,yesterday,1,S"])
    assert spark.read.parquet(f"{out}/malformed/buy_log").count() == 1
    assert spark.read.parquet(f"{out}/click_log").count() == 6


def test_missing_values_reach_no_summary(spark):
    rows = [(1.5, 1), (None, None), (math.nan, 3), (math.inf, 4), (-math.inf, 5), (-2.5, 0), (0.0, 1)]
    df = spark.createDataFrame(rows, "x double, n long")
    got = {r["measure"]: tuple(r)[1:] for r in missing_report(df, ["x", "n"]).collect()}
    assert got["x"] == (7, 1, 1, 2, -2.5, 1.5, pytest.approx(-1 / 3), pytest.approx(-1 / 7))
    assert got["n"] == (7, 1, 0, 0, 0.0, 5.0, pytest.approx(14 / 6), pytest.approx(2.0))
    assert [r["x"] for r in clear_missing(df, ["x"]).collect()] == [1.5, None, None, None, None, -2.5, 0.0]
    empty = missing_report(df.where("false"), ["x"]).first()
    assert tuple(empty) == ("x", 0, 0, 0, 0, None, None, None, None)


def test_a_rejected_customer_rejects_its_appointments(spark, tmp_path):
    customers = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "customer_id long, email string")
    day = dt.datetime(2026, 5, 1)
    visits = [(10, 1, day, "Scheduled"), (11, 2, day, "Completed"), (12, None, day, None), (13, 9, None, "scheduled"), (14, 3, day, "Cancelled"), (15, None, None, "")]
    appointments = spark.createDataFrame(visits, "appointment_id long, customer_id long, appointment_date timestamp, status string")
    out = str(tmp_path / "out")
    got = {(r["table_name"], r["id"]): (r["broken"], r["loaded"]) for r in load_appointments(customers, appointments, out).collect()}
    assert {i: b for (t, i), (b, _) in got.items() if t == "customers"} == {1: [], 2: ["email_unique"], 3: [], 4: [], 5: []}
    assert {i: b for (t, i), (b, _) in got.items() if t == "appointments"} == {
        10: [], 11: ["customer_fk"], 12: ["customer_not_null"], 13: ["customer_fk", "date_not_null", "status_check"], 14: [],
        15: ["customer_not_null", "date_not_null", "status_check"]}
    assert all(loaded == (not broken) for broken, loaded in got.values())
    assert {r["appointment_id"] for r in spark.read.parquet(f"{out}/appointments").collect()} == {10, 14}
    assert {r["customer_id"]: r["broken"] for r in spark.read.parquet(f"{out}/quarantine/customers").collect()} == {2: ["email_unique"]}


def test_rules_add_up_in_any_order(spark):
    rows = spark.createDataFrame([(1, None), (2, 5), (3, 5)], "id long, x long")
    checked = rules.check(rules.not_null(rules.unique(rows, "x_unique", "x", "id"), "x_not_null", "x"), "x_small", rows["x"] < 5)
    assert {r["id"]: r["broken"] for r in checked.collect()} == {1: ["x_not_null"], 2: ["x_small"], 3: ["x_small", "x_unique"]}
