"""File readers and writers: exact round trips on small files the tests write."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from spark_insights.sources.files import (
    read_csv,
    read_event_log,
    read_line_records,
    read_marked_records,
    write_csv,
)


def test_csv_round_trip_keeps_quotes_commas_and_newlines(spark, scratch):
    rows = [(1, 'a "quoted", word', 2.5), (2, "line one\nline two", None), (3, "", -1.0), (4, None, 0.0)]
    df = spark.createDataFrame(rows, "id int, text string, x double")
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    back = read_csv(spark, path, schema="id int, text string, x double", multiline=True)
    got = sorted((r["id"], r["text"], r["x"]) for r in back.collect())
    # CSV has no null/empty distinction for strings: both read back as null.
    assert got == [(1, 'a "quoted", word', 2.5), (2, "line one\nline two", None), (3, None, -1.0),
                   (4, None, 0.0)]
    with pytest.raises(AnalysisException):
        write_csv(df, path)


def test_event_log_reads_declared_columns(spark, scratch):
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("7,2026-03-01T10:00:00.000Z,214,S\n7,2026-03-01T10:00:05.500Z,215,\n8,bad,216,3\n")
    df = read_event_log(spark, folder, "session long, ts timestamp, item_id long, category string",
                        columns=["session", "ts", "item_id"])
    got = sorted((r["session"], r["ts"], r["item_id"]) for r in df.collect())
    assert got[:2] == [(7, dt.datetime(2026, 3, 1, 10, 0), 214), (7, dt.datetime(2026, 3, 1, 10, 0, 5, 500000), 215)]
    assert got[2][0] == 8 and got[2][1] is None
    assert df.columns == ["session", "ts", "item_id"]


def test_line_records_group_consecutive_lines_per_file(spark, scratch):
    folder = os.path.join(scratch, "bodies")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("  170 \n150\n\n165\n\t120\n180\n")  # the last record is incomplete
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("160\nabc\n")
    df = read_line_records(spark, folder, ["height_cm", "weight_lb"])
    got = sorted((os.path.basename(r["path"]), r["record"], r["height_cm"], r["weight_lb"]) for r in df.collect())
    assert got == [("a.txt", 0, 170, 150), ("a.txt", 1, 165, 120), ("b.txt", 0, 160, None)]


def test_marked_records_paired_and_unpaired(spark, scratch):
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.txt"), "w") as f:
        f.write("MARK\n first \nMARK\nbetween\nMARK\nsecond\n  line\nMARK\ntail")
    paired = read_marked_records(spark, folder, "MARK", paired=True)
    assert [r["record"] for r in paired.orderBy("record_no").collect()] == ["first", "second\n  line"]
    loose = read_marked_records(spark, folder, "MARK")
    assert [r["record"] for r in loose.orderBy("record_no").collect()] == ["first", "between", "second\n  line"]
