"""Streaming jobs equal their batch counterparts after stops, restarts and replays.

Each test writes small input files into a landing folder, runs the stream to the end
over part of them, adds the rest, restarts from the same checkpoint, and compares the
folded result with the batch job over all rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from spark_insights import oracle
from spark_insights.plans.clickstream import features
from spark_insights.plans.shop import ledger
from spark_insights.sources.tables import SCHEMAS
from spark_insights.streaming import clicks, shop
from spark_insights.streaming.common import batch_writer, read_batches, run_to_end

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _ts(sec: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=sec)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _same(a, b):
    return oracle.normalised_rows(a.collect()) == oracle.normalised_rows(b.collect())


CLICK_FILES = [
    [(1, _ts(0), 10, "S"), (1, _ts(5), 11, "3"), (2, _ts(1), 10, None), (2, _ts(1), 10, None)],
    [(1, _ts(2), 12, " 3"), (3, _ts(9), 10, "07"), (3, _ts(9), 9, "12")],
    # Late rows: earlier times for sessions already seen, plus a new session.
    [(1, _ts(-3), 13, "1"), (2, _ts(0), 14, ""), (4, _ts(4), 10, "s")],
    [(3, _ts(9), 9, "12"), (1, _ts(5), 11, "3")],
]


def _click_landing(spark, folder, files):
    for i, rows in enumerate(files):
        _land(spark, rows, SCHEMAS["click_log"], folder, f"part{i}")


def test_item_popularity_stream_survives_restart(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    _click_landing(spark, landing, CLICK_FILES[:2])
    run_to_end(clicks.start_item_counts(spark, landing, table, ckpt, max_files_per_trigger=1))
    for i, rows in enumerate(CLICK_FILES[2:], start=2):
        _land(spark, rows, SCHEMAS["click_log"], landing, f"part{i}")
    run_to_end(clicks.start_item_counts(spark, landing, table, ckpt, max_files_per_trigger=1))
    # A restart with no new files changes nothing.
    run_to_end(clicks.start_item_counts(spark, landing, table, ckpt))
    got = clicks.item_popularity_from_table(spark, table)
    all_clicks = spark.createDataFrame([r for f in CLICK_FILES for r in f], SCHEMAS["click_log"])
    want = features.click_counts(all_clicks).select("item_id", "n_clicks", "click_pop")
    assert _same(got, want)
    assert got.where("item_id = 10").first()["n_clicks"] == 5


def test_session_sequences_stream_orders_late_rows(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    _click_landing(spark, landing, CLICK_FILES[:3])
    run_to_end(clicks.start_session_sequences(spark, landing, table, ckpt, max_files_per_trigger=1))
    _land(spark, CLICK_FILES[3], SCHEMAS["click_log"], landing, "part3")
    run_to_end(clicks.start_session_sequences(spark, landing, table, ckpt))
    got = clicks.session_sequences_from_table(spark, table)
    all_clicks = spark.createDataFrame([r for f in CLICK_FILES for r in f], SCHEMAS["click_log"])
    want = features.session_sequences(all_clicks).join(
        features.session_categories(all_clicks).select("session", "categories"), "session") \
        .select("session", "items", "categories", "n")
    assert _same(got, want)
    one = got.where("session = 1").first()
    assert one["items"] == [13, 10, 12, 11, 11]
    assert one["categories"] == [1, -1, 13, 3, 3]


SALE_FILES = [
    # line_id, sale_id, sale_ts, customer_id, product_id, quantity, price_each, payment_method
    [(1, 100, _ts(0), 7, 1, 2, 1.25, "cash"), (2, 100, _ts(0), 7, 2, 1, 0.60, "cash"),
     (3, 101, _ts(1), None, 1, 1, 9.99, "Credit card")],
    # Replayed line 1, a late third line of sale 100 and a line naming an unknown product.
    [(1, 100, _ts(0), 7, 1, 2, 1.25, "cash"), (4, 100, _ts(0), 7, 3, 3, 0.35, "cash"),
     (5, 102, _ts(2), 8, 99, 40, 1.00, "CASH")],
    [(6, 103, _ts(3), 7, 2, -1, 0.60, "cash"), (7, 104, _ts(4), 8, 1, 0, 5.00, "card"),
     (4, 100, _ts(0), 7, 3, 3, 0.35, "cash")],
]
PRODUCTS = [(1, "a", "x", 1.0, 10, "s", "", _ts(0)), (2, "b", None, -1.0, 3, "s", "", _ts(0)),
            (3, None, "y", 2.0, 0, "s", "", _ts(0)), (4, "d", "y", 2.0, 5, "s", "", _ts(0))]


def test_shop_balances_stream_counts_each_line_once(spark, scratch):
    landing, ledger_dir, ckpt = (os.path.join(scratch, x) for x in ("in", "ledger", "ckpt"))
    products = spark.createDataFrame(PRODUCTS, SCHEMAS["shop_products"])
    schema = SCHEMAS["shop_sale_lines"]
    _land(spark, SALE_FILES[0], schema, landing, "part0")
    run_to_end(shop.start_shop_ledger(spark, landing, ledger_dir, ckpt))
    for i, rows in enumerate(SALE_FILES[1:], start=1):
        _land(spark, rows, schema, landing, f"part{i}")
    run_to_end(shop.start_shop_ledger(spark, landing, ledger_dir, ckpt, max_files_per_trigger=1))
    got = shop.balances_from_ledger(spark, products, ledger_dir)
    lines = spark.createDataFrame([r for f in SALE_FILES for r in f], schema)
    want = ledger.stock_after_sales(products, lines).select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("stock").alias("balance")) \
        .unionByName(ledger.loyalty_points(lines).select(
            F.lit("customer").alias("kind"), F.col("customer_id").alias("id"), F.col("points").alias("balance")))
    assert _same(got, want)
    by_key = {(r["kind"], r["id"]): r["balance"] for r in got.collect()}
    # Sale 100 is 2.50 + 0.60 + 1.05 = 4.15 over two files, so 4 points, not 2 + 0 + 1.
    assert by_key[("customer", 7)] == 4 + 0
    assert by_key[("product", 1)] == 10 - 2 - 1 - 0
    assert by_key[("product", 2)] == 3 - 1 + 1


def test_batch_writer_replay_is_not_counted_twice(spark, scratch):
    table = os.path.join(scratch, "t")
    write = batch_writer(table)
    batch = spark.createDataFrame([(1, 5)], "item_id bigint, n_clicks bigint")
    write(batch, 0)
    write(batch, 0)
    write(batch.withColumn("n_clicks", F.lit(6).cast("bigint")), 1)
    assert spark.read.parquet(table).count() == 3
    assert read_batches(spark, table).count() == 2


def test_reading_a_large_batch_does_not_gather_it_in_one_task(spark, scratch):
    table = os.path.join(scratch, "t")
    write = batch_writer(table)
    write(spark.range(0, 4000, 1, 4).select(F.col("id").alias("session"), F.lit(1).alias("n")), 0)
    write(spark.range(0, 4000, 1, 4).select(F.col("id").alias("session"), F.lit(2).alias("n")), 1)
    threshold = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # Written batches outgrow any size that Spark would broadcast by itself.
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_batches(spark, table).withColumn("task", F.spark_partition_id())
        per_task = [r["count"] for r in rows.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(per_task) == 8000
    assert max(per_task) < 4000
