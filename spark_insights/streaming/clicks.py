"""Running click aggregates: item click counts and per-session ordered click lists.

Both keep their aggregate in the streaming state store (checkpointed with the query),
emit only the keys a batch touched (``update`` mode), and write them to a per-batch
folder. No watermark is set: late rows count like any others, so state is never
expired and a key's newest row always holds its complete value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions import recode_category, round_half_even
from spark_insights.session import scratch_path
from spark_insights.streaming.common import (
    batch_writer,
    latest_per_key,
    read_batches,
    read_file_stream,
    run_to_end,
    table_source,
)

POP_PLACES = 5


def start_item_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the running click count per item; each batch writes the items it changed.

    The count is a partial (map-side) aggregate before the state shuffle, so an item
    with a large share of clicks costs one counter per task.
    """
    clicks = read_file_stream(spark, source, "click_log", max_files_per_trigger) \
        .where(F.col("item_id").isNotNull())
    counts = clicks.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_clicks"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def item_popularity_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Current clicks per item and each item's share of all clicks, from the written batches."""
    counts = latest_per_key(read_batches(spark, table), ["item_id"], ["n_clicks"])
    total = counts.select(F.sum("n_clicks")).scalar()
    return counts.select("item_id", F.col("n_clicks").cast("bigint").alias("n_clicks"),
                         round_half_even(F.col("n_clicks") / F.lit(total), POP_PLACES).alias("click_pop"))


def start_session_sequences(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the running per-session click lists; each batch writes the sessions it extended.

    State holds each session's clicks as ``(ts, item_id, category code)``; sorting the
    list when it is written puts late clicks in their place.
    """
    clicks = read_file_stream(spark, source, "click_log", max_files_per_trigger) \
        .where(F.col("session").isNotNull() & F.col("ts").isNotNull() & F.col("item_id").isNotNull())
    lists = clicks.groupBy("session").agg(
        F.collect_list(F.struct("ts", "item_id", recode_category("category").alias("cat_code"))).alias("o"))

    def ordered(batch: DataFrame) -> DataFrame:
        o = F.sort_array("o")
        return batch.select("session", F.transform(o, lambda x: x["item_id"]).alias("items"),
                            F.transform(o, lambda x: x["cat_code"]).alias("categories"),
                            F.size("o").alias("n"))

    writer = lists.writeStream.outputMode("update").foreachBatch(batch_writer(table, ordered)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def session_sequences_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Each session's current item and category lists from the written batches."""
    return latest_per_key(read_batches(spark, table), ["session"], ["items", "categories", "n"])


# Jobs over the raw tables -------------------------------------------------------------

def running_item_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the click table to its end into a fresh table and return the current counts."""
    table, ckpt = scratch_path(spark, "item-clicks"), scratch_path(spark, "item-clicks-checkpoint")
    run_to_end(start_item_counts(spark, table_source(root, "click_log"), table, ckpt))
    return item_popularity_from_table(spark, table)


def running_session_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    table, ckpt = scratch_path(spark, "session-lists"), scratch_path(spark, "session-lists-checkpoint")
    run_to_end(start_session_sequences(spark, table_source(root, "click_log"), table, ckpt))
    return session_sequences_from_table(spark, table)
