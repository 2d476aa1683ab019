"""Running shop balances: product stock and customer loyalty points from streamed sale lines.

Sale lines are de-duplicated on ``line_id`` in the streaming state store, so a replayed
line (in the same batch or any later one) passes only once. Each batch then writes two
small aggregates to a ledger: quantity sold per product, and the partial amount per
sale. Loyalty truncates each *sale's* amount, and the lines of one sale may arrive in
different batches, so points cannot be added per batch; the ledger keeps exact per-sale
partial sums (``DECIMAL(18,2)``) and the balances fold them, which gives the same result
however the lines were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.plans.shop.ledger import MONEY, line_amount
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table
from spark_insights.streaming.common import attempt_path, read_batches, read_file_stream, run_to_end, table_source


def _ledger_writer(ledger: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            moves = batch.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
            sales = batch.groupBy("sale_id").agg(
                F.first("customer_id", ignorenulls=True).alias("customer_id"),
                F.sum(line_amount()).cast(MONEY).alias("amount"))
            moves.write.parquet(attempt_path(f"{ledger}/product_moves", batch_id))
            sales.write.parquet(attempt_path(f"{ledger}/sale_amounts", batch_id))
        finally:
            batch.unpersist()
    return write


def start_shop_ledger(spark: SparkSession, source: str, ledger: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the de-duplicating ledger writer over sale-line files under ``source``."""
    lines = read_file_stream(spark, source, "shop_sale_lines", max_files_per_trigger) \
        .dropDuplicates(["line_id"])
    writer = lines.writeStream.outputMode("append").foreachBatch(_ledger_writer(ledger)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def balances_from_ledger(spark: SparkSession, products: DataFrame, ledger: str) -> DataFrame:
    """Current balances: ``('product', product_id, stock)`` for every product row and
    ``('customer', customer_id, points)`` for every known customer."""
    moves = read_batches(spark, f"{ledger}/product_moves").groupBy("product_id") \
        .agg(F.sum("sold").alias("sold"))
    stock = products.select("product_id", "stock_quantity").join(moves, "product_id", "left").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"),
        (F.col("stock_quantity") - F.coalesce("sold", F.lit(0))).cast("bigint").alias("balance"))
    sales = read_batches(spark, f"{ledger}/sale_amounts").groupBy("sale_id").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.sum("amount").cast(MONEY).alias("amount"))
    points = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(F.col("amount").cast("bigint")).cast("bigint").alias("balance"))
    return stock.unionByName(points.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"),
                                           "balance"))


def shop_balances_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sale-line table to its end into a fresh ledger and return the balances."""
    ledger, ckpt = scratch_path(spark, "shop-ledger"), scratch_path(spark, "shop-ledger-checkpoint")
    run_to_end(start_shop_ledger(spark, table_source(root, "shop_sale_lines"), ledger, ckpt))
    return balances_from_ledger(spark, read_table(spark, root, "shop_products"), ledger)
