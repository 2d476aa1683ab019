"""Declared schemas for the raw tables and a reader that enforces them.

Each table lives at ``<root>/<name>.parquet``. Declaring the schema (instead of
inferring it) keeps the plan stable, lets Parquet prune columns and push filters, and
fails fast when a file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "click_log": "session BIGINT, ts TIMESTAMP, item_id BIGINT, category STRING",
    "buy_log": "session BIGINT, ts TIMESTAMP, item_id BIGINT, price DOUBLE, qty BIGINT",
    "video_responses": "video_id STRING, fetched_at TIMESTAMP, body STRING",
    "video_comments": "comment_id BIGINT, video_id STRING, published_at TIMESTAMP, text STRING",
    "sentiment_terms": "term STRING, valence DOUBLE",
    "bookings": ("booking_id BIGINT, months_as_member BIGINT, weight DOUBLE, days_before STRING, "
                 "day_of_week STRING, time STRING, category STRING, attended INT"),
    "price_bars": ("ticker STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
                   "close DOUBLE, adj_close DOUBLE, volume BIGINT"),
    "sql_examples": "example_id BIGINT, instruction STRING, output STRING, predicted STRING",
    "schema_columns": ("db_name STRING, table_name STRING, position INT, col_name STRING, "
                       "col_type STRING, not_null INT, default_value STRING, pk INT"),
    "risk_requests": "request_id BIGINT, received_at TIMESTAMP, payload STRING",
    "shop_products": ("product_id BIGINT, name STRING, category STRING, price DOUBLE, "
                      "stock_quantity BIGINT, supplier STRING, description STRING, added_date TIMESTAMP"),
    "shop_sale_lines": ("line_id BIGINT, sale_id BIGINT, sale_ts TIMESTAMP, customer_id BIGINT, "
                        "product_id BIGINT, quantity BIGINT, price_each DOUBLE, payment_method STRING"),
    "customer": ("c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
                 "c_mktsegment STRING"),
    "orders": ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
               "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table with its declared schema, optionally only ``columns``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_clicks(spark: SparkSession, root: str) -> DataFrame:
    """The click log, without rows that lack a session, time or item."""
    return (read_table(spark, root, "click_log")
            .where(F.col("session").isNotNull() & F.col("ts").isNotNull() & F.col("item_id").isNotNull()))


def read_buys(spark: SparkSession, root: str) -> DataFrame:
    """The buy log, without rows that lack a session, time or item."""
    return (read_table(spark, root, "buy_log")
            .where(F.col("session").isNotNull() & F.col("ts").isNotNull() & F.col("item_id").isNotNull()))
