"""Data quality of all numeric measures: how much is missing, and in what form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.missing import clear_missing, missing_report
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

MEASURES = {
    "bookings": ["months_as_member", "weight"],
    "buy_log": ["price", "qty"],
    "price_bars": ["open", "high", "low", "close", "adj_close", "volume"],
    "shop_products": ["price", "stock_quantity"],
    "shop_sale_lines": ["quantity", "price_each"],
}


def missing_value_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report every measure, named ``table.column``, and write all tables with only null for missing."""
    out, reports = out or scratch_path(spark, "present-values"), []
    for name, columns in MEASURES.items():
        table = read_table(spark, root, name)
        clear_missing(table, columns).write.parquet(f"{out}/{name}")
        reports.append(missing_report(table, columns).withColumn("measure", F.concat(F.lit(f"{name}."), "measure")))
    return reduce(DataFrame.unionByName, reports)
