"""Import headerless text logs of clicks and purchases into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.sources.tables import SCHEMAS

#: Every line of both logs needs these; lines without them are set aside.
KEYS = ["session", "ts", "item_id"]
#: White space, quotes and line breaks inside a field are part of its value.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_text_log(spark: SparkSession, path: str, schema: str, keys: list[str], line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows of a headerless comma-separated log, and the text of its malformed lines.

    A line is malformed if one of ``keys`` is absent or has another type. Other fields that
    don't parse are null. Fields may hold line breaks unless ``line_breaks`` is false; then
    large files are split over many tasks, while otherwise each file is read by one.
    """
    rows = spark.read.schema(f"{schema}, malformed STRING").options(**CSV_OPTIONS) \
        .option("columnNameOfCorruptRecord", "malformed").option("multiLine", line_breaks).csv(path)
    columns = [c for c in rows.columns if c != "malformed"]
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    text = F.coalesce("malformed", F.to_csv(F.struct(*columns), CSV_OPTIONS))
    return rows.where(complete).select(*columns), rows.where(~complete).select(text.alias("line"))


def import_text_logs(spark: SparkSession, click_path: str, buy_path: str, out: str) -> DataFrame:
    """Import both logs; returns their rows with ``log`` ('click' or 'buy') and all columns of either.

    Writes typed tables to ``<out>/click_log`` and ``<out>/buy_log``, and malformed lines to
    ``<out>/malformed/click_log`` and ``<out>/malformed/buy_log``.
    """
    tables = []
    for log, name, path in (("click", "click_log", click_path), ("buy", "buy_log", buy_path)):
        rows, malformed = read_text_log(spark, path, SCHEMAS[name], KEYS)
        rows.write.parquet(f"{out}/{name}")
        malformed.write.parquet(f"{out}/malformed/{name}")
        tables.append(spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}").withColumn("log", F.lit(log)))
    return tables[0].unionByName(tables[1], allowMissingColumns=True).select("log", *KEYS, "category", "price", "qty")
