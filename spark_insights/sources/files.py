"""File sources and sinks: CSV, event logs, line-pair records, marker-separated records
and labelled file manifests. Each reads many files in parallel; nothing is read on the
driver."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STANDARD_CHARSETS = {"us-ascii", "iso-8859-1", "utf-8", "utf-16be", "utf-16le", "utf-16", "utf-32"}
# Strip all leading and trailing white space (``trim`` keeps tabs and newlines).
EDGE_SPACE = r"^\s+|\s+$"


def read_csv(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False) -> DataFrame:
    """Headered CSV with quoted fields; types from ``schema`` or inferred when none is given."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header row and no index column; an existing ``path`` is an error unless
    the caller picks another save ``mode``."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def read_event_log(spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None,
                   timestamp_format: str | None = None) -> DataFrame:
    """Headerless CSV with declared column names and types, optionally only some columns."""
    reader = spark.read.schema(schema)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def _decoded_files(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", F.decode("content", encoding).alias("text"))


def read_line_records(spark: SparkSession, path: str, fields: Sequence[str], encoding: str = "utf-8") -> DataFrame:
    """Integer records made of ``len(fields)`` consecutive non-blank lines, numbered from 0 per file.

    Lines are stripped of surrounding white space and blank lines are dropped first. Files
    are read in parallel; each file's lines are grouped by ``position div len(fields)``.
    """
    n = len(fields)
    text = _decoded_files(spark, path, encoding)
    lines = text.select("path", F.posexplode(F.split("text", r"\r?\n")).alias("pos", "line")) \
        .select("path", "pos", F.regexp_replace("line", EDGE_SPACE, "").alias("line")) \
        .where(F.col("line") != "")
    idx = F.row_number().over(Window.partitionBy("path").orderBy("pos")) - 1
    numbered = lines.withColumn("i", idx)
    grouped = numbered.groupBy("path", (F.col("i") / n).cast("long").alias("record")).agg(
        F.sort_array(F.collect_list(F.struct("i", "line"))).alias("ls"))
    full = grouped.where(F.size("ls") == n)
    return full.select("path", "record", *[F.expr(f"try_cast(ls[{k}].line AS BIGINT)").alias(f)
                                           for k, f in enumerate(fields)])


def split_marked_text(df: DataFrame, col: str, marker: str, paired: bool = False) -> DataFrame:
    """Trimmed records between occurrences of ``marker`` in ``col``, numbered from 1 per row.

    By default every stretch between two consecutive markers is a record. With
    ``paired=True`` markers are consumed two at a time (open, close), so a stretch that
    follows a closing marker is skipped.
    """
    m = re.escape(marker)
    if paired:
        pieces = F.regexp_extract_all(F.col(col), F.lit(f"(?s){m}(.*?){m}"), 1)
        exploded = df.select("*", F.posexplode(pieces).alias("__pos", "__piece"))
    else:
        parts = F.split(F.col(col), m)
        inner = F.when(F.size(parts) > 2, F.slice(parts, 2, F.size(parts) - 2)).otherwise(F.array().cast("array<string>"))
        exploded = df.select("*", F.posexplode(inner).alias("__pos", "__piece"))
    return exploded.select(*[c for c in df.columns if c != col], (F.col("__pos") + 1).alias("record_no"),
                           F.regexp_replace("__piece", EDGE_SPACE, "").alias("record"))


def read_marked_records(spark: SparkSession, path: str, marker: str, encoding: str = "utf-8",
                        paired: bool = False) -> DataFrame:
    """Marker-separated multi-line records from every file under ``path``."""
    return split_marked_text(_decoded_files(spark, path, encoding), "text", marker, paired)


def file_manifest(spark: SparkSession, root: str, extensions: Sequence[str], per_class: int | None = None) -> DataFrame:
    """Labelled files under ``root/<class>/<file>``: label is the class folder's index in sorted
    order. The extension filter (case-insensitive) comes before the per-class cap, and files
    are taken in path order. Only file metadata is read, never the contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path", "length")
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    cls = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    kept = files.where(ext.isin(*[e.lower().lstrip(".") for e in extensions])).withColumn("class_name", cls)
    if per_class is not None:
        kept = kept.withColumn("__n", F.row_number().over(Window.partitionBy("class_name").orderBy("path"))) \
            .where(F.col("__n") <= per_class).drop("__n")
    classes = files.select(cls.alias("class_name")).distinct()
    labels = classes.withColumn("label", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int"))
    return kept.join(labels, "class_name").select("path", "class_name", "label", "length")
