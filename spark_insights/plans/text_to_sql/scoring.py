"""Score model generations: cut out the SQL, list statements, and token overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.sources.tables import read_table

SELECT_LINE = r"^\s*(?i:select)"
STATEMENT = r"(?is)SELECT\s.*?;"


def extract_sql(df: DataFrame, col: str = "predicted") -> DataFrame:
    """``sql``: from the first line starting with SELECT (any case, after white space) to the
    end, or the whole text; ``final``: trimmed, with a closing ';' added when missing."""
    lines = F.split(F.col(col), "\n")
    hits = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(SELECT_LINE), i)),
                    lambda i: i.isNotNull())
    first = F.array_min(hits)
    sql = F.when(F.col(col).isNull(), F.lit(None)) \
        .when(first.isNull(), F.col(col)) \
        .otherwise(F.array_join(F.slice(lines, first + 1, F.size(lines)), "\n"))
    trimmed = F.regexp_replace(F.col("sql"), r"^\s+|\s+$", "")
    final = F.when(F.col("sql").isNull(), F.lit(None)) \
        .when(trimmed.endswith(";"), trimmed).otherwise(F.concat(trimmed, F.lit(";")))
    return df.withColumn("sql", sql).withColumn("final", final)


def extract_statements(df: DataFrame, col: str = "predicted") -> DataFrame:
    """One row per SELECT statement (through the next ';') found in the text, numbered from 1."""
    found = df.select("example_id", F.posexplode(F.regexp_extract_all(F.col(col), F.lit(STATEMENT), 0))
                      .alias("pos", "statement"))
    return found.select("example_id", (F.col("pos") + 1).cast("int").alias("pos"), "statement")


def _token_set(c: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.coalesce(c, F.lit("")), r"\s+"), lambda t: t != ""))


def token_overlap(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Summed true/false positives and negatives of whitespace token sets; precision,
    recall and F1 (0 on a zero denominator); accuracy equals recall."""
    t, p = _token_set(F.col(truth)), _token_set(F.col(predicted))
    sums = df.agg(F.sum(F.size(F.array_intersect(t, p))).alias("tp"),
                  F.sum(F.size(F.array_except(p, t))).alias("fp"),
                  F.sum(F.size(F.array_except(t, p))).alias("fn"))

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return sums.select(F.col("tp").cast("bigint"), F.col("fp").cast("bigint"), F.col("fn").cast("bigint"),
                       prec.alias("precision"), rec.alias("recall"),
                       ratio(2 * prec * rec, prec + rec).alias("f1"), rec.alias("accuracy"))


def extract_sql_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_sql(read_table(spark, root, "sql_examples")).select("example_id", "sql", "final")


def extract_statements_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_statements(read_table(spark, root, "sql_examples"))


def sql_token_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return token_overlap(extract_sql(read_table(spark, root, "sql_examples")), "output", "final")
