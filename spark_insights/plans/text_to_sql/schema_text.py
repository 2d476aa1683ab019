"""Full schema text of whole databases, with original types, primary keys and foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.sources.tables import read_table


def user_columns(catalog: DataFrame) -> DataFrame:
    """Catalogued columns, each once, without those of internal ``sqlite_`` tables."""
    return catalog.where(~F.col("table_name").startswith("sqlite_")).dropDuplicates(["db_name", "table_name", "position"])


def chained_foreign_keys(columns: DataFrame) -> DataFrame:
    """Foreign keys for catalogs that record none: each table's last column refers to the table before it.

    Tables are ordered by name. A key needs a column with ``pk`` 1 in the table before; a
    database's first table has none. Returns ``db_name``, ``table_name``, ``col_name``,
    ``to_table`` and ``to_column``.
    """
    tables = columns.groupBy("db_name", "table_name").agg(
        F.max_by("col_name", "position").alias("col_name"), F.min(F.when(F.col("pk") == 1, F.col("col_name"))).alias("key"))
    before = Window.partitionBy("db_name").orderBy("table_name")
    return tables.select("db_name", "table_name", "col_name", F.lag("table_name").over(before).alias("to_table"), F.lag("key").over(before).alias("to_column")) \
        .where("to_column is not null")


def _listed(items: Column) -> Column:
    """Texts of an array of structs in the order of their first field."""
    return F.transform(F.array_sort(items), lambda x: x["text"])


def schema_texts(columns: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """One row per database: ``n_tables`` and the ``CREATE TABLE`` text of its tables by name.

    A catalog describes tables, not their rows, so one database always fits a task.
    """
    column_type = F.when(F.coalesce("col_type", F.lit("")) == "", "any").otherwise(F.col("col_type"))
    tables = columns.groupBy("db_name", "table_name").agg(
        _listed(F.collect_list(F.struct("position", F.concat_ws(" ", "col_name", column_type).alias("text")))).alias("lines"),
        _listed(F.collect_list(F.when(F.col("pk") > 0, F.struct("pk", F.col("col_name").alias("text"))))).alias("keys"))
    to = F.format_string("foreign key (%s) references %s(%s)", "col_name", "to_table", "to_column")
    links = foreign_keys.groupBy("db_name", "table_name").agg(_listed(F.collect_list(F.struct("col_name", to.alias("text")))).alias("links"))
    primary = F.when(F.size("keys") > 0, F.array(F.format_string("primary key (%s)", F.array_join("keys", ", ")))).otherwise(F.array().cast("array<string>"))
    lines = F.concat("lines", primary, F.coalesce("links", F.array().cast("array<string>")))
    text = F.concat(F.lit("CREATE TABLE "), "table_name", F.lit(" (\n    "), F.array_join(lines, ",\n    "), F.lit("\n)"))
    return tables.join(links, ["db_name", "table_name"], "left").groupBy("db_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_tables"),
        F.array_join(_listed(F.collect_list(F.struct("table_name", text.alias("text")))), "\n\n").alias("schema_text"))


def database_schema_text_job(spark: SparkSession, root: str) -> DataFrame:
    columns = user_columns(read_table(spark, root, "schema_columns"))
    return schema_texts(columns, chained_foreign_keys(columns))
