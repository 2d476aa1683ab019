"""Table rules checked row by row, so that good rows can be loaded and the others kept with a reason.

A rule adds its name to the ``broken`` list of the rows that break it. As in SQL, a null
passes UNIQUE, CHECK and REFERENCES rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mark(rows: DataFrame, name: str, breaks: Column) -> DataFrame:
    own = F.when(F.coalesce(breaks, F.lit(False)), F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
    before = F.col("broken") if "broken" in rows.columns else F.array().cast("array<string>")
    return rows.withColumn("broken", F.array_sort(F.concat(before, own)))


def check(rows: DataFrame, name: str, holds: Column) -> DataFrame:
    """Rows for which ``holds`` is false break the rule; null passes."""
    return _mark(rows, name, ~holds)


def not_null(rows: DataFrame, name: str, column: str) -> DataFrame:
    return _mark(rows, name, F.col(column).isNull())


def unique(rows: DataFrame, name: str, column: str, key: str) -> DataFrame:
    """Of rows with the same value in ``column``, the one with the smallest ``key`` passes.

    The first keys come from partial minima, so a value that very many rows share is never
    gathered in one task.
    """
    first = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__value")).agg(F.min(key).alias("__first"))
    joined = rows.join(first, rows[column] == first["__value"], "left")
    return _mark(joined, name, F.col(key) != F.col("__first")).drop("__value", "__first")


def references(rows: DataFrame, name: str, column: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose ``column`` is not among ``parent_key`` of ``parents`` break the rule."""
    known = parents.select(F.col(parent_key).alias("__parent")).where("__parent is not null").distinct()
    joined = rows.join(known, rows[column] == known["__parent"], "left")
    return _mark(joined, name, F.col(column).isNotNull() & F.col("__parent").isNull()).drop("__parent")
