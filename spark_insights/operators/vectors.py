"""Array-valued columns: per-position standardisation, activation functions, and matrices
stored as cell tables ``(i, j, v)``.

Array work stays inside one row with Spark's higher-order functions; matrix products are
a join on the inner index and a grouped sum, so neither operand is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Slope of the leaky ReLU for negative inputs.
LEAKY_SLOPE = 0.01


def position_moments(df: DataFrame, col: str) -> DataFrame:
    """Mean and population deviation of every array position ``i`` over all rows."""
    cells = df.select(F.posexplode(col).alias("i", "x"))
    return cells.groupBy("i").agg(F.avg(F.col("x").cast("double")).alias("mean"),
                                  F.stddev_pop(F.col("x").cast("double")).alias("std"))


def standardize_vectors(df: DataFrame, col: str, moments: DataFrame, out: str = "z") -> DataFrame:
    """``(x - mean) / std`` at every position, with per-position moments (0 where std is 0).

    The moments (one row per position, so as small as the vector length) are turned into
    two literal arrays, and each row is transformed with the element index.
    """
    rows = moments.orderBy("i").collect()
    means = F.array(*[F.lit(float(r["mean"])) for r in rows])
    stds = F.array(*[F.lit(float(r["std"] or 0.0)) for r in rows])
    z = F.transform(col, lambda x, i: F.when(stds[i] > 0, (x.cast("double") - means[i]) / stds[i])
                    .otherwise(F.lit(0.0)))
    return df.withColumn(out, z)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def activations(vec: Column, alpha: float = LEAKY_SLOPE) -> dict[str, Column]:
    """Element-wise sigmoid, tanh, ReLU and leaky ReLU, and the max-shifted softmax."""
    top = F.array_max(vec)
    shifted = F.transform(vec, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return {
        "sigmoid": F.transform(vec, sigmoid),
        "tanh": F.transform(vec, lambda x: F.tanh(x)),
        "relu": F.transform(vec, lambda x: F.greatest(x, F.lit(0.0))),
        "leaky_relu": F.transform(vec, lambda x: F.when(x > 0, x).otherwise(F.lit(alpha) * x)),
        "softmax": F.transform(shifted, lambda x: x / total),
    }


def to_cells(df: DataFrame, row: str, col: str) -> DataFrame:
    """An array column as the cell table ``(i = row key, j = position, v)``."""
    return df.select(F.col(row).alias("i"), F.posexplode(col).alias("j", "v")) \
        .select("i", F.col("j").cast("bigint"), F.col("v").cast("double"))


def transpose(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matrix_add(a: DataFrame, b: DataFrame | float) -> DataFrame:
    """``a + b`` for a cell table or a scalar; a cell missing on one side counts as 0."""
    if not isinstance(b, DataFrame):
        return a.select("i", "j", (F.col("v") + F.lit(float(b))).alias("v"))
    joined = a.withColumnRenamed("v", "va").join(b.withColumnRenamed("v", "vb"), ["i", "j"], "full")
    return joined.select("i", "j", (F.coalesce("va", F.lit(0.0)) + F.coalesce("vb", F.lit(0.0))).alias("v"))


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a @ b``: cells joined on the inner index, products summed per output cell.

    A key of the inner index meets only its own cells on each side (a row of ``a``'s
    transpose or of ``b``), so the pairs per key are bounded by the matrix widths.
    """
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("va"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("vb"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("va") * F.col("vb")).alias("v"))


def identity(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1.0).alias("v"))
