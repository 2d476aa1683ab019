"""Embedding tables as arrays and as matrices: standardised activations and the Gram matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.operators.vectors import (
    activations,
    matmul,
    position_moments,
    standardize_vectors,
    to_cells,
    transpose,
)
from spark_insights.sources.tables import read_table


def embedding_activations(vectors: DataFrame) -> DataFrame:
    """Each embedding standardised per position over the whole table, and the sigmoid,
    tanh, ReLU, leaky ReLU and softmax of the standardised vector."""
    z = standardize_vectors(vectors.select("vec_id", "embedding"), "embedding",
                            position_moments(vectors, "embedding"))
    acts = activations(F.col("z"))
    return z.select("vec_id", "z", *[c.alias(name) for name, c in acts.items()])


def embedding_gram(vectors: DataFrame) -> DataFrame:
    """``X^T X`` of the embedding matrix (rows = vectors) as cells ``(i, j, v)`` over positions."""
    x = to_cells(vectors, "vec_id", "embedding")
    return matmul(transpose(x), x)


def embedding_activations_job(spark: SparkSession, root: str) -> DataFrame:
    return embedding_activations(read_table(spark, root, "embeddings"))


def embedding_gram_job(spark: SparkSession, root: str) -> DataFrame:
    return embedding_gram(read_table(spark, root, "embeddings"))
