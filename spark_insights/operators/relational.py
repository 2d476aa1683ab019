"""Relational building blocks: lookups, existence flags, first-per-key and top-k.

All are single Spark operators or short compositions; Catalyst picks the join
strategy and adaptive execution broadcasts a side only when its measured size is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_insights.session import cut_lineage


def _cols(names) -> list:
    return [names] if isinstance(names, (str, Column)) else list(names)


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | dict[str, str],
           columns: dict[str, str], default=None) -> DataFrame:
    """Left join that fetches ``columns`` ({dim column: new name}) and fills misses.

    ``on`` may map left key names to dimension key names. Left rows never multiply as
    long as the dimension is unique on its key.
    """
    if isinstance(on, dict):
        pairs = list(on.items())
    else:
        pairs = [(k, k) for k in _cols(on)]
    right = dim.select(*[F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(pairs)],
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = [df[l] == right[f"__k{i}"] for i, (l, _) in enumerate(pairs)]
    out = df.join(right, on=cond, how="left").drop(*[f"__k{i}" for i in range(len(pairs))])
    if default is not None:
        out = out.fillna({dst: default for dst in columns.values()})
    return out


def mark_matches(df: DataFrame, other: DataFrame, on: str | Sequence[str], name: str) -> DataFrame:
    """Add a 0/1 column that says whether the row's key occurs in ``other``; never multiplies rows."""
    keys = _cols(on)
    flags = other.select(*keys).distinct().withColumn(name, F.lit(1))
    return df.join(flags, on=keys, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order_by`` (which should end in a unique column)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def top_n_per_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group, numbered from 1.

    The ``row_number() <= n`` filter lets Spark insert a per-partition group limit
    before the shuffle, so only ``n`` rows per group and task cross the network.
    """
    w = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order_by``, numbered from 1 (a bounded top-k, then a rank)."""
    limited = df.orderBy(*order_by).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def sequential_ids(df: DataFrame, order_by: Sequence[Column], start, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order without a single-task window.

    The frame is range-partitioned by the sort and checkpointed so partition membership
    is fixed; partition sizes (one row per partition) give each partition's offset, and
    rows are numbered inside their partition only.
    """
    from spark_insights.session import cut_lineage

    sorted_df = cut_lineage(df.orderBy(*order_by).withColumn("__pid", F.spark_partition_id()))
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    prior = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias("__off"))
    within = Window.partitionBy("__pid").orderBy(*order_by)
    return sorted_df.join(offsets, "__pid").withColumn(
        name, (F.lit(start) + F.col("__off") + F.row_number().over(within)).cast("bigint")) \
        .drop("__pid", "__off")


#: Tables of at most this many groups are broadcast to the groups' rows.
FEW_GROUPS = 100_000


def broadcast_if_few(per_group: DataFrame) -> DataFrame:
    """``per_group`` computed once, and broadcast in joins unless it has over ``FEW_GROUPS`` rows.

    Rows then meet their group's values where they are. With few groups, exchanging them by
    group would send most rows to a few tasks.
    """
    per_group = cut_lineage(per_group)
    return F.broadcast(per_group) if per_group.count() <= FEW_GROUPS else per_group


def in_ranges(df: DataFrame, keys: Sequence[str], name: str = "__range") -> DataFrame:
    """Rows cut into ranges of ``keys`` that hold about equally many, numbered in order by ``name``.

    There are as many ranges as the shuffle has partitions. The result is written once, since
    sampling the ranges again could number them otherwise.
    """
    return cut_lineage(df.repartitionByRange(*keys).withColumn(name, F.spark_partition_id()))
