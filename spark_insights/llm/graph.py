"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.storage import materialise


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Link every neighbour in ``(u, v)`` to the smallest node that ``u`` can see."""
    low = neighbours.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return neighbours.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node in ``links (a, b)``; the component is its smallest node.

    Alternates two rewrites that keep components intact: link a node's larger neighbours
    to the smallest one it sees, then its smaller ones. Links turn into one star per
    component in a logarithmic number of passes. A hub's neighbours stay separate rows.
    Self links give a component of one; null ends are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .where("a is not null and b is not null")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    edges, before = materialise(links.where("u > v").distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("u > v").distinct()
        small = _to_smallest(large).unionByName(
            large.groupBy("u").agg(F.min("v").alias("v"))).where("u > v").distinct()
        edges = materialise(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(edges.withColumnRenamed("u", "node"), "node", "left") \
        .select("node", F.coalesce("v", "node").alias("component"))
