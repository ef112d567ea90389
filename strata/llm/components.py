"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.withColumnRenamed("m", "lo")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) -> (node, component), the smallest node that each reaches.

    Nodes without a link to another node are left out; repeated and reversed links count
    once. Each round is two grouped minima and their joins, so a node with very many links
    is pre-aggregated and its join rows can be split; the number of rounds grows with the
    logarithm of a component's size. Edges never leave the executors.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).alias("mark")
    before = edges.agg(mark).first()
    while before["mark"][0]:
        edges = staged(_small_star(_large_star(edges)))
        after = edges.agg(mark).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
