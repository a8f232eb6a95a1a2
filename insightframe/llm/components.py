"""Connected components of a link table, as rounds of aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has columns ``a`` and ``b`` of one type, in any direction and number; links that hold
    a NULL or join a node to itself are ignored, and nodes without others are not returned.
    Every round points all neighbours of a node to the smallest of them, first those above
    the node and then those below, until only stars around the smallest nodes are left: about
    the logarithm of the longest path in rounds. A node with very many links only enters
    minimums and joins that Spark can split.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        links = materialize(_below(_above(links)), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _state(links: DataFrame) -> tuple:
    digest = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(digest), F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF)))).first())


def _above(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbours and itself."""
    smaller = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    larger = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    joined = larger.join(smaller, "node", "left")
    return joined.select(F.col("other").alias("a"), F.coalesce("least", "node").alias("b"))


def _below(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    turned = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return turned.union(least.select("a", F.col("least").alias("b"))).distinct()
