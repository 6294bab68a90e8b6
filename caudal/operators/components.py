"""Connected components of a graph that lives on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.session import materialize


def _starred(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges ``a > b``: neighbours of a node move to its smallest one.

    The large star moves the larger neighbours, the small star the smaller ones and the
    node itself.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    met = both.join(least, "a")
    moved = met.where("b > a").select(F.col("b").alias("a"), "low") if large else met.select(F.col("b").alias("a"), "low").unionByName(
        least.select("a", "low"))
    return moved.where("a != low").select("a", F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, of one ordered type).

    The component is its smallest node. Large and small star steps take turns, so the
    number of rounds grows with the logarithm of the longest chain of links. Nodes that are
    linked with nothing but themselves are left out.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_starred(materialize(_starred(edges, large=True), "links"), large=False), "links")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
