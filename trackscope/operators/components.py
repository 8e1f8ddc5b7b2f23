"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.plans.workspace import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has whole-number columns ``a`` and ``b``.  Each step joins every
    node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is a star around its smallest
    node; the number of steps grows with the logarithm of its size.
    """
    edges = stage(_larger_first(links), "components")
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        edges = stage(_to_smallest(_to_smallest(edges, larger=True), larger=False), "components")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(found.select("component", "component").distinct())


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of it and its neighbours."""
    seen = edges.union(edges.select("b", "a")) if larger else edges
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = seen.join(least, "a")
    if larger:
        return _larger_first(moved.where("b > a").select(F.col("b").alias("a"),
                                                         F.col("least").alias("b")))
    return _larger_first(moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .union(least.select("a", "least")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and a sum over their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())
