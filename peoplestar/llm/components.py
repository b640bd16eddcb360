"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def _stars(edges: DataFrame, both: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (and itself): all larger
    neighbours if ``both`` directions are known, else the smaller ones."""
    if both:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(least, "a")
    if both:
        linked = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in
    ``links`` (two id columns); nodes that are their own component are left out.

    Alternates large and small stars until the graph is a set of stars, in a
    number of rounds that grows with the logarithm of the longest chain."""
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    seen = None
    while True:
        edges = reliable_checkpoint(_stars(_stars(edges, True), False))
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
