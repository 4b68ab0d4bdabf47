"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


# Nodes with more than one in this many of all link ends are hubs; there can only be fewer hubs than this.
_HUBS = 1000


def with_smallest(links: DataFrame) -> DataFrame:
    """Add to every written link (a, b) the smallest b of its a as ``least``.

    The links of a hub stay where they are: its smallest neighbour is sent to
    them, as there are fewer than 1000 hubs. Only other links are exchanged by node.
    """
    ends = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    ends = materialize(ends, "smallest")
    total = ends.agg(F.sum("n")).first()[0] or 0
    hubs = F.broadcast(ends.where(F.col("n") * _HUBS > total).drop("n"))
    others = ends.where(F.col("n") * _HUBS <= total).drop("n")
    return links.join(hubs, "a").unionByName(links.join(hubs, "a", "left_anti").join(others, "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (columns a, b) the smallest node it can reach: columns node, component.

    Alternates two steps until nothing changes: each node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones. A node with very
    many neighbours is never gathered in one place. The number of steps grows with the
    logarithm of the longest chain. Each step is written out, which cuts its lineage.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = materialize(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        # The smallest neighbour itself stays tied to its node, which is the link with b = least.
        small = with_smallest(materialize(large, "larger-links"))
        edges = small.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
