"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has two long columns, a and b; loops and rows with nulls are
    ignored. Returns node and root. Two steps alternate until nothing changes:
    each node hands its larger neighbours to its smallest one, then its smaller
    ones. Every step is a grouped minimum and a join, so no node's neighbours
    have to fit in one task.
    """
    edges = stored(edges.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least.select("a", "least")).where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes when the edges do."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
