"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a bigint, b bigint); nodes share a root if a path joins them.

    Each pass merges every node into the neighbour (or itself) with the least
    hash and keeps only the edges between merged nodes, so the graph shrinks by
    a constant factor. Every pass is written to the shared folder, which also
    keeps the plans short. Self-loops and repeated edges are allowed; nulls
    are left out.
    """
    edges = stored(edges.select("a", "b").where("a is not null and b is not null").distinct(), "component-edges")
    passes = []
    while not passes or not edges.isEmpty():
        ends = edges.union(edges.select("b", "a")).union(edges.select("a", "a"))
        least = F.min(F.struct(F.xxhash64("b").alias("hash"), F.col("b").alias("id")))
        step = stored(ends.groupBy(F.col("a").alias("node")).agg(least.alias("least")).select("node", F.col("least.id").alias("root")), "component-step")
        passes.append(step)
        left, right = (step.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab")
        merged = edges.join(left, "a").join(right, "b").where("a_root != b_root")
        edges = stored(merged.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "component-edges")
    roots = passes.pop()
    while passes:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = passes.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return roots
