"""Connected components of an undirected graph, in rounds that shrink every path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.session import materialize, run_dir


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    ``small`` looks at lesser neighbours and moves the node too; otherwise
    only greater neighbours move.
    """
    both = edges.select("a", "b") if small else edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = both.join(least, "a")
    if small:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame, limit: int = 100) -> DataFrame:
    """``node, root``: the least node that each node of ``edges`` (``a, b``) is connected with.

    Alternates large and small stars (Kiveris et al., 2014), which end after a
    logarithmic number of rounds. Every round is written to the shared folder.
    Nodes without an edge to another node are not returned. Raises if
    ``limit`` rounds were not enough.
    """
    folder = run_dir(edges.sparkSession, "components")
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, seen = materialize(ordered, f"{folder}/0"), None
    for step in range(1, limit + 1):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == seen or not state[0]:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        edges, seen = materialize(_stars(_stars(edges, small=False), small=True), f"{folder}/{step}"), state
    raise RuntimeError(f"components not complete after {limit} rounds")
