"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import ensure_checkpoint_dir


def _links_to_least(edges: DataFrame, whole: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour.

    With ``whole`` the larger neighbours move (a large star); otherwise the
    smaller ones and the node itself (a small star). The minimum is combined
    before the shuffle, and the join that follows has one row a node on its
    other side, so a node with very many neighbours can be split.
    """
    if whole:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.join(least, "a")
    if whole:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(least.select("a", F.col("least").alias("b")))
        .where("a > b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one comparable type; direction, repeats, self
    links and NULL ends do not matter. Returns node and component. Large-star
    and small-star steps alternate until the edges stay as they are, which
    takes a number of steps that grows with the logarithm of the graph's size.
    Each step is checkpointed, so a lost executor costs one step.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    one, two = (F.col(f"`{name}`") for name in edges.columns[:2])
    edges = (
        edges.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"), (one != two).alias("apart"))
        .where("apart")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    before = state(edges)
    while before[0]:
        edges = _links_to_least(_links_to_least(edges, whole=True), whole=False).checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
