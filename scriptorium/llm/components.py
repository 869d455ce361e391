"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.steps import saved


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-attach neighbours to the smallest node around each node.

    ``edges`` are rows (a, b). For each ``a`` with smallest neighbour ``m``
    (itself included) every ``b`` that takes part becomes an edge (b, m). The
    minimum is aggregated before the join, so a node with very many edges is
    spread like any large join key. The graph can have as many nodes as there
    are rows, so no side of the join is broadcast.
    """
    least = edges.groupBy(F.col("a").alias("c")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = edges.join(least.hint("merge"), F.col("a") == F.col("c"))
    moved = joined.where("b > a") if larger_only else joined
    ends = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        ends = ends.union(least.select(F.col("c").alias("a"), F.col("m").alias("b")))
    return ends.where("a != b").distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges``, the component being its smallest node.

    ``edges`` holds two columns of one ordered type, in any direction.
    Alternates two steps until every component is a star around its smallest
    node: hang larger neighbours on the smallest one, then smaller neighbours.
    The number of steps grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    pairs, before = saved(pairs, f"{name}-0"), None
    step = 0
    while True:
        mark = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or mark[0] == 0:
            break
        before, step = mark, step + 1
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = saved(_hang(_hang(both, larger_only=True), larger_only=False), f"{name}-{step}")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
