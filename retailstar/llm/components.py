"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root of every node in edges (columns a and b, bigint).

    Nodes have the same root exactly when edges connect them; which node is
    the root is arbitrary. In each round every node joins the lowest-ranked of
    its neighbours and itself, with ranks drawn anew by hashing, and the graph
    shrinks to the chosen nodes. Stars and cliques take two or three rounds,
    long chains a number of rounds that grows with the logarithm of their
    length. Rows with a null or with a = b add nothing.
    """
    edges = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b")
    edges = saved(edges.union(edges.select("b", "a")).distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c, salt=len(steps): F.struct(F.xxhash64(F.lit(salt), c).alias("rank"), F.col(c).alias("node"))
        lowest = edges.groupBy("a").agg(F.min(rank("b")).alias("best"))
        chosen = saved(lowest.select(F.col("a").alias("node"), F.least("best", rank("a"))["node"].alias("next")))
        steps.append(chosen)
        left = chosen.select(F.col("node").alias("a"), F.col("next").alias("x"))
        right = chosen.select(F.col("node").alias("b"), F.col("next").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = saved(moved.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].select("node", F.col("next").alias("root"))
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), "next")
        roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return saved(roots)
