"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.session import materialize

#: Edges that one task of a round takes.
EDGES_PER_TASK = 200_000


def components(edges: DataFrame, store: str) -> DataFrame:
    """(node, root) for all nodes of ``edges`` (a, b): the smallest node that each one reaches.

    Every round links the larger neighbours of each node, then the smaller ones, to the
    smallest neighbour, until only stars are left.  A round's edges are written below
    ``store``, so that a lost executor costs a task and not the rounds before.  They are dealt
    by their first node to as many tasks as their number asks for, and grouped and joined there.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, turn = materialize(links, f"{store}/0"), None, 0
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before, turn = state, turn + 1
        tasks = -(-state["n"] // EDGES_PER_TASK)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).repartition(tasks, "a")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.repartition(tasks, "a").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = smaller.unionByName(least.withColumnRenamed("m", "b"))
        links = materialize(stars.repartition(tasks, "a").distinct(), f"{store}/{turn}")
