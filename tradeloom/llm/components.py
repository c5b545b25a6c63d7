"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (a, b), both 64-bit integers.

    Each round every node joins the neighbour of least hash, itself included, and the graph between these
    neighbours is what is left; about half of the nodes go in a round.  Every round is written, so a lost
    executor costs one round at most.  ``component`` is a node of the component.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    members = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda name: F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("to"))
        joined = both.groupBy("a").agg(F.min(ranked("b")).alias("least")).select(F.col("a").alias("node"), F.least("least", ranked("a")).to.alias("component"))
        step = stored(joined, "component-step")
        if members is None:
            members = step
        else:
            next_step = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
            moved = members.join(next_step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            members = stored(moved, "components")
        of = lambda name: step.select(F.col("node").alias(name), F.col("component").alias(f"new_{name}"))
        left = edges.join(of("a"), "a").join(of("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = stored(left.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return members if members is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
