"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b): nodes joined by a path share a label, one of them.

    Each round maps every node to its smallest neighbour, if smaller, and keeps
    only edges between different images, so a group shrinks to one node in few
    rounds whatever its size. Null ends and loops are ignored.
    """
    work = Scratch(edges.sparkSession)
    edges = work.saved(edges.where("a <> b").select("a", "b").distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = work.saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        if labels is None:
            labels = step.withColumnRenamed("next", "label")
        else:
            moved = step.withColumnRenamed("node", "label")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        a, b = (step.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next")) for c in "ab")
        edges = work.saved(edges.join(a, "a").join(b, "b").where("a_next <> b_next")
                           .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b"))
                           .distinct())
    return work.finish(edges.select(F.col("a").alias("node"), F.col("b").alias("label")) if labels is None else labels)
