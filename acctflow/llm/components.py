"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.scratch import Scratch


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Point every neighbour of a node (larger ones, or with `small` the others) at the least one it knows.

    The least neighbour is found with a map-side aggregate and joined back, so a node with very
    many links is not gathered in one task.
    """
    sides = edges if small else edges.union(edges.select("v", "u"))
    least = sides.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("node"), F.least("node", "least").alias("least"))
    spread = sides.join(least, F.col("u") == F.col("node"))
    if small:
        moved = spread.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("node", "least"))
    else:
        moved = spread.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame, scratch: Scratch, label: str = "links") -> DataFrame:
    """Rows (node, component) for every node of `links` (columns a, b): the least node reachable.

    Self-links and nulls are ignored. Ends when a pair of steps changes nothing; each step's
    links are a written table and the one before is deleted.
    """
    start = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before, step = scratch.save(start, f"{label}-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before, step = state, step + 1
        moved = _star(_star(edges, small=False), small=True)
        edges = scratch.save(moved, f"{label}-{step}")
        scratch.drop(f"{label}-{step - 1}")
