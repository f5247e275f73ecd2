"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.session import materialize


def _toward_minimum(pairs: DataFrame, keep_all: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    ``pairs`` holds (node, neighbour). With ``keep_all`` only larger neighbours are
    linked anew (the large star); otherwise ``pairs`` must hold smaller neighbours
    only, and the node itself is linked too (the small star). The minimum per node is
    pre-aggregated, and joined back so that a hub's links can be split over tasks.
    """
    lowest = pairs.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    if keep_all:
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        moved = pairs.filter("neighbour > node").join(lowest, "node").select(
            F.col("neighbour").alias("a"), F.col("lowest").alias("b"))
    else:
        moved = pairs.join(lowest, "node").select(
            F.col("neighbour").alias("a"), F.col("lowest").alias("b")).union(lowest.select("node", "lowest"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    The links are rewritten until each one points at its component's smallest node.
    Every step is written to the shared checkpoint folder, so that a lost executor
    costs at most one step. Links with a null end and links of a node to itself are
    ignored; an empty table gives an empty table.
    """
    current = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = current.select(F.col("a").alias("node"), F.col("b").alias("neighbour")).union(
            current.select(F.col("b"), F.col("a")))
        large = _toward_minimum(both, keep_all=True)
        down = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour"))
        current = materialize(_toward_minimum(down, keep_all=False), "components")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b"), F.col("b")).distinct())
