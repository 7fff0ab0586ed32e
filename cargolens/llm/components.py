"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; the result has one row
    ``(node, component)`` for each node of a link, none for an empty table.

    Every pass links the neighbours of a node to the smallest among them, first
    the larger neighbours and then the others, until each component is a star
    around its smallest node. Passes grow with the logarithm of a component's
    diameter; a node with very many links costs partial sums and a join that
    adaptive execution can split, never one large group.
    """
    links = _larger_first(links)
    before = None
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, larger=True), larger=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _larger_first(links: DataFrame) -> DataFrame:
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.where("a > b").distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours to the smallest one: those above their node, or those below and the node."""
    around = links.select("a", "b")
    if larger:
        around = around.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b"))
        )
    return _larger_first(moved)
