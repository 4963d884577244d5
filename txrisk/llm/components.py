"""Connected components of an undirected graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.tables import keep


def _toward_smallest(edges: DataFrame, small: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to the smallest one around it."""
    if small:
        around = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    tied = around.join(lowest, "u")
    moved = tied.select(F.col("v").alias("a"), F.col("low").alias("b")) if small else tied.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    if small:
        moved = moved.union(lowest.select("u", "low"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is named by its smallest node.

    Alternates the large-star and small-star steps until no edge moves.  Both
    keep the components as they are and flatten them into stars, in a number
    of passes that grows with the logarithm of the longest chain.  Edges with
    a null end and self-loops are ignored.  Each pass is written to shared
    storage; the session only sees one row of totals per pass.
    """
    edges = keep(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "component-edges"
    )
    before = None
    while True:
        totals = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if totals == before or not totals[0]:
            break
        before = totals
        edges = keep(_toward_smallest(_toward_smallest(edges, small=False), small=True), "component-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
