"""Connected components of an edge table by alternating large-star and small-star steps.

Each step points the neighbours of a node at the smallest node it knows, until every component is one star.
Only Spark sees the edges. A node with very many neighbours is safe: minima combine before the shuffle, and the
join back is on ``~node``, a key that no earlier shuffle used, so adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayqc.session import checkpoint_root


def _with_smallest(edges: DataFrame) -> DataFrame:
    """(node, other) with the smallest of the node's others, as ``low``."""
    low = edges.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("low"))
    return edges.join(low, F.expr("~node = ~of")).drop("of")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_smallest(both).where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges lead from the larger to the smaller node."""
    return (_with_smallest(edges)
            .select(F.explode(F.array(
                F.struct("node", F.col("low").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e"))
            .select("e.node", "e.other").where("node <> other").distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node that has an edge; component is the smallest node reachable.

    Loops and repeated edges are allowed; edges with a missing end are ignored. Runs until nothing changes.
    """
    checkpoint_root(edges.sparkSession)
    stars = (edges.where(f"`{a}` <> `{b}`")
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.expr("cast(xxhash64(node, other) as decimal(38))"))).first()
        if now == before or not now[0]:
            break
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return (stars.select("node", F.col("other").alias("component"))
            .unionByName(stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
