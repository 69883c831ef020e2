"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014): every round is a grouping and a join over the edge list,
and the number of rounds grows with the logarithm of the component size, not
with its diameter, so long chains (a road, a row of grid cells) converge
quickly. Edge lists are checkpointed between rounds to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpointing


def _oriented(edges: DataFrame) -> DataFrame:
    # Each undirected edge once, as (src, dst) with src > dst; self loops dropped.
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # For every node u, link each larger neighbour to the smallest node of u's
    # closed neighbourhood.
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    linked = both.join(smallest, "src").where(F.col("dst") > F.col("src"))
    return _oriented(linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    # For every node u, link u and each smaller neighbour to the smallest of them.
    smallest = edges.groupBy("src").agg(F.min("dst").alias("m"))
    linked = edges.join(smallest, "src")
    pairs = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).union(
        smallest.select(F.col("src"), F.col("m").alias("dst"))
    )
    return _oriented(pairs)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex: component is the smallest id connected to it.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (any
    direction, repeats and self loops allowed). Vertices without edges are
    their own component.
    """
    spark = vertices.sparkSession
    ensure_checkpointing(spark)
    current = _oriented(edges).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        # Converged when the round leaves the edge set unchanged.
        if nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            current = nxt
            break
        current = nxt
    # At the fixed point every non-root points straight at its component's minimum.
    labels = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
