"""How deep each vertex lies in a graph: its k-core number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpointing


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(id, neighbours, core)`` for every vertex with an edge.

    ``core`` is the largest k for which some set of vertices contains this one and
    gives all its members at least k neighbours inside the set. ``edges`` has
    ``src`` and ``dst``; direction, repeats and self loops do not matter.

    Every vertex starts with its number of neighbours and then takes the largest k
    such that k neighbours have at least k, until nothing changes; that limit is
    the core number (Lü, Zhou, Zhang and Stanley, "The H-index of a network node
    and its relation to degree and coreness", 2016). Neighbours are counted by
    value first, so a vertex with very many of them stays a short list.
    """
    ensure_checkpointing(edges.sparkSession)
    pairs = edges.select("src", "dst").union(edges.select("dst", "src")).where("src <> dst").distinct().checkpoint(eager=True)
    cores = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    cores = cores.withColumn("core", F.col("neighbours")).checkpoint(eager=True)
    total = cores.agg(F.sum("core")).first()[0]
    at_least = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("core")))
    while total:
        counts = pairs.join(cores.select(F.col("id").alias("dst"), "core"), "dst").groupBy("src", "core").agg(
            F.count(F.lit(1)).alias("n"))
        lower = counts.select("src", F.least("core", at_least).alias("core")).groupBy(F.col("src").alias("id")).agg(
            F.max("core").alias("core"))
        cores = cores.drop("core").join(lower, "id").checkpoint(eager=True)
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:  # values never rise
            break
    return cores
