"""Frequent itemsets: every combination of items that enough baskets contain.

Baskets with the same items are counted as one, so the work depends on how many
different baskets there are. A set is grown by one later item at a time. What is
left of a basket behind the set is all that matters for growing it further, so
rows that agree in both are merged before the next step. Only frequent sets grow,
as no set is more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpointing


def frequent_itemsets(baskets: DataFrame, counts: Sequence[str], minimum: int) -> DataFrame:
    """Non-empty sets of items whose baskets add up to ``minimum`` or more in the first of ``counts``.

    ``baskets`` has ``items`` (an array of texts; repeats and NULLs are ignored)
    and the columns ``counts``. The result has ``items``, sorted by code point, and
    the sums of all ``counts`` over the baskets that hold the whole set.
    """
    if minimum < 1:
        raise ValueError("a frequent set needs at least one basket")
    ensure_checkpointing(baskets.sparkSession)
    sums = [F.sum(c).alias(c) for c in counts]
    items = baskets.select(F.explode(F.array_distinct("items")).alias("item"), counts[0]).where("item IS NOT NULL")
    # Each basket has few items, so few items can be frequent.
    frequent = [r["item"] for r in items.groupBy("item").agg(F.sum(counts[0]).alias("n")).where(F.col("n") >= minimum).collect()]
    rest = F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isin(frequent))))
    grown = baskets.select(F.array().cast("array<string>").alias("items"), rest.alias("rest"), *counts)
    levels: list[DataFrame] = []
    while True:
        grown = (
            grown.select("items", "rest", *counts, F.posexplode("rest").alias("at", "item"))
            .select(F.concat("items", F.array("item")).alias("items"),
                    F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), *counts)
            .groupBy("items", "rest").agg(*sums)
            .checkpoint(eager=True)
        )
        level = grown.groupBy("items").agg(*sums).where(F.col(counts[0]) >= minimum).checkpoint(eager=True)
        levels.append(level)
        if level.isEmpty():
            return reduce(DataFrame.union, levels)
        grown = grown.join(level.select("items"), "items", "left_semi")
