"""Joins that stay balanced when one key holds a large share of the rows.

Record data has catch-all keys (one accident index collecting a tenth or more
of all vehicle rows). A plain shuffle join sends all of such a key's rows to
one task. ``split_join`` cuts the rows of every key into parts and repeats the
other side once for each part that exists, so no list of heavy keys and no
threshold is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_join(big: DataFrame, small: DataFrame, key: str, part: Column) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``key``, one part of ``big`` at a time.

    ``part`` is a column of ``big`` that divides the rows of a large key, such
    as a block of row numbers or a hash with few values. The result has the
    columns of ``big`` followed by those of ``small`` other than ``key``, with
    the rows of a plain inner join.
    """
    parted = big.withColumn("__part", part)
    parts = parted.select(key, "__part").distinct()
    joined = parted.join(small.join(parts, key), [key, "__part"])
    return joined.select(*big.columns, *[c for c in small.columns if c != key])


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven to have at most ``max_rows`` rows.

    The check is one count over a lookup table. Above the bound the frame is
    returned unmarked and Spark plans a shuffle join (or decides at run time
    with adaptive execution).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
