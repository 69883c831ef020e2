"""Repeatable surrogate keys: a row's position in a fixed global sort.

``monotonically_increasing_id`` alone depends on how the input is split, and a
global ``row_number()`` pulls every row through one task. Here the rows are
range-partitioned and sorted in parallel, each row gets its position inside
its partition, and a running total of the partition sizes (one row per
partition, so its size is bounded by the partition count) is broadcast back
and added. The sorted, numbered rows are checkpointed to reliable storage
before the sizes are counted, because range bounds are sampled and a
recomputation could otherwise split the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpointing

# monotonically_increasing_id puts the partition index above the low 33 bits.
_POSITION_BITS = 33


def positional_ids(df: DataFrame, order: Sequence[str], id_col: str, partitions: int | None = None,
                   seed: int = 17) -> DataFrame:
    """Add ``id_col``: the zero-based position of each row sorted by ``order``, ascending, NULLs last.

    Rows tied on every ``order`` column take consecutive IDs in an arbitrary
    order. A random tie-breaker lets the range partitioner split a large group
    of tied rows over many tasks instead of sending it to one.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_last() for c in order] + [F.col("__tie").asc()]
    numbered = (
        df.withColumn("__tie", F.rand(seed))
        .repartitionByRange(partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__raw", F.monotonically_increasing_id())
        .drop("__tie")
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__raw"), _POSITION_BITS)
    sizes = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition, so bounded by ``partitions``: gathered once,
    # turned into running offsets, and broadcast back as a small local table.
    offsets, total = [], 0
    for row in sorted(sizes.collect()):
        offsets.append((row["__part"], total))
        total += row["__n"]
    offset_table = spark.createDataFrame(offsets, "__part long, __offset long")
    keyed = numbered.join(F.broadcast(offset_table), part == F.col("__part"))
    position = F.col("__raw").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return keyed.withColumn(id_col, (F.col("__offset") + position).cast("bigint")).drop("__raw", "__part", "__offset")


def running_totals(df: DataFrame, key: str, amount: str, total_col: str) -> DataFrame:
    """Add ``total_col``: the sum of ``amount`` over all rows with a smaller ``key``, NULLs last.

    ``key`` must be unique. Totals run inside range partitions, and one sum per
    partition is carried over to the later ones.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    ranged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), F.col(key).asc_nulls_last())
              .withColumn("__part", F.spark_partition_id()).checkpoint(eager=True))
    offsets, total = [], 0
    for row in sorted(ranged.groupBy("__part").agg(F.sum(amount)).collect()):
        offsets.append((row[0], total))
        total += row[1] or 0
    earlier = Window.partitionBy("__part").orderBy(F.col(key).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("__inside", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    offset_table = spark.createDataFrame(offsets, "__part int, __offset long")
    return inside.join(F.broadcast(offset_table), "__part").withColumn(
        total_col, F.col("__offset") + F.col("__inside")).drop("__part", "__offset", "__inside")


def positional_ids_sql(table: str, order: Sequence[str], id_col: str) -> str:
    """DuckDB text of ``positional_ids`` over ``table``, for checking the operator."""
    cols = ", ".join(f'"{c}" ASC NULLS LAST' for c in order)
    return f'SELECT *, CAST(row_number() OVER (ORDER BY {cols}) - 1 AS BIGINT) AS "{id_col}" FROM {table}'
