"""Reading the record tables from a data folder.

Each table is one parquet dataset ``<data_dir>/<name>.parquet``. Parquet keeps
column pruning and predicate pushdown free: every job selects only what it
needs and Catalyst pushes that into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_TABLES = ("accidents", "vehicles", "casualties", "districts")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables of the data folder, in the order named."""
    return [read_table(spark, data_dir, n) for n in names]
