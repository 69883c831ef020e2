"""Catalog tables that are replaced in full on every write.

A table is replaced by writing its new rows to a fresh folder and pointing the
catalog entry at that folder. Nothing that is already on disk is removed or
reused, so a table folder that holds files the catalog does not know about (a
run that stopped part way, another session's leftovers) can never block or
leak into the new table, and the rows and schema of the old table are gone
from the catalog the moment the new entry exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the database if missing; return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def write_data(df: DataFrame, database: str, table: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder ``<database location>/<table>__<run id>``; no table changes yet."""
    folder = f"{ensure_database(df.sparkSession, database)}/{table}__{uuid.uuid4().hex[:16]}"
    df.write.format(fmt).save(folder)
    return folder


def point_table(df: DataFrame, database: str, table: str, folder: str, fmt: str = "parquet") -> None:
    """Let ``database.table`` read ``folder``, which holds the rows of ``df``.

    A table that has the columns and format already gets the new location in one
    step. Otherwise its entry is created anew.
    """
    spark = df.sparkSession
    name = f"{quote(database)}.{quote(table)}"
    if spark.catalog.tableExists(name):
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if spark.table(name).dtypes == df.dtypes and (about.get("Provider") or "").lower() == fmt:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source=fmt, schema=df.schema)


def overwrite_table(df: DataFrame, database: str, table: str, fmt: str = "parquet") -> str:
    """Replace ``database.table`` with the rows and schema of ``df``; return the table name.

    The old table stays readable until all new data is written, and for good if
    that fails. The table is not partitioned.
    """
    point_table(df, database, table, write_data(df, database, table, fmt), fmt)
    return f"{database}.{table}"


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table back."""
    return spark.table(f"{quote(database)}.{quote(table)}")
