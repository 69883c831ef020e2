"""Folder exports that are replaced as a whole without deleting anything.

Each write lands in a new snapshot folder ``<root>/_snapshot-<version>`` and is
then committed by a small marker ``<root>/_commits/<version>``. Readers take
the snapshot named by the newest marker (``snapshot_path``), so they see the
previous export or the new one, never a mix, and a write that stops before its
marker leaves the current export untouched. Spark skips names that start with
an underscore, so reading ``<root>`` itself can't add up several snapshots: it
fails. Versions sort by time of writing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new snapshot of ``root`` and commit it; returns the version."""
    root = root.rstrip("/")
    version = new_version()
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root}/_snapshot-{version}")
    marker = df.sparkSession.range(1).select(F.lit(version).alias("version"))
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{version}")
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None when nothing is committed."""
    try:
        commits = spark.read.json(f"{root.rstrip('/')}/_commits/*")
    except Exception as err:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def snapshot_path(spark: SparkSession, root: str) -> str:
    """The folder of the current snapshot, for readers of any kind."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return f"{root.rstrip('/')}/_snapshot-{version}"


def read_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The current snapshot of ``root``."""
    path = snapshot_path(spark, root)
    return spark.read.format(fmt).option("basePath", path).load(path)
