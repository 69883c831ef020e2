"""Publishing jobs: catalog tables and folder exports for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.plans.common import load_current
from starmart.session import new_work_dir
from starmart.sources import catalog
from starmart.sources.csv_scan import inferred_types
from starmart.sources.snapshots import read_snapshot, write_snapshot
from starmart.sources.tables import read_table


def sink_overwrite_table(spark: SparkSession, data_dir: str, database: str = "starmart",
                         table: str = "accidents_copy") -> DataFrame:
    """Write the accident rows to a catalog table twice, replacing it each time, and read it back."""
    accidents = read_table(spark, data_dir, "accidents")
    catalog.overwrite_table(accidents, database, table)
    catalog.overwrite_table(accidents, database, table)
    return catalog.read_table(spark, database, table)


def accident_year(date_text: str = "Date") -> F.Column:
    """Year of a real ``dd/MM/yyyy`` date; NULL for any other text."""
    return F.year(dates.strict_date(date_text))


def export_by_year(current: DataFrame, output_dir: str) -> str:
    """Write accidents as a new snapshot of ``output_dir``, one subfolder per accident year."""
    return write_snapshot(current.withColumn("year", accident_year()), output_dir, partition_by=["year"])


def export_accidents_by_year(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export current accidents by accident year, replacing earlier exports; count rows per year read back.

    Rows without a real ``dd/MM/yyyy`` date go to the unknown-year subfolder
    (read back as a NULL year).
    """
    output_dir = output_dir or new_work_dir(spark, "accidents-by-year")
    export_by_year(load_current(spark, data_dir), output_dir)
    exported = read_snapshot(spark, output_dir)
    return exported.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def infer_csv_types(spark: SparkSession, csv_path: str) -> DataFrame:
    """Column names in header order with the type inference found for each."""
    return inferred_types(spark, csv_path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SINK_OVERWRITE_TABLE_SQL = "SELECT * FROM accidents"


def _export_sql() -> str:
    from starmart.plans.common import CURRENT_SQL, strict_date_sql

    return f"""
WITH current AS ({CURRENT_SQL})
SELECT CAST(year({strict_date_sql()}) AS INTEGER) AS "year", count(*) AS "rows" FROM current GROUP BY 1
"""


EXPORT_ACCIDENTS_BY_YEAR_SQL = _export_sql()
