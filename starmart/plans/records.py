"""Jobs over received record versions: current rows, de-duplication and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.versions import dedupe_records, version_changes
from starmart.plans.common import CURRENT_SQL, current_accident_rows
from starmart.sources.tables import read_table


def current_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-loaded row of every accident, all columns, repeats and older versions removed."""
    return current_accident_rows(read_table(spark, data_dir, "accidents"))


def dedupe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicle records with their first load time and number of copies received."""
    return dedupe_records(read_table(spark, data_dir, "vehicles"), schemas.LOAD_COLUMNS)


def dedupe_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct casualty records with their first load time and number of copies received."""
    return dedupe_records(read_table(spark, data_dir, "casualties"), schemas.LOAD_COLUMNS)


def accident_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident, each received row that changed something, and which columns it changed."""
    accidents = read_table(spark, data_dir, "accidents")
    return version_changes(accidents, "Accident_Index", "Loaded_At", schemas.LOAD_COLUMNS)


def duplicate_accident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident indices received more than once: rows, distinct versions, extracts and load span."""
    accidents = read_table(spark, data_dir, "accidents")
    content = [c for c in schemas.content_columns("accidents")]
    return (
        accidents.groupBy("Accident_Index")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            # A struct is never NULL, so NULL fields count as equal values.
            F.count_distinct(F.struct(*content)).alias("versions"),
            F.count_distinct("Source_File").alias("extracts"),
            F.min("Loaded_At").alias("first_loaded"),
            F.max("Loaded_At").alias("last_loaded"),
        )
        .where(F.col("rows") > 1)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _cols(table: str) -> str:
    return ", ".join(f'"{c}"' for c in schemas.content_columns(table))


CURRENT_ACCIDENTS_SQL = CURRENT_SQL

DEDUPE_VEHICLES_SQL = f"""
SELECT {_cols('vehicles')}, min(Loaded_At) AS First_Loaded_At, count(*) AS Copies
FROM vehicles GROUP BY ALL
"""

DEDUPE_CASUALTIES_SQL = f"""
SELECT {_cols('casualties')}, min(Loaded_At) AS First_Loaded_At, count(*) AS Copies
FROM casualties GROUP BY ALL
"""


def _version_changes_sql() -> str:
    compared = sorted(c for c in schemas.content_columns("accidents") if c != "Accident_Index")
    order = ", ".join(f'"{c}" ASC NULLS LAST' for c in schemas.ACCIDENT_COLUMNS if c != "Loaded_At")
    items = ", ".join(f"""CASE WHEN "{c}" IS DISTINCT FROM lag("{c}") OVER w THEN '{c}' END""" for c in compared)
    return f"""
SELECT Accident_Index, Loaded_At, Source_File, changed_columns FROM (
  SELECT Accident_Index, Loaded_At, Source_File, row_number() OVER w AS rn,
         list_filter([{items}], lambda x: x IS NOT NULL) AS changed_columns
  FROM accidents
  WINDOW w AS (PARTITION BY Accident_Index ORDER BY Loaded_At ASC NULLS LAST, {order}))
WHERE rn > 1 AND len(changed_columns) > 0
"""


ACCIDENT_VERSION_CHANGES_SQL = _version_changes_sql()

DUPLICATE_ACCIDENT_KEYS_SQL = f"""
WITH v AS (SELECT Accident_Index, count(*) AS versions FROM (SELECT DISTINCT {_cols('accidents')} FROM accidents)
           GROUP BY Accident_Index)
SELECT a.Accident_Index, count(*) AS "rows", any_value(v.versions) AS versions,
       count(DISTINCT Source_File) AS extracts, min(Loaded_At) AS first_loaded, max(Loaded_At) AS last_loaded
FROM accidents a JOIN v USING (Accident_Index)
GROUP BY a.Accident_Index HAVING count(*) > 1
"""
