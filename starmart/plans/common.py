"""Building blocks shared by the record, quality and report jobs.

* current accidents: the latest-loaded version of every accident
* vehicle and casualty records: distinct rows with the load columns left out
* the district lookup, broadcast only after its size is checked

Each has a DuckDB counterpart used by the reference SQL of the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.joins import broadcast_if_small
from starmart.operators.versions import distinct_records, latest_per_key, latest_per_key_sql
from starmart.sources.tables import read_table

# The district lookup is a fixed list of local authorities; above this many
# rows it is joined with a shuffle instead of being broadcast.
LOOKUP_BROADCAST_ROWS = 100_000


def current_accident_rows(accidents: DataFrame) -> DataFrame:
    """The current version of each accident: latest ``Loaded_At``, ties broken by all columns."""
    return latest_per_key(accidents, "Accident_Index", "Loaded_At")


def load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_accident_rows(read_table(spark, data_dir, "accidents"))


def load_vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, data_dir, "vehicles"), schemas.LOAD_COLUMNS)


def load_casualty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, data_dir, "casualties"), schemas.LOAD_COLUMNS)


def load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, data_dir, "districts"), LOOKUP_BROADCAST_ROWS)


def _cols(table: str) -> str:
    return ", ".join(f'"{c}"' for c in schemas.content_columns(table))


CURRENT_SQL = latest_per_key_sql("accidents", "Accident_Index", "Loaded_At", schemas.ACCIDENT_COLUMNS)
VEHICLE_RECORDS_SQL = f"SELECT DISTINCT {_cols('vehicles')} FROM vehicles"
CASUALTY_RECORDS_SQL = f"SELECT DISTINCT {_cols('casualties')} FROM casualties"

# Common table expressions for reference SQL: current, vrec, crec.
WITH_RECORDS_SQL = f"""WITH current AS ({CURRENT_SQL}),
vrec AS ({VEHICLE_RECORDS_SQL}),
crec AS ({CASUALTY_RECORDS_SQL})"""

STRICT_DATE_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND right({c}, 4) <> '0000'
    THEN try_strptime({c}, '%d/%m/%Y')::DATE END"""


def strict_date_sql(c: str = '"Date"') -> str:
    """DuckDB text of the strict ``dd/MM/yyyy`` parse."""
    return STRICT_DATE_SQL.format(c=c)


DRIVER_TYPE_SQL = """CASE WHEN Vehicle_Type = 8 THEN 'Taxi driver'
    WHEN Vehicle_Type = 9 THEN 'Passenger car driver'
    WHEN Vehicle_Type IN (2, 3, 4, 5, 97) THEN 'Motorcyclist'
    WHEN Vehicle_Type IN (19, 20, 21, 98) AND Journey_Purpose_of_Driver = 1 THEN 'Professional truck driver'
    ELSE 'Others' END"""
