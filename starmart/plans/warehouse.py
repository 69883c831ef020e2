"""The accident star schema: five dimensions, one vehicle-grain fact and the full refresh.

Inputs are the accident, vehicle and casualty records exactly as received
(repeats and every version included), bound by column name and typed as
declared. The tables:

* ``dim_roads``      distinct (road number, road type, road class) triples
* ``dim_conditions`` distinct recoded (light, weather, surface) triples with their key
* ``dim_places``     location, authorities and speed limit of every accident row
* ``dim_dates``      distinct (date text, weekday) pairs with year and month sliced from the text
* ``dim_drivers``    a repeatable surrogate key and three labels per vehicle row
* ``fact_accidents`` one row per (vehicle row, accident row) of an accident with casualties

``build_warehouse`` computes the vehicle keys once, so the drivers dimension
and the fact always agree, and replaces the six catalog tables with the fact
written last. Inputs are not cached: every table reads only its own columns,
which is cheaper than holding whole inputs in memory at scale. The roads,
conditions and dates dimensions, which have few distinct rows, share one reading.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import codes, dates
from starmart.operators.joins import split_join
from starmart.operators.keys import positional_ids
from starmart.operators.versions import distinct_records
from starmart.plans.common import WITH_RECORDS_SQL, current_accident_rows
from starmart.session import ensure_checkpointing
from starmart.sources import catalog
from starmart.sources.csv_scan import read_csv_text, select_by_name
from starmart.sources.tables import read_table

# Sort order that defines Driver_ID: a vehicle row's zero-based position.
DRIVER_ID_ORDER = [
    "Accident_Index", "Vehicle_Reference", "Vehicle_Type",
    "Journey_Purpose_of_Driver", "Age_of_Driver", "Age_of_Vehicle",
]

# The fact joins vehicles to accidents in blocks of this many Driver_IDs. An
# accident's vehicles have consecutive IDs, so only large accidents span blocks.
DRIVER_BLOCK = 100_000

DEFAULT_TABLES = {
    "dim_roads": "dim_roads",
    "dim_conditions": "dim_conditions",
    "dim_places": "dim_places",
    "dim_dates": "dim_dates",
    "dim_drivers": "dim_drivers",
    "fact_accidents": "fact_accidents",
}


# ---------------------------------------------------------------- inputs

def accident_input(accidents: DataFrame) -> DataFrame:
    return select_by_name(accidents, schemas.WAREHOUSE_ACCIDENT_INPUT)


def vehicle_input(vehicles: DataFrame) -> DataFrame:
    return select_by_name(vehicles, schemas.WAREHOUSE_VEHICLE_INPUT)


def casualty_input(casualties: DataFrame) -> DataFrame:
    return select_by_name(casualties, schemas.WAREHOUSE_CASUALTY_INPUT)


def scan_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen accident columns the warehouse uses, bound by name with declared types."""
    return accident_input(read_table(spark, data_dir, "accidents"))


def scan_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six vehicle columns the warehouse uses, bound by name with declared types."""
    return vehicle_input(read_table(spark, data_dir, "vehicles"))


def scan_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three casualty columns the warehouse uses, bound by name with declared types."""
    return casualty_input(read_table(spark, data_dir, "casualties"))


# ---------------------------------------------------------------- dimensions

def roads_dimension(accidents: DataFrame) -> DataFrame:
    return accidents.select(
        F.col("First_Road_Number").alias("Road_Number"),
        F.col("Road_Type"),
        F.col("First_Road_Class").alias("Road_Class"),
    ).distinct()


def conditions_dimension(accidents: DataFrame) -> DataFrame:
    # Recode first, then remove duplicates: -1 and 0 merge into one row.
    recoded = accidents.select(*codes.recoded_conditions())
    keyed = recoded.withColumn("Conditions_ID", codes.conditions_id(recode=False))
    return keyed.distinct()


# The accident columns that the dimensions with few distinct rows are made of.
DISTINCT_SOURCES = {
    "dim_roads": ["First_Road_Number", "Road_Type", "First_Road_Class"],
    "dim_conditions": codes.CONDITION_CODES,
    "dim_dates": ["Date", "Day_of_Week"],
}


def distinct_sources(accidents: DataFrame) -> dict[str, DataFrame]:
    """For each dimension in ``DISTINCT_SOURCES`` the distinct rows of its columns, found in one reading of ``accidents``."""
    ensure_checkpointing(accidents.sparkSession)
    sets = DISTINCT_SOURCES.values()
    # grouping() is 0 for a column of the set that a row belongs to.
    member = [F.grouping(columns[0]).alias(name) for name, columns in DISTINCT_SOURCES.items()]
    found = accidents.groupingSets(sets, *[c for columns in sets for c in columns]).agg(*member).checkpoint(eager=True)
    return {name: found.where(F.col(name) == 0).select(*columns) for name, columns in DISTINCT_SOURCES.items()}


def places_dimension(accidents: DataFrame) -> DataFrame:
    return accidents.select(
        F.col("Accident_Index").alias("Accident_ID"),
        "Longitude",
        "Latitude",
        F.col("Local_Authority_District").alias("District"),
        F.col("Local_Authority_Highway").alias("Highway"),
        "Speed_limit",
    )


def dates_dimension(accidents: DataFrame) -> DataFrame:
    # Year and month depend only on the date text, so slice after de-duplicating.
    pairs = accidents.select("Date", "Day_of_Week").distinct()
    return pairs.select("Date", "Day_of_Week", dates.slice_year().alias("Year"), dates.slice_month().alias("Month"))


def key_vehicles(vehicles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Vehicle rows with ``Driver_ID``: their position in ``DRIVER_ID_ORDER``."""
    return positional_ids(vehicles, DRIVER_ID_ORDER, "Driver_ID", partitions=partitions)


def block_of_driver(size: int = DRIVER_BLOCK) -> Column:
    """The block that a ``Driver_ID`` lies in."""
    return F.floor(F.col("Driver_ID") / size)


def drivers_dimension(keyed_vehicles: DataFrame) -> DataFrame:
    return keyed_vehicles.select(
        "Driver_ID",
        codes.driver_type().alias("Driver_Type"),
        codes.driver_age_band().alias("Driver_Age_Band"),
        codes.vehicle_age_band().alias("Vehicle_Age_Band"),
    )


# ---------------------------------------------------------------- fact

def casualty_means(casualties: DataFrame) -> DataFrame:
    """Mean casualty age and severity per accident index (NULLs skipped, -1 kept, unrounded)."""
    return casualties.groupBy("Accident_Index").agg(
        F.avg("Age_of_Casualty").alias("Average_Casualty_Age"),
        F.avg("Casualty_Severity").alias("Average_Casualty_Severity"),
    )


FACT_COLUMNS = [
    "Accident_ID", "Driver_ID", "Number_of_Vehicles", "Number_of_Casualties", "Severity",
    "Average_Casualty_Age", "Average_Casualty_Severity", "Road_Number", "Conditions_ID", "Date",
]


def accident_fact(accidents: DataFrame, keyed_vehicles: DataFrame, casualties: DataFrame,
                  driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """Vehicle-grain fact: accident measures, casualty means and dimension keys.

    Casualties are summarised to one row per accident before any join, and
    the accident side is narrowed to the measures it contributes. The
    vehicle side can hold a catch-all accident with a large share of all
    rows, so it is joined in blocks of ``driver_block`` IDs.
    """
    measures = accidents.select(
        "Accident_Index",
        "Number_of_Vehicles",
        "Number_of_Casualties",
        F.col("Accident_Severity").alias("Severity"),
        F.col("First_Road_Number").alias("Road_Number"),
        codes.conditions_id().alias("Conditions_ID"),
        "Date",
    )
    with_means = measures.join(casualty_means(casualties), "Accident_Index")
    drivers = keyed_vehicles.select("Accident_Index", "Driver_ID")
    joined = split_join(drivers, with_means, "Accident_Index", block_of_driver(driver_block))
    return joined.select(F.col("Accident_Index").alias("Accident_ID"), *FACT_COLUMNS[1:])


# ---------------------------------------------------------------- queries over a data folder

def dim_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road dimension over all accident rows."""
    return roads_dimension(scan_accidents(spark, data_dir))


def dim_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions dimension over all accident rows."""
    return conditions_dimension(scan_accidents(spark, data_dir))


def dim_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places dimension: one row per accident row as received."""
    return places_dimension(scan_accidents(spark, data_dir))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates dimension: distinct date texts with weekday and sliced year and month."""
    return dates_dimension(scan_accidents(spark, data_dir))


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers dimension: surrogate key and labels per vehicle row."""
    return drivers_dimension(key_vehicles(scan_vehicles(spark, data_dir)))


def keyed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle record with all its columns plus the repeatable ``Driver_ID``."""
    vehicles = read_table(spark, data_dir, "vehicles")
    keyed = key_vehicles(vehicles)
    return keyed.select(*vehicles.columns, "Driver_ID")


def casualty_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean casualty age and severity per accident index found in the casualty records."""
    return casualty_means(scan_casualties(spark, data_dir))


def fact_accidents(spark: SparkSession, data_dir: str, driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """The vehicle-grain accident fact over the inputs as received."""
    keyed = key_vehicles(scan_vehicles(spark, data_dir))
    return accident_fact(scan_accidents(spark, data_dir), keyed, scan_casualties(spark, data_dir), driver_block)


def current_fact_accidents(spark: SparkSession, data_dir: str, driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """The accident fact over current accident versions and distinct vehicle and casualty records.

    The fact over raw inputs repeats an accident's rows for every version and
    copy received; this one counts each accident once, as reports need.
    """
    raw = {n: read_table(spark, data_dir, n) for n in ("accidents", "vehicles", "casualties")}
    accidents = accident_input(current_accident_rows(raw["accidents"]))
    vehicles = vehicle_input(distinct_records(raw["vehicles"], schemas.LOAD_COLUMNS))
    casualties = casualty_input(distinct_records(raw["casualties"], schemas.LOAD_COLUMNS))
    return accident_fact(accidents, key_vehicles(vehicles), casualties, driver_block)


def warehouse_tables(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame,
                     driver_block: int = DRIVER_BLOCK) -> dict[str, DataFrame]:
    """The six tables from bound inputs, sharing one Driver_ID assignment; fact last."""
    keyed = key_vehicles(vehicles)
    sources = distinct_sources(accidents)
    return {
        "dim_roads": roads_dimension(sources["dim_roads"]),
        "dim_conditions": conditions_dimension(sources["dim_conditions"]),
        "dim_places": places_dimension(accidents),
        "dim_dates": dates_dimension(sources["dim_dates"]),
        "dim_drivers": drivers_dimension(keyed),
        "fact_accidents": accident_fact(accidents, keyed, casualties, driver_block),
    }


def refresh_warehouse(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame, database: str,
                      tables: Mapping[str, str] | None = None, driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """Replace the six catalog tables from the raw inputs and report their row counts.

    Columns are bound by name, the database is created if missing, each table
    is replaced with its schema, the fact last. Tables change only once the data
    of all six is written, so a failed write leaves the old ones as they were.
    Returns ``(table_name, row_count)`` read back from the catalog.
    """
    names = {**DEFAULT_TABLES, **(tables or {})}
    built = warehouse_tables(accident_input(accidents), vehicle_input(vehicles), casualty_input(casualties),
                             driver_block)
    catalog.ensure_database(accidents.sparkSession, database)
    # All data is written before any table changes. The dimensions do not depend on
    # each other, so they are written as concurrent jobs that share the cluster.
    dims = [k for k in built if k != "fact_accidents"]
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        folders = dict(zip(dims, pool.map(lambda k: catalog.write_data(built[k], database, names[k]), dims), strict=True))
    folders["fact_accidents"] = catalog.write_data(built["fact_accidents"], database, names["fact_accidents"])
    for key, folder in folders.items():
        catalog.point_table(built[key], database, names[key], folder)
    spark = accidents.sparkSession
    counts = [
        catalog.read_table(spark, database, names[key]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(key).alias("table_name"), "row_count")
        for key in DEFAULT_TABLES
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def build_warehouse(spark: SparkSession, data_dir: str, database: str = "starmart",
                    tables: Mapping[str, str] | None = None, driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """Full refresh of the star schema from the record tables of a data folder."""
    accidents, vehicles, casualties = (read_table(spark, data_dir, n) for n in ("accidents", "vehicles", "casualties"))
    return refresh_warehouse(accidents, vehicles, casualties, database, tables, driver_block)


def warehouse_from_csv(spark: SparkSession, accidents: str, vehicles: str, casualties: str,
                       database: str = "starmart", tables: Mapping[str, str] | None = None) -> DataFrame:
    """Full refresh of the star schema from three headed CSV files or folders; returns the fact from the catalog.

    Columns are found by header name. Missing columns, rows of another length
    and values that do not convert are errors. Large extracts should come as
    folders of many files, as one task reads each file.
    """
    inputs = (read_csv_text(spark, path, multi_line=True) for path in (accidents, vehicles, casualties))
    refresh_warehouse(*inputs, database, tables)
    return catalog.read_table(spark, database, {**DEFAULT_TABLES, **(tables or {})}["fact_accidents"])


def resume_warehouse_refresh(spark: SparkSession, data_dir: str, database: str = "starmart",
                             tables: Mapping[str, str] | None = None, driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """Rerun the full refresh after an interrupted run.

    Every table is written to a folder of its own run and the catalog entry is
    replaced, so leftover tables of any schema, half-written folders and files
    the catalog does not know about are never read or appended to: the six
    tables end exactly as one uninterrupted run leaves them.
    """
    for name in {**DEFAULT_TABLES, **(tables or {})}.values():
        full = f"{catalog.quote(database)}.{catalog.quote(name)}"
        if spark.catalog.databaseExists(database) and spark.catalog.tableExists(name, database):
            if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW":
                spark.sql(f"DROP VIEW {full}")
    return build_warehouse(spark, data_dir, database, tables, driver_block)


def largest_extracts(tables: Sequence[DataFrame]) -> list[str]:
    """The ``Source_File`` with most rows in each table; among equals the first by code point."""
    counts = [t.groupBy("Source_File").count().orderBy(F.desc("count"), "Source_File").first() for t in tables]
    return [c["Source_File"] for c in counts if c]


def withdraw_extracts(spark: SparkSession, data_dir: str, source_files: Sequence[str] | None = None,
                      database: str = "starmart", tables: Mapping[str, str] | None = None,
                      driver_block: int = DRIVER_BLOCK) -> DataFrame:
    """Take faulty extracts out of the warehouse; returns the fact from the catalog.

    ``source_files`` names the extracts (default: the largest of each record
    table). All six tables become what a full refresh without any row of them
    writes, so rows that another extract also holds stay. Driver IDs are positions
    and close up, which is why the tables are built again and not edited. The
    tables change only once all data is written. Names that do not occur change
    nothing.
    """
    records = [read_table(spark, data_dir, n) for n in ("accidents", "vehicles", "casualties")]
    names = largest_extracts(records) if source_files is None else list(source_files)
    withdrawn = spark.createDataFrame([(n,) for n in names], "Source_File string")
    refresh_warehouse(*[r.join(withdrawn, "Source_File", "left_anti") for r in records], database, tables, driver_block)
    return catalog.read_table(spark, database, {**DEFAULT_TABLES, **(tables or {})}["fact_accidents"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_ROADS_SQL = """
SELECT DISTINCT First_Road_Number AS Road_Number, Road_Type, First_Road_Class AS Road_Class FROM accidents
"""

DIM_CONDITIONS_SQL = """
WITH r AS (
  SELECT CASE WHEN Light_Conditions = -1 THEN 0 ELSE Light_Conditions END AS Light_Conditions,
         CASE WHEN Weather_Conditions = -1 THEN 0 ELSE Weather_Conditions END AS Weather_Conditions,
         CASE WHEN Road_Surface_Conditions = -1 THEN 0 ELSE Road_Surface_Conditions END AS Road_Surface_Conditions
  FROM accidents)
SELECT DISTINCT Light_Conditions, Weather_Conditions, Road_Surface_Conditions,
       Light_Conditions * 100 + Weather_Conditions * 10 + Road_Surface_Conditions AS Conditions_ID
FROM r
"""

DIM_PLACES_SQL = """
SELECT Accident_Index AS Accident_ID, Longitude, Latitude, Local_Authority_District AS District,
       Local_Authority_Highway AS Highway, Speed_limit
FROM accidents
"""

DIM_DATES_SQL = """
SELECT DISTINCT "Date", Day_of_Week, substring("Date", 7, 4) AS "Year", substring("Date", 4, 2) AS "Month"
FROM accidents
"""

KEYED_VEHICLES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY Accident_Index NULLS LAST, Vehicle_Reference NULLS LAST,
       Vehicle_Type NULLS LAST, Journey_Purpose_of_Driver NULLS LAST, Age_of_Driver NULLS LAST,
       Age_of_Vehicle NULLS LAST) - 1 AS BIGINT) AS Driver_ID
FROM vehicles
"""

DIM_DRIVERS_SQL = f"""
WITH keyed AS ({KEYED_VEHICLES_SQL})
SELECT Driver_ID,
       CASE WHEN Vehicle_Type = 8 THEN 'Taxi driver'
            WHEN Vehicle_Type = 9 THEN 'Passenger car driver'
            WHEN Vehicle_Type IN (2, 3, 4, 5, 97) THEN 'Motorcyclist'
            WHEN Vehicle_Type IN (19, 20, 21, 98) AND Journey_Purpose_of_Driver = 1 THEN 'Professional truck driver'
            ELSE 'Others' END AS Driver_Type,
       CASE WHEN Age_of_Driver BETWEEN 0 AND 29 THEN '0-29' WHEN Age_of_Driver BETWEEN 30 AND 45 THEN '30-45'
            WHEN Age_of_Driver < 0 THEN 'Unknown' ELSE '46+' END AS Driver_Age_Band,
       CASE WHEN Age_of_Vehicle BETWEEN 0 AND 5 THEN '0-5' WHEN Age_of_Vehicle BETWEEN 6 AND 9 THEN '6-9'
            WHEN Age_of_Vehicle < 0 THEN 'Unknown' ELSE '10+' END AS Vehicle_Age_Band
FROM keyed
"""

CASUALTY_AVERAGES_SQL = """
SELECT Accident_Index, avg(Age_of_Casualty) AS Average_Casualty_Age,
       avg(Casualty_Severity) AS Average_Casualty_Severity
FROM casualties GROUP BY Accident_Index
"""

FACT_ACCIDENTS_SQL = f"""
WITH keyed AS ({KEYED_VEHICLES_SQL}),
means AS ({CASUALTY_AVERAGES_SQL}),
acc AS (
  SELECT *, CASE WHEN Light_Conditions = -1 THEN 0 ELSE Light_Conditions END * 100
          + CASE WHEN Weather_Conditions = -1 THEN 0 ELSE Weather_Conditions END * 10
          + CASE WHEN Road_Surface_Conditions = -1 THEN 0 ELSE Road_Surface_Conditions END AS Conditions_ID
  FROM accidents)
SELECT a.Accident_Index AS Accident_ID, k.Driver_ID, a.Number_of_Vehicles, a.Number_of_Casualties,
       a.Accident_Severity AS Severity, m.Average_Casualty_Age, m.Average_Casualty_Severity,
       a.First_Road_Number AS Road_Number, a.Conditions_ID, a."Date"
FROM acc a JOIN means m ON a.Accident_Index = m.Accident_Index
JOIN keyed k ON k.Accident_Index = a.Accident_Index
"""

SCAN_ACCIDENTS_SQL = """
SELECT Accident_Index, Longitude, Latitude, Accident_Severity, Number_of_Vehicles, Number_of_Casualties, "Date",
       Day_of_Week, Local_Authority_District, Local_Authority_Highway, First_Road_Class, First_Road_Number,
       Road_Type, Speed_limit, Light_Conditions, Weather_Conditions, Road_Surface_Conditions
FROM accidents
"""

SCAN_VEHICLES_SQL = """
SELECT Accident_Index, Vehicle_Reference, Vehicle_Type, Journey_Purpose_of_Driver, Age_of_Driver, Age_of_Vehicle
FROM vehicles
"""

SCAN_CASUALTIES_SQL = "SELECT Accident_Index, Age_of_Casualty, Casualty_Severity FROM casualties"

BUILD_WAREHOUSE_SQL = f"""
SELECT 'dim_roads' AS table_name, count(*) AS row_count FROM ({DIM_ROADS_SQL})
UNION ALL SELECT 'dim_conditions', count(*) FROM ({DIM_CONDITIONS_SQL})
UNION ALL SELECT 'dim_places', count(*) FROM ({DIM_PLACES_SQL})
UNION ALL SELECT 'dim_dates', count(*) FROM ({DIM_DATES_SQL})
UNION ALL SELECT 'dim_drivers', count(*) FROM vehicles
UNION ALL SELECT 'fact_accidents', count(*) FROM ({FACT_ACCIDENTS_SQL})
"""


def _current_fact_sql() -> str:
    body = FACT_ACCIDENTS_SQL.strip()
    body = body.replace("FROM vehicles", "FROM vrec").replace("FROM casualties", "FROM crec")
    body = body.replace("FROM accidents", "FROM current")
    return WITH_RECORDS_SQL + ",\n" + body[len("WITH "):]


CURRENT_FACT_ACCIDENTS_SQL = _current_fact_sql()

_LARGEST = " UNION ALL ".join(
    f"(SELECT Source_File FROM {t} GROUP BY Source_File ORDER BY count(*) DESC, Source_File LIMIT 1)"
    for t in ("accidents", "vehicles", "casualties"))
_REMAINING = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE Source_File NOT IN (SELECT * FROM withdrawn))"
                       for t in ("accidents", "vehicles", "casualties"))
WITHDRAW_EXTRACTS_SQL = f"WITH withdrawn AS ({_LARGEST}), {_REMAINING} SELECT * FROM ({FACT_ACCIDENTS_SQL})"
