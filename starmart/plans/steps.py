"""The building steps of the star schema, each as a job over the whole record tables.

The warehouse tables are made of a few kinds of step: picking and renaming
columns, deriving a column, three-valued predicates, first-match
classification, joins that keep one copy of the key, de-duplication and
surrogate keys. Each step is exposed here on its own, applied to every input
row, so a rule can be inspected and checked on real data without building the
whole schema. Every job keeps input repeats unless its step removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import codes, dates
from starmart.operators.joins import split_join
from starmart.plans import warehouse as wh
from starmart.sources.csv_scan import find_column
from starmart.sources.tables import read_table

# Vehicle type codes named by the driver-type rules.
TAXI, CAR = 8, 9
MOTORCYCLE_TYPES = [2, 3, 4, 5, 97]
GOODS_TYPES = [19, 20, 21, 98]
WORK_JOURNEY = 1


def _vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.scan_vehicles(spark, data_dir)


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.scan_accidents(spark, data_dir)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle columns picked and ordered by name; names resolve in any case."""
    vehicles = read_table(spark, data_dir, "vehicles")
    requested = ["accident_index", "VEHICLE_REFERENCE", "Age_Of_Driver", "age_of_vehicle", "Vehicle_Type",
                 "journey_purpose_of_driver"]
    # Spark resolves the names in any case; each output keeps the table's own spelling.
    return vehicles.select(*[vehicles[name].alias(find_column(vehicles.columns, name)) for name in requested])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident columns under the names the star schema gives them."""
    return _accidents(spark, data_dir).withColumnsRenamed({
        "Accident_Index": "Accident_ID",
        "Accident_Severity": "Severity",
        "First_Road_Number": "Road_Number",
        "First_Road_Class": "Road_Class",
        "Local_Authority_District": "District",
        "Local_Authority_Highway": "Highway",
    })


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows with the composite conditions key appended."""
    accidents = _accidents(spark, data_dir)
    return accidents.withColumns({"Conditions_ID": codes.conditions_id()})


def drop_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty means joined to accident severities by an expression, keeping one copy of the key."""
    means = wh.casualty_means(wh.scan_casualties(spark, data_dir))
    accidents = _accidents(spark, data_dir).select("Accident_Index", "Accident_Severity")
    joined = means.join(accidents, means["Accident_Index"] == accidents["Accident_Index"])
    return joined.drop(accidents["Accident_Index"])


def predicate_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: equality tests against code literals (NULL when the code is NULL)."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference", (F.col("Vehicle_Type") == TAXI).alias("is_taxi"),
                    (F.col("Vehicle_Type") == CAR).alias("is_car"),
                    (F.col("Journey_Purpose_of_Driver") == WORK_JOURNEY).alias("is_work_journey"))


def predicate_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: inclusive range tests on the driver and vehicle ages."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference",
                    F.col("Age_of_Driver").between(0, 29).alias("driver_0_29"),
                    F.col("Age_of_Driver").between(30, 45).alias("driver_30_45"),
                    F.col("Age_of_Vehicle").between(0, 5).alias("vehicle_0_5"),
                    F.col("Age_of_Vehicle").between(6, 9).alias("vehicle_6_9"))


def predicate_less_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: negative (unknown) driver and vehicle ages."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference", (F.col("Age_of_Driver") < 0).alias("driver_age_unknown"),
                    (F.col("Age_of_Vehicle") < 0).alias("vehicle_age_unknown"))


def predicate_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: membership of the vehicle type in the motorcycle and goods-vehicle code lists."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference",
                    F.col("Vehicle_Type").isin(*MOTORCYCLE_TYPES).alias("is_motorcycle"),
                    F.col("Vehicle_Type").isin(*GOODS_TYPES).alias("is_goods_vehicle"))


def predicate_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: goods vehicle on a work journey, as a three-valued conjunction."""
    v = _vehicles(spark, data_dir)
    both = F.col("Vehicle_Type").isin(*GOODS_TYPES) & (F.col("Journey_Purpose_of_Driver") == WORK_JOURNEY)
    return v.select("Accident_Index", "Vehicle_Reference", both.alias("is_professional_truck"))


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: the three first-match labels of the drivers dimension."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference", codes.driver_type().alias("Driver_Type"),
                    codes.driver_age_band().alias("Driver_Age_Band"),
                    codes.vehicle_age_band().alias("Vehicle_Age_Band"))


def driver_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: driver age and its band (NULL ages fall in the open band)."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference", "Age_of_Driver",
                    codes.driver_age_band().alias("Driver_Age_Band"))


def vehicle_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: vehicle age and its band (NULL ages fall in the open band)."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference", "Age_of_Vehicle",
                    codes.vehicle_age_band().alias("Vehicle_Age_Band"))


def driver_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle row: vehicle type, journey purpose and the driver type they give."""
    v = _vehicles(spark, data_dir)
    return v.select("Accident_Index", "Vehicle_Reference", "Vehicle_Type", "Journey_Purpose_of_Driver",
                    codes.driver_type().alias("Driver_Type"))


def recode_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident row: the three condition codes with -1 recoded to 0."""
    return _accidents(spark, data_dir).select("Accident_Index", *codes.recoded_conditions())


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident row: the conditions key of its recoded codes (NULL when a code is NULL)."""
    return _accidents(spark, data_dir).select("Accident_Index", codes.conditions_id().alias("Conditions_ID"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident row: year and month sliced from the date text."""
    return _accidents(spark, data_dir).select("Accident_Index", "Date", dates.slice_year().alias("Year"),
                                              dates.slice_month().alias("Month"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six vehicle columns with the repeatable positional Driver_ID."""
    keyed = wh.key_vehicles(_vehicles(spark, data_dir))
    return keyed.select(*[c for c, _ in schemas.WAREHOUSE_VEHICLE_INPUT], "Driver_ID")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accident records: repeats and re-sends removed, load columns left out, NULLs equal."""
    accidents = read_table(spark, data_dir, "accidents")
    return accidents.select(*schemas.content_columns("accidents")).distinct()


def _accidents_with_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accidents(spark, data_dir).join(wh.casualty_means(wh.scan_casualties(spark, data_dir)), "Accident_Index")


def join_accident_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows that have casualty rows, with the accident's casualty means."""
    return _accidents_with_means(spark, data_dir)


def join_accident_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed vehicle rows joined to the accident rows with casualty means: one row per pair."""
    keyed = wh.key_vehicles(_vehicles(spark, data_dir)).select(
        "Accident_Index", "Driver_ID", codes.driver_type().alias("Driver_Type"))
    accidents = _accidents_with_means(spark, data_dir).select(
        "Accident_Index", "Accident_Severity", "Average_Casualty_Age", "Average_Casualty_Severity")
    return split_join(keyed, accidents, "Accident_Index", wh.block_of_driver())


# ---------------------------------------------------------------- reference SQL (DuckDB)

_V = "FROM vehicles"
_A = "FROM accidents"
_REC = "CASE WHEN {c} = -1 THEN 0 ELSE {c} END"
_KEY = " + ".join(f"{_REC.format(c=c)} * {w}" for c, w in zip(codes.CONDITION_CODES, codes.CONDITION_WEIGHTS))

PROJECT_COLUMNS_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Age_of_Driver, Age_of_Vehicle, Vehicle_Type,
       Journey_Purpose_of_Driver {_V}"""

RENAME_COLUMNS_SQL = f"""SELECT Accident_Index AS Accident_ID, Longitude, Latitude, Accident_Severity AS Severity,
       Number_of_Vehicles, Number_of_Casualties, "Date", Day_of_Week, Local_Authority_District AS District,
       Local_Authority_Highway AS Highway, First_Road_Class AS Road_Class, First_Road_Number AS Road_Number,
       Road_Type, Speed_limit, Light_Conditions, Weather_Conditions, Road_Surface_Conditions {_A}"""

DERIVE_COLUMN_SQL = f"SELECT s.*, {_KEY} AS Conditions_ID FROM ({wh.SCAN_ACCIDENTS_SQL}) s"

DROP_JOIN_KEY_SQL = f"""SELECT m.*, a.Accident_Severity FROM ({wh.CASUALTY_AVERAGES_SQL}) m
JOIN accidents a ON m.Accident_Index = a.Accident_Index"""

PREDICATE_EQUALS_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Vehicle_Type = 8 AS is_taxi, Vehicle_Type = 9 AS is_car,
       Journey_Purpose_of_Driver = 1 AS is_work_journey {_V}"""

PREDICATE_BETWEEN_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Age_of_Driver BETWEEN 0 AND 29 AS driver_0_29,
       Age_of_Driver BETWEEN 30 AND 45 AS driver_30_45, Age_of_Vehicle BETWEEN 0 AND 5 AS vehicle_0_5,
       Age_of_Vehicle BETWEEN 6 AND 9 AS vehicle_6_9 {_V}"""

PREDICATE_LESS_THAN_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Age_of_Driver < 0 AS driver_age_unknown,
       Age_of_Vehicle < 0 AS vehicle_age_unknown {_V}"""

PREDICATE_IN_LIST_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Vehicle_Type IN (2, 3, 4, 5, 97) AS is_motorcycle,
       Vehicle_Type IN (19, 20, 21, 98) AS is_goods_vehicle {_V}"""

PREDICATE_AND_SQL = f"""SELECT Accident_Index, Vehicle_Reference,
       Vehicle_Type IN (19, 20, 21, 98) AND Journey_Purpose_of_Driver = 1 AS is_professional_truck {_V}"""

_DRIVER_TYPE = """CASE WHEN Vehicle_Type = 8 THEN 'Taxi driver' WHEN Vehicle_Type = 9 THEN 'Passenger car driver'
    WHEN Vehicle_Type IN (2, 3, 4, 5, 97) THEN 'Motorcyclist'
    WHEN Vehicle_Type IN (19, 20, 21, 98) AND Journey_Purpose_of_Driver = 1 THEN 'Professional truck driver'
    ELSE 'Others' END"""
_DRIVER_BAND = """CASE WHEN Age_of_Driver BETWEEN 0 AND 29 THEN '0-29' WHEN Age_of_Driver BETWEEN 30 AND 45 THEN '30-45'
    WHEN Age_of_Driver < 0 THEN 'Unknown' ELSE '46+' END"""
_VEHICLE_BAND = """CASE WHEN Age_of_Vehicle BETWEEN 0 AND 5 THEN '0-5' WHEN Age_of_Vehicle BETWEEN 6 AND 9 THEN '6-9'
    WHEN Age_of_Vehicle < 0 THEN 'Unknown' ELSE '10+' END"""

CASE_WHEN_SQL = f"""SELECT Accident_Index, Vehicle_Reference, {_DRIVER_TYPE} AS Driver_Type,
       {_DRIVER_BAND} AS Driver_Age_Band, {_VEHICLE_BAND} AS Vehicle_Age_Band {_V}"""

DRIVER_AGE_BAND_SQL = f"SELECT Accident_Index, Vehicle_Reference, Age_of_Driver, {_DRIVER_BAND} AS Driver_Age_Band {_V}"

VEHICLE_AGE_BAND_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Age_of_Vehicle,
       {_VEHICLE_BAND} AS Vehicle_Age_Band {_V}"""

DRIVER_TYPE_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Vehicle_Type, Journey_Purpose_of_Driver,
       {_DRIVER_TYPE} AS Driver_Type {_V}"""

RECODE_SENTINEL_SQL = f"""SELECT Accident_Index, {_REC.format(c='Light_Conditions')} AS Light_Conditions,
       {_REC.format(c='Weather_Conditions')} AS Weather_Conditions,
       {_REC.format(c='Road_Surface_Conditions')} AS Road_Surface_Conditions {_A}"""

COMPOSITE_KEY_SQL = f"SELECT Accident_Index, {_KEY} AS Conditions_ID {_A}"

DATE_PARTS_SQL = f"""SELECT Accident_Index, "Date", substring("Date", 7, 4) AS "Year",
       substring("Date", 4, 2) AS "Month" {_A}"""

SURROGATE_KEY_SQL = f"""SELECT Accident_Index, Vehicle_Reference, Vehicle_Type, Journey_Purpose_of_Driver, Age_of_Driver,
       Age_of_Vehicle, Driver_ID FROM ({wh.KEYED_VEHICLES_SQL})"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT " + ", ".join(f'"{c}"' for c in schemas.content_columns("accidents")) + " " + _A

JOIN_ACCIDENT_CASUALTIES_SQL = f"""SELECT s.*, m.Average_Casualty_Age, m.Average_Casualty_Severity
FROM ({wh.SCAN_ACCIDENTS_SQL}) s JOIN ({wh.CASUALTY_AVERAGES_SQL}) m USING (Accident_Index)"""

JOIN_ACCIDENT_DRIVERS_SQL = f"""SELECT k.Accident_Index, k.Driver_ID, {_DRIVER_TYPE} AS Driver_Type, a.Accident_Severity, m.Average_Casualty_Age, m.Average_Casualty_Severity
FROM ({wh.KEYED_VEHICLES_SQL}) k JOIN accidents a ON k.Accident_Index = a.Accident_Index
JOIN ({wh.CASUALTY_AVERAGES_SQL}) m ON m.Accident_Index = a.Accident_Index"""
# Vehicle_Type and Journey_Purpose_of_Driver are unique to the keyed vehicles, so they need no prefix.
