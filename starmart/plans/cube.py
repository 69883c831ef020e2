"""Accident totals for every combination of dimensions, for dashboards that must not compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import codes, dates
from starmart.plans.common import (
    DRIVER_TYPE_SQL,
    WITH_RECORDS_SQL,
    load_current,
    load_districts,
    load_vehicle_records,
    strict_date_sql,
)
from starmart.session import ensure_checkpointing

ACCIDENT_DIMENSIONS = ["Region", "accident_year", "Road_Class", "Light_Conditions"]
DIMENSIONS = [*ACCIDENT_DIMENSIONS, "Driver_Type"]
MEASURES = ["accidents", "fatal_or_serious", "casualties", "vehicles"]


def _totals(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    return rows.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("accidents"), codes.count_where(codes.is_ksi()).alias("fatal_or_serious"),
        codes.sum_or_zero("Number_of_Casualties").alias("casualties"), codes.sum_or_zero("vehicles").alias("vehicles"))


def _subtotals(totals: DataFrame, dimensions: list[str]) -> DataFrame:
    """Totals over every subset of ``dimensions``, named in ``grouped_by``; NULL counts as a value."""
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in sorted(dimensions)]
    return totals.cube(*dimensions).agg(F.array_compact(F.array(*names)).alias("grouped_by"), *[F.sum(m).alias(m) for m in MEASURES])


def accident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, severe ones, casualties and vehicles by region, year, road class, light and driver type, with all subtotals.

    An accident with several driver types counts once under each and once in totals
    over them. So totals with and without driver types start from two small tables,
    and only these are multiplied by the 32 subsets.
    """
    ensure_checkpointing(spark)
    region = load_districts(spark, data_dir).select(F.col("District_Code").alias("Local_Authority_District"), "Region")
    accidents = load_current(spark, data_dir).join(region, "Local_Authority_District", "left").select(
        "Accident_Index", "Region", F.year(dates.strict_date("Date")).alias("accident_year"), F.col("First_Road_Class").alias("Road_Class"),
        codes.recode_sentinel("Light_Conditions").alias("Light_Conditions"), "Accident_Severity", "Number_of_Casualties")
    vehicles = (load_vehicle_records(spark, data_dir).groupBy("Accident_Index", codes.driver_type().alias("Driver_Type"))
                .agg(F.count(F.lit(1)).alias("vehicles")))
    typed = accidents.join(vehicles, "Accident_Index", "left").checkpoint(eager=True)
    by_type = _subtotals(_totals(typed, DIMENSIONS), DIMENSIONS).where(F.array_contains("grouped_by", "Driver_Type"))
    whole = typed.groupBy(*accidents.columns).agg(F.sum("vehicles").alias("vehicles"))
    overall = _subtotals(_totals(whole, ACCIDENT_DIMENSIONS), ACCIDENT_DIMENSIONS)
    out = by_type.unionByName(overall, allowMissingColumns=True)
    return out.select("grouped_by", *DIMENSIONS, *MEASURES)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCIDENT_CUBE_SQL = f"""
{WITH_RECORDS_SQL},
d AS (SELECT c.Accident_Index AS i, Region, CAST(year({strict_date_sql()}) AS INTEGER) AS accident_year, First_Road_Class AS Road_Class,
             CASE WHEN Light_Conditions = -1 THEN 0 ELSE Light_Conditions END AS Light_Conditions, Driver_Type,
             Accident_Severity AS s, coalesce(Number_of_Casualties, 0) AS n, v.i IS NOT NULL AS vehicle
      FROM current c LEFT JOIN districts ON Local_Authority_District = District_Code
      LEFT JOIN (SELECT Accident_Index AS i, {DRIVER_TYPE_SQL} AS Driver_Type FROM vrec) v ON v.i = c.Accident_Index)
SELECT list_filter([{", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in sorted(DIMENSIONS))}],
                   lambda x: x IS NOT NULL) AS grouped_by,
       {", ".join(DIMENSIONS)}, count(DISTINCT i) AS accidents, count(DISTINCT i) FILTER (s IN (1, 2)) AS fatal_or_serious,
       CAST(list_sum(list_transform(list(DISTINCT {{'i': i, 'n': n}}), lambda x: x.n)) AS BIGINT) AS casualties,
       count(*) FILTER (vehicle) AS vehicles
FROM d GROUP BY CUBE ({", ".join(DIMENSIONS)})
"""
