"""Road-safety reports over current accidents and their vehicle and casualty records.

Every report counts each accident once, from its current version. Where a
report needs vehicle or casualty facts per accident, the child side is first
reduced to one row per (accident, feature) with an aggregation that combines
map-side, then joined: the catch-all accident that holds a tenth of all
vehicle rows turns into a handful of rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import codes, dates
from starmart.plans.common import (
    DRIVER_TYPE_SQL,
    WITH_RECORDS_SQL,
    load_casualty_records,
    load_current,
    load_districts,
    load_vehicle_records,
    strict_date_sql,
)
from starmart.sources.tables import read_table



def casualties_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, casualties and fatal accidents per recoded light, weather and surface triple."""
    current = load_current(spark, data_dir)
    grouped = current.groupBy(*codes.recoded_conditions()).agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.sum_or_zero("Number_of_Casualties").alias("casualties"),
        codes.count_where(F.col("Accident_Severity") == 1).alias("fatal"),
    )
    return grouped.select(
        *codes.CONDITION_CODES,
        codes.conditions_id(recode=False).alias("Conditions_ID"),
        "accidents", "casualties", "fatal",
        (F.col("casualties") / F.col("accidents")).alias("casualties_per_accident"),
    )


def _vehicle_features(spark: SparkSession, data_dir: str, *features: F.Column) -> DataFrame:
    """Distinct vehicle records reduced to (Accident_Index, features..., vehicles)."""
    records = load_vehicle_records(spark, data_dir)
    return records.groupBy("Accident_Index", *features).agg(F.count(F.lit(1)).alias("vehicles"))


def severity_by_driver_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, accidents and fatal or serious accidents per driver type."""
    per_accident = _vehicle_features(spark, data_dir, codes.driver_type().alias("Driver_Type"))
    current = load_current(spark, data_dir).select("Accident_Index", "Accident_Severity")
    joined = per_accident.join(current, "Accident_Index")
    return joined.groupBy("Driver_Type").agg(
        F.sum("vehicles").alias("vehicles"),
        F.count(F.lit(1)).alias("accidents"),
        codes.count_where(F.col("Accident_Severity") == 1).alias("fatal_accidents"),
        codes.count_where(F.col("Accident_Severity") == 2).alias("serious_accidents"),
    ).withColumn("ksi_share", (F.col("fatal_accidents") + F.col("serious_accidents")) / F.col("accidents"))


def top_roads_by_accidents(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` numbered roads with most accidents in each road class."""
    current = load_current(spark, data_dir).where(F.col("First_Road_Number") > 0)
    per_road = current.groupBy(F.col("First_Road_Class").alias("Road_Class"),
                               F.col("First_Road_Number").alias("Road_Number")).agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.sum_or_zero("Number_of_Casualties").alias("casualties"),
        codes.count_where(F.col("Accident_Severity") == 1).alias("fatal"),
    )
    # One row per (class, road) already: a class holds at most the road numbers in use.
    w = Window.partitionBy("Road_Class").orderBy(F.col("accidents").desc(), F.col("Road_Number").asc())
    ranked = per_road.withColumn("rank_in_class", F.row_number().over(w))
    return ranked.where(F.col("rank_in_class") <= top)


def _dated_current(spark: SparkSession, data_dir: str) -> DataFrame:
    current = load_current(spark, data_dir)
    return current.withColumn("event_date", dates.strict_date("Date")).where(F.col("event_date").isNotNull())


def monthly_accident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, fatal, serious and casualties per calendar month of the accident date."""
    dated = _dated_current(spark, data_dir)
    return dated.groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month")).agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.count_where(F.col("Accident_Severity") == 1).alias("fatal"),
        codes.count_where(F.col("Accident_Severity") == 2).alias("serious"),
        codes.sum_or_zero("Number_of_Casualties").alias("casualties"),
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per reported weekday and hour, with each cell's share of the total."""
    current = load_current(spark, data_dir)
    hour = dates.clock_hour("Time")
    valid = current.where(F.col("Day_of_Week").between(1, 7) & hour.isNotNull())
    cells = valid.groupBy("Day_of_Week", hour.alias("hour")).agg(F.count(F.lit(1)).alias("accidents"))
    # At most 7 x 24 cells: the total over them is a tiny single-partition window.
    total = F.sum("accidents").over(Window.partitionBy())
    return cells.withColumn("share", F.col("accidents") / total)


def district_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked within their region by the share of fatal or serious accidents."""
    current = load_current(spark, data_dir)
    per_code = current.groupBy(F.col("Local_Authority_District").alias("District_Code")).agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.count_where(codes.is_ksi()).alias("ksi"),
        codes.sum_or_zero("Number_of_Casualties").alias("casualties"),
    )
    districts = load_districts(spark, data_dir).select(
        "District_Code", F.trim("District_Name").alias("District_Name"), "Region")
    joined = per_code.join(districts, "District_Code").withColumn("ksi_rate", F.col("ksi") / F.col("accidents"))
    w = Window.partitionBy("Region").orderBy(F.col("ksi_rate").desc(), F.col("accidents").desc(),
                                             F.col("District_Code").asc())
    return joined.select("District_Code", "District_Name", "Region", "accidents", "ksi", "casualties", "ksi_rate",
                         F.row_number().over(w).alias("rank_in_region"))


def speed_limit_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix and mean vehicles per accident for each posted speed limit."""
    current = load_current(spark, data_dir)
    sev = F.col("Accident_Severity")
    return current.groupBy("Speed_limit").agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.count_where(sev == 1).alias("fatal"),
        codes.count_where(sev == 2).alias("serious"),
        codes.count_where(sev == 3).alias("slight"),
        F.avg("Number_of_Vehicles").alias("mean_vehicles"),
    ).select("Speed_limit", "accidents", "fatal", "serious", "slight",
             ((F.col("fatal") + F.col("serious")) / F.col("accidents")).alias("ksi_share"), "mean_vehicles")


def driver_vehicle_age_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles and their fatal-or-serious share per driver age band and vehicle age band."""
    per_accident = _vehicle_features(spark, data_dir, codes.driver_age_band().alias("Driver_Age_Band"),
                                     codes.vehicle_age_band().alias("Vehicle_Age_Band"))
    current = load_current(spark, data_dir).select("Accident_Index", codes.is_ksi().alias("ksi"))
    joined = per_accident.join(current, "Accident_Index")
    return joined.groupBy("Driver_Age_Band", "Vehicle_Age_Band").agg(
        F.sum("vehicles").alias("vehicles"),
        F.coalesce(F.sum(F.when(F.col("ksi"), F.col("vehicles"))), F.lit(0)).alias("ksi_vehicles"),
    ).withColumn("ksi_share", F.col("ksi_vehicles") / F.col("vehicles"))


def casualty_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties by class and age band with fatal and serious counts."""
    records = load_casualty_records(spark, data_dir)
    sev = F.col("Casualty_Severity")
    per_accident = records.groupBy("Accident_Index", "Casualty_Class",
                                   codes.casualty_age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("n"), codes.count_where(sev == 1).alias("f"), codes.count_where(sev == 2).alias("s"))
    present = read_table(spark, data_dir, "accidents").select("Accident_Index").distinct()
    kept = per_accident.join(present, "Accident_Index", "left_semi")
    return kept.groupBy("Casualty_Class", "age_band").agg(
        F.sum("n").alias("casualties"), F.sum("f").alias("fatal"), F.sum("s").alias("serious"),
    ).withColumn("ksi_share", (F.col("fatal") + F.col("serious")) / F.col("casualties"))


def light_severity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident severity by recoded light condition: one count column per severity."""
    current = load_current(spark, data_dir)
    sev = F.col("Accident_Severity")
    return current.groupBy(codes.recode_sentinel("Light_Conditions").alias("Light_Conditions")).agg(
        codes.count_where(sev == 1).alias("fatal"),
        codes.count_where(sev == 2).alias("serious"),
        codes.count_where(sev == 3).alias("slight"),
        codes.count_where(~F.coalesce(sev.isin(1, 2, 3), F.lit(False))).alias("other_severity"),
        F.count(F.lit(1)).alias("total"),
    )


def region_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident and casualty totals per district, per region and overall, in one result."""
    current = load_current(spark, data_dir)
    per_code = current.groupBy(F.col("Local_Authority_District").alias("District_Code")).agg(
        F.count(F.lit(1)).alias("a"), codes.sum_or_zero("Number_of_Casualties").alias("c"))
    districts = load_districts(spark, data_dir).select("District_Code", "Region")
    # Unmatched codes keep a NULL Region: they only reach the grand total.
    joined = per_code.join(districts, "District_Code", "left").withColumn(
        "District_Code", F.when(F.col("Region").isNotNull(), F.col("District_Code")))
    rolled = joined.rollup("Region", "District_Code").agg(
        F.sum("a").alias("accidents"), F.sum("c").alias("casualties"), F.grouping_id().alias("g"))
    level = (F.when(F.col("g") == 0, "district").when(F.col("g") == 1, "region").otherwise("total"))
    keep = (F.col("g") == 3) | F.col("Region").isNotNull()
    return rolled.where(keep).select(level.alias("level"), "Region", "District_Code",
                                     F.col("accidents").cast("bigint"), F.col("casualties").cast("bigint"))


def year_over_year_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly accidents per district with the change from the year before."""
    dated = _dated_current(spark, data_dir).where(F.col("Local_Authority_District").isNotNull())
    yearly = dated.groupBy(F.col("Local_Authority_District").alias("District"),
                           F.year("event_date").alias("year")).agg(F.count(F.lit(1)).alias("accidents"))
    prev = yearly.select("District", (F.col("year") + 1).alias("year"), F.col("accidents").alias("previous"))
    joined = yearly.join(prev, ["District", "year"], "left")
    return joined.select("District", "year", "accidents",
                         F.coalesce("previous", F.lit(0)).alias("previous_accidents"),
                         (F.col("accidents") - F.coalesce("previous", F.lit(0))).alias("change"))


def rolling_28_day_by_force(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Daily accidents per police force with a trailing total over ``days`` calendar days."""
    dated = _dated_current(spark, data_dir).where(F.col("Police_Force").isNotNull())
    daily = dated.groupBy("Police_Force", F.col("event_date").alias("accident_date")).agg(
        F.count(F.lit(1)).alias("accidents"))
    # One row per force and day after the aggregation; the range frame counts calendar days.
    w = (Window.partitionBy("Police_Force").orderBy(F.unix_date("accident_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("accidents_28d", F.sum("accidents").over(w))


def _accidents_with_driver_type(spark: SparkSession, data_dir: str, driver_type: str) -> DataFrame:
    vehicles = read_table(spark, data_dir, "vehicles")
    return vehicles.where(codes.driver_type() == driver_type).select("Accident_Index").distinct()


def motorcyclist_accidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: accidents involving a motorcyclist and the casualties in them."""
    dated = _dated_current(spark, data_dir).select("Accident_Index", F.year("event_date").alias("year"))
    involved = dated.join(_accidents_with_driver_type(spark, data_dir, "Motorcyclist"), "Accident_Index",
                          "left_semi")
    casualties = load_casualty_records(spark, data_dir).groupBy("Accident_Index").agg(
        F.count(F.lit(1)).alias("n"), codes.count_where(F.col("Casualty_Severity") == 1).alias("f"))
    joined = involved.join(casualties, "Accident_Index", "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("casualty_records"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fatal_casualties"),
    )


def truck_involvement_by_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accidents involving a professional truck driver, per road class."""
    current = load_current(spark, data_dir).select("Accident_Index", "First_Road_Class", "Accident_Severity")
    trucks = _accidents_with_driver_type(spark, data_dir, "Professional truck driver").withColumn("t", F.lit(True))
    joined = current.join(trucks, "Accident_Index", "left")
    truck = F.coalesce(F.col("t"), F.lit(False))
    return joined.groupBy(F.col("First_Road_Class").alias("Road_Class")).agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.count_where(truck).alias("truck_accidents"),
        codes.count_where(truck & codes.is_ksi()).alias("truck_ksi"),
    ).select("Road_Class", "accidents", "truck_accidents",
             (F.col("truck_accidents") / F.col("accidents")).alias("truck_share"), "truck_ksi")


def junction_accidents_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents at junctions with a second road, per road type and urban or rural area."""
    current = load_current(spark, data_dir)
    junction = F.coalesce(F.col("Second_Road_Class") != -1, F.lit(False))
    return current.groupBy("Road_Type", "Urban_or_Rural_Area").agg(
        F.count(F.lit(1)).alias("accidents"),
        codes.count_where(junction).alias("junction_accidents"),
        codes.count_where(junction & codes.is_ksi()).alias("junction_ksi"),
    ).select("Road_Type", "Urban_or_Rural_Area", "accidents", "junction_accidents",
             (F.col("junction_accidents") / F.col("accidents")).alias("junction_share"), "junction_ksi")


def casualties_per_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties, fatal casualties and pedestrians per type of the vehicle they were in or hit by."""
    casualties = load_casualty_records(spark, data_dir).groupBy("Accident_Index", "Vehicle_Reference").agg(
        F.count(F.lit(1)).alias("n"),
        codes.count_where(F.col("Casualty_Severity") == 1).alias("f"),
        codes.count_where(F.col("Casualty_Class") == 3).alias("p"),
    )
    types = read_table(spark, data_dir, "vehicles").select("Accident_Index", "Vehicle_Reference",
                                                           "Vehicle_Type").distinct()
    joined = casualties.join(types, ["Accident_Index", "Vehicle_Reference"])
    return joined.groupBy("Vehicle_Type").agg(
        F.sum("n").alias("casualties"), F.sum("f").alias("fatal"), F.sum("p").alias("pedestrians"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SD = strict_date_sql()
_REC = """CASE WHEN {c} = -1 THEN 0 ELSE {c} END"""


def _rec(c: str) -> str:
    return _REC.format(c=c)


CASUALTIES_BY_CONDITIONS_SQL = f"""
{WITH_RECORDS_SQL},
r AS (SELECT *, {_rec('Light_Conditions')} AS l, {_rec('Weather_Conditions')} AS w,
             {_rec('Road_Surface_Conditions')} AS s FROM current)
SELECT l AS Light_Conditions, w AS Weather_Conditions, s AS Road_Surface_Conditions,
       l * 100 + w * 10 + s AS Conditions_ID, count(*) AS accidents,
       coalesce(sum(coalesce(Number_of_Casualties, 0)), 0)::BIGINT AS casualties,
       count(*) FILTER (WHERE Accident_Severity = 1) AS fatal,
       coalesce(sum(coalesce(Number_of_Casualties, 0)), 0) / count(*) AS casualties_per_accident
FROM r GROUP BY l, w, s
"""

SEVERITY_BY_DRIVER_TYPE_SQL = f"""
{WITH_RECORDS_SQL},
v AS (SELECT vrec.Accident_Index, {DRIVER_TYPE_SQL} AS Driver_Type, c.Accident_Severity
      FROM vrec JOIN current c USING (Accident_Index))
SELECT Driver_Type, count(*) AS vehicles, count(DISTINCT Accident_Index) AS accidents,
       count(DISTINCT Accident_Index) FILTER (WHERE Accident_Severity = 1) AS fatal_accidents,
       count(DISTINCT Accident_Index) FILTER (WHERE Accident_Severity = 2) AS serious_accidents,
       (count(DISTINCT Accident_Index) FILTER (WHERE Accident_Severity = 1)
        + count(DISTINCT Accident_Index) FILTER (WHERE Accident_Severity = 2)) / count(DISTINCT Accident_Index)
        AS ksi_share
FROM v GROUP BY Driver_Type
"""

TOP_ROADS_BY_ACCIDENTS_SQL = f"""
{WITH_RECORDS_SQL},
g AS (SELECT First_Road_Class AS Road_Class, First_Road_Number AS Road_Number, count(*) AS accidents,
             coalesce(sum(coalesce(Number_of_Casualties, 0)), 0)::BIGINT AS casualties,
             count(*) FILTER (WHERE Accident_Severity = 1) AS fatal
      FROM current WHERE First_Road_Number > 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Road_Class ORDER BY accidents DESC, Road_Number) AS INTEGER)
             AS rank_in_class FROM g)
SELECT * FROM r WHERE rank_in_class <= 10
"""

MONTHLY_ACCIDENT_TREND_SQL = f"""
{WITH_RECORDS_SQL},
d AS (SELECT *, {_SD} AS ed FROM current)
SELECT CAST(year(ed) AS INTEGER) AS "year", CAST(month(ed) AS INTEGER) AS "month", count(*) AS accidents,
       count(*) FILTER (WHERE Accident_Severity = 1) AS fatal,
       count(*) FILTER (WHERE Accident_Severity = 2) AS serious,
       coalesce(sum(coalesce(Number_of_Casualties, 0)), 0)::BIGINT AS casualties
FROM d WHERE ed IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
{WITH_RECORDS_SQL},
v AS (SELECT Day_of_Week, CAST(substring("Time", 1, 2) AS INTEGER) AS hour FROM current
      WHERE Day_of_Week BETWEEN 1 AND 7 AND regexp_full_match("Time", '([01][0-9]|2[0-3]):[0-5][0-9]')),
g AS (SELECT Day_of_Week, hour, count(*) AS accidents FROM v GROUP BY 1, 2)
SELECT *, accidents / sum(accidents) OVER () AS share FROM g
"""

DISTRICT_LEAGUE_TABLE_SQL = f"""
{WITH_RECORDS_SQL},
g AS (SELECT d.District_Code, trim(d.District_Name) AS District_Name, d.Region, count(*) AS accidents,
             count(*) FILTER (WHERE Accident_Severity IN (1, 2)) AS ksi,
             coalesce(sum(coalesce(Number_of_Casualties, 0)), 0)::BIGINT AS casualties
      FROM current c JOIN districts d ON c.Local_Authority_District = d.District_Code
      GROUP BY d.District_Code, d.District_Name, d.Region)
SELECT *, ksi / accidents AS ksi_rate,
       CAST(row_number() OVER (PARTITION BY Region ORDER BY ksi / accidents DESC, accidents DESC, District_Code)
            AS INTEGER) AS rank_in_region
FROM g
"""

SPEED_LIMIT_SEVERITY_SQL = f"""
{WITH_RECORDS_SQL}
SELECT Speed_limit, count(*) AS accidents, count(*) FILTER (WHERE Accident_Severity = 1) AS fatal,
       count(*) FILTER (WHERE Accident_Severity = 2) AS serious,
       count(*) FILTER (WHERE Accident_Severity = 3) AS slight,
       count(*) FILTER (WHERE Accident_Severity IN (1, 2)) / count(*) AS ksi_share,
       avg(Number_of_Vehicles) AS mean_vehicles
FROM current GROUP BY Speed_limit
"""

_DRIVER_BAND_SQL = """CASE WHEN Age_of_Driver BETWEEN 0 AND 29 THEN '0-29' WHEN Age_of_Driver BETWEEN 30 AND 45
    THEN '30-45' WHEN Age_of_Driver < 0 THEN 'Unknown' ELSE '46+' END"""
_VEHICLE_BAND_SQL = """CASE WHEN Age_of_Vehicle BETWEEN 0 AND 5 THEN '0-5' WHEN Age_of_Vehicle BETWEEN 6 AND 9
    THEN '6-9' WHEN Age_of_Vehicle < 0 THEN 'Unknown' ELSE '10+' END"""

DRIVER_VEHICLE_AGE_MATRIX_SQL = f"""
{WITH_RECORDS_SQL},
v AS (SELECT {_DRIVER_BAND_SQL} AS Driver_Age_Band, {_VEHICLE_BAND_SQL} AS Vehicle_Age_Band,
             c.Accident_Severity IN (1, 2) AS ksi
      FROM vrec JOIN current c USING (Accident_Index))
SELECT Driver_Age_Band, Vehicle_Age_Band, count(*) AS vehicles, count(*) FILTER (WHERE ksi) AS ksi_vehicles,
       count(*) FILTER (WHERE ksi) / count(*) AS ksi_share
FROM v GROUP BY 1, 2
"""

CASUALTY_AGE_PROFILE_SQL = f"""
{WITH_RECORDS_SQL},
v AS (SELECT Casualty_Class, CASE WHEN Age_of_Casualty BETWEEN 0 AND 15 THEN '0-15'
                                  WHEN Age_of_Casualty BETWEEN 16 AND 24 THEN '16-24'
                                  WHEN Age_of_Casualty BETWEEN 25 AND 59 THEN '25-59'
                                  WHEN Age_of_Casualty >= 60 THEN '60+' ELSE 'Unknown' END AS age_band,
             Casualty_Severity
      FROM crec WHERE Accident_Index IN (SELECT Accident_Index FROM current))
SELECT Casualty_Class, age_band, count(*) AS casualties, count(*) FILTER (WHERE Casualty_Severity = 1) AS fatal,
       count(*) FILTER (WHERE Casualty_Severity = 2) AS serious,
       count(*) FILTER (WHERE Casualty_Severity IN (1, 2)) / count(*) AS ksi_share
FROM v GROUP BY 1, 2
"""

LIGHT_SEVERITY_PIVOT_SQL = f"""
{WITH_RECORDS_SQL}
SELECT {_rec('Light_Conditions')} AS Light_Conditions,
       count(*) FILTER (WHERE Accident_Severity = 1) AS fatal,
       count(*) FILTER (WHERE Accident_Severity = 2) AS serious,
       count(*) FILTER (WHERE Accident_Severity = 3) AS slight,
       count(*) FILTER (WHERE Accident_Severity IS NULL OR Accident_Severity NOT IN (1, 2, 3)) AS other_severity,
       count(*) AS total
FROM current GROUP BY 1
"""

REGION_DISTRICT_ROLLUP_SQL = f"""
{WITH_RECORDS_SQL},
j AS (SELECT c.Number_of_Casualties AS n, d.Region, d.District_Code
      FROM current c LEFT JOIN districts d ON c.Local_Authority_District = d.District_Code)
SELECT 'district' AS level, Region, District_Code, count(*) AS accidents,
       coalesce(sum(coalesce(n, 0)), 0)::BIGINT AS casualties
FROM j WHERE District_Code IS NOT NULL GROUP BY Region, District_Code
UNION ALL
SELECT 'region', Region, NULL, count(*), coalesce(sum(coalesce(n, 0)), 0)::BIGINT
FROM j WHERE District_Code IS NOT NULL GROUP BY Region
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(coalesce(n, 0)), 0)::BIGINT FROM j
"""

YEAR_OVER_YEAR_BY_DISTRICT_SQL = f"""
{WITH_RECORDS_SQL},
y AS (SELECT Local_Authority_District AS District, CAST(year({_SD}) AS INTEGER) AS "year", count(*) AS accidents
      FROM current WHERE Local_Authority_District IS NOT NULL AND {_SD} IS NOT NULL GROUP BY 1, 2)
SELECT a.District, a."year", a.accidents, coalesce(p.accidents, 0) AS previous_accidents,
       a.accidents - coalesce(p.accidents, 0) AS change
FROM y a LEFT JOIN y p ON p.District = a.District AND p."year" = a."year" - 1
"""

ROLLING_28_DAY_BY_FORCE_SQL = f"""
{WITH_RECORDS_SQL},
d AS (SELECT Police_Force, {_SD} AS accident_date, count(*) AS accidents FROM current
      WHERE Police_Force IS NOT NULL AND {_SD} IS NOT NULL GROUP BY 1, 2)
SELECT Police_Force, accident_date, accidents,
       sum(accidents) OVER (PARTITION BY Police_Force ORDER BY accident_date
                            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)::BIGINT AS accidents_28d
FROM d
"""

MOTORCYCLIST_ACCIDENTS_BY_YEAR_SQL = f"""
{WITH_RECORDS_SQL},
q AS (SELECT Accident_Index, CAST(year({_SD}) AS INTEGER) AS "year" FROM current
      WHERE {_SD} IS NOT NULL
        AND Accident_Index IN (SELECT Accident_Index FROM vrec WHERE ({DRIVER_TYPE_SQL}) = 'Motorcyclist')),
c AS (SELECT Accident_Index, count(*) AS n, count(*) FILTER (WHERE Casualty_Severity = 1) AS f FROM crec GROUP BY 1)
SELECT "year", count(*) AS accidents, coalesce(sum(n), 0)::BIGINT AS casualty_records,
       coalesce(sum(f), 0)::BIGINT AS fatal_casualties
FROM q LEFT JOIN c USING (Accident_Index) GROUP BY 1
"""

TRUCK_INVOLVEMENT_BY_ROAD_CLASS_SQL = f"""
{WITH_RECORDS_SQL},
t AS (SELECT c.*, c.Accident_Index IN (SELECT Accident_Index FROM vrec
                                       WHERE ({DRIVER_TYPE_SQL}) = 'Professional truck driver') AS truck
      FROM current c)
SELECT First_Road_Class AS Road_Class, count(*) AS accidents, count(*) FILTER (WHERE truck) AS truck_accidents,
       count(*) FILTER (WHERE truck) / count(*) AS truck_share,
       count(*) FILTER (WHERE truck AND Accident_Severity IN (1, 2)) AS truck_ksi
FROM t GROUP BY 1
"""

JUNCTION_ACCIDENTS_BY_ROAD_TYPE_SQL = f"""
{WITH_RECORDS_SQL},
j AS (SELECT *, coalesce(Second_Road_Class <> -1, false) AS junction FROM current)
SELECT Road_Type, Urban_or_Rural_Area, count(*) AS accidents, count(*) FILTER (WHERE junction) AS junction_accidents,
       count(*) FILTER (WHERE junction) / count(*) AS junction_share,
       count(*) FILTER (WHERE junction AND Accident_Severity IN (1, 2)) AS junction_ksi
FROM j GROUP BY 1, 2
"""

CASUALTIES_PER_VEHICLE_TYPE_SQL = f"""
{WITH_RECORDS_SQL},
t AS (SELECT DISTINCT Accident_Index, Vehicle_Reference, Vehicle_Type FROM vrec)
SELECT t.Vehicle_Type, count(*) AS casualties, count(*) FILTER (WHERE c.Casualty_Severity = 1) AS fatal,
       count(*) FILTER (WHERE c.Casualty_Class = 3) AS pedestrians
FROM crec c JOIN t ON c.Accident_Index = t.Accident_Index AND c.Vehicle_Reference = t.Vehicle_Reference
GROUP BY t.Vehicle_Type
"""
