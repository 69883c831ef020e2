"""Data-quality jobs: row validation, profiles, referential and key checks.

They measure the damage the warehouse rules would do (text slicing of dates,
ambiguous composite keys, non-unique road numbers, orphans) before it lands
in reports. Joins against child tables always pre-aggregate the child side
per accident first, so a catch-all accident with a large share of the child
rows is reduced map-side and never lands whole in one join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import codes, dates
from starmart.plans import warehouse as wh
from starmart.plans.common import (
    WITH_RECORDS_SQL,
    load_casualty_records,
    load_current,
    load_districts,
    strict_date_sql,
)
from starmart.session import ensure_checkpointing, new_work_dir
from starmart.sources.tables import read_table

# ---------------------------------------------------------------- row validation

VALIDATION_RULES = ("bad_date", "bad_severity", "missing_condition", "weekday_mismatch")


def on_its_weekday() -> Column:
    """Whether ``Date`` is valid and ``Day_of_Week`` is its weekday; never NULL."""
    return F.coalesce(F.col("Day_of_Week") == F.dayofweek(dates.strict_date("Date")), F.lit(False))


def known_severity() -> Column:
    return F.coalesce(F.col("Accident_Severity").isin(1, 2, 3), F.lit(False))


def lacks_condition() -> Column:
    return F.greatest(*[F.col(c).isNull() for c in codes.CONDITION_CODES])


def validation_reasons() -> Column:
    """Sorted list of the rules an accident row breaks; empty when none."""
    bad_date = dates.strict_date("Date").isNull()
    broken = {
        "bad_date": bad_date,
        "bad_severity": ~known_severity(),
        "missing_condition": lacks_condition(),
        "weekday_mismatch": ~bad_date & ~on_its_weekday(),
    }
    flagged = F.array(*[F.when(broken[name], F.lit(name)) for name in sorted(broken)])
    return F.filter(flagged, lambda x: x.isNotNull())


def flag_accidents(accidents: DataFrame) -> DataFrame:
    """Every accident row with ``reasons`` appended."""
    return accidents.withColumn("reasons", validation_reasons())


def split_accidents(accidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that break no rule, and the others with ``reasons`` appended.

    Rows are told apart before reasons are listed: one look at the date covers
    both date rules, and most rows have no reasons.
    """
    clean = known_severity() & ~lacks_condition() & on_its_weekday()
    return accidents.where(clean), flag_accidents(accidents.where(~clean))


def route_accidents(accidents: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows that break no rule (all columns) to ``clean_path`` and the rest, with reasons, to quarantine."""
    clean, quarantine = split_accidents(accidents)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


def validate_accidents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every accident row, route it to a clean or a quarantine folder, and report the reasons.

    ``output_dir`` (default: a new folder under the session's checkpoint
    folder) receives ``clean`` and ``quarantine``. The result is read back
    from both, so together they are shown to hold every input row once.
    """
    output_dir = output_dir or new_work_dir(spark, "validated-accidents")
    route_accidents(read_table(spark, data_dir, "accidents"), f"{output_dir}/clean", f"{output_dir}/quarantine")
    keep = ["Accident_Index", "Loaded_At", "Source_File"]
    clean = spark.read.parquet(f"{output_dir}/clean").select(*keep, F.array().cast("array<string>").alias("reasons"))
    quarantine = spark.read.parquet(f"{output_dir}/quarantine").select(*keep, "reasons")
    return clean.unionByName(quarantine)


# ---------------------------------------------------------------- profiles

def code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, -1 codes, other negatives, distinct values and range of every integer column."""
    parts = []
    for table in ("accidents", "vehicles", "casualties"):
        df = read_table(spark, data_dir, table)
        int_cols = [c for c, t in df.dtypes if t in ("int", "bigint")]
        long_df = df.select(*[F.col(c).cast("bigint").alias(c) for c in int_cols]).unpivot(
            [], int_cols, "column_name", "value")
        v = F.col("value")
        parts.append(
            long_df.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("rows"),
                codes.count_where(v.isNull()).alias("nulls"),
                codes.count_where(v == -1).alias("minus_ones"),
                codes.count_where(v < -1).alias("other_negatives"),
                F.count_distinct(v).alias("distinct_values"),
                F.min(v).alias("min_value"),
                F.max(v).alias("max_value"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per date layout class with the smallest example text of each class."""
    accidents = read_table(spark, data_dir, "accidents")
    return accidents.groupBy(dates.date_format_class("Date").alias("date_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("Date").alias("example"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC load month: rows with a valid date, rows loaded over a year late, and the longest delay."""
    accidents = read_table(spark, data_dir, "accidents")
    event = dates.strict_date("Date")
    loaded = dates.utc_date("Loaded_At")
    dated = accidents.select(event.alias("d"), loaded.alias("l")).where(F.col("d").isNotNull())
    delay = F.datediff("l", "d")
    return dated.groupBy(F.trunc("l", "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        codes.count_where(delay > 365).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------- key checks

def conditions_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions_ID values shared by several recoded condition triples."""
    accidents = read_table(spark, data_dir, "accidents")
    keyed = accidents.select(*codes.recoded_conditions()).withColumn("Conditions_ID", codes.conditions_id(recode=False))
    per_triple = keyed.where(F.col("Conditions_ID").isNotNull()).groupBy(
        "Conditions_ID", *codes.CONDITION_CODES).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_triple.groupBy("Conditions_ID")
        .agg(F.count(F.lit(1)).alias("triples"), F.sum("n").alias("accident_rows"))
        .where(F.col("triples") > 1)
    )


def road_number_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road numbers seen with more than one (road type, road class) pair."""
    accidents = read_table(spark, data_dir, "accidents").where(F.col("First_Road_Number").isNotNull())
    per_pair = accidents.groupBy("First_Road_Number", "Road_Type", "First_Road_Class").agg(
        F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy(F.col("First_Road_Number").alias("Road_Number"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("accident_rows"))
        .where(F.col("pairs") > 1)
    )


def _key_match(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    # Both sides are reduced to one row per key value before they meet.
    f = fact.groupBy(F.col(fact_key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    d = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("k")).agg(F.count(F.lit(1)).alias("m"))
    joined = f.join(d, "k", "left")
    return joined.agg(
        F.sum("n").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0)).alias("unmatched_rows"),
        F.coalesce(F.max("m"), F.lit(0)).alias("max_matches"),
    ).select(F.lit(name).alias("dimension"), "fact_rows", "unmatched_rows", "max_matches")


def fact_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dimension: fact rows, fact rows without a matching key, and most matches per key."""
    ensure_checkpointing(spark)
    tables = wh.warehouse_tables(wh.scan_accidents(spark, data_dir), wh.scan_vehicles(spark, data_dir),
                                 wh.scan_casualties(spark, data_dir))
    # The fact is read five times below; materialise it once on reliable storage.
    fact = tables["fact_accidents"].checkpoint(eager=True)
    checks = [
        _key_match(fact, "Road_Number", tables["dim_roads"], "Road_Number", "roads"),
        _key_match(fact, "Conditions_ID", tables["dim_conditions"], "Conditions_ID", "conditions"),
        _key_match(fact, "Date", tables["dim_dates"], "Date", "dates"),
        _key_match(fact, "Driver_ID", tables["dim_drivers"], "Driver_ID", "drivers"),
        _key_match(fact, "Accident_ID", tables["dim_places"], "Accident_ID", "places"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("dimension", F.col("fact_rows").cast("bigint"), F.col("unmatched_rows").cast("bigint"),
                      F.col("max_matches").cast("bigint"))


def unknown_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District codes on accident rows that are NULL or missing from the district lookup."""
    accidents = read_table(spark, data_dir, "accidents")
    per_code = accidents.groupBy(F.col("Local_Authority_District").alias("District"), "Accident_Index").agg(
        F.count(F.lit(1)).alias("n"))
    known = load_districts(spark, data_dir).select(F.col("District_Code").alias("District"))
    unknown = per_code.join(known, "District", "left_anti")
    return unknown.groupBy("District").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("accidents"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def highway_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highway authority codes written in several ways that differ only in case or outer white space."""
    accidents = read_table(spark, data_dir, "accidents").where(F.col("Local_Authority_Highway").isNotNull())
    per_raw = accidents.groupBy(F.col("Local_Authority_Highway").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_raw.groupBy(F.upper(_strip(F.col("raw"))).alias("normalised"))
        .agg(F.sort_array(F.collect_list("raw")).alias("variants"), F.sum("n").alias("rows"))
        .where(F.size("variants") > 1)
    )


# ---------------------------------------------------------------- referential checks

def _child_keys(df: DataFrame) -> DataFrame:
    return df.groupBy("Accident_Index").agg(F.count(F.lit(1)).alias("n"))


def orphan_child_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle and casualty rows (and distinct indices) naming an accident that never arrived."""
    parents = read_table(spark, data_dir, "accidents").select("Accident_Index").distinct()
    parts = []
    for table in ("vehicles", "casualties"):
        orphans = _child_keys(read_table(spark, data_dir, table)).join(parents, "Accident_Index", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_indices"),
        ).select(F.lit(table).alias("table_name"), "orphan_rows", "orphan_indices"))
    return parts[0].unionByName(parts[1])


def accidents_missing_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents without vehicle rows, without casualty rows, or without both."""
    keys = read_table(spark, data_dir, "accidents").select("Accident_Index").distinct()
    v = read_table(spark, data_dir, "vehicles").select("Accident_Index").distinct().withColumn("v", F.lit(True))
    c = read_table(spark, data_dir, "casualties").select("Accident_Index").distinct().withColumn("c", F.lit(True))
    joined = keys.join(v, "Accident_Index", "left").join(c, "Accident_Index", "left")
    flags = joined.select(
        "Accident_Index",
        F.coalesce("v", F.lit(False)).alias("has_vehicles"),
        F.coalesce("c", F.lit(False)).alias("has_casualties"),
    )
    return flags.where(~F.col("has_vehicles") | ~F.col("has_casualties"))


def reported_vs_actual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents whose reported vehicle or casualty count disagrees with the rows received."""
    current = load_current(spark, data_dir).select("Accident_Index", "Number_of_Vehicles", "Number_of_Casualties")

    def distinct_refs(table: str, ref: str, name: str) -> DataFrame:
        rows = read_table(spark, data_dir, table).where(F.col(ref).isNotNull()).select("Accident_Index", ref)
        return rows.distinct().groupBy("Accident_Index").agg(F.count(F.lit(1)).alias(name))

    vc = distinct_refs("vehicles", "Vehicle_Reference", "vehicle_count")
    cc = distinct_refs("casualties", "Casualty_Reference", "casualty_count")
    joined = current.join(vc, "Accident_Index", "left").join(cc, "Accident_Index", "left").select(
        "Accident_Index", "Number_of_Vehicles", F.coalesce("vehicle_count", F.lit(0)).alias("vehicle_count"),
        "Number_of_Casualties", F.coalesce("casualty_count", F.lit(0)).alias("casualty_count"))
    differs = (
        ~F.coalesce(F.col("Number_of_Vehicles") == F.col("vehicle_count"), F.lit(False))
        | ~F.coalesce(F.col("Number_of_Casualties") == F.col("casualty_count"), F.lit(False))
    )
    return joined.where(differs)


def casualty_severity_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accidents whose severity differs from their worst casualty's severity."""
    per_accident = load_casualty_records(spark, data_dir).groupBy("Accident_Index").agg(
        F.min("Casualty_Severity").alias("worst_casualty_severity"),
        F.count(F.lit(1)).alias("casualty_records"),
    ).where(F.col("worst_casualty_severity").isNotNull())
    current = load_current(spark, data_dir).select("Accident_Index", "Accident_Severity")
    joined = current.join(per_accident, "Accident_Index")
    differs = ~F.coalesce(F.col("Accident_Severity") == F.col("worst_casualty_severity"), F.lit(False))
    return joined.where(differs).select("Accident_Index", "Accident_Severity", "worst_casualty_severity",
                                        "casualty_records")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SD = strict_date_sql()

VALIDATE_ACCIDENTS_SQL = f"""
WITH p AS (SELECT *, {_SD} AS d FROM accidents)
SELECT Accident_Index, Loaded_At, Source_File,
       list_filter([CASE WHEN d IS NULL THEN 'bad_date' END,
                    CASE WHEN Accident_Severity IS NULL OR Accident_Severity NOT IN (1, 2, 3) THEN 'bad_severity' END,
                    CASE WHEN Light_Conditions IS NULL OR Weather_Conditions IS NULL
                              OR Road_Surface_Conditions IS NULL THEN 'missing_condition' END,
                    CASE WHEN d IS NOT NULL AND (Day_of_Week IS NULL OR Day_of_Week <> dayofweek(d) + 1)
                         THEN 'weekday_mismatch' END], lambda x: x IS NOT NULL) AS reasons
FROM p
"""


def _code_profile_sql() -> str:
    parts = []
    for table in ("accidents", "vehicles", "casualties"):
        cols = [c for c in schemas.record_columns(table) if c not in ("Accident_Index", "Date", "Time",
                                                                        "Local_Authority_Highway", "Loaded_At",
                                                                        "Source_File", "Longitude", "Latitude")]
        for c in cols:
            parts.append(
                f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS "rows",
  count(*) FILTER (WHERE "{c}" IS NULL) AS nulls, count(*) FILTER (WHERE "{c}" = -1) AS minus_ones,
  count(*) FILTER (WHERE "{c}" < -1) AS other_negatives, count(DISTINCT "{c}") AS distinct_values,
  CAST(min("{c}") AS BIGINT) AS min_value, CAST(max("{c}") AS BIGINT) AS max_value FROM {table}""")
    return "\nUNION ALL\n".join(parts)


CODE_PROFILE_SQL = _code_profile_sql()

DATE_FORMAT_PROFILE_SQL = f"""
SELECT CASE WHEN "Date" IS NULL THEN 'null'
            WHEN {_SD} IS NOT NULL THEN 'dd/MM/yyyy'
            WHEN regexp_full_match("Date", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 AND right("Date", 4) <> '0000'
                 AND try_strptime("Date", '%d/%m/%Y') IS NOT NULL THEN 'd/M/yyyy'
            WHEN regexp_full_match("Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND left("Date", 4) <> '0000'
                 AND try_strptime("Date", '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
            ELSE 'invalid' END AS date_class,
       count(*) AS "rows", min("Date") AS example
FROM accidents GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH p AS (SELECT {_SD} AS d, CAST(timezone('UTC', Loaded_At) AS DATE) AS l FROM accidents)
SELECT CAST(date_trunc('month', l) AS DATE) AS load_month, count(*) AS "rows",
       count(*) FILTER (WHERE l - d > 365) AS late_rows, CAST(max(l - d) AS INTEGER) AS max_delay_days
FROM p WHERE d IS NOT NULL GROUP BY 1
"""

_RECODED_SQL = """SELECT CASE WHEN Light_Conditions = -1 THEN 0 ELSE Light_Conditions END AS l,
       CASE WHEN Weather_Conditions = -1 THEN 0 ELSE Weather_Conditions END AS w,
       CASE WHEN Road_Surface_Conditions = -1 THEN 0 ELSE Road_Surface_Conditions END AS s FROM accidents"""

CONDITIONS_KEY_COLLISIONS_SQL = f"""
WITH r AS ({_RECODED_SQL}), k AS (SELECT *, l * 100 + w * 10 + s AS Conditions_ID FROM r)
SELECT Conditions_ID, count(DISTINCT (l, w, s)) AS triples, count(*) AS accident_rows
FROM k WHERE Conditions_ID IS NOT NULL GROUP BY Conditions_ID HAVING count(DISTINCT (l, w, s)) > 1
"""

ROAD_NUMBER_AMBIGUITY_SQL = """
WITH p AS (SELECT First_Road_Number, count(*) AS n FROM accidents WHERE First_Road_Number IS NOT NULL
           GROUP BY First_Road_Number, Road_Type, First_Road_Class)
SELECT First_Road_Number AS Road_Number, count(*) AS pairs, sum(n)::BIGINT AS accident_rows
FROM p GROUP BY 1 HAVING count(*) > 1
"""

FACT_DIMENSION_INTEGRITY_SQL = f"""
WITH fact AS ({wh.FACT_ACCIDENTS_SQL}),
roads AS ({wh.DIM_ROADS_SQL}), conditions AS ({wh.DIM_CONDITIONS_SQL}), dates AS ({wh.DIM_DATES_SQL}),
drivers AS ({wh.DIM_DRIVERS_SQL}), places AS ({wh.DIM_PLACES_SQL}),
m AS (
  SELECT 'roads' AS dimension, (SELECT count(*) FROM roads d WHERE d.Road_Number = f.Road_Number) AS c FROM fact f
  UNION ALL SELECT 'conditions', (SELECT count(*) FROM conditions d WHERE d.Conditions_ID = f.Conditions_ID) FROM fact f
  UNION ALL SELECT 'dates', (SELECT count(*) FROM dates d WHERE d."Date" = f."Date") FROM fact f
  UNION ALL SELECT 'drivers', (SELECT count(*) FROM drivers d WHERE d.Driver_ID = f.Driver_ID) FROM fact f
  UNION ALL SELECT 'places', (SELECT count(*) FROM places d WHERE d.Accident_ID = f.Accident_ID) FROM fact f)
SELECT dimension, count(*) AS fact_rows, count(*) FILTER (WHERE c = 0) AS unmatched_rows,
       coalesce(max(c), 0) AS max_matches
FROM m GROUP BY dimension
"""

UNKNOWN_DISTRICTS_SQL = """
SELECT Local_Authority_District AS District, count(*) AS "rows", count(DISTINCT Accident_Index) AS accidents
FROM accidents a
WHERE Local_Authority_District IS NULL
   OR NOT EXISTS (SELECT 1 FROM districts d WHERE d.District_Code = a.Local_Authority_District)
GROUP BY 1
"""

HIGHWAY_CODE_VARIANTS_SQL = r"""
WITH r AS (SELECT Local_Authority_Highway AS raw, count(*) AS n FROM accidents
           WHERE Local_Authority_Highway IS NOT NULL GROUP BY 1)
SELECT upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS normalised, list_sort(list(raw)) AS variants,
       sum(n)::BIGINT AS "rows"
FROM r GROUP BY 1 HAVING count(*) > 1
"""

ORPHAN_CHILD_RECORDS_SQL = """
SELECT 'vehicles' AS table_name, count(*) AS orphan_rows, count(DISTINCT Accident_Index) AS orphan_indices
FROM vehicles v WHERE NOT EXISTS (SELECT 1 FROM accidents a WHERE a.Accident_Index = v.Accident_Index)
UNION ALL
SELECT 'casualties', count(*), count(DISTINCT Accident_Index)
FROM casualties c WHERE NOT EXISTS (SELECT 1 FROM accidents a WHERE a.Accident_Index = c.Accident_Index)
"""

ACCIDENTS_MISSING_CHILDREN_SQL = """
WITH k AS (SELECT DISTINCT Accident_Index FROM accidents),
f AS (SELECT Accident_Index,
             EXISTS (SELECT 1 FROM vehicles v WHERE v.Accident_Index = k.Accident_Index) AS has_vehicles,
             EXISTS (SELECT 1 FROM casualties c WHERE c.Accident_Index = k.Accident_Index) AS has_casualties
      FROM k)
SELECT * FROM f WHERE NOT has_vehicles OR NOT has_casualties
"""

REPORTED_VS_ACTUAL_COUNTS_SQL = f"""
{WITH_RECORDS_SQL},
vc AS (SELECT Accident_Index, count(DISTINCT Vehicle_Reference) AS n FROM vehicles GROUP BY 1),
cc AS (SELECT Accident_Index, count(DISTINCT Casualty_Reference) AS n FROM casualties GROUP BY 1),
j AS (SELECT c.Accident_Index, c.Number_of_Vehicles, coalesce(vc.n, 0) AS vehicle_count,
             c.Number_of_Casualties, coalesce(cc.n, 0) AS casualty_count
      FROM current c LEFT JOIN vc USING (Accident_Index) LEFT JOIN cc USING (Accident_Index))
SELECT * FROM j
WHERE Number_of_Vehicles IS DISTINCT FROM vehicle_count OR Number_of_Casualties IS DISTINCT FROM casualty_count
"""

CASUALTY_SEVERITY_CONSISTENCY_SQL = f"""
{WITH_RECORDS_SQL},
w AS (SELECT Accident_Index, min(Casualty_Severity) AS worst_casualty_severity, count(*) AS casualty_records
      FROM crec GROUP BY 1 HAVING min(Casualty_Severity) IS NOT NULL)
SELECT c.Accident_Index, c.Accident_Severity, w.worst_casualty_severity, w.casualty_records
FROM current c JOIN w USING (Accident_Index)
WHERE c.Accident_Severity IS DISTINCT FROM w.worst_casualty_severity
"""
