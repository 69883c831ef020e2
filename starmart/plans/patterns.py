"""Which circumstances come together in severe accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import codes
from starmart.operators.itemsets import frequent_itemsets
from starmart.plans.common import CURRENT_SQL, DRIVER_TYPE_SQL, load_current
from starmart.session import ensure_checkpointing
from starmart.sources.tables import read_table

PATTERN_COLUMNS = ["First_Road_Class", "Road_Type", "Speed_limit", "Light_Conditions", "Weather_Conditions",
                   "Road_Surface_Conditions"]


def severe_accident_patterns(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Sets of road, conditions and driver types that at least one in ``one_in`` severe accidents share.

    Each comes with its accidents, the severe ones among them, their share and
    how much higher that is than the share among all accidents (``lift``).
    """
    ensure_checkpointing(spark)
    current = load_current(spark, data_dir).where(F.col("Accident_Severity").isin(1, 2, 3))
    drivers = read_table(spark, data_dir, "vehicles").groupBy("Accident_Index").agg(
        F.collect_set(F.concat(F.lit("Driver_Type="), codes.driver_type())).alias("drivers"))
    values = [F.when(F.col(c) != codes.MISSING_CODE, F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in PATTERN_COLUMNS]
    items = F.concat(F.array_compact(F.array(*values)), F.coalesce("drivers", F.array().cast("array<string>")))
    baskets = (
        current.join(drivers, "Accident_Index", "left")
        .groupBy(F.array_sort(items).alias("items"))
        .agg(codes.count_where(codes.is_ksi()).alias("severe"), F.count(F.lit(1)).alias("accidents"))
        .checkpoint(eager=True)
    )
    severe, accidents = baskets.agg(F.sum("severe"), F.sum("accidents")).first()
    sets = frequent_itemsets(baskets, ["severe", "accidents"], max(1, -(-(severe or 0) // one_in)))
    share = F.col("severe") / F.col("accidents")
    return sets.select("items", "accidents", "severe", share.alias("severe_share"),
                       (share / F.lit((severe or 0) / (accidents or 1))).alias("lift"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SEVERE_ACCIDENT_PATTERNS_SQL = f"""
WITH current AS ({CURRENT_SQL}),
drivers AS (SELECT Accident_Index, list(DISTINCT 'Driver_Type=' || {DRIVER_TYPE_SQL}) AS d FROM vehicles GROUP BY 1),
baskets AS (
  SELECT list_sort(list_concat(list_filter([{", ".join(f"CASE WHEN {c} <> -1 THEN '{c}=' || {c} END" for c in PATTERN_COLUMNS)}],
                                           lambda x: x IS NOT NULL), coalesce(d, []))) AS items,
         count(*) AS accidents, count(*) FILTER (Accident_Severity < 3) AS severe
  FROM current LEFT JOIN drivers USING (Accident_Index) WHERE Accident_Severity IN (1, 2, 3) GROUP BY 1),
sets AS (SELECT list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS items, accidents, severe
         FROM (SELECT *, unnest(range(1, 1 << len(items))) AS m FROM baskets)),
total AS (SELECT sum(accidents) AS accidents, sum(severe) AS severe FROM baskets)
SELECT s.items, sum(s.accidents)::BIGINT AS accidents, sum(s.severe)::BIGINT AS severe,
       sum(s.severe) / sum(s.accidents) AS severe_share,
       (sum(s.severe) / sum(s.accidents)) / (any_value(t.severe) / any_value(t.accidents)) AS lift
FROM sets s, total t GROUP BY s.items HAVING sum(s.severe) > 0 AND sum(s.severe) * 100 >= any_value(t.severe)
"""
