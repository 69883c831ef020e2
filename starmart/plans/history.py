"""How figures change with time: totals as once published, and lasting shifts of level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions import codes, dates
from starmart.operators.periods import steady_periods
from starmart.operators.versions import version_rank
from starmart.plans.common import load_current, load_districts, strict_date_sql
from starmart.session import ensure_checkpointing
from starmart.sources.tables import read_table


def accident_totals_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year as known at the end of each year in which records were loaded.

    Of the rows that an accident received in one year only the last version can be
    in force at the year's end, and it stays so until the next year with rows. All
    publications are counted from these intervals in one pass.
    """
    accidents = read_table(spark, data_dir, "accidents").withColumn("loaded", F.year(dates.utc_date("Loaded_At")))
    # One entry for each calendar year.
    years = sorted(r["loaded"] for r in accidents.select("loaded").distinct().collect() if r["loaded"] is not None)
    last = accidents.groupBy("Accident_Index", "loaded").agg(F.min(version_rank(schemas.ACCIDENT_COLUMNS, "Loaded_At")).alias("row"))
    replaced = F.lead("loaded").over(Window.partitionBy("Accident_Index").orderBy("loaded"))
    in_force = last.select(
        "loaded", replaced.alias("replaced"), F.year(dates.strict_date(F.col("row.Date.v"))).alias("accident_year"),
        F.col("row.Accident_Severity.v").alias("severity"), F.col("row.Number_of_Casualties.v").alias("casualties"))
    published = F.filter(F.lit(years).cast("array<int>"), lambda y: (y >= F.col("loaded")) & (F.col("replaced").isNull() | (y < F.col("replaced"))))
    return (
        in_force.where("accident_year IS NOT NULL")
        .select(F.explode(published).alias("publication_year"), "accident_year", "severity", "casualties")
        .groupBy("publication_year", "accident_year")
        .agg(F.count(F.lit(1)).alias("accidents"), codes.count_where(F.col("severity") == 1).alias("fatal"),
             codes.count_where(F.col("severity") == 2).alias("serious"), codes.sum_or_zero("casualties").alias("casualties"))
    )


def district_trend_breaks(spark: SparkSession, data_dir: str, least_months: int = 6, price: float = 10.0) -> DataFrame:
    """The steady periods in each district's monthly number of accidents, and the change from one to the next.

    A further period must pay for itself: it has to explain more than ``price``
    times the district's monthly mean of squared differences.
    """
    ensure_checkpointing(spark)
    date = dates.strict_date("Date")
    month = (F.year(date) * 12 + F.month(date) - 1).alias("month")
    current = load_current(spark, data_dir).select(F.col("Local_Authority_District").alias("District_Code"), month)
    counts = (current.where("month IS NOT NULL").join(load_districts(spark, data_dir).select("District_Code"), "District_Code")
              .groupBy("District_Code", "month").agg(F.count(F.lit(1)).alias("accidents")))
    counts = counts.checkpoint(eager=True)
    start, end = counts.agg(F.min("month"), F.max("month")).first()

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(end - start + 1, np.int64)
        series[rows["month"] - start] = rows["accidents"]
        starts = np.array(steady_periods(series, least_months, price * series.mean()))
        ends = np.append(starts[1:], len(series))
        totals = np.add.reduceat(series, starts)
        means = totals / (ends - starts)
        return pd.DataFrame({"District_Code": rows["District_Code"].iloc[0], "first": start + starts, "last": start + ends - 1,
                             "accidents": totals, "monthly_mean": means, "change": np.diff(means, prepend=np.nan)})

    # One group has one row for each calendar month with accidents.
    periods = counts.groupBy("District_Code").applyInPandas(
        divide, "District_Code long, first int, last int, accidents long, monthly_mean double, change double")
    day = {c: F.make_date(F.floor(F.col(c) / 12).cast("int"), F.col(c) % 12 + 1, F.lit(1)) for c in ("first", "last")}
    return periods.select("District_Code", day["first"].alias("first_month"), day["last"].alias("last_month"), "accidents",
                          "monthly_mean", F.nanvl("change", F.lit(None)).alias("change"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in schemas.ACCIDENT_COLUMNS)

ACCIDENT_TOTALS_AS_PUBLISHED_SQL = f"""
WITH loaded AS (SELECT *, CAST(year(timezone('UTC', Loaded_At)) AS INTEGER) AS y FROM accidents),
state AS (
  SELECT * FROM (SELECT a.*, p.y AS publication_year,
                        row_number() OVER (PARTITION BY p.y, Accident_Index ORDER BY Loaded_At DESC, {_ORDER}) AS rn
                 FROM loaded a JOIN (SELECT DISTINCT y FROM loaded) p ON a.y <= p.y) WHERE rn = 1)
SELECT publication_year, CAST(year({strict_date_sql()}) AS INTEGER) AS accident_year, count(*) AS accidents,
       count(*) FILTER (Accident_Severity = 1) AS fatal, count(*) FILTER (Accident_Severity = 2) AS serious,
       CAST(coalesce(sum(Number_of_Casualties), 0) AS BIGINT) AS casualties
FROM state WHERE {strict_date_sql()} IS NOT NULL GROUP BY 1, 2
"""
