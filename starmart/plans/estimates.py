"""Approximate and sampled results: cheaper than exact answers at scale, within stated error.

* distinct accidents per district with theta sketches, merged map-side, at a
  relative standard error below 1%
* casualty age quantiles with Spark's quantile summaries
  (``percentile_approx``), at a rank error of 1 / accuracy
* a severity-stratified sample whose membership is a hash of the accident
  index and the seed, so it is repeatable however the data is split
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sampling import stratified_sample
from starmart.plans.common import load_casualty_records, load_current
from starmart.sources.tables import read_table

# A sketch keeps 2^14 hashes: a relative standard error of 0.8%, so 5% is six of these.
SKETCH_BITS = 14
# Quantile summaries are exact to a rank error of n / accuracy.
QUANTILE_ACCURACY = 10_000
# Keep probability per accident severity: all fatal, a tenth of serious, a hundredth of slight.
SEVERITY_FRACTIONS = {1: 1.0, 2: 0.1, 3: 0.01}


def approx_distinct_accidents_by_district(spark: SparkSession, data_dir: str,
                                          sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Rows and estimated distinct accidents per district code (NULL its own group).

    One theta sketch per district keeps the smallest ``2 ** sketch_bits`` hashes,
    so accident indices are not shuffled and small districts come out exact.
    """
    sketch = F.theta_sketch_agg("Accident_Index", sketch_bits)
    return read_table(spark, data_dir, "accidents").groupBy(F.col("Local_Authority_District").alias("District")).agg(
        F.count(F.lit(1)).alias("rows"), F.theta_sketch_estimate(sketch).cast("double").alias("approx_accidents"))


def approx_casualty_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile age of casualty records per class."""
    records = load_casualty_records(spark, data_dir).where(F.col("Age_of_Casualty") >= 0)
    q = F.percentile_approx("Age_of_Casualty", [0.5, 0.9], accuracy)
    return records.groupBy("Casualty_Class").agg(F.count(F.lit(1)).alias("casualties"), q.alias("q")).select(
        "Casualty_Class", "casualties", F.col("q")[0].cast("int").alias("median_age"),
        F.col("q")[1].cast("int").alias("p90_age"))


def stratified_sample_by_severity(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Current accidents kept with probability 1, 0.1 and 0.01 for severity 1, 2 and 3."""
    current = load_current(spark, data_dir)
    return stratified_sample(current, "Accident_Severity", SEVERITY_FRACTIONS, "Accident_Index", seed)
