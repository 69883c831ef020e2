"""Predicting whether an accident is fatal or serious (KSI) from road, conditions and vehicle data.

Training rows are current accidents dated 2015 to 2021 with a known
severity; every current accident dated 2022 is scored. Features are the
coded accident attributes (one-hot encoded, NULL and -1 as their own
levels), a few counts, and vehicle features aggregated per accident before
they are joined. The model is a Spark ML pipeline, so training and scoring
are distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import codes, dates
from starmart.plans.common import load_current, load_vehicle_records
from starmart.session import new_work_dir

TRAIN_YEARS = (2015, 2021)
SCORE_YEAR = 2022

CATEGORICAL = [
    "Police_Force", "Day_of_Week", "First_Road_Class", "Road_Type", "Speed_limit", "Second_Road_Class",
    "Light_Conditions", "Weather_Conditions", "Road_Surface_Conditions", "Urban_or_Rural_Area", "hour",
]
NUMERIC = [
    "Number_of_Vehicles", "Number_of_Casualties", "vehicle_records", "motorcycles", "pedal_cycles",
    "goods_vehicles", "buses", "young_drivers", "old_drivers", "mean_driver_age", "mean_engine_cc",
]


def vehicle_features(vehicle_records: DataFrame) -> DataFrame:
    """One row per accident index summarising its vehicle records."""
    vt, age = F.col("Vehicle_Type"), F.col("Age_of_Driver")
    known_age = F.when(age >= 0, age)
    return vehicle_records.groupBy("Accident_Index").agg(
        F.count(F.lit(1)).alias("vehicle_records"),
        codes.count_where(vt.isin(2, 3, 4, 5, 23, 97)).alias("motorcycles"),
        codes.count_where(vt == 1).alias("pedal_cycles"),
        codes.count_where(vt.isin(19, 20, 21, 98)).alias("goods_vehicles"),
        codes.count_where(vt.isin(10, 11)).alias("buses"),
        codes.count_where(known_age.between(0, 24)).alias("young_drivers"),
        codes.count_where(known_age >= 70).alias("old_drivers"),
        F.avg(known_age).alias("mean_driver_age"),
        F.avg(F.when(F.col("Engine_Capacity_CC") > 0, F.col("Engine_Capacity_CC"))).alias("mean_engine_cc"),
    )


def accident_features(current: DataFrame, vehicle_records: DataFrame) -> DataFrame:
    """Labelled feature rows: current accidents with a real date and a severity of 1, 2 or 3."""
    dated = current.withColumn("event_date", dates.strict_date("Date")).where(
        F.col("event_date").isNotNull() & F.col("Accident_Severity").isin(1, 2, 3))
    base = dated.select(
        "Accident_Index", F.year("event_date").alias("year"), codes.is_ksi().alias("ksi"),
        dates.clock_hour("Time").alias("hour"),
        *[c for c in CATEGORICAL if c != "hour"], "Number_of_Vehicles", "Number_of_Casualties",
    )
    joined = base.join(vehicle_features(vehicle_records), "Accident_Index", "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    # Codes become text levels so that NULL and -1 are levels of their own.
    levels = [F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(c) for c in CATEGORICAL]
    return joined.select("Accident_Index", "year", "ksi", *levels, *filled)


def ksi_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    onehot = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=onehot + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           elasticNetParam=0.0, standardization=True),
    ])


def score_ksi(features: DataFrame, train_years: tuple[int, int] = TRAIN_YEARS, score_year: int = SCORE_YEAR
              ) -> DataFrame:
    """Fit on the training years and score every row of the scoring year."""
    labelled = features.withColumn("label", F.col("ksi").cast("double"))
    train = labelled.where(F.col("year").between(*train_years))
    model = ksi_pipeline().fit(train)
    scored = model.transform(labelled.where(F.col("year") == score_year))
    return scored.select("Accident_Index", vector_to_array("probability")[1].alias("ksi_probability"), "ksi")


def severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """KSI probability for every current 2022 accident, from a model trained on 2015 to 2021."""
    # Fitting and scoring read the features several times, so they are computed and stored once.
    path = new_work_dir(spark, "ksi-features")
    accident_features(load_current(spark, data_dir), load_vehicle_records(spark, data_dir)).write.parquet(path)
    return score_ksi(spark.read.parquet(path))


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``ksi_probability`` against ``ksi`` (ties count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col("ksi_probability").alias("rawPrediction"), F.col("ksi").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)
