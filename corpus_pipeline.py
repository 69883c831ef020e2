"""Cleaning a corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept. The result of each is written as Parquet under the session's shared
checkpoint folder and read again, so a lost executor or a later stage never
repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_leaks
from starmart.llm.line_dedup import remove_repeated_passages
from starmart.llm.near_dedup import keep_one_per_class
from starmart.llm.packing import pack
from starmart.llm.toxicity import drop_toxic
from starmart.session import new_work_dir
from starmart.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return drop_toxic(spark, docs, data_dir)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that several documents share from all but one of them."""
    return remove_repeated_passages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
