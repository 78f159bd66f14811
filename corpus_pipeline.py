"""Prepares the documents of a data folder for language-model training.

Bad texts go, one document of each group of near duplicates stays, documents
that hold benchmark passages go, personal data is masked, and what is left is
packed into token sequences.  Each stage takes ``(spark, docs, data_dir)``; its
result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import decontaminate, packing, personal_data, quality_rules, simhash
from plaudit.llm.common import read_table
from plaudit.session import work_dir


def drop_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = personal_data.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
