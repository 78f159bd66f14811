"""Ingest review JSON files continuously as they land.

Two queries read the landing folder with the declared schema: one keeps
parsed rows, drops review ids already seen in any earlier batch (stateful
de-duplication kept in the checkpoint) and appends them to a Parquet table
partitioned by category through the exactly-once file sink; the other sends
malformed lines, with their file, to a quarantine table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plaudit.sources.json_reviews import CORRUPT, RAW_REVIEW_SCHEMA, clean_columns, quarantine_rows, read_clean_table
from plaudit.streaming import MOST_FILES_AT_ONCE

# Landing files mix categories, so each line carries its category.
STREAM_SCHEMA = T.StructType(
    RAW_REVIEW_SCHEMA.fields + [T.StructField("category", T.StringType()), T.StructField(CORRUPT, T.StringType())]
)


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int = MOST_FILES_AT_ONCE) -> DataFrame:
    return (
        spark.readStream.schema(STREAM_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .json(landing)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def start_review_ingest(spark: SparkSession, landing: str, table_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int = MOST_FILES_AT_ONCE) -> list[StreamingQuery]:
    """Start the clean-table and quarantine queries; returns both handles."""
    raw = read_landing(spark, landing, max_files_per_trigger)
    good = raw.where(F.col(CORRUPT).isNull() & F.col("review_id").isNotNull())
    clean = good.select(*clean_columns(F.col("category"))).dropDuplicates(["review_id"])
    bad = quarantine_rows(raw)

    def writer(df, name, sink, partition=None):
        w = df.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", os.path.join(checkpoint, name))
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start(sink)

    return [writer(clean, "clean", table_path, "category"), writer(bad, "quarantine", quarantine_path)]


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return read_clean_table(spark, table_path)
