"""Read the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Readers
select only the columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = (
    "review_id",
    "reviewer_id",
    "item_id",
    "reviewer_name",
    "votes",
    "review_text",
    "overall",
    "summary",
    "unix_review_time",
    "review_time",
    "category",
)


# Declared schemas of the input tables: readers never infer or merge schemas.
SCHEMAS = {
    "reviews": (
        "review_id bigint, reviewer_id string, item_id string, reviewer_name string, votes array<bigint>, "
        "review_text string, overall double, summary string, unix_review_time bigint, review_time string, "
        "category string"
    ),
    "vote_snapshots": (
        "snapshot_id bigint, review_id bigint, observed_at timestamp, helpful_votes bigint, total_votes bigint, "
        "ingested_at timestamp, source string"
    ),
    "lexicon": "token string, valence double, valence_sd double, ratings array<int>",
    "modifiers": "token string, kind string, weight double",
    "category_sources": "category string, uri string, file_format string, enabled boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table with its declared schema; with ``columns`` the scan reads only those."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_reviews(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "reviews", columns)


def read_vote_snapshots(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "vote_snapshots", columns)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon", ["token", "valence"])


def read_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modifiers", ["token", "kind", "weight"])


def read_category_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_sources")
