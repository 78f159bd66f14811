"""Parquet tables kept current per key.

Two layouts:

* versions (``replace_rows``): each change writes a complete new version into
  ``<path>/version=<n>`` and readers take the highest one.  Suited to batch
  merges, where the whole table is rewritten anyway.
* a batch log (``append_batch``): each streaming batch writes only its updated
  rows into ``<path>/batch=<id>`` and readers keep, per key, the row of the
  latest batch.  Writes cost the batch, not the table.

Both are idempotent: writing the same rows again leaves the content unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def current(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None, 0
    latest = stored.agg(F.max("version")).first()[0]
    if latest is None:
        return None, 0
    return stored.where(F.col("version") == latest).drop("version"), int(latest)


def replace_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Write a new version: stored rows whose key is not in ``rows``, plus ``rows``."""
    stored, version = current(spark, path)
    merged = rows if stored is None else stored.join(rows.select(*key), key, "left_anti").unionByName(rows)
    merged.withColumn("version", F.lit(version + 1)).write.mode("append").partitionBy("version").parquet(path)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored, _ = current(spark, path)
    return stored if stored is not None else spark.createDataFrame([], schema)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Log one batch of updated rows under ``<path>/batch=<batch_id>``.

    Writing costs only the batch.  A batch that runs again overwrites its own
    folder with the same rows, so replays never duplicate.
    """
    rows.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")


def read_latest(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """Current rows of a batch log: for each key, the row from the latest batch."""
    try:
        logged = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    value_cols = [c for c in logged.columns if c not in key and c != "batch"]
    latest = logged.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
