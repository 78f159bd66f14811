"""A vote-state table keyed by review id, kept current by merging new counts.

Each merge writes a complete new version of the table (copy on write) into
``<path>/version=<n>``; readers take the highest version.  A merge keeps, for
every review, the newer of the stored and the incoming state, so re-running a
merge with the same input leaves the content unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.sources.stored import read_if_present

# The last two columns decide between observations of the same time.
VOTE_SCHEMA = ("review_id bigint, helpful_votes bigint, total_votes bigint, as_of timestamp, source string, "
               "ingested_at timestamp, snapshot_id bigint")


def current_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    stored = read_if_present(lambda: spark.read.parquet(path))
    if stored is None:
        return None, 0
    latest = stored.agg(F.max("version")).first()[0]
    if latest is None:
        return None, 0
    return stored.where(F.col("version") == latest).drop("version"), int(latest)


def upsert_votes(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge ``incoming`` vote states into the table at ``path`` and return the new state.

    A state observed at a later ``as_of`` wins, then one ingested later, then
    the larger snapshot id; a crawled state beats the archived one (``as_of`` null).
    """
    stored, version = current_version(spark, path)
    rows = incoming.select("review_id", "helpful_votes", "total_votes", "as_of", "source", "ingested_at", "snapshot_id")
    if stored is not None:
        rows = stored.unionByName(rows)
    order = F.struct("as_of", "ingested_at", "snapshot_id", "total_votes", "helpful_votes")  # nulls come first
    merged = rows.groupBy("review_id").agg(
        F.max_by(F.struct("helpful_votes", "total_votes", "as_of", "source", "ingested_at", "snapshot_id"), order).alias("s")
    ).select("review_id", "s.*")
    merged.withColumn("version", F.lit(version + 1)).write.mode("append").partitionBy("version").parquet(path)
    return spark.read.parquet(path).where(F.col("version") == version + 1).drop("version")
