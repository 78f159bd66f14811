"""Each review's latest vote counts, maintained from the crawl stream.

Redelivered snapshots are dropped by a stateful de-duplication on
``snapshot_id`` (across batches); a streaming aggregation then keeps, per
review, the latest valid snapshot (greatest observation time, then later
arrival, then larger id) and the number of distinct valid snapshots.  No
watermark is set, so late rows count however late they are.  Each batch's
updated reviews are logged under the batch id; readers take each review's
row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.sources import keyed_table
from plaudit.streaming import MOST_FILES_AT_ONCE

SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, review_id bigint, observed_at timestamp, helpful_votes bigint, "
    "total_votes bigint, ingested_at timestamp, source string"
)
LATEST_SCHEMA = "review_id bigint, helpful_votes bigint, total_votes bigint, observed_at timestamp, snapshots bigint"


def latest_votes_stream(snapshots: DataFrame) -> DataFrame:
    valid = snapshots.where(F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull())
    once = valid.dropDuplicates(["snapshot_id"])
    order = F.struct("observed_at", "ingested_at", "snapshot_id")
    return once.groupBy("review_id").agg(
        F.max_by(F.struct("helpful_votes", "total_votes", "observed_at"), order).alias("latest"),
        F.count("*").alias("snapshots"),
    ).select(
        "review_id", "latest.helpful_votes", "latest.total_votes", "latest.observed_at", "snapshots"
    )


def start_latest_votes(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int = MOST_FILES_AT_ONCE) -> StreamingQuery:
    snapshots = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_batch(batch, table_path, batch_id)

    w = latest_votes_stream(snapshots).writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_latest_votes(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed_table.read_latest(spark, table_path, ["review_id"], LATEST_SCHEMA).select(
        "review_id", "helpful_votes", "total_votes", "observed_at", "snapshots"
    )
