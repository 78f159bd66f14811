"""Streams over review records: running monthly counts and scoring of unvoted reviews.

Both read review rows (Parquet files, in arrival order) and drop review ids
already seen in earlier batches with stateful de-duplication kept in the
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.functions import votes
from plaudit.operators.reports import utc_month
from plaudit.sources import keyed_table
from plaudit.streaming import MOST_FILES_AT_ONCE

REVIEW_SCHEMA = (
    "review_id bigint, reviewer_id string, item_id string, reviewer_name string, votes array<bigint>, "
    "review_text string, overall double, summary string, unix_review_time bigint, review_time string, "
    "category string"
)
MONTHLY_SCHEMA = "category string, month string, reviews bigint, voted bigint, kept bigint"
SCORED_SCHEMA = "review_id bigint, item_id string, score double, prediction int"


def read_review_stream(spark: SparkSession, source: str, max_files_per_trigger: int = MOST_FILES_AT_ONCE) -> DataFrame:
    return spark.readStream.schema(REVIEW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _trigger(w, available_now: bool):
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def monthly_counts_stream(reviews: DataFrame, min_votes: int = 10) -> DataFrame:
    dated = reviews.where(F.col("unix_review_time").isNotNull()).dropDuplicates(["review_id"])
    total = votes.total_votes(F.col("votes"))
    return dated.groupBy("category", utc_month(F.col("unix_review_time")).alias("month")).agg(
        F.count("*").alias("reviews"),
        F.count_if(total >= 1).alias("voted"),
        F.count_if(total >= min_votes).alias("kept"),
    )


def start_monthly_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running (category, month) counts; late rows update their own month (no watermark)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_batch(batch, table_path, batch_id)

    counts = monthly_counts_stream(read_review_stream(spark, source))
    w = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_monthly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return keyed_table.read_latest(spark, table_path, ["category", "month"], MONTHLY_SCHEMA).select(
        "category", "month", "reviews", "voted", "kept")


def start_scoring(spark: SparkSession, model, source: str, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score arriving reviews that nobody has voted on, each review once.

    ``model`` (a loaded :class:`plaudit.plans.scoring.SavedModel`) is loaded
    once by the caller and applied to every micro-batch; it is never refitted.
    Each batch is written to its own folder, overwritten if the batch re-runs.
    """
    stream = read_review_stream(spark, source)
    unvoted = stream.where(F.coalesce(votes.total_votes(F.col("votes")), F.lit(0)) == 0).dropDuplicates(["review_id"])
    rows = unvoted.select(
        "review_id", "item_id",
        F.coalesce(F.col("review_text"), F.lit("")).alias("text"),
        F.col("overall").alias("rating"),
    )

    def score(batch: DataFrame, batch_id: int) -> None:
        out = model.score(batch).select("review_id", "item_id", "score", "prediction")
        out.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch_id}"))

    w = rows.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_scored(spark: SparkSession, table_path: str) -> DataFrame:
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(table_path).select("review_id", "item_id", "score", "prediction")
    except AnalysisException:
        return spark.createDataFrame([], SCORED_SCHEMA)
