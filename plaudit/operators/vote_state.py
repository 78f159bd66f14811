"""Merge later crawled vote counts into each review's vote state.

A crawl snapshot is valid when both counts are present.  The latest valid
snapshot of a review wins: greatest ``observed_at``, then later
``ingested_at``, then larger ``snapshot_id``; how late it arrived and whether
the counts fell do not matter.  Picking the winner is a ``max_by`` aggregate
per review, which combines map-side, so a review with many snapshots never
gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.reports import utc_month
from plaudit.operators.reviews import DEFAULT_RULE, LabelRule, distinct_reviews, vote_columns
from plaudit.functions import votes


def snapshot_order_key():
    return F.struct("observed_at", "ingested_at", "snapshot_id")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Latest valid snapshot per review: counts, observation time and number of valid snapshots."""
    valid = snapshots.where(F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull())
    key = snapshot_order_key()
    return valid.groupBy("review_id").agg(
        F.max_by(F.struct("helpful_votes", "total_votes", "observed_at", "ingested_at", "snapshot_id"), key).alias("latest"),
        F.count_distinct("snapshot_id").alias("snapshots"),
    ).select(
        "review_id",
        F.col("latest.helpful_votes").alias("helpful_votes"),
        F.col("latest.total_votes").alias("total_votes"),
        F.col("latest.observed_at").alias("observed_at"),
        F.col("latest.ingested_at").alias("ingested_at"),
        F.col("latest.snapshot_id").alias("snapshot_id"),
        "snapshots",
    )


def refreshed_votes(reviews: DataFrame, snapshots: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Archived and current votes of every distinct review, in one table.

    Current votes come from the review's latest valid snapshot when it has
    one, else from the archive.  Snapshots of reviews the archive does not
    hold fall away in the left join.  ``carry`` adds columns of the review.
    """
    carry = carry or {}
    archived = distinct_reviews(reviews, {**vote_columns(), **carry}).select(
        "review_id", *carry, F.col("helpful_votes").alias("old_helpful"), F.col("total_votes").alias("old_total"))
    latest = latest_snapshots(snapshots).select(
        "review_id",
        F.col("helpful_votes").alias("s_helpful"),
        F.col("total_votes").alias("s_total"),
        F.col("observed_at").alias("as_of"),
        "ingested_at", "snapshot_id",
    )
    joined = archived.join(latest, "review_id", "left")
    has = F.col("as_of").isNotNull()
    return joined.select(
        "review_id", *carry, "old_helpful", "old_total",
        F.when(has, F.col("s_helpful")).otherwise(F.col("old_helpful")).alias("helpful_votes"),
        F.when(has, F.col("s_total")).otherwise(F.col("old_total")).alias("total_votes"),
        "as_of", "ingested_at", "snapshot_id",
        F.when(has, F.lit("snapshot")).otherwise(F.lit("review")).alias("source"),
    )


def merged_votes(reviews: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Current votes of every distinct review: from its latest snapshot, else from the archive.

    ``ingested_at`` and ``snapshot_id`` of the snapshot decide between observations of the same time.
    """
    return refreshed_votes(reviews, snapshots).drop("old_helpful", "old_total")


def refreshed_labels(reviews: DataFrame, snapshots: DataFrame, rule: LabelRule = DEFAULT_RULE,
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """Helpfulness label (null when not kept) of every distinct review, by archived and by refreshed counts."""

    def label(helpful, total):
        share = votes.helpfulness(helpful, total)
        return F.when(total >= rule.min_votes, votes.threshold_label(share, rule.threshold))

    return refreshed_votes(reviews, snapshots, carry).select(
        "review_id", *(carry or {}),
        label(F.col("old_helpful"), F.col("old_total")).alias("old_label"),
        label(F.col("helpful_votes"), F.col("total_votes")).alias("new_label"),
        "old_total", F.col("total_votes").alias("new_total"),
    )


def label_changes_after_refresh(reviews: DataFrame, snapshots: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Reviews whose helpfulness label (null when not kept) changes with refreshed counts."""
    return refreshed_labels(reviews, snapshots, rule).where(~F.col("old_label").eqNullSafe(F.col("new_label")))


def per_category_vote_refresh(reviews: DataFrame, snapshots: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Label changes by category and month of the review: where later votes move labels most."""
    labels = refreshed_labels(reviews, snapshots, rule,
                              {"category": F.col("category"), "month": utc_month(F.col("unix_review_time"))})
    old, new = F.col("old_label"), F.col("new_label")
    counts = labels.groupBy("category", "month").agg(
        F.count("*").alias("reviews"),
        F.count_if(old.isNotNull() | new.isNotNull()).alias("labelled"),
        F.count_if(old.isNull() & new.isNotNull()).alias("gained"),
        F.count_if(old.isNotNull() & new.isNull()).alias("lost"),
        F.count_if((old == 0) & (new == 1)).alias("to_helpful"),
        F.count_if((old == 1) & (new == 0)).alias("to_other"),
    )
    changed = F.col("gained") + F.col("lost") + F.col("to_helpful") + F.col("to_other")
    return counts.withColumn("changed", changed).withColumn("changed_share", F.try_divide("changed", "labelled"))
