"""Reader votes: unpack ``[helpful, total]`` arrays and turn them into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_element(arr: Column, index: int) -> Column:
    """Zero-based element of an array, null when the array is null or too short."""
    return F.get(arr, index)


def helpful_votes(votes: Column) -> Column:
    return array_element(votes, 0).cast("bigint")


def total_votes(votes: Column) -> Column:
    return array_element(votes, 1).cast("bigint")


def helpfulness(helpful: Column, total: Column) -> Column:
    """Share of helpful votes; 0 when either count is missing or there are no votes.

    Counts are not validated, so more helpful than total votes gives a share above 1.
    """
    return (
        F.when(helpful.isNotNull() & total.isNotNull() & (total > 0), helpful.cast("double") / total)
        .otherwise(F.lit(0.0))
    )


def threshold_label(share: Column, threshold: float) -> Column:
    """1 when the share reaches the threshold (inclusive), else 0."""
    return F.when(share >= F.lit(threshold), 1).otherwise(0).cast("int")


def rating_flag(rating: Column) -> Column:
    """1 for ratings of 4 stars or more, else 0; a missing rating gives 0."""
    return F.when(rating >= 4.0, 1).otherwise(0).cast("int")
