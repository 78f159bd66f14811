"""Repeatable train/test sides and cross-validation folds.

A review's side depends only on its id and a seed: the first eight hex digits
of ``md5('<seed>:<review_id>')`` read as an unsigned 32-bit number and scaled
to [0, 1).  Unlike ``randomSplit`` the result cannot change when the input is
re-partitioned or re-ordered, so recomputing a lost partition gives the same
sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SplitRule:
    fraction: float = 0.7
    seed: int = 123456
    folds: int = 5
    fold_salt: str = "fold"


DEFAULT_SPLIT = SplitRule()


def unit_hash(key: Column, salt: str) -> Column:
    """A number in [0, 1) from the md5 digest of ``'<salt>:<key>'``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def side_column(rule: SplitRule = DEFAULT_SPLIT, key: str = "review_id") -> Column:
    u = unit_hash(F.col(key), str(rule.seed))
    return F.when(u < F.lit(rule.fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_column(rule: SplitRule = DEFAULT_SPLIT, key: str = "review_id") -> Column:
    u = unit_hash(F.col(key), f"{rule.fold_salt}{rule.seed}")
    return F.floor(u * rule.folds).cast("int")


def with_side(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    return df.withColumn("side", side_column(rule))


def train_test_split(labeled: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Side ('train' or 'test') of every labelled review."""
    return labeled.select("review_id", side_column(rule).alias("side"))


def cross_validation_folds(labeled: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Fold 0..folds-1 of every training-side review."""
    return (
        labeled.where(side_column(rule) == "train")
        .select("review_id", fold_column(rule).alias("fold"))
    )


def split_counts(labeled: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Reviews and positives on each side; both sides are always reported."""
    side = side_column(rule)
    totals = labeled.agg(
        F.count_if(side == "train").alias("train_reviews"),
        F.count_if((side == "train") & (F.col("label") == 1)).alias("train_positives"),
        F.count_if(side == "test").alias("test_reviews"),
        F.count_if((side == "test") & (F.col("label") == 1)).alias("test_positives"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("side"), F.col("train_reviews").alias("reviews"),
                         F.col("train_positives").alias("positives")),
                F.struct(F.lit("test").alias("side"), F.col("test_reviews").alias("reviews"),
                         F.col("test_positives").alias("positives")),
            )
        )
    )


def test_class_balance(labeled: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Number of test-side reviews, positives among them and their share."""
    test = labeled.where(side_column(rule) == "test")
    return test.agg(
        F.count("*").alias("test_reviews"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).withColumn("class_balance", F.try_divide(F.col("positives").cast("double"), F.col("test_reviews")))
