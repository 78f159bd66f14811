"""Sketch-based summaries: distinct counts, heavy hitters and quantiles.

Each runs as one aggregation whose partial sketches are merged map-side, so the
shuffle carries one small sketch per group and partition, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import style, text
from plaudit.operators.reviews import distinct_reviews

# HyperLogLog++ relative standard deviation: 1%, well inside a 5% error budget.
HLL_RSD = 0.01


def approx_distinct_terms(reviews: DataFrame) -> DataFrame:
    per_review = distinct_reviews(reviews, {"category": F.col("category"), "tokens": text.tokenize(F.col("review_text"))})
    terms = per_review.select("category", F.explode_outer("tokens").alias("term"))
    return terms.groupBy("category").agg(F.approx_count_distinct("term", HLL_RSD).alias("distinct_terms"))


def approx_reviewers_per_item(reviews: DataFrame) -> DataFrame:
    per_review = distinct_reviews(reviews, ["item_id", "reviewer_id"])
    return per_review.groupBy("item_id").agg(F.approx_count_distinct("reviewer_id", HLL_RSD).alias("reviewers"))


def approx_top_terms(reviews: DataFrame, support: float = 0.001) -> DataFrame:
    """Terms making up at least ``support`` of all token occurrences, with their counts.

    Term counts are combined map-side, so the shuffle carries at most one row
    per distinct term and partition; the total is a scalar subquery.
    """
    per_review = distinct_reviews(reviews, {"tokens": text.tokenize(F.col("review_text"))})
    counts = per_review.select(F.explode("tokens").alias("term")).groupBy("term").agg(
        F.count("*").alias("approx_count")
    )
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(support) * total)


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_length_quantiles(labeled: DataFrame, qs=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Word-count quantiles per label (rank error at most 1/accuracy of the group)."""
    wc = labeled.select("label", style.word_count(F.col("text")).alias("word_cnt"))
    agg = wc.groupBy("label").agg(
        F.percentile_approx("word_cnt", list(qs), accuracy).alias("values")
    )
    return agg.select(
        F.col("label").cast("int").alias("label"),
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("word_cnt"))),
    )
