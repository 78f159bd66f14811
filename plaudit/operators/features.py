"""Assembled, scaled and categorical features as (review, index, value) rows.

The feature order is fixed: the text vector (width W), then the rating flag,
the five style counts and the four per-sentence ratios.  Zero entries have no
row, as in a sparse vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import style, votes
from plaudit.operators import ranking, terms
from plaudit.session import materialize

STYLE_FEATURES = ("rating_flag", *style.STYLE_COUNT_COLUMNS, *style.STYLE_RATIO_COLUMNS)


def author_index(labeled: DataFrame) -> DataFrame:
    """Authors numbered by kept reviews written, most first (ties: id in code-point order)."""
    counts = labeled.groupBy("reviewer_id").agg(F.count("*").alias("reviews"))
    ranked = ranking.global_positions(
        counts, [F.col("reviews").desc(), F.col("reviewer_id").asc()], "author_index"
    )
    return ranked.select("reviewer_id", "reviews", F.col("author_index").cast("double"))


def author_one_hot(labeled: DataFrame) -> DataFrame:
    """Author of each kept review as an indicator position over all authors but the last."""
    labeled = materialize(labeled.select("review_id", "reviewer_id"))
    index = author_index(labeled)
    k = labeled.select(F.count_distinct("reviewer_id")).scalar()
    joined = labeled.select("review_id", "reviewer_id").join(index, "reviewer_id")
    idx = F.col("author_index").cast("int")
    return joined.select(
        "review_id",
        (k - 1).cast("int").alias("vector_size"),
        F.when(idx < k - 1, idx).alias("hot_index"),
    )


def style_rows(labeled: DataFrame, offset) -> DataFrame:
    """Non-zero style numbers of each review at indices ``offset`` .. ``offset + 9``."""
    with_cols = labeled.select(
        "review_id",
        votes.rating_flag(F.col("rating")).cast("double").alias("rating_flag"),
        *[c.alias(n) for n, c in style.style_count_columns(F.col("text")).items()],
    ).withColumns(style.style_ratio_columns())
    cells = F.array(*[
        F.struct(F.lit(j).alias("j"), F.col(n).cast("double").alias("value"))
        for j, n in enumerate(STYLE_FEATURES)
    ])
    rows = with_cols.select("review_id", F.inline(cells))
    return rows.where(F.col("value") != 0).select(
        "review_id", (F.col("j") + offset).cast("int").alias("feature_index"), "value"
    )


def assembled_rows(labeled: DataFrame, vocab_size: int = 5000, min_docs: int = 5) -> DataFrame:
    """Term counts over the fitted vocabulary, then the ten style numbers."""
    labeled = materialize(labeled.select("review_id", "text", "rating"))
    vocab = materialize(terms.term_vocabulary(labeled, vocab_size, min_docs))
    width_text = vocab.select(F.count("*")).scalar()
    counts = terms.count_vector_rows(labeled, vocab).select(
        "review_id", F.col("term_index").alias("feature_index"), F.col("count").alias("value")
    )
    rows = counts.unionByName(style_rows(labeled, width_text))
    return rows.withColumn("width", (width_text + len(STYLE_FEATURES)).cast("int"))


def feature_deviations(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Sample standard deviation of every feature over ``documents``, absent entries as 0.

    Each feature's non-zero values are summarised by ``var_samp`` (numerically
    stable merging); the zeros of the remaining documents are folded in with
    the parallel-variance formula.
    """
    n = documents.select(F.count("*")).scalar()
    fit = rows.join(documents.select("review_id"), "review_id", "left_semi")
    stats = fit.groupBy("feature_index").agg(
        F.count("*").alias("m"), F.avg("value").alias("mu"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("v"),
    )
    m, mu = F.col("m").cast("double"), F.col("mu")
    m2 = F.col("v") * (m - 1) + m * (n - m) / n * mu * mu
    return stats.select("feature_index", F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)).alias("sd"))


def scaled_rows(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Each value divided by its feature's deviation over ``documents`` (0 when that is 0)."""
    rows = materialize(rows)
    sd = feature_deviations(rows, documents)
    # One row per feature: bounded by the feature width.
    out = rows.join(F.broadcast(sd), "feature_index", "left")
    value = F.when(F.coalesce(F.col("sd"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("value") / F.col("sd"))
    return out.select("review_id", "feature_index", value.alias("value"))
