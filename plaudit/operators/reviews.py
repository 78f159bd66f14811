"""Distinct reviews, their votes and their helpfulness labels.

Raw review tables repeat some records exactly.  Rows with the same
``review_id`` are identical, so per-row values are computed first (on the map
side) and repeated rows are dropped afterwards, which keeps long texts out of
the de-duplicating shuffle whenever a job needs only numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions import style, votes


@dataclass(frozen=True)
class LabelRule:
    """Which reviews are kept and how they are labelled."""

    min_votes: int = 10
    threshold: float = 0.85


DEFAULT_RULE = LabelRule()


def distinct_reviews(reviews: DataFrame, columns: dict[str, Column] | list | tuple = ()) -> DataFrame:
    """One row per ``review_id`` carrying ``columns`` (names or named expressions)."""
    if isinstance(columns, dict):
        cols = [F.col("review_id")] + [c.alias(n) for n, c in columns.items()]
    else:
        cols = ["review_id", *columns]
    return reviews.select(*cols).dropDuplicates(["review_id"])


def vote_columns(votes_col: str = "votes") -> dict[str, Column]:
    h = votes.helpful_votes(F.col(votes_col))
    t = votes.total_votes(F.col(votes_col))
    return {"helpful_votes": h, "total_votes": t, "helpfulness": votes.helpfulness(h, t)}


def vote_helpfulness(reviews: DataFrame) -> DataFrame:
    """Helpful votes, total votes and helpfulness share of each distinct review."""
    return distinct_reviews(reviews, vote_columns())


def labeled_reviews(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Reviews with at least ``min_votes`` votes, labelled 1 when helpful enough.

    The keep-and-label rule is written in SQL over a view of the prepared
    reviews, with the vote minimum and threshold passed as bound parameters.
    Repeated records are identical, so the vote filter runs before the
    de-duplicating shuffle and only kept rows cross it.
    """
    prepared = reviews.select(
        "review_id",
        "reviewer_id",
        "item_id",
        "category",
        F.col("overall").alias("rating"),
        style.text_or_empty(F.col("review_text")).alias("text"),
        F.col("unix_review_time").alias("review_time"),
        *[c.alias(n) for n, c in vote_columns().items()],
    )
    spark = reviews.sparkSession
    kept = spark.sql(
        """
        SELECT review_id, reviewer_id, item_id, category, rating, text, review_time,
               helpful_votes, total_votes, helpfulness,
               CAST(CASE WHEN helpfulness >= :threshold THEN 1 ELSE 0 END AS INT) AS label
        FROM {prepared}
        WHERE total_votes >= :min_votes
        """,
        args={"min_votes": int(rule.min_votes), "threshold": float(rule.threshold)},
        prepared=prepared,
    )
    return kept.dropDuplicates(["review_id"])


def style_count_table(reviews: DataFrame) -> DataFrame:
    """Rating flag and the five style counts of each distinct review."""
    cols = {"rating_flag": votes.rating_flag(F.col("overall"))}
    cols.update(style.style_count_columns(F.col("review_text")))
    return distinct_reviews(reviews, cols)


def style_ratio_table(reviews: DataFrame) -> DataFrame:
    """Words, exclamations, capitals and shouted words per sentence of each review."""
    counts = style.style_count_columns(F.col("review_text"))
    s = counts["sentence_cnt"]
    ratios = {
        "avg_word_cnt": counts["word_cnt"] / s,
        "avg_punc_cnt": counts["punctuation_cnt"] / s,
        "avg_capital_cnt": counts["capital_cnt"] / s,
        "avg_upper_cnt": counts["upper_word_cnt"] / s,
    }
    return distinct_reviews(reviews, ratios)


def style_by_label(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Mean per-sentence style ratios of helpful (1) and other (0) kept reviews.

    Style ratios are computed per raw row before de-duplication, so only the
    review id, the vote counts and four numbers cross the shuffle.
    """
    counts = style.style_count_columns(F.col("review_text"))
    s = counts["sentence_cnt"]
    kept = distinct_reviews(
        reviews.where(votes.total_votes(F.col("votes")) >= rule.min_votes),
        {
            "helpfulness": vote_columns()["helpfulness"],
            "avg_word_cnt": counts["word_cnt"] / s,
            "avg_punc_cnt": counts["punctuation_cnt"] / s,
            "avg_capital_cnt": counts["capital_cnt"] / s,
            "avg_upper_cnt": counts["upper_word_cnt"] / s,
        },
    )
    return (
        kept.groupBy(votes.threshold_label(F.col("helpfulness"), rule.threshold).alias("label"))
        .agg(
            F.count("*").alias("reviews"),
            F.avg("avg_word_cnt").alias("avg_word_cnt"),
            F.avg("avg_punc_cnt").alias("avg_punc_cnt"),
            F.avg("avg_capital_cnt").alias("avg_capital_cnt"),
            F.avg("avg_upper_cnt").alias("avg_upper_cnt"),
        )
    )
