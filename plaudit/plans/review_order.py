"""All reviews of a product in order of helpfulness, known from votes or else predicted.

Readers' votes decide where a review has enough of them; the saved model speaks
for the rest, so that good reviews nobody has voted on yet are shown early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import style, votes
from plaudit.operators.metrics import METRIC_COLUMNS, metrics_row
from plaudit.operators.ranking import rank_within_groups
from plaudit.operators.reviews import DEFAULT_RULE, LabelRule
from plaudit.operators.vote_state import refreshed_votes
from plaudit.plans.scoring import SavedModel
from plaudit.session import materialize


def order_reviews(model: SavedModel, reviews: DataFrame, snapshots: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Every distinct review with its ``chance`` of being helpful and its ``position`` within its product.

    With at least ``min_votes`` current votes (``basis`` 'votes') the chance is
    the label, 1 or 0; else (``basis`` 'model') it is the model's probability.
    Equal chances are ordered by share of helpful votes, then number of votes,
    both with missing values last, then review id.
    """
    carry = {"item_id": F.col("item_id"), "text": style.text_or_empty(F.col("review_text")), "rating": F.col("overall")}
    current = refreshed_votes(reviews, snapshots, carry)
    voted = F.coalesce(F.col("total_votes") >= rule.min_votes, F.lit(False))
    share = votes.helpfulness(F.col("helpful_votes"), F.col("total_votes"))
    # The model has nothing to say about voted reviews, so it gets no text to work on.
    rows = current.select("item_id", "review_id", "rating", "total_votes", share.alias("helpfulness"), voted.alias("voted"),
                          F.when(voted, "").otherwise(F.col("text")).alias("text"))
    label = votes.threshold_label(F.col("helpfulness"), rule.threshold).cast("double")
    chances = model.score(rows).select(
        "item_id", "review_id", F.when(F.col("voted"), "votes").otherwise("model").alias("basis"),
        F.when(F.col("voted"), label).otherwise(F.col("score")).alias("chance"), "helpfulness", "total_votes",
    )
    order = [F.col(c).desc_nulls_last() for c in ("chance", "helpfulness", "total_votes")] + [F.col("review_id").asc()]
    ranked = rank_within_groups(chances, "item_id", order, "position")
    return ranked.select("item_id", "review_id", "basis", "chance", "position")


def check_on_later_votes(model: SavedModel, reviews: DataFrame, snapshots: DataFrame,
                         rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """One row: how well predictions for reviews without archived votes agree with the votes they got later.

    The model learned from archived votes only, so it has seen none of these
    reviews.  Without any such review the counts are 0 and the scores null.
    """
    carry = {"text": style.text_or_empty(F.col("review_text")), "rating": F.col("overall")}
    later = refreshed_votes(reviews, snapshots, carry).where(
        (F.coalesce("old_total", F.lit(0)) == 0) & (F.col("total_votes") >= rule.min_votes))
    share = votes.helpfulness(F.col("helpful_votes"), F.col("total_votes"))
    rows = later.select("review_id", "text", "rating", votes.threshold_label(share, rule.threshold).alias("label"))
    scored = materialize(model.score(rows).select("label", "score", (F.col("score") > 0.5).cast("int").alias("prediction")))
    balance = F.try_divide((F.col("tp") + F.col("fn")).cast("double"), F.col("total"))
    return metrics_row(scored).select(balance.alias("class_balance"), *METRIC_COLUMNS)
