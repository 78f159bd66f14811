"""Reports over raw reviews: data quality, vote distributions and group summaries.

Every report de-duplicates reviews by id after computing its per-row values,
aggregates with map-side partial aggregation (so a product or author holding a
large share of the rows is combined on the map side first), and returns every
expected group even when it is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions import style, votes
from plaudit.operators import ranking
from plaudit.operators.reviews import DEFAULT_RULE, LabelRule, distinct_reviews, vote_columns


def _stack(agg_row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn one wide row into (key, value) rows, one per name, in order."""
    return agg_row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias(key), F.col(n).alias(value)) for n in names]))
    )


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_month(seconds: Column) -> Column:
    return F.date_format(utc_date(seconds), "yyyy-MM")


INVALID_PROBLEMS = (
    "votes_null",
    "votes_short",
    "votes_element_null",
    "helpful_above_total",
    "text_null",
    "text_blank",
    "rating_null",
    "rating_out_of_range",
    "time_null",
    "review_time_mismatch",
    "repeated_rows",
)


def invalid_review_report(reviews: DataFrame) -> DataFrame:
    """Distinct reviews showing each kind of defect; all eleven problems are listed.

    ``votes_element_null`` counts arrays of two or more elements whose first or
    second element is null; shorter arrays are ``votes_short``.
    """
    v, t, r = F.col("votes"), F.col("review_text"), F.col("overall")
    h, tot = F.get(v, 0), F.get(v, 1)
    ut, rt = F.col("unix_review_time"), F.col("review_time")
    flags = {
        "votes_null": v.isNull(),
        "votes_short": v.isNotNull() & (F.size(v) < 2),
        "votes_element_null": v.isNotNull() & (F.size(v) >= 2) & (h.isNull() | tot.isNull()),
        "helpful_above_total": F.coalesce(h > tot, F.lit(False)),
        "text_null": t.isNull(),
        "text_blank": F.coalesce(style.is_blank(t), F.lit(False)),
        "rating_null": r.isNull(),
        "rating_out_of_range": r.isNotNull() & ((r < 1) | (r > 5)),
        "time_null": ut.isNull(),
        "review_time_mismatch": ut.isNotNull() & rt.isNotNull()
        & (rt != F.date_format(utc_date(ut), "MM d, yyyy")),
    }
    per_review = reviews.select(
        "review_id", *[F.when(c, 1).otherwise(0).alias(n) for n, c in flags.items()]
    ).groupBy("review_id").agg(
        F.count("*").alias("_rows"), *[F.max(n).alias(n) for n in flags]
    )
    totals = per_review.agg(
        *[F.sum(n).cast("bigint").alias(n) for n in flags],
        (F.sum("_rows") - F.count("*")).cast("bigint").alias("repeated_rows"),
    )
    return _stack(totals, list(INVALID_PROBLEMS), "problem", "reviews").select(
        "problem", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews")
    )


SWEEP_MIN_VOTES = (1, 5, 10, 20)
SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95)


def label_threshold_sweep(reviews: DataFrame, min_votes=SWEEP_MIN_VOTES, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Kept and positive reviews for every (vote minimum, threshold) pair, in one pass."""
    per_review = distinct_reviews(reviews, vote_columns())
    tot, share = F.col("total_votes"), F.col("helpfulness")
    aggs, cells = [], []
    for i, m in enumerate(min_votes):
        aggs.append(F.count_if(tot >= m).alias(f"k{i}"))
        for j, t in enumerate(thresholds):
            aggs.append(F.count_if((tot >= m) & (share >= t)).alias(f"p{i}_{j}"))
            cells.append(F.struct(
                F.lit(m).cast("int").alias("min_votes"),
                F.lit(t).cast("double").alias("threshold"),
                F.col(f"k{i}").alias("kept"),
                F.col(f"p{i}_{j}").alias("positives"),
            ))
    wide = per_review.agg(*aggs)
    return wide.select(F.inline(F.array(*cells))).withColumn(
        "positive_share", F.try_divide(F.col("positives").cast("double"), F.col("kept"))
    )


VOTE_BUCKETS = ("none", "0", "1", "2-4", "5-9", "10-19", "20-49", "50-99", "100+")


def vote_bucket(total: Column) -> Column:
    return (
        F.when(total.isNull(), "none")
        .when(total <= 0, "0")
        .when(total == 1, "1")
        .when(total <= 4, "2-4")
        .when(total <= 9, "5-9")
        .when(total <= 19, "10-19")
        .when(total <= 49, "20-49")
        .when(total <= 99, "50-99")
        .otherwise("100+")
    )


def vote_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per bucket of total votes, with their mean helpfulness; all nine buckets listed."""
    per_review = distinct_reviews(reviews, vote_columns())
    b = vote_bucket(F.col("total_votes"))
    aggs, cells = [], []
    for i, name in enumerate(VOTE_BUCKETS):
        aggs.append(F.count_if(b == name).alias(f"n{i}"))
        aggs.append(F.avg(F.when(b == name, F.col("helpfulness"))).alias(f"m{i}"))
        mean = F.lit(None).cast("double") if name in ("none", "0") else F.col(f"m{i}")
        cells.append(F.struct(F.lit(name).alias("bucket"), F.col(f"n{i}").alias("reviews"),
                              mean.alias("mean_helpfulness")))
    return per_review.agg(*aggs).select(F.inline(F.array(*cells)))


def style_by_rating(reviews: DataFrame) -> DataFrame:
    """Mean style counts per star rating (null and odd ratings form their own rows)."""
    per_review = distinct_reviews(
        reviews, {"rating": F.col("overall"), **style.style_count_columns(F.col("review_text"))}
    )
    return per_review.groupBy("rating").agg(
        F.count("*").alias("reviews"),
        *[F.avg(c).alias(f"mean_{c}") for c in style.STYLE_COUNT_COLUMNS],
    )


def _vote_flags(rule: LabelRule) -> dict[str, Column]:
    vc = vote_columns()
    return {
        "total_votes": vc["total_votes"],
        "helpfulness": vc["helpfulness"],
    }


def _kept_helpful_aggs(rule: LabelRule) -> list[Column]:
    tot, share = F.col("total_votes"), F.col("helpfulness")
    kept = tot >= rule.min_votes
    return [
        F.count_if(tot >= 1).alias("voted"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & (share >= rule.threshold)).alias("helpful"),
    ]


def helpfulness_by_category(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    per_review = distinct_reviews(
        reviews, {"category": F.col("category"), "rating": F.col("overall"), **_vote_flags(rule)}
    )
    kept = F.col("total_votes") >= rule.min_votes
    return per_review.groupBy("category").agg(
        F.count("*").alias("reviews"),
        *_kept_helpful_aggs(rule),
        F.avg(F.when(kept, F.col("helpfulness"))).alias("mean_helpfulness"),
        F.avg("rating").alias("mean_rating"),
    ).select(
        "category", "reviews", "voted", "kept", "helpful",
        F.try_divide(F.col("helpful").cast("double"), F.col("kept")).alias("helpful_share"),
        "mean_helpfulness", "mean_rating",
    )


def reviewer_activity(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    per_review = distinct_reviews(
        reviews,
        {
            "reviewer_id": F.col("reviewer_id"),
            "item_id": F.col("item_id"),
            "reviewer_name": F.col("reviewer_name"),
            "rating": F.col("overall"),
            "time": F.col("unix_review_time"),
            **_vote_flags(rule),
        },
    )
    aggs = _kept_helpful_aggs(rule)
    return per_review.groupBy("reviewer_id").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("item_id").alias("items"),
        aggs[1], aggs[2],
        F.avg("rating").alias("mean_rating"),
        F.min("time").alias("first_review"),
        F.max("time").alias("last_review"),
        F.count_distinct("reviewer_name").alias("names"),
    )


def item_review_summary(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    per_review = distinct_reviews(
        reviews,
        {
            "item_id": F.col("item_id"),
            "category": F.col("category"),
            "reviewer_id": F.col("reviewer_id"),
            "rating": F.col("overall"),
            **_vote_flags(rule),
        },
    )
    aggs = _kept_helpful_aggs(rule)
    summary = per_review.groupBy("item_id").agg(
        # Most frequent category; ``deterministic`` breaks ties by the smaller name.
        F.mode("category", True).alias("category"),
        F.count("*").alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.avg("rating").alias("mean_rating"),
        aggs[0], aggs[1], aggs[2],
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("votes"),
    )
    return summary.select(
        "item_id", "category", "reviews", "reviewers", "mean_rating", "voted", "votes", "kept",
        F.try_divide(F.col("helpful").cast("double"), F.col("kept")).alias("helpful_share"),
    )


def monthly_review_trend(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    per_review = distinct_reviews(
        reviews.where(F.col("unix_review_time").isNotNull()),
        {"month": utc_month(F.col("unix_review_time")), "rating": F.col("overall"), **_vote_flags(rule)},
    )
    return per_review.groupBy("month").agg(
        F.count("*").alias("reviews"),
        *_kept_helpful_aggs(rule),
        F.avg("rating").alias("mean_rating"),
    )


def text_key(text: Column) -> Column:
    """A 256-bit digest standing in for the text when grouping equal texts.

    Grouping by digest shuffles 32 bytes per review instead of the whole text.
    """
    return F.sha2(text, 256)


def duplicate_review_texts(reviews: DataFrame) -> DataFrame:
    """Groups of two or more distinct reviews with exactly the same non-blank text."""
    t = F.col("review_text")
    per_review = distinct_reviews(
        reviews.where(t.isNotNull() & ~style.is_blank(t)),
        {
            "key": text_key(t),
            "chars": F.char_length(t),
            "reviewer_id": F.col("reviewer_id"),
            "item_id": F.col("item_id"),
        },
    )
    return per_review.groupBy("key").agg(
        F.min("review_id").alias("first_review_id"),
        F.count("*").alias("copies"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("item_id").alias("items"),
        F.first("chars").cast("int").alias("text_chars"),
    ).where(F.col("copies") >= 2).drop("key")


def split_text_leakage(labeled_with_side: DataFrame) -> DataFrame:
    """Test-side reviews whose exact text also occurs on the training side."""
    t = F.col("text")
    usable = labeled_with_side.where(~style.is_blank(t)).withColumn("key", text_key(t))
    train = usable.where(F.col("side") == "train").groupBy("key").agg(
        F.count("*").alias("train_copies"),
        F.count_if(F.col("label") == 1).alias("train_positives"),
    )
    test = usable.where(F.col("side") == "test").select("review_id", "label", "key")
    return test.join(train, "key").select("review_id", "label", "train_copies", "train_positives")


def top_helpful_per_item(labeled: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most helpful kept reviews of each product (ties: more votes, then smaller id)."""
    order = [F.col("helpfulness").desc(), F.col("total_votes").desc(), F.col("review_id").asc()]
    top = ranking.top_k_per_group(
        labeled.select("item_id", "review_id", "helpfulness", "total_votes"),
        "item_id", order, k, salt_key="review_id",
    )
    return top.select("item_id", "rank", "review_id", "helpfulness", "total_votes")


def reviewer_name_variants(reviews: DataFrame) -> DataFrame:
    """Display names of one author that differ only by letter case or surrounding spaces.

    One row per author and exact name, for authors with at least two exact
    names sharing one normalised form (lower case, trimmed): the name, the
    normalised form, the reviews written under it and the number of exact
    variants of that form.  No author's names are collected into one value.
    """
    per_review = distinct_reviews(reviews.where(F.col("reviewer_name").isNotNull()), ["reviewer_id", "reviewer_name"])
    names = per_review.groupBy("reviewer_id", "reviewer_name").agg(F.count("*").alias("reviews")).withColumn(
        "normalised", F.lower(F.trim(F.col("reviewer_name")))
    )
    forms = names.groupBy("reviewer_id", "normalised").agg(F.count("*").alias("variants")).where(F.col("variants") >= 2)
    return names.join(forms, ["reviewer_id", "normalised"]).select(
        "reviewer_id", "reviewer_name", "normalised", "reviews", "variants"
    )
