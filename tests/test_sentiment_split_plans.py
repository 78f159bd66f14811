"""Sentiment rules, split properties and physical-plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plaudit.operators import metrics, reviews, sentiment, split
from plaudit.sources import tables


def _lexicon(spark):
    # A two-word lexicon made up for the test.
    return spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("Good", 3.0)], "token string, valence double")


def _modifiers(spark):
    return spark.createDataFrame(
        [("very", "booster", 0.3), ("slightly", "dampener", -0.2), ("not", "negation", -0.7), ("but", "contrast", 1.5)],
        "token string, kind string, weight double")


def _scores(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "review_id long, text string")
    out = sentiment.sentiment_scores(docs, _lexicon(spark), _modifiers(spark))
    return {r["review_id"]: r for r in out.collect()}


def test_sentiment_rules(spark):
    texts = ["it is good", "it is very good", "it is GOOD", "it is good!", "it is not good", "good but bad",
             "nothing here", "", "it is slightly good"]
    s = _scores(spark, texts)
    base = s[0]["compound"]
    assert base > 0
    for i in (1, 2, 3):
        assert s[i]["compound"] > base, texts[i]
    assert s[8]["compound"] < base
    assert s[4]["compound"] < 0
    assert s[5]["compound"] < 0
    assert (s[6]["neu"], s[6]["compound"]) == (1.0, 0.0)
    assert (s[7]["neg"], s[7]["neu"], s[7]["pos"], s[7]["compound"]) == (0.0, 0.0, 0.0, 0.0)
    for r in s.values():
        total = r["neg"] + r["neu"] + r["pos"]
        assert total == pytest.approx(1.0) or total == 0.0


def test_modifiers_reach_three_words_far(spark):
    s = _scores(spark, ["it is not so very good", "not one of them good", "not any of good", "one two three good"])
    assert s[0]["compound"] < 0 < s[1]["compound"] == s[3]["compound"]
    assert s[2]["compound"] < 0


def test_other_words_are_dropped_before_sorting(spark):
    docs = spark.createDataFrame([(1, "plain words and good ones")], "review_id long, text string")
    scored = sentiment.sentiment_scores(docs, _lexicon(spark), _modifiers(spark))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "OR isnotnull(" in plan[plan.rindex("Window") :]


def test_lexicon_valence_collisions_and_stripping(spark):
    raw = spark.createDataFrame(
        [(1, "GOOD, good! (bad)"), (2, None), (3, "goodness")], "review_id long, review_text string")
    got = {r["review_id"]: r for r in sentiment.lexicon_valence(raw, _lexicon(spark)).collect()}
    assert got[1]["matched"] == 3
    assert got[1]["valence_sum"] == pytest.approx(2.5 + 2.5 - 2.0)
    assert (got[2]["matched"], got[2]["valence_sum"], got[2]["compound"]) == (0, 0.0, 0.0)
    assert got[3]["matched"] == 0


def test_split_is_stable_disjoint_and_complete(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "review_id")
    a = {r["review_id"]: r["side"] for r in split.train_test_split(ids).collect()}
    b = {r["review_id"]: r["side"] for r in split.train_test_split(ids.repartition(17).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == 5000
    share = sum(v == "train" for v in a.values()) / 5000
    assert 0.67 < share < 0.73


def test_split_matches_md5_formula(spark):
    import hashlib

    ids = spark.createDataFrame([(i,) for i in (1, 42, 1002135587861)], "review_id long")
    got = {r["review_id"]: r["side"] for r in split.train_test_split(ids).collect()}
    for i, side in got.items():
        u = int(hashlib.md5(f"123456:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert side == ("train" if u < 0.7 else "test")


def test_folds_are_balanced(spark):
    ids = spark.range(0, 4000).withColumnRenamed("id", "review_id")
    folds = split.cross_validation_folds(ids).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[0] > 0.8 * sizes[-1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_style_and_sentiment_plans_stay_in_the_jvm(spark, sf0001):
    r = tables.read_reviews(spark, sf0001)
    scored = sentiment.sentiment_scores(
        reviews.labeled_reviews(r).select("review_id", "text"),
        tables.read_lexicon(spark, sf0001), tables.read_modifiers(spark, sf0001))
    for df in (reviews.style_by_label(r), reviews.labeled_reviews(r), reviews.style_count_table(r),
               sentiment.lexicon_valence(r, tables.read_lexicon(spark, sf0001)), scored):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_confusion_counts_scan_once(spark, sf0001):
    r = tables.read_reviews(spark, sf0001).select(
        F.get("votes", 0).alias("label"), F.get("votes", 1).alias("prediction"))
    plan = _plan(metrics.confusion_counts(r))
    assert plan.count("FileScan parquet") == 1


def test_style_scan_reads_only_needed_columns(spark, sf0001):
    r = tables.read_reviews(spark, sf0001)
    plan = _plan(reviews.style_by_label(r))
    assert "ReadSchema: struct<review_id:bigint,votes:array<bigint>,review_text:string>" in plan


def test_calibration_bins_cover_all_rows(spark):
    from plaudit.plans.scoring import calibration

    rows = [(1, 0.95), (0, 0.05), (1, 1.0), (0, 0.55), (1, 0.55)]
    got = {r["bin"]: r for r in calibration(spark.createDataFrame(rows, "label int, score double")).collect()}
    assert len(got) == 10 and sum(r["reviews"] for r in got.values()) == 5
    assert got[9]["reviews"] == 2 and got[9]["helpful_share"] == 1.0
    assert got[5]["reviews"] == 2 and got[5]["helpful_share"] == 0.5
    assert got[3]["reviews"] == 0 and got[3]["mean_score"] is None
