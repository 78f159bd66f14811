"""Laws of jobs whose results SQL cannot state exactly, checked against brute force."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plaudit import jobs
from plaudit.operators import reviews as R
from plaudit.sources import tables


def test_rank_unvoted_reviews_laws(spark, sf0001):
    rows = jobs.rank_unvoted_reviews(spark, sf0001).collect()
    by_item = defaultdict(list)
    for r in rows:
        by_item[r["item_id"]].append(r)
    for members in by_item.values():
        assert sorted(m["rank"] for m in members) == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda m: m["rank"])
        for a, b in zip(ordered, ordered[1:]):
            assert (a["score"], -a["review_id"]) > (b["score"], -b["review_id"])
    unvoted = R.vote_helpfulness(tables.read_reviews(spark, sf0001)).where(
        F.coalesce(F.col("total_votes"), F.lit(0)) == 0).count()
    assert len(rows) == unvoted


def test_score_reviews_laws(spark, sf0001):
    rows = jobs.score_reviews(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["score"] <= 1.0
        assert (r["prediction"] == 1) == (r["score"] > 0.5)
    again = {r["review_id"]: r["score"] for r in jobs.score_reviews(spark, sf0001).collect()}
    assert again == {r["review_id"]: r["score"] for r in rows}


def test_word2vec_vectors_laws(spark, sf0001):
    vecs = {r["review_id"]: r["vector"] for r in jobs.word2vec_review_vectors(spark, sf0001).collect()}
    widths = {len(v) for v in vecs.values()}
    assert widths == {5000}
    assert all(math.isfinite(x) for v in vecs.values() for x in v)
    labeled = R.labeled_reviews(tables.read_reviews(spark, sf0001)).select("review_id", "text").collect()
    by_tokens = defaultdict(list)
    for r in labeled:
        by_tokens[tuple(re.findall(r"[a-z0-9_]+", r["text"].lower()))].append(r["review_id"])
    for ids in by_tokens.values():
        assert all(vecs[i] == vecs[ids[0]] for i in ids)


def test_approx_distinct_terms_within_error(spark, sf0001):
    got = {r["category"]: r["distinct_terms"] for r in jobs.approx_distinct_terms(spark, sf0001).collect()}
    raw = tables.read_reviews(spark, sf0001).dropDuplicates(["review_id"]).collect()
    exact = defaultdict(set)
    for r in raw:
        exact[r["category"]].update(re.findall(r"[a-z0-9_]+", (r["review_text"] or "").lower()))
    assert set(got) == set(exact)
    for c, terms in exact.items():
        assert abs(got[c] - len(terms)) <= 0.05 * len(terms)


def test_approx_reviewers_per_item_within_error(spark, sf0001):
    got = {r["item_id"]: r["reviewers"] for r in jobs.approx_reviewers_per_item(spark, sf0001).collect()}
    raw = tables.read_reviews(spark, sf0001).dropDuplicates(["review_id"]).collect()
    exact = defaultdict(set)
    for r in raw:
        exact[r["item_id"]].add(r["reviewer_id"])
    for item, who in exact.items():
        assert abs(got[item] - len(who)) <= 0.05 * len(who) and got[item] >= 1


def test_approx_length_quantiles_rank_error(spark, sf0001):
    rows = jobs.approx_length_quantiles(spark, sf0001).collect()
    labeled = R.labeled_reviews(tables.read_reviews(spark, sf0001)).select("label", "text").collect()
    counts = defaultdict(list)
    for r in labeled:
        counts[r["label"]].append(r["text"].count(" ") + 1.0)
    assert len(rows) == 5 * len(counts)
    for r in rows:
        values = counts[r["label"]]
        n, v, q = len(values), r["word_cnt"], r["q"]
        assert v in values
        assert sum(x < v for x in values) <= (q + 0.01) * n
        assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_pca_projection_components(spark, sf0001):
    rows = jobs.pca_projection(spark, sf0001)
    vocab = jobs.term_vocabulary(spark, sf0001).count()
    per_review = rows.groupBy("review_id").agg(F.count("*").alias("k"), F.max("component").alias("top")).collect()
    assert all(r["k"] == min(500, vocab) and r["top"] == r["k"] - 1 for r in per_review)


def test_cross_validation_folds_cover_training_side(spark, sf0001):
    folds = {r["review_id"]: r["fold"] for r in jobs.cross_validation_folds(spark, sf0001).collect()}
    train = {r["review_id"] for r in jobs.train_test_split(spark, sf0001).collect() if r["side"] == "train"}
    assert set(folds) == train
    assert set(folds.values()) <= set(range(5))
    if len(train) >= 50:
        assert set(folds.values()) == set(range(5))


def test_per_category_models_laws(spark, sf0001):
    rows = jobs.per_category_models(spark, sf0001).collect()
    labeled = jobs.labeled_reviews(spark, sf0001)
    sides = jobs.train_test_split(spark, sf0001)
    enabled = {r["category"] for r in tables.read_category_sources(spark, sf0001).where("enabled").collect()}
    per_cat = {r["category"]: (r["kept"], r["test"]) for r in labeled.join(sides, "review_id").groupBy("category").agg(
        F.count("*").alias("kept"), F.count_if(F.col("side") == "test").alias("test")).collect()}
    assert {r["category"] for r in rows} == {c for c in per_cat if c in enabled}
    for r in rows:
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["total"]
        assert (r["kept"], r["total"]) == per_cat[r["category"]]
