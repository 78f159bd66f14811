"""Text vectors, reductions, scaling, selection and classifiers on small built tables."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from plaudit.functions.vectors import vector_entries
from plaudit.operators import features as feature_rows
from plaudit.operators import terms
from plaudit.operators.terms import hashed_term_count_rows
from plaudit.plans import chisq, classifiers, features
from plaudit.plans.chisq import log_p_value, ranked_selection
from plaudit.plans.pca import PrincipalComponents, PrincipalComponentsModel
from plaudit.session import sized_for_training

BASE = [([1.0, 1.0, 0.0], 1.0), ([2.0, 0.0, 0.0], 0.0), ([3.0, 1.0, 1.0], 1.0), ([6.0, 0.0, 0.0], 0.0)]


def _base(spark):
    return spark.createDataFrame([(i, Vectors.dense(v), y) for i, (v, y) in enumerate(BASE)], ["review_id", "v", "label"])


def test_hashed_counts_fold_terms_into_buckets(spark):
    htf = HashingTF(numFeatures=50)
    df = spark.createDataFrame([(1, "great book great loved it"), (2, ""), (3, None)], "review_id long, text string")
    got = {(r["review_id"], r["bucket"]): r["count"] for r in hashed_term_count_rows(df, 50).collect()}
    expected = Counter((1, htf.indexOf(w)) for w in ["great", "book", "great", "loved", "it"])
    assert got == expected


def test_chi_square_ranks_p_values_below_the_smallest_double(spark):
    rows = [(0, 5000.0, 1, 0.0), (1, 9000.0, 1, 0.0), (2, 3.84, 1, 0.05), (3, 9000.0, 40, 0.0)]
    table = spark.createDataFrame(rows, "feature_index int, statistic double, dof int, p_value double")
    assert [r["feature_index"] for r in ranked_selection(table, 4).orderBy("rank").collect()] == [1, 3, 0, 2]
    assert abs(log_p_value(10.0, 1) - math.log(0.001565402258)) < 1e-6


def test_pca_matches_numpy_up_to_sign(spark):
    model = PrincipalComponents(1, "v", "p").fit(_base(spark))
    got = [r["p"][0] for r in model.transform(_base(spark)).orderBy("review_id").collect()]
    expected = [0.839947, 1.977677, 2.812130, 5.933030]
    sign = 1 if got[0] > 0 else -1
    assert [sign * g for g in got] == pytest.approx(expected, abs=1e-5)


def test_pca_axes_are_unit_eigenvectors_of_sample_covariance(spark):
    rng = np.random.default_rng(1)
    x = rng.poisson(1.0, size=(60, 12)).astype(float)
    df = spark.createDataFrame([(i, Vectors.dense(row)) for i, row in enumerate(x)], ["review_id", "v"])
    model = PrincipalComponents(4, "v", "p").fit(df)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(-w)[:4]]
    for j in range(4):
        assert abs(abs(float(model.axes[:, j] @ top[:, j])) - 1.0) < 1e-8


def test_pca_sends_only_the_axes_to_the_driver(spark):
    rng = np.random.default_rng(2)
    x = rng.poisson(0.1, size=(90, 700)).astype(float)
    # Sparse and dense vectors may stand in one column.
    rows = [(Vectors.dense(r) if i % 3 else Vectors.sparse(700, np.flatnonzero(r), r[r != 0]),) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, ["v"]).repartition(4)
    tracemalloc.start()
    try:
        axes = PrincipalComponents(3, "v", "p").fit(df).axes
        assert tracemalloc.get_traced_memory()[1] < 700 * 700 * 8 / 2  # half of the whole matrix
    finally:
        tracemalloc.stop()
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    assert np.allclose(np.abs((axes * v[:, np.argsort(-w)[:3]]).sum(axis=0)), 1.0)


def test_scaled_rows_use_sample_deviation(spark):
    rows = spark.createDataFrame(
        [(i, j, float(v)) for i, (vec, _) in enumerate(BASE) for j, v in enumerate(vec) if v != 0],
        "review_id long, feature_index int, value double")
    docs = spark.createDataFrame([(i,) for i in range(4)], "review_id long")
    sd = {r["feature_index"]: r["sd"] for r in feature_rows.feature_deviations(rows, docs).collect()}
    assert [sd[0], sd[1], sd[2]] == pytest.approx([2.160247, 0.577350, 0.5], abs=1e-6)


def test_tfidf_weight_with_min_doc_freq(spark):
    hashed = spark.createDataFrame([(0, 7, 1.0), (1, 7, 2.0), (2, 3, 1.0)], "review_id long, bucket int, count double")
    docs = spark.createDataFrame([(i,) for i in range(4)], "review_id long")
    got = {(r["review_id"], r["bucket"]): r["value"] for r in terms.tfidf_rows(hashed, docs, 2).collect()}
    assert got[(0, 7)] == pytest.approx(math.log(5 / 3))
    assert got[(1, 7)] == pytest.approx(2 * math.log(5 / 3))
    assert got[(2, 3)] == 0.0


def test_author_index_ties_by_id(spark):
    labeled = spark.createDataFrame([(i, a) for i, a in enumerate("bbaac")], "review_id long, reviewer_id string")
    idx = {r["reviewer_id"]: r["author_index"] for r in feature_rows.author_index(labeled).collect()}
    assert idx == {"a": 0.0, "b": 1.0, "c": 2.0}
    hot = {r["review_id"]: (r["vector_size"], r["hot_index"]) for r in feature_rows.author_one_hot(labeled).collect()}
    assert hot == {0: (2, 1), 1: (2, 1), 2: (2, 0), 3: (2, 0), 4: (2, None)}


def test_vocabulary_is_independent_of_partitioning(spark):
    rows = [(i, [f"w{(i * j) % 37}" for j in range(1, 12)]) for i in range(400)]
    df = spark.createDataFrame(rows, "review_id long, filtered array<string>")
    a = terms.fit_vocabulary(terms.term_frequencies(df, "filtered"), 10, 5).collect()
    b = terms.fit_vocabulary(terms.term_frequencies(df.repartition(13), "filtered"), 10, 5).collect()
    assert a == b
    occ = [r["occurrences"] for r in a]
    assert occ == sorted(occ, reverse=True)


def test_chi_square_bins_features_with_too_many_values(spark):
    df = spark.createDataFrame([(Vectors.dense([float(v)]), float(v % 2)) for v in range(10_001)], ["f", "y"])
    table = chisq.chi_square_table(df, "f", "y").collect()
    assert len(table) == 1 and table[0]["dof"] <= chisq.BINS
    slicer = chisq.fit_selector(df, "f", "y", 1, "s")
    assert slicer.getIndices() == [0]


def test_chi_square_exact_categories(spark):
    table = {r["feature_index"]: r for r in chisq.chi_square_table(_base(spark), "v", "label").collect()}
    assert table[1]["statistic"] == pytest.approx(4.0)
    assert table[1]["dof"] == 1


def test_vector_entries_sparse_and_dense(spark):
    df = spark.createDataFrame([(Vectors.sparse(6, [1, 4], [2.0, 3.0]),), (Vectors.dense([0.0, 5.0]),)], ["v"])
    got = [[(e["index"], e["value"]) for e in r[0]] for r in df.select(vector_entries(F.col("v"))).collect()]
    assert got == [[(1, 2.0), (4, 3.0)], [(1, 5.0)]]


def test_unknown_vectoriser_is_rejected():
    with pytest.raises(ValueError):
        features.FeatureSpec(vectorizer="glove")


def test_naive_bayes_rejects_negative_features(spark):
    spec = features.FeatureSpec(vectorizer="word2vec")
    assert spec.can_be_negative
    with pytest.raises(ValueError):
        classifiers.fit_classifier("naive_bayes", None, features_can_be_negative=True)


def _separable(spark, n=200):
    rows = []
    for i in range(n):
        y = i % 2
        text = ("great excellent wonderful " if y else "awful terrible boring ") * (1 + i % 3) + f"word{i % 7}"
        rows.append((i, text, 5.0 if y else 2.0, float(y), "train" if i < 150 else "test", i % 5))
    return spark.createDataFrame(rows, "review_id long, text string, rating double, label double, side string, fold int")


@pytest.mark.parametrize("name", ["logistic_regression", "naive_bayes", "gradient_boost", "linear_svc", "random_forest"])
def test_classifiers_learn_a_separable_fixture(spark, name):
    data = _separable(spark)
    spec = features.FeatureSpec(vectorizer="tfidf", num_features=64, min_doc_freq=1)
    fz = features.fit_featurizer(data.where("side = 'train'"), spec)
    train = fz.transform(data.where("side = 'train'"))
    test = fz.transform(data.where("side = 'test'"))
    fitted = classifiers.fit_classifier(name, train)
    m = classifiers.evaluate([fitted], test)[name]
    assert m["accuracy"] == 1.0


def test_features_do_not_see_test_labels(spark):
    data = _separable(spark)
    flipped = data.withColumn("label", F.when(F.col("side") == "test", 1.0 - F.col("label")).otherwise(F.col("label")))
    spec = features.FeatureSpec(vectorizer="countvectorizer", reduction="chisq", num_features=50, min_doc_freq=1, chi_k=5)
    a = features.fit_featurizer(data.where("side = 'train'"), spec).transform(data)
    b = features.fit_featurizer(flipped.where("side = 'train'"), spec).transform(flipped)
    fa = {r["review_id"]: r["features"] for r in a.collect()}
    fb = {r["review_id"]: r["features"] for r in b.collect()}
    assert fa == fb


def test_featurizer_save_and_load_round_trip(spark, scratch):
    data = _separable(spark)
    spec = features.FeatureSpec(vectorizer="tfidf", reduction="pca", num_features=64, min_doc_freq=1, pca_k=3)
    fz = features.fit_featurizer(data.where("side = 'train'"), spec)
    fz.save(scratch + "/fz")
    again = features.Featurizer.load(scratch + "/fz")
    a = {r["review_id"]: r["features"].toArray() for r in fz.transform(data).collect()}
    b = {r["review_id"]: r["features"].toArray() for r in again.transform(data).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k])


def test_cross_validation_picks_first_best(spark):
    data = _separable(spark)
    spec = features.FeatureSpec(vectorizer="tfidf", num_features=64, min_doc_freq=1)
    fz = features.fit_featurizer(data.where("side = 'train'"), spec)
    train = fz.transform(data.where("side = 'train'"))
    fitted = classifiers.fit_classifier("logistic_cv", train)
    rows = classifiers.cv_rows(fitted, {"tp": 1})
    assert len(rows) == 4 and sum(r["chosen"] for r in rows) == 1
    best = max(r["mean_cv_auc"] for r in rows)
    chosen = [i for i, r in enumerate(rows) if r["chosen"]][0]
    assert rows[chosen]["mean_cv_auc"] == best
    assert all(r["mean_cv_auc"] < best for r in rows[:chosen])
    assert [(r["grid_a"], r["grid_b"]) for r in rows] == [(0.1, 0.0), (0.1, 0.1), (0.3, 0.0), (0.3, 0.1)]


def test_distinct_value_count_includes_implicit_zeros(spark):
    rows = [(Vectors.sparse(2, [0], [float(v)]) if v else Vectors.sparse(2, [], []),) for v in range(6)]
    df = spark.createDataFrame(rows, ["f"])
    assert chisq._too_many_values(df, "f", 5) == [0]
    assert chisq._too_many_values(df, "f", 6) == []


def test_wide_sparse_rows_are_trained_on_in_more_parts(spark):
    # Tree learners hold a row densely: here 16 MB each, though it stores one value.
    rows = [(Vectors.sparse(1_000_000, [i], [1.0]),) for i in range(100)]
    assert sized_for_training(spark.createDataFrame(rows, ["features"]).coalesce(1)).rdd.getNumPartitions() == 2
    rows = [(Vectors.sparse(10, [1], [1.0]),)] * 100
    assert sized_for_training(spark.createDataFrame(rows, ["features"])).rdd.getNumPartitions() == 1


def test_principal_axes_are_sent_out_once(spark, monkeypatch):
    sent, send = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda sc, value: sent.append(value) or send(sc, value))
    model = PrincipalComponentsModel(np.eye(600, 400), "v", "p")  # large enough that a task would not carry them
    df = spark.createDataFrame([(Vectors.sparse(600, [3], [2.0]),)], ["v"])
    for _ in range(3):
        assert model.transform(df).first()["p"][3] == 2.0
    assert len(sent) == 1
