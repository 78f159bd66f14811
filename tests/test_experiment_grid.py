"""The experiment grid, its stored results and the fitted pieces it shares, on small made-up reviews."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from plaudit.operators import metrics
from plaudit.plans import chisq, experiments, features, scoring
from plaudit.sources import fingerprint, json_reviews, results

REVIEWS = (
    "review_id long, reviewer_id string, item_id string, category string, votes array<long>, review_text string, overall double, unix_review_time long"
)
SMALL = features.FeatureSpec(num_features=40, min_doc_freq=1, pca_k=3, chi_k=5)


def made_up_reviews(spark, n: int = 240):
    """Invented reviews; helpful ones use other words."""
    rows = []
    for i in range(n):
        words = "great clear detailed " if i % 2 else "bad short rude "
        rows.append((i, f"u{i % 9}", f"p{i % 4}", "books", [19 if i % 2 else 3, 20], words * (1 + i % 3) + f"word{i % 7}", 4.0 + i % 2, i))
    return spark.createDataFrame(rows, REVIEWS)


@pytest.fixture(scope="module")
def reviews(spark):
    return made_up_reviews(spark).cache()


def test_grid_stores_each_row_once_and_resumes(spark, reviews, scratch, monkeypatch):
    path, cells, names = scratch + "/results", ("tfidf_models", "counts_chisq_models"), ("logistic_regression", "naive_bayes")
    first = experiments.run_grid(spark, reviews, path, cells, names[:1], SMALL).collect()
    assert sorted(r["experiment"] for r in first) == sorted(cells)
    trained = []
    run_cell = experiments.run_cell
    monkeypatch.setattr(experiments, "run_cell", lambda *a, **k: trained.append((a[2], k["classifiers"])) or run_cell(*a, **k))
    both = experiments.run_grid(spark, reviews, path, cells, names, SMALL).collect()
    assert sorted(trained) == [(cell, names[1:]) for cell in sorted(cells)]
    assert {tuple(r) for r in first} <= {tuple(r) for r in both} and len(both) == 4
    assert len({(r["total"], r["class_balance"]) for r in both}) == 1
    for r in both:
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["total"] and r["accuracy"] == (r["tp"] + r["tn"]) / r["total"] == 1.0
    experiments.run_grid(spark, reviews, path, cells, names, SMALL).collect()
    assert len(trained) == 2 and results.read_results(spark, path).count() == 4


def test_a_failing_cell_stops_the_grid():
    def fail():
        raise ValueError("no")

    with pytest.raises(ValueError):
        list(experiments.at_once([fail, lambda: 1], 1))


def test_changed_reviews_have_another_model_folder(spark, reviews):
    again = reviews.repartition(3).orderBy(F.desc("review_id"))
    assert scoring.model_dir(spark, reviews) == scoring.model_dir(spark, again)
    changed = reviews.withColumn("overall", F.when(F.col("review_id") == 7, 1.0).otherwise(F.col("overall")))
    assert len({scoring.model_dir(spark, df) for df in (reviews, changed, reviews.where("review_id > 0"))}) == 3
    assert fingerprint.content_key(reviews, 1) != fingerprint.content_key(reviews, 2)


def test_metrics_of_many_classifiers_equal_single_ones(spark):
    rows = [(name, (i * k) % 3 % 2, (i // k) % 2, None if i == 5 else (i * 7 % 11) / 11 * k) for k, name in enumerate("abc", 1) for i in range(40)]
    scored = spark.createDataFrame(rows, "classifier string, label int, prediction int, score double")
    together = {r["classifier"]: r.asDict() for r in metrics.metrics_by(scored, "classifier").collect()}
    for name in "abc":
        alone = metrics.metrics_row(scored.where(F.col("classifier") == name)).first().asDict()
        assert {k: together[name][k] for k in alone} == pytest.approx(alone)


def test_word_vectors_do_not_depend_on_partitioning(spark, reviews):
    spec = features.FeatureSpec(vectorizer="word2vec", word2vec_size=8)
    rows = features.prepare(reviews.select("review_id", F.col("review_text").alias("text"), F.col("overall").alias("rating")), spec)
    vectors = []
    for df in (rows.repartition(1), rows.repartition(5, "rating")):
        made = features.fit_text(df, spec).transform(rows)
        vectors.append({r["review_id"]: r["text_vec"].toArray().tolist() for r in made.collect()})
    assert all(vectors[0][i] == pytest.approx(vectors[1][i], abs=1e-6) for i in vectors[0])


def test_binned_chi_square_equals_the_exact_test_when_every_value_has_a_bin(spark):
    rows = [(Vectors.sparse(3, [0, 1], [float(i % 5), 1.0 + i % 3]) if i % 4 else Vectors.sparse(3, [], []), float(i % 7 % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, ["f", "y"])
    exact = {r["featureIndex"]: r for r in ChiSquareTest.test(df, "f", "y", flatten=True).collect()}
    binned = {r["feature_index"]: r for r in chisq.wide_feature_tests(df, "f", "y", [0, 1, 2]).collect()}
    for j in range(3):
        assert binned[j]["dof"] == exact[j]["degreesOfFreedom"]
        assert binned[j]["statistic"] == pytest.approx(exact[j]["statistic"], abs=1e-9)
        assert binned[j]["p_value"] == pytest.approx(exact[j]["pValue"], rel=1e-9)


def test_wide_and_narrow_features_are_tested_together(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i % 2), i + 0.5, 1.0]), float(i % 2)) for i in range(40)], ["f", "y"])
    table = {r["feature_index"]: r for r in chisq.chi_square_table(df, "f", "y", max_categories=20).collect()}
    assert sorted(table) == [0, 1, 2] and table[0]["statistic"] == pytest.approx(40.0) and table[1]["dof"] > 20


def test_categories_stay_text(spark, scratch):
    row = [(1, "u", "p", None, [1, 2], "t", 5.0, None, 0, "007")]
    spark.createDataFrame(row, json_reviews.CLEAN_SCHEMA).write.partitionBy("category").parquet(scratch + "/t")
    assert json_reviews.read_clean_table(spark, scratch + "/t").first()["category"] == "007"
    assert math.isclose(math.exp(chisq.log_p_value(3.841458820694124, 1)), 0.05)


@pytest.mark.parametrize("vectorizer", ["tfidf", "bigram"])
def test_kept_training_rows_hold_no_text(spark, reviews, monkeypatch, vectorizer):
    kept, keep = [], experiments.cached
    monkeypatch.setattr(experiments, "cached", lambda df: kept.append(set(df.columns)) or keep(df))
    spec = features.FeatureSpec(vectorizer=vectorizer, num_features=64, ngram_vocab=16, min_doc_freq=1)
    rows = experiments.experiment_rows(reviews)
    run = experiments.run_cell(spark, rows, "cell", spec, classifiers=("naive_bayes",)).rows
    assert run.first()["total"] == experiments.test_side(rows).count()
    assert not any("text" in columns for columns in kept)
    with_vectors = [columns for columns in kept if "text_vec" in columns]
    assert with_vectors and not any(columns & {"tokens", "filtered", "bigrams", "uni_vec", "bi_vec", "tf"} for columns in with_vectors)
