"""The quality model fitted by Spark equals the one fitted in memory."""

from __future__ import annotations

import random

import numpy as np

from plaudit.llm import quality_model

SCHEMA = "quality int, may_learn boolean, measures array<double>"


def test_fit_over_partitions_equals_the_fit_in_memory(spark):
    rng = random.Random(4)
    text = lambda good: " ".join(rng.choice(["the", "of", "moss", "a."] if good else ["BUY", "NOW!!", "the"]) for _ in range(60))
    rows = []
    for k in range(400):
        good = rng.random() < 0.7
        rows.append((int(good) if k % 4 == 0 else None, True, quality_model.measures(text(good))))
    model = quality_model.fit_from(spark.createDataFrame(rows, SCHEMA).repartition(7))
    labels = [q for q, _, _ in rows if q is not None]
    x = np.array([m for _, _, m in rows])
    assert np.allclose(model.mean, x.mean(axis=0)) and np.isclose(model.prior, np.mean(labels))
    expanded = quality_model._expand((x - model.mean) / model.scale)
    positive, unlabelled = (expanded[[r[0] == q for r in rows]] for q in (1, None))
    weights = quality_model.minimise(lambda w: (quality_model._sums(positive, w), quality_model._sums(unlabelled, w)),
                                     expanded.shape[1], model.prior)
    assert np.allclose(model.weights, weights, atol=1e-6)


def test_without_positive_rows_there_is_no_model(spark):
    empty = quality_model.measures(None)
    for rows in ([], [(None, True, empty)], [(1, False, empty), (0, True, empty)]):
        assert quality_model.fit_from(spark.createDataFrame(rows, SCHEMA)) is None
