"""Confusion counts, scores, ROC areas, and ranks that stay correct under skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plaudit.operators import metrics, ranking

PREDICTIONS = [
    (1, 1, 0.9), (1, 1, 0.8), (1, 1, 0.6), (1, 0, 0.4),
    (0, 1, 0.7), (0, 1, 0.6),
    (0, 0, 0.3), (0, 0, 0.2), (0, 0, 0.2), (0, 0, 0.1),
]


def _pred(spark, rows=PREDICTIONS):
    return spark.createDataFrame(rows, "label int, prediction int, score double")


def test_hand_worked_metrics(spark):
    m = metrics.metrics_row(_pred(spark)).first().asDict()
    assert (m["tp"], m["fn"], m["fp"], m["tn"], m["total"]) == (3, 1, 2, 4, 10)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(0.6)
    assert m["recall"] == pytest.approx(0.75)
    assert m["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert m["auc_label"] == pytest.approx(0.708333, abs=1e-6)
    assert m["auc_score"] == pytest.approx(0.854167, abs=1e-6)


def test_all_negative_predictions_give_null_precision(spark):
    rows = [(y, 0, s) for y, _, s in PREDICTIONS]
    m = metrics.with_scores(metrics.confusion_counts(_pred(spark, rows))).first()
    assert m["precision"] is None and m["f1"] is None


def test_rows_outside_zero_one_count_only_in_total(spark):
    rows = PREDICTIONS + [(2, 1, 0.5), (1, None, 0.5)]
    m = metrics.confusion_counts(_pred(spark, rows)).first()
    assert (m["tp"], m["tn"], m["fp"], m["fn"], m["total"]) == (3, 4, 2, 1, 12)


def test_score_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), 0, float(rng.randint(0, 30))) for _ in range(2000)]
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = metrics.score_auc(_pred(spark, rows)).first()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pos = [s for y, _, s in rows if y == 1]
    neg = [s for y, _, s in rows if y == 0]
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(u / (len(pos) * len(neg)), rel=1e-12)


def test_rank_within_groups_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 40)}", i, float(rng.randint(0, 50)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, s double")
    ranked = ranking.rank_within_groups(df, "g", [F.col("s").desc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        for pos, r in enumerate(members, 1):
            expected[r[1]] = pos
    assert got == expected


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    got = sorted((r["position"], r["k"]) for r in ranking.global_positions(df, [F.col("k")]).collect())
    assert [p for p, _ in got] == list(range(5000))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_top_k_per_group_with_ties(spark):
    rows = [("a", i, float(i % 3)) for i in range(50)] + [("b", 100, 1.0)]
    df = spark.createDataFrame(rows, "g string, id long, s double")
    top = ranking.top_k_per_group(df, "g", [F.col("s").desc(), F.col("id").asc()], 3, salt_key="id")
    got = sorted((r["g"], r["rank"], r["id"]) for r in top.collect())
    assert got == [("a", 1, 2), ("a", 2, 5), ("a", 3, 8), ("b", 1, 100)]


def test_prefix_sums(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("double").alias("s"), F.lit(1).alias("n"))
    got = {r["s"]: r["n_before"] for r in ranking.prefix_sums(df, "s", ["n"]).collect()}
    assert all(got[float(i)] == i for i in range(1000))


def test_ranks_and_running_sums_are_exact_on_many_rows(spark):
    n = 200_000
    rows = spark.range(n).select("id", (F.col("id") * 7919 % n).alias("v"), (F.col("id") % 3 == 0).cast("int").alias("g"),
                                 F.lit("x").alias("extra"))
    sums = ranking.prefix_sums(rows, "v", ["g"])
    assert sums.count() == n
    total = sums.agg(F.sum("g_before")).first()[0]
    values = sorted((i * 7919 % n, int(i % 3 == 0)) for i in range(n))
    running = expected = 0
    for _, g in values:
        expected += running
        running += g
    assert total == expected
    places = ranking.global_positions(rows, [F.col("v").desc()])
    assert places.where(F.col("position") != n - 1 - F.col("v")).count() == 0 and places.count() == n
