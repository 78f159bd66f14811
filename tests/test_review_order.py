"""Order of a product's reviews, the check on later votes, and features of unlabelled reviews."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plaudit import jobs
from plaudit.plans import review_order

REVIEWS = "review_id long, item_id string, votes array<bigint>, review_text string, overall double"
SNAPSHOTS = "review_id long, helpful_votes long, total_votes long, observed_at timestamp, ingested_at timestamp, snapshot_id long"


class LengthModel:
    """Stands in for a trained model: longer texts are more likely helpful."""

    def score(self, rows):
        return rows.withColumn("score", F.least(F.length("text") / 10, F.lit(1.0)))


def _tables(spark):
    # Reviews and votes made up for the test; one product holds most of the reviews.
    texts = ["", None, "abc", "abcde", "abcdefgh", "abcdefghijklm"]
    reviews, expected = [], {}
    for k in range(600):
        given = [None, [0, 0], [2, 3], [9, 10], [19, 20], [5, 20], [12, 12]][k % 7]
        reviews.append((k, "hot" if k % 5 else f"p{k % 3}", given, texts[k % 6], 4.0))
        expected[k] = tuple(given) if given else (None, None)
    snapshots = [(k, 10 if k % 2 else 1, 11, datetime(2020, 1, 1), datetime(2020, 1, 2), k) for k in range(0, 600, 9)]
    snapshots.append((10_000, 5, 50, datetime(2020, 1, 1), datetime(2020, 1, 2), 10_000))  # of no known review
    latest = expected | {k: (h, t) for k, h, t, *_ in snapshots if k < 10_000}
    return (spark.createDataFrame(reviews + reviews[:50], REVIEWS), spark.createDataFrame(snapshots, SNAPSHOTS), reviews, latest)


def test_order_matches_a_plain_sort(spark):
    table, snapshots, reviews, latest = _tables(spark)
    wanted = {}
    for item in {r[1] for r in reviews}:
        rows = []
        for k, _, _, text, _ in (r for r in reviews if r[1] == item):
            helpful, total = latest[k]
            share = helpful / total if total else None
            voted = total is not None and total >= 10
            chance = float(share >= 0.85) if voted else min(len(text or "") / 10, 1.0)
            rows.append((-chance, -share if share is not None else 1, -total if total is not None else 1, k, voted))
        for position, (chance, _, _, k, voted) in enumerate(sorted(rows), 1):
            wanted[k] = (item, "votes" if voted else "model", pytest.approx(-chance), position)
    got = review_order.order_reviews(LengthModel(), table, snapshots).collect()
    assert len(got) == len(wanted) == 600
    assert {r["review_id"]: (r["item_id"], r["basis"], r["chance"], r["position"]) for r in got} == wanted


def test_check_uses_reviews_that_got_their_votes_later(spark):
    table, snapshots, reviews, latest = _tables(spark)
    pairs = [(latest[r[0]][0] / latest[r[0]][1] >= 0.85, len(r[3] or "") > 5) for r in reviews
             if not (r[2] and r[2][1]) and (latest[r[0]][1] or 0) >= 10]
    row = review_order.check_on_later_votes(LengthModel(), table, snapshots).first()
    assert pairs and (row["tp"], row["fn"], row["fp"], row["tn"]) == tuple(
        pairs.count(x) for x in [(True, True), (True, False), (False, True), (False, False)])
    assert row["class_balance"] == pytest.approx(sum(y for y, _ in pairs) / len(pairs))
    none = review_order.check_on_later_votes(LengthModel(), table, snapshots.limit(0)).collect()
    assert len(none) == 1 and none[0]["total"] == 0 and none[0]["class_balance"] is None and none[0]["auc_score"] is None


def test_unlabelled_reviews_get_the_features_of_equal_labelled_ones(spark, scratch):
    words = ["moss", "river", "stone", "lamp", "glass"]
    rows = [(k, f"r{k}", "a", "c", [9, 10] if k % 2 else [1, 12], " ".join(words[: k % 5 + 1]) + ".", 5.0, k) for k in range(60)]
    # The same texts again, with too few votes; their words alone must not change any weight.
    rows += [(100 + k, f"r{k}", "a", "c", None if k % 2 else [1, 2], rows[k][5], 5.0, k) for k in range(60)]
    schema = ("review_id long, reviewer_id string, item_id string, category string, votes array<bigint>, "
              "review_text string, overall double, unix_review_time long")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/reviews.parquet")

    def by_review(df):
        out = {}
        for r in df.collect():
            out.setdefault(r["review_id"], {})[r["feature_index"]] = r["value"]
        return out

    unlabelled = by_review(jobs.featurize_unlabeled_reviews(spark, scratch))
    labelled = by_review(jobs.build_feature_table(spark, scratch))
    assert unlabelled == {100 + k: v for k, v in labelled.items()} and len(labelled) == 60
