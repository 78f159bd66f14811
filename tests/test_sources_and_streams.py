"""JSON ingest with quarantine, category sources, the results table and streaming restarts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from plaudit.sources import category_sources, json_reviews, keyed_table, results
from plaudit.streaming import ingest, votes as vote_streams

# Review records made up for the tests, in the archive's field names.
RECORDS = [
    {"review_id": 1, "reviewerID": "U1", "itemID": "x1", "reviewerName": "Ann", "helpful": [17, 20],
     "reviewText": "Great book. I LOVED it!", "overall": 5.0, "summary": "s", "unixReviewTime": 1300000000,
     "reviewTime": "03 13, 2011"},
    {"review_id": 2, "reviewerID": "U2", "itemID": "x1", "reviewerName": None, "helpful": [],
     "reviewText": "café &quot;x&quot;\ttab  ", "overall": None, "summary": None, "unixReviewTime": None,
     "reviewTime": None},
    {"review_id": 3, "reviewerID": "U3", "itemID": "x2", "reviewerName": "Bo ", "helpful": None,
     "reviewText": None, "overall": 0.0, "summary": "t", "unixReviewTime": 1, "reviewTime": "01 1, 1970"},
]
# A deliberately broken line, made up for the tests.
BAD_LINE = '{"review_id": 9, "reviewText": "cut'


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_ingest_keeps_values_and_quarantines_bad_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    recs = [json.dumps(r, ensure_ascii=False) for r in RECORDS]
    _write(os.path.join(landing, "category=books", "a.json"), recs + [recs[0], BAD_LINE])
    _write(os.path.join(landing, "category=games", "b.json"), [recs[2], BAD_LINE])
    out = json_reviews.ingest_reviews(spark, landing, os.path.join(scratch, "t"), os.path.join(scratch, "q"))
    rows = {r["review_id"]: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2]["text"] == RECORDS[1]["reviewText"] and rows[2]["votes"] == []
    assert rows[1]["votes"] == [17, 20] and rows[1]["category"] == "books"
    q = spark.read.parquet(os.path.join(scratch, "q")).collect()
    assert len(q) == 2 and all(r["line"] == BAD_LINE for r in q)


def test_category_sources_skip_disabled(spark, scratch):
    recs = [json.dumps(r) for r in RECORDS]
    _write(os.path.join(scratch, "a.json"), recs[:2])
    _write(os.path.join(scratch, "off.json"), recs)
    sources = spark.createDataFrame(
        [("books", "file:///x/a.json", "json", True), ("off", "file:///x/off.json", "json", False),
         ("empty", "file:///x/none.json", "json", True)],
        "category string, uri string, file_format string, enabled boolean")
    got = {r["category"]: (r["rows"], r["reviews"]) for r in category_sources.source_summary(
        spark, sources, lambda uri: os.path.join(scratch, uri.split("/")[-1])).collect()}
    assert got == {"books": (2, 2), "empty": (0, 0)}


def test_results_rerun_replaces_rows(spark, scratch):
    path = os.path.join(scratch, "results")
    row = {"experiment": "e", "vectorizer": "v", "reduction": "none", "classifier": "c", "total": 10, "tp": 1}
    results.write_results(spark.createDataFrame([row], results.RESULT_SCHEMA), path)
    row2 = dict(row, tp=2)
    other = dict(row, classifier="d")
    results.write_results(spark.createDataFrame([row2, other], results.RESULT_SCHEMA), path)
    got = sorted((r["classifier"], r["tp"]) for r in results.read_results(spark, path).collect())
    assert got == [("c", 2), ("d", 1)]


def test_keyed_table_replace_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "kt")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    keyed_table.replace_rows(spark, a, path, ["k"])
    b = spark.createDataFrame([(2, "z")], "k long, v string")
    keyed_table.replace_rows(spark, b, path, ["k"])
    keyed_table.replace_rows(spark, b, path, ["k"])
    got = sorted(tuple(r) for r in keyed_table.read_current(spark, path, "k long, v string").collect())
    assert got == [(1, "x"), (2, "z")]


def test_stream_ingest_survives_restart_without_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    recs = [json.dumps(dict(r, category="books")) for r in RECORDS]
    table, quarantine, cp = (os.path.join(scratch, p) for p in ("t", "q", "cp"))
    _write(os.path.join(landing, "chunk_0", "part-0.json"), recs[:2] + [BAD_LINE])
    for q in ingest.start_review_ingest(spark, os.path.join(landing, "chunk_*", "part-*"), table, quarantine, cp):
        q.awaitTermination()
    _write(os.path.join(landing, "chunk_1", "part-0.json"), [recs[1], recs[2], recs[0]])
    for q in ingest.start_review_ingest(spark, os.path.join(landing, "chunk_*", "part-*"), table, quarantine, cp):
        q.awaitTermination()
    ids = sorted(r["review_id"] for r in ingest.read_ingested(spark, table).collect())
    assert ids == [1, 2, 3]
    assert spark.read.parquet(quarantine).count() == 1


def test_latest_votes_stream_counts_redelivered_snapshots_once(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2015, 1, 1)
    day = dt.timedelta(days=1)
    schema = vote_streams.SNAPSHOT_SCHEMA
    first = [(1, 7, t0, 1, 2, t0, "crawler"), (2, 7, t0 + day, 3, 4, t0 + day, "crawler")]
    late = [(3, 7, t0 + day / 2, 9, 9, t0 + 5 * day, "backfill"), (2, 7, t0 + day, 3, 4, t0 + day, "crawler"),
            (4, 8, t0, None, 5, t0, "crawler")]
    src, table, cp = (os.path.join(scratch, p) for p in ("src", "t", "cp"))
    spark.createDataFrame(first, schema).write.parquet(os.path.join(src, "c0"))
    vote_streams.start_latest_votes(spark, os.path.join(src, "c*"), table, cp).awaitTermination()
    spark.createDataFrame(late, schema).write.parquet(os.path.join(src, "c1"))
    vote_streams.start_latest_votes(spark, os.path.join(src, "c*"), table, cp).awaitTermination()
    got = {r["review_id"]: (r["helpful_votes"], r["total_votes"], r["snapshots"])
           for r in vote_streams.read_latest_votes(spark, table).collect()}
    assert got == {7: (3, 4, 3)}


def test_batch_log_keeps_latest_row_per_key(spark, scratch):
    path = os.path.join(scratch, "log")
    keyed_table.append_batch(spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string"), path, 0)
    keyed_table.append_batch(spark.createDataFrame([(2, "z")], "k long, v string"), path, 1)
    keyed_table.append_batch(spark.createDataFrame([(2, "z")], "k long, v string"), path, 1)
    got = sorted(tuple(r) for r in keyed_table.read_latest(spark, path, ["k"], "k long, v string").collect())
    assert got == [(1, "x"), (2, "z")]


def test_vote_table_rerun_changes_nothing(spark, scratch):
    import datetime as dt

    from plaudit.sources import vote_table

    path = os.path.join(scratch, "votes")
    rows = spark.createDataFrame(
        [(1, 3, 4, dt.datetime(2015, 1, 1), "snapshot", dt.datetime(2015, 1, 2), 7), (2, 0, 0, None, "review", None, None)],
        vote_table.VOTE_SCHEMA)
    first = sorted(tuple(r) for r in vote_table.upsert_votes(spark, rows, path).collect())
    again = sorted(tuple(r) for r in vote_table.upsert_votes(spark, rows, path).collect())
    assert first == again and len(first) == 2
    newer = spark.createDataFrame([(2, 5, 9, dt.datetime(2015, 2, 1), "snapshot", dt.datetime(2015, 2, 1), 8)], vote_table.VOTE_SCHEMA)
    merged = {r["review_id"]: r["total_votes"] for r in vote_table.upsert_votes(spark, newer, path).collect()}
    assert merged == {1: 4, 2: 9}
    # Observed at the same time as the stored state, but ingested later: lower counts win too.
    tie = spark.createDataFrame([(1, 1, 2, dt.datetime(2015, 1, 1), "snapshot", dt.datetime(2015, 1, 3), 1)], vote_table.VOTE_SCHEMA)
    merged = {r["review_id"]: r["total_votes"] for r in vote_table.upsert_votes(spark, tie, path).collect()}
    assert merged == {1: 2, 2: 9}


def test_a_backlog_of_files_is_read_in_one_batch(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2015, 1, 1)
    src, table, cp = (os.path.join(scratch, p) for p in ("src", "t", "cp"))
    for k in range(3):
        row = (k, 7, t0 + k * dt.timedelta(days=1), k, 9, t0, "crawler")  # made up for the test
        spark.createDataFrame([row], vote_streams.SNAPSHOT_SCHEMA).write.parquet(os.path.join(src, f"c{k}"))
    vote_streams.start_latest_votes(spark, os.path.join(src, "c*"), table, cp).awaitTermination()
    assert [d for d in os.listdir(table) if d.startswith("batch=")] == ["batch=0"]
    assert [r["helpful_votes"] for r in vote_streams.read_latest_votes(spark, table).collect()] == [2]
