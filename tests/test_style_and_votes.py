"""Style counts, tokens, vote unpacking and labels on hand-worked and generated texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from plaudit.functions import style, text, votes
from plaudit.operators import reviews as R

TEXT_CASES = [
    # text, sentences, words, exclamations, capitals, shouted words, tokens
    ("", 1, 1, 0, 0, 0, []),
    ("Great book. I LOVED it!", 3, 5, 1, 7, 1, ["great", "book", "i", "loved", "it"]),
    ("WOW this is SO GOOD", 1, 5, 0, 9, 2, ["wow", "this", "is", "so", "good"]),
    ("Wait... what?!", 6, 2, 1, 1, 0, ["wait", "what"]),
    ("two  spaces ", 1, 4, 0, 0, 0, ["two", "spaces"]),
    ("one\nTWO\tthree", 1, 1, 0, 3, 1, ["one", "two", "three"]),
    ("my DVDs cost 3.50", 2, 4, 0, 3, 1, ["my", "dvds", "cost", "3", "50"]),
    ("Don't buy the café_x", 1, 4, 0, 1, 0, ["don", "t", "buy", "the", "caf", "_x"]),
    ("a\u00a0OK", 1, 1, 0, 2, 1, ["a", "ok"]),
    (None, 1, 1, 0, 0, 0, []),
]


def _style_rows(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cols = style.style_count_columns(F.col("t"))
    out = df.select("i", *[c.alias(n) for n, c in cols.items()], text.tokenize(F.col("t")).alias("tokens"))
    return {r["i"]: r for r in out.collect()}


def test_hand_worked_style_counts_and_tokens(spark):
    rows = _style_rows(spark, [c[0] for c in TEXT_CASES])
    for i, (t, s, w, p, c, u, toks) in enumerate(TEXT_CASES):
        r = rows[i]
        assert (r["sentence_cnt"], r["word_cnt"], r["punctuation_cnt"], r["capital_cnt"], r["upper_word_cnt"]) == (
            s, w, p, c, u), t
        assert r["tokens"] == toks, t


def _python_counts(t: str):
    """Plain-Python statement of the style rules, used as the property oracle.

    Python's ``\\s`` on text is the Unicode white-space set the shouted-word rule uses.
    """
    return (
        sum(ch in ".?!" for ch in t) + 1,
        t.count(" ") + 1,
        t.count("!"),
        sum("A" <= ch <= "Z" for ch in t),
        len(re.findall(r"\s[A-Z]{2,}", t)),
    )


def test_style_counts_match_plain_python_on_generated_texts(spark):
    rng = random.Random(7)
    alphabet = list("abcXYZ .!?'\t\n\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u3000\u200b") + [
        "\u00e9", "\U0001F600", "AB", "WOW", "&quot;"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    rows = _style_rows(spark, texts)
    for i, t in enumerate(texts):
        r = rows[i]
        got = (r["sentence_cnt"], r["word_cnt"], r["punctuation_cnt"], r["capital_cnt"], r["upper_word_cnt"])
        assert got == _python_counts(t), repr(t)
        assert r["tokens"] == re.findall(r"[a-z0-9_]+", t.lower()), repr(t)


def test_tokens_ignore_ascii_case(spark):
    rows = _style_rows(spark, ["Hello World FOO_bar 12", "hello world foo_BAR 12"])
    assert rows[0]["tokens"] == rows[1]["tokens"]


VOTE_CASES = [
    # votes, kept, helpfulness, label
    ([17, 20], True, 0.85, 1),
    ([16, 20], True, 0.8, 0),
    ([10, 10], True, 1.0, 1),
    ([0, 10], True, 0.0, 0),
    ([12, 10], True, 1.2, 1),
    ([9, 9], False, None, None),
    ([0, 0], False, None, None),
    ([5], False, None, None),
    (None, False, None, None),
    ([None, 30], True, 0.0, 0),
]


def _raw_reviews(spark, vote_lists, ratings=None, texts=None):
    rows = []
    for i, v in enumerate(vote_lists):
        rating = ratings[i] if ratings else 4.0
        t = texts[i] if texts else "text"
        rows.append((i, "U1", "x1", "n", v, t, rating, "s", 1300000000, "03 13, 2011", "books"))
    schema = ("review_id bigint, reviewer_id string, item_id string, reviewer_name string, votes array<bigint>, "
              "review_text string, overall double, summary string, unix_review_time bigint, review_time string, "
              "category string")
    return spark.createDataFrame(rows, schema)


def test_votes_keep_and_label(spark):
    raw = _raw_reviews(spark, [c[0] for c in VOTE_CASES])
    kept = {r["review_id"]: r for r in R.labeled_reviews(raw).collect()}
    for i, (v, keep, share, label) in enumerate(VOTE_CASES):
        assert (i in kept) == keep, v
        if keep:
            assert kept[i]["helpfulness"] == pytest.approx(share)
            assert kept[i]["label"] == label


def test_vote_helpfulness_missing_parts(spark):
    raw = _raw_reviews(spark, [[17, 20], [0, 0], [5], None, [3, 4, 99]])
    got = {r["review_id"]: (r["helpful_votes"], r["total_votes"], r["helpfulness"])
           for r in R.vote_helpfulness(raw).collect()}
    assert got[0] == (17, 20, pytest.approx(0.85))
    assert got[1] == (0, 0, 0.0)
    assert got[2] == (5, None, 0.0)
    assert got[3] == (None, None, 0.0)
    assert got[4] == (3, 4, 0.75)


def test_repeated_rows_count_once(spark):
    raw = _raw_reviews(spark, [[17, 20], [1, 20]])
    doubled = raw.unionByName(raw.where("review_id = 0"))
    out = {r["label"]: r["reviews"] for r in R.style_by_label(doubled).collect()}
    assert out == {1: 1, 0: 1}


def test_rating_flag(spark):
    df = spark.createDataFrame([(3.9,), (4.0,), (5.0,), (None,)], "r double")
    assert [r[0] for r in df.select(votes.rating_flag(F.col("r"))).collect()] == [0, 1, 1, 0]


def test_null_text_is_empty_text(spark):
    raw = _raw_reviews(spark, [[10, 10], [10, 10]], texts=[None, ""])
    ratios = {r["review_id"]: tuple(r[1:]) for r in R.style_ratio_table(raw).collect()}
    assert ratios[0] == ratios[1] == (1.0, 0.0, 0.0, 0.0)


def test_bigrams(spark):
    df = spark.createDataFrame([([],), (["x"],), (["x", "y", "z"],)], "t array<string>")
    assert [r[0] for r in df.select(text.bigrams(F.col("t"))).collect()] == [[], [], ["x y", "y z"]]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "book", "a", "book", "to", "an"],)], "t array<string>")
    assert df.select(text.remove_stop_words(F.col("t"))).first()[0] == ["book", "book", "an"]
