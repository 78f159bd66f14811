"""Phrase mining, fill-in-middle arrangements and toxicity scores against plain versions, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plaudit.llm import fill_in_middle, phrases, queries, toxicity_model

SCHEMA = "doc_id long, text string, lang string, id string, row string, form string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple]:
    """Texts of every kind: null, empty, blank, repeated, with marks, with a ring of words and with a passage of 60 words."""
    rng = random.Random(11)
    words = ["the", "of", "River", "stone", "Éclair", "winter", "😀", "garden", "a", "moss x", "ÉCLAIR", "It's"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", ". ", ", ", "\n", "  "]) for _ in range(n))
    passage = " ".join(f"w{k}" for k in range(60))
    texts = [None, "", " \n\t ", "one", " lead", "trail ", "a <P> b", "<S>", text(5000), passage, passage + ". and more"]
    texts += [text(rng.randint(1, 300)) for _ in range(60)] + ["round and " * 30, "again again again again"]
    rows = [(i, t, ["en", "de", None][i % 3], "x", None, "y") for i, t in enumerate(texts)]
    return rows + [(100 + k, passage, "en", "x", None, "y") for k in range(12)] + [rows[20]]  # the last row is repeated


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """A data folder of the made-up texts; every third one is labelled."""
    path = str(tmp_path_factory.mktemp("tables"))
    docs.dropDuplicates(["doc_id"]).write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id % 3 = 0").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic")).write.parquet(
        f"{path}/labels.parquet")
    return path


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    count, total = Counter(), Counter()
    for _, t, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (t or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for n in (1, 2, 3):
                for k in range(len(w) - n + 1):
                    count[lang or "und", tuple(w[k : k + n])] += 1
    found = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    out = defaultdict(list)
    for (lang, p), a in found.items():
        longer = [b for (other, q), b in found.items() if other == lang and len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))]
        if all(100 * b < 50 * a for b in longer):
            cuts = [(1_000_000 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]], total[lang]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, best in out.items() for i, (s, a, p, l, r, n) in enumerate(sorted(best)[:most]))


@pytest.mark.parametrize("least, most", [(10, 2000), (2, 7), (1, 50)])
def test_phrases_match_plain_counts(docs, least, most):
    found = phrases.collocations(docs, least=least, most=most).drop("passage_words")
    assert sorted(map(tuple, found.collect())) == plain_collocations(made_up_texts(), least, most)


def test_counts_are_exact_when_rare_words_pass_the_filter(docs, monkeypatch):
    import numpy as np

    monkeypatch.setattr(phrases, "frequent_words", lambda rows, least: np.full((1 << phrases.FILTER_BITS) // 8, 255, dtype=np.uint8))
    assert sorted(map(tuple, phrases.collocations(docs).drop("passage_words").collect())) == plain_collocations(made_up_texts(), 10, 2000)


def test_edges_end_at_rare_pairs(spark):
    # Frequent words in random order, made up for the test: no two of them are neighbours ten times.
    rng = random.Random(5)
    rows = spark.createDataFrame([("en", " ".join(rng.choices([f"w{k}" for k in range(60)], k=3000)))], "lang string, text string")
    bitmap = phrases.frequent_words(rows, 10)
    edges = rows.mapInArrow(phrases._count_edges(lambda: bitmap, 3), "lang string, phrase string, last string, n long")
    assert edges.count() < 70 and edges.agg(F.sum("n")).first()[0] == 3000


def test_edges_end_at_rare_triples(spark):
    # Frequent pairs in random order, made up for the test: every pair of neighbours is frequent, no three words in a row are.
    rng = random.Random(7)
    words = rng.choices([f"w{k}" for k in range(12)], k=3000)
    rows = spark.createDataFrame([("en", " ".join(words))], "lang string, text string")
    pairs, triples = Counter(zip(words, words[1:])), Counter(zip(words, words[1:], words[2:]))
    assert min(pairs.values()) >= 8 and max(triples.values()) < 12
    bitmap = phrases.frequent_words(rows, 12)
    edges = rows.mapInArrow(phrases._count_edges(lambda: bitmap, 3), "lang string, phrase string, last string, n long")
    assert edges.count() <= len(pairs) + 12 and edges.agg(F.sum("n")).first()[0] == 3000


@pytest.mark.parametrize("longest", [2, 4])
def test_phrases_of_other_lengths_are_counted_exactly(docs, longest):
    expected = Counter()
    for _, t, lang, *_ in made_up_texts():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (t or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            expected.update((lang or "und", " ".join(w[k : k + n])) for n in range(1, longest + 1) for k in range(len(w) - n + 1))
    found = phrases.phrase_counts(docs, longest=longest).where("phrase != ''").collect()
    assert {(r["lang"], r["phrase"]): r["n"] for r in found} == {key: n for key, n in expected.items() if n >= 10}


def test_passages_are_compacted(docs, spark):
    passage = {r["phrase"]: r["passage_words"] for r in phrases.collocations(docs).where("lang = 'en'").collect()}
    assert passage["w0 w1 w2"] == passage["w57 w58 w59"] == 60
    edges = ["a b c", "b c d", "c d e", "c d f", "x y x", "y x y", "z z z"]
    lengths = phrases.unbranched_paths(spark.createDataFrame([("en", e) for e in edges], "lang string, phrase string"))
    assert {r["phrase"]: r["passage_words"] for r in lengths.collect()} == {
        "a b c": 4, "b c d": 4, "c d e": 3, "c d f": 3, "x y x": 3, "y x y": 3, "z z z": 3}


def test_no_phrases_without_rows(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("text is null")).count() == 0


def test_middles_match_a_plain_rearrangement(spark, folder):
    found = {r["doc_id"]: r for r in queries.middle_arrangements(spark, folder).collect()}
    texts = {r[0]: r[1] or "" for r in made_up_texts()}
    assert found.keys() == texts.keys() and {r["form"] for r in found.values()} == {"plain", "psm", "spm"}
    for i, t in texts.items():
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", t)
        h = [int(sha256(f"42:{i}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
        if not t or any(m in t for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            form, output, sizes = "plain", t, (None, None)
        else:
            form = "spm" if h[3] % 100 < 80 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            sizes = len(prefix), len(middle)
        digest = lambda x: sha256(x.encode()).hexdigest()
        assert tuple(found[i]) == (i, len(tokens), form, *sizes, digest(output), digest(t))


def test_pieces_describe_the_output(docs):
    made = fill_in_middle.rearrange(docs, percent=100)
    back = fill_in_middle.original_order(F.col("output"), F.col("form"))
    text = F.coalesce("text", F.lit(""))
    wrong = (fill_in_middle.render(F.col("output"), back) != text) | (F.sha2("output", 256) != fill_in_middle.digest(F.col("text"), F.col("pieces")))
    assert made.count() == docs.count() and made.where(wrong).count() == 0
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def made_up_comments(n: int) -> list[tuple]:
    """Comments of common words, half of them with made-up insults; word endings vary, so that only parts of words repeat."""
    rng = random.Random(3)
    words = ["river", "stone", "winter", "garden", "light", "house", "green", "paper", "window", "table"]
    rows = []
    for i in range(n):
        text = [rng.choice(words) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(5, 200))]
        for _ in range(1 + len(text) // 20 if i % 2 else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["grobnik", "snurfel"]) + rng.choice(["", "o", "arg", "ish"]))
        rows.append((" ".join(text), i % 2))
    return rows


def test_toxic_texts_are_told_apart(spark):
    rows = made_up_comments(400)
    model = toxicity_model.fit(spark.createDataFrame(rows[:300] + [(None, 0), ("", 0), ("river", None), ("stone", 7)], "text string, label int"))
    unseen = spark.createDataFrame(rows[300:] + [(None, 0), ("", 0), ("garden " * 300_000, 0)], "text string, label int")
    scored = unseen.select("text", "label", toxicity_model.score(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.5) == r["label"] for r in scored) >= len(scored) - 2
    assert scored[-3]["score"] == scored[-2]["score"] < 0.5


def test_features_do_not_depend_on_block_size(monkeypatch):
    text = "Some  TEXT with\nwords 😀 " * 20
    whole = Counter(x for part in toxicity_model.ngram_features(text) for x in part.tolist())
    letters = f" {' '.join(text.lower().split())} "
    assert sum(whole.values()) == sum(len(letters) - n + 1 for n in range(toxicity_model.SHORTEST, toxicity_model.LONGEST + 1))
    monkeypatch.setattr(toxicity_model, "_BLOCK", 17)
    assert Counter(x for part in toxicity_model.ngram_features(text) for x in part.tolist()) == whole


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_one_kind_of_label_decides(spark, labels, expected):
    model = toxicity_model.fit(spark.createDataFrame([("some text", x) for x in labels], "text string, label int"))
    assert spark.createDataFrame([("any",)], "text string").select(toxicity_model.score(model, F.col("text"))).first()[0] == expected


def test_queries_return_their_columns(spark, folder):
    assert dict(queries.toxicity_scores(spark, folder).dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    assert queries.middle_arrangements(spark, folder).dtypes == [
        ("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
        ("output_sha256", "string"), ("restored_sha256", "string")]
    assert queries.collocations(spark, folder).dtypes == [
        ("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *[(c, "bigint") for c in ("a", "l", "r", "n", "score", "passage_words")]]
