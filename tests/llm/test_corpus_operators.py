"""The corpus operators against plain versions of the same rules, over small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.llm import (
    decontaminate, html_text, language_model, licenses, mixing, packing, personal_data, quality_model, quality_rules, sharding,
    simhash,
)
from plaudit.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string, _id string"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Texts of every kind: null, empty, copies, near copies, repeats and a long one."""
    rng = random.Random(seed)
    words = ["the", "of", "and", "river", "stone", "Éclair", "winter", "to", "garden", "light", "was", "in", "a", "moss"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ".", ","]) for _ in range(n))
    texts = [None, "", " \n ", "one", "two words", text(80), text(400), text(9000), "\n".join([text(5)] * 30)]
    texts += [text(rng.randint(40, 120)) for _ in range(30)]
    base = text(300)
    texts += [base, base, base + " moss", "x " + base, base.upper()]
    return [(i, t, "r", None) for i, t in enumerate(texts)] + [(5, texts[5], "r", None)]  # the last row is repeated


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).cache()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in made_up_texts()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_plain_counts(docs, texts, nothing):
    for r in quality_rules.judge(docs).collect():
        t, m = texts[r["doc_id"]], r["measures"]
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (m["n_words"], m["n_repeat_words"], m["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.keep_good(nothing).count() == 0


def test_benchmark_hits_match_a_plain_search(spark, docs, texts, nothing):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    passage = " ".join(words_of(texts[6])[100:115])
    items = [(1, passage), (2, "two, WORDS"), (3, None), (4, "..."), (5, passage)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for i, t in items:
        w = words_of((t or "").translate(lower))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    for r in decontaminate.find_hits(docs, bench).collect():
        w, hit, found = words_of(texts[r["id"]].translate(lower)), set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if k + n <= len(w) and tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        assert (r["n_words"], r["hit_words"], set(r["items"])) == (len(w), sorted(hit), found)
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == set(texts) - {4, 6}
    cut = decontaminate.cut_hits(docs, bench)
    assert cut.count() == docs.count() and decontaminate.drop_contaminated(cut, bench).count() == docs.count()
    none = bench.limit(0)
    assert decontaminate.drop_contaminated(docs, none).count() == docs.count()
    assert decontaminate.find_hits(nothing, bench).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, texts, nothing):
    groups = {r["id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: simhash.text_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: r["component_id"] for i, r in groups.items()} == root
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.keep_one_per_group(nothing).count() == 0


def test_sharded_rows_are_numbered_where_they_lie(docs):
    key = sharding.sort_key(F.col("text"), F.col("doc_id"))
    placed = sharding.shard_by_bytes(docs, 3, F.octet_length(F.coalesce("text", F.lit(""))) + 1, key)
    assert "hashpartitioning(part" not in placed._jdf.queryExecution().executedPlan().toString()  # no second exchange of the rows
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_that_share_an_id_stay_apart(spark, texts):
    rows = [(1, texts[5], "r", None), (2, texts[5], "r", None), (1, texts[6], "r", None), (3, texts[6], "r", None),
            (None, texts[7], "r", None), (None, texts[7] + " moss", "r", None)]
    kept = [r["text"] for r in simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == 3 and {texts[5], texts[6]} < set(kept)


def test_crowded_fingerprints_keep_every_link(spark):
    rng = random.Random(3)
    values = {sum(1 << b for b in range(40) if rng.random() < 0.05) for _ in range(400)}  # many within a few bits
    links = simhash.links_between(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in links)
    root = dict.fromkeys(values)
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for r in links:
        root[max(find(r["a"]), find(r["b"]))] = min(find(r["a"]), find(r["b"]))
    assert all(find(a) == find(b) for a in values for b in values if (a ^ b).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(1000, i) for i in range(1001, 1200)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(101)} | {i: 1000 for i in range(1000, 1200)}


def test_shards_are_even_and_places_gapless(docs, nothing):
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    placed = sharding.shard_by_bytes(docs, 3, size, sharding.sort_key(F.col("text"), F.col("doc_id"))).collect()
    assert len(placed) == docs.count()
    for s in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(nothing, 3, size, sharding.sort_key(F.col("text"), F.col("doc_id"))).count() == 0


def test_packing_keeps_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs, length=256).collect()
    parts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        parts[p["id"]][p["start"]] = np.frombuffer(p["ids"], dtype="<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, t in texts.items():
        if i != 5:  # repeated
            joined = [x for _, ids in sorted(parts[i].items()) for x in ids]
            assert joined == [*coder.encode(t, add_special_tokens=False).ids, 2]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert packing.pack(nothing).count() == 0


def test_chosen_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        ends = sorted(rng.sample(range(1, 40), 9))
        if max(b - a for a, b in zip([0, *ends], ends)) > 12:
            continue
        costs = [rng.choice([0, 3, 9]) for _ in ends]
        best = {0: 0}
        for j, e in enumerate(ends):
            best[e] = min(best[a] + 12 - (e - a) + costs[j] for a in best if e - a <= 12)
        cuts = packing.choose_cuts(ends, costs, 12)
        spent = sum(12 - (b - a) + costs[ends.index(b)] for a, b in zip([0, *cuts], cuts))
        assert spent == best[ends[-1]]


def test_language_model_counts_and_beats_chance(docs, texts, nothing):
    held_out = F.col("doc_id") % 5 == 0
    rows = {r["id"]: r for r in language_model.score_texts(docs, held_out).collect()}
    words = {i: [*t.encode().lower().split(), b"\n"] for i, t in texts.items()}
    trained = Counter(w for i, *_ in made_up_texts() if i % 5 for w in words[i])
    for i, r in rows.items():
        n = trained.total()
        expected = sum(np.log10((trained[w] + 1) / (n + len(trained) + 1)) for w in words[i])
        assert (r["n_tokens"], r["train_tokens"], r["n_known"]) == (len(words[i]), n, sum(trained[w] > 0 for w in words[i]))
        assert r["word_score"] == pytest.approx(expected)
    assert rows[40]["bits_per_byte"] < 3 < 8
    assert language_model.score_texts(nothing, held_out).count() == 0


def test_language_model_keeps_every_context_apart():
    # Random bytes, made up for the test: nearly every place has a context of its own.
    text = np.random.default_rng(3).integers(97, 123, 1_500_000).astype(np.uint8)
    code = mixing.bit_code(np.bincount(text, minlength=256))
    keys = mixing.keys_of(code, text, np.array([0]))
    raw = b"\0" * 5 + text.tobytes()
    for k, order in enumerate(mixing.ORDERS):
        seen = Counter(raw[i + 5 - order : i + 6] for i in range(len(text)))
        found, n = np.unique(keys[k], return_counts=True)
        assert len(found) == len(seen) and sorted(n) == sorted(seen.values())


def test_decisions_are_counted_by_context():
    texts = [b"moss and stone and moss\n", b"stones\n"]
    text = np.frombuffer(b"".join(texts), dtype=np.uint8)
    code = mixing.bit_code(np.bincount(text, minlength=256))
    keys, n = np.unique(mixing.keys_of(code, text, np.array([0, len(texts[0])])), return_counts=True)
    path = lambda key: [(int(key) >> 8, int(x)) for r in [int(key) & 255] for x in code.node[code.start[r] : code.start[r] + code.length[r]]]
    seen = Counter()
    for key, times in zip(keys, n):
        for node in path(key):
            seen[node] += int(times)
    expected = [x for key, times in zip(keys, n) for x in [*(seen[node] for node in path(key)), times]]
    assert mixing.path_counts(code, keys, n).tolist() == expected


def test_mixing_weights_are_learned_and_move_within_short_texts(monkeypatch):
    # Random bytes and opinions, made up for the test: the first predictor is right, the others guess.
    rng = np.random.default_rng(4)
    text = rng.integers(97, 123, 30_000).astype(np.uint8)
    code = mixing.bit_code(np.bincount(text, minlength=256))
    rank = code.rank[text]
    n = code.length[rank]
    bit = code.bit[mixing.places(code.start[rank], n)]
    right = (2.0 * bit - 1) * rng.uniform(0.5, 2, len(bit))
    odds = np.concatenate([right, *rng.normal(0, 2, (2, len(bit)))]).astype(np.float16)
    begins = np.cumsum(n) - n + len(bit) * np.arange(3)[:, None]
    start = mixing.merged_weights(np.zeros((mixing.SETS, 3, 4)))
    learned = mixing.merged_weights(2 * mixing.fit_weights(code, odds, begins, text))
    assert learned[7, 0] > 1 > 0.1 > abs(learned[7, 1:]).max()
    starts = np.arange(0, len(text), 300)
    cost = lambda weights: mixing.cost_in_bits(code, odds, begins, text, starts, weights).sum()
    assert cost(learned) < cost(start)
    moved = cost(start)
    monkeypatch.setattr(mixing, "RATE", 0.0)
    assert moved < 0.9 * cost(start)


# Numbers and addresses here are made up for the test.
def test_personal_data_is_found_and_masked(spark, nothing):
    rows = [(1, "Write to jo.lee@mail7.example.com, or +1 (555) 010-2030.", "r", None), (2, None, "r", None), (3, "", "r", None),
            (4, "Host 10.0.0.256 is none, 10.0.0.25 is. Card 4111 1111 1111 1111!", "r", None), (5, "Version 2.0 of 2020", "r", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(df).collect()}
    assert masked == {1: "Write to [email], or [phone].", 2: None, 3: "", 5: "Version 2.0 of 2020",
                      4: "Host 10.0.0.256 is none, [ip] is. Card [card]!"}
    assert personal_data.redact(nothing).count() == 0
    chars, tags = personal_data.labelled_windows(400, seed=99)
    assert (personal_data.trained_tagger().decode(chars) == tags).mean() > 0.95


def test_quality_model_separates_held_out_junk():
    rng = random.Random(2)
    good = lambda: quality_model.measures(" ".join(rng.choice(["the", "of", "moss", "river", "a", "stone"]) + str(rng.choice(["", "."])) for _ in range(80)))
    junk = lambda: quality_model.measures(" ".join(rng.choice(["BUY", "NOW"]) + "!!" for _ in range(80)))
    unlabelled = np.array([good() if rng.random() < 0.8 else junk() for _ in range(500)])
    model = quality_model.fit(np.array([good() for _ in range(200)]), unlabelled, 0.8)
    assert model.scores(np.array([good() for _ in range(50)])).min() > 0.7 > model.scores(np.array([junk() for _ in range(50)])).max()


def test_main_text_leaves_the_frame_out():
    page = """<html><head><title>T</title></head><body><header><a href=x>Home</a> The site</header><nav>Menu</nav>
    <div class="cookie-notice">This site uses cookies to make the visit better for all of you and the rest</div>
    <div id=content><h1>Moss &amp; stone</h1><p>This is the long text of the article, and it is on the main part of the page.
    <p>Short.<script>var a = "</p>";</script><p>And this is the second long text of the article that all of the readers came for</div>
    <div class="comments"><p>That was the best article of all and it was fun to read</div><footer>c</footer>"""
    assert html_text.main_text(page).split("\n") == [
        "Moss & stone", "This is the long text of the article, and it is on the main part of the page.", "Short.",
        "And this is the second long text of the article that all of the readers came for"]
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("page", [
    '<body><div class="content-sidebar-wrap"><div>{0}{0}{0}</div></div><div class="sidebar">{1}</div>',
    '<body><div class="has-sidebar"><article>{0}{0}{0}</article></div><div class="comments">{1}</div>',
    '<body><div class="has-sidebar">{0}{0}{0}</div><div class="related"><article>{1}</article></div>',
    '<form action="/page"><div>{0}{0}{0}</div></form><aside>{1}</aside>',
    "<html><head><title>T</title><meta charset=utf-8><body>{0}{0}{0}<nav>{1}</nav>",
    '<body><svg class="x"/>{0}<script src="a.js" />{0}<div class="menu"/>{0}<footer>{1}</footer>',
])
def test_main_text_keeps_articles_in_odd_frames(page):
    text, other = "This is the long text of the article, and it is on the main part of the page.", "All of the other news of the day"
    assert html_text.main_text(page.format(f"<p>{text}</p>", f"<p>{other}</p>")) == "\n".join([text] * 3)


def test_licences_in_other_spellings(spark, nothing):
    name, text = licenses.KNOWN_TEXTS[0]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + text.upper().replace(" ", "  "), "r", None), (2, "Hello\nReleased under the MIT licence\nBye", "r", None),
            (3, None, "r", None), (4, text[:-20], "r", None)]
    found = {r["id"]: (r["whole_license"], r["line_licenses"]) for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (name, []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert licenses.scan(nothing).count() == 0


def test_full_licence_texts_are_found(spark):
    full = dict(reversed(licenses.full_texts()))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"} <= set(full)
    rows = [(name, "\n".join(text.split("\n\n"))) for name, text in licenses.full_texts()]
    other = full["BSD-3-Clause"].replace("the University", "Moss Ltd.").replace("THE REGENTS AND CONTRIBUTORS", "THE COPYRIGHT HOLDERS").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    rows += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Moss Ltd.\nAll rights reserved.\n\n" + other),
             ("GPL-2.0", full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"))]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(set(rows)) and all(r["whole_license"] == r["id"] for r in found)
