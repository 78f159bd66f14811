"""Phrases whose words occur together more often than apart, mined from a weighted de Bruijn graph.

A text is split into pieces at punctuation and line ends.  Every word starts one
edge: the ``longest`` words from it on, which lead from the node of all but the
last to the node of all but the first.  Near the end of a piece an edge is
shorter.  Equal edges are summed once over the whole corpus.  The count of every
shorter phrase then follows from the graph: the flow out of its node, corrected
by the pieces that end there, so no shorter phrase is ever counted in the texts.

Most edges are unique.  Words in a row that are found less often than the least
count cannot be part of a phrase, so an edge is cut off where its first words become
rare, and equal remainders are summed.  Which runs of words are rare is looked up in a
bitmap of ``2 ** FILTER_BITS`` bits, made from counts of their hashes.  A rare run that
shares its bit with a frequent one passes as frequent; that costs some space and changes
no count.

Heavy edges that follow each other without a branch are compacted into one path:
a passage that repeats as a whole.  Phrases tell how long the passage around them is.

Defined results: null and empty texts have no words.  A null language is ``und``.
Repeated rows count each for themselves.  An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.common import pack_numbers, unpack_numbers
from plaudit.session import materialize

LEAST_COUNT = 10
LONGEST = 3
PHRASES_PER_LANGUAGE = 2000
FILTER_BITS = 28
KEY_BITS = 34  # of a hash, for counting: more than in the bitmap, so that many rare runs do not pass for a frequent one
RUN = 3  # words in a row, at most, that are looked up in the bitmap
SHARE_BITS = 10  # the first bits of a key tell the part in which it is counted
RARE = "\t"  # stands for an edge that begins with a rare word; no word holds a tab
_CHUNK_CHARS = 2_000_000
_BATCH_ROWS = 500_000
_EDGE_SHARES = 512
_KEYS_AT_ONCE = 4_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


def _words(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Every word of ``texts`` as a code, the word of each code, and the piece that each lies in."""
    raw = np.frombuffer("\n".join(texts).encode("utf-8", "replace"), dtype=np.uint8)
    kind = _KIND[raw]
    inside = kind == _WORD
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = turns[::2], turns[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    letters = _LOWER[raw[inside]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.cumsum(kind == _BREAK)[starts]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[str]]]:
    """The texts of one language at a time, about ``_CHUNK_CHARS`` characters together."""
    for batch in batches:
        for lang, texts in batch.groupby("lang", sort=False)["text"]:
            part = (texts.str.len().cumsum() // _CHUNK_CHARS).to_numpy()
            for _, some in texts.groupby(part):
                yield lang, some.tolist()


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    names = np.array([f"{lang} {w}" for w in words.to_pylist()], dtype=object)
    return pd.util.hash_array(names, categorize=False)


def _run_hashes(hashes: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``RUN`` words in a row: a hash of those from each word on, and whether they lie in one piece."""
    runs = hashes
    yield runs, np.ones(len(runs), dtype=bool)
    for k in range(1, RUN):
        runs = runs[: len(hashes) - k] * _ODD + hashes[k:]
        yield runs, pieces[k:] == pieces[: len(runs)]


def _count_runs(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the keys of all runs of words, many to a row: sorted, as differences, and compressed."""

    def listed(keys: np.ndarray) -> pa.RecordBatch:
        keys, n = np.unique(keys, return_counts=True)
        share = keys >> np.uint64(KEY_BITS - SHARE_BITS)
        begin = np.flatnonzero(np.append(True, share[1:] != share[:-1]))
        parts = [(pack_numbers(np.diff(k, prepend=k[:1])), pack_numbers(m)) for k, m in zip(
            np.split(keys, begin[1:]), np.split(np.minimum(n, least), begin[1:]))]
        return pa.RecordBatch.from_pydict({
            "share": pa.array(share[begin].astype(np.int32)), "first": pa.array(keys[begin].astype(np.int64)),
            "size": pa.array(np.diff(np.append(begin, len(keys)))),
            "keys": pa.array([k for k, _ in parts], pa.binary()), "n": pa.array([m for _, m in parts], pa.binary()),
        })

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for lang, texts in _chunks(b.to_pandas() for b in batches):
            codes, names, pieces = _words(texts)
            runs = _run_hashes(_hashes(lang, names)[codes], pieces)
            held += [h[whole] >> np.uint64(64 - KEY_BITS) for h, whole in runs]
            if sum(map(len, held)) >= _KEYS_AT_ONCE:
                yield listed(np.concatenate(held))
                held = []
        if any(map(len, held)):
            yield listed(np.concatenate(held))

    return counted


def frequent_words(rows: DataFrame, least: int) -> np.ndarray:
    """A bitmap that holds all runs of up to ``RUN`` words found ``least`` times or more in their language, and few others."""
    width = 1 << (FILTER_BITS - SHARE_BITS)

    def add_up(part: pa.Table) -> pa.Table:
        sizes = part["size"].to_pylist()
        keys = [np.cumsum(unpack_numbers(k, m)) + first for k, m, first in zip(part["keys"].to_pylist(), sizes, part["first"].to_pylist())]
        keys, n = np.concatenate(keys), np.concatenate([unpack_numbers(x, m) for x, m in zip(part["n"].to_pylist(), sizes)])
        order = np.argsort(keys)
        keys = keys[order]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        found = keys[begin[np.add.reduceat(n[order], begin) >= least]]
        bits = np.zeros(width, dtype=bool)
        bits[(found >> (KEY_BITS - FILTER_BITS)) % width] = True
        return pa.table({"share": part["share"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    counts = rows.mapInArrow(_count_runs(least), "share int, first long, size long, keys binary, n binary")
    bitmap = np.zeros((1 << SHARE_BITS, width // 8), dtype=np.uint8)
    for share, bits in counts.groupBy("share").applyInArrow(add_up, "share int, bits binary").collect():  # 32 MB at most
        bitmap[share] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def _count_edges(frequent: Callable[[], np.ndarray],
                 longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = frequent()

        def known(hashes: np.ndarray) -> np.ndarray:
            at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            return (bitmap[at >> 3] >> (at & 7) & 1).astype(bool)

        for lang, texts in _chunks(b.to_pandas() for b in batches):
            codes, names, pieces = _words(texts)
            if not len(codes):
                continue
            end, rare = len(names), len(names) + 1
            codes = codes.astype(np.int32)
            columns, open_ = [], np.ones(len(codes), dtype=bool)
            edge = np.zeros(len(codes), dtype=np.int64)
            passes = [known(runs) for runs, _ in _run_hashes(_hashes(lang, names)[codes], pieces)]
            for k in range(longest):
                following = np.full(len(codes), end, dtype=np.int32)
                same = pieces[k:] == pieces[: max(len(pieces) - k, 0)]
                # The run of words that ends here; in a long edge it begins after the edge does.
                size = min(k + 1, RUN)
                following[: len(same)][same] = np.where(passes[size - 1][k + 1 - size :], codes[k:], end if k else rare)[same]
                following[~open_] = end
                open_ = open_ & (following < end)
                columns.append(following)
                edge = pd.factorize(edge)[0] * np.int64(len(names) + 2) + following
            # In order, the edges of a node are neighbours, so that their rows compress well.
            _, first, times = np.unique(edge, return_index=True, return_counts=True)
            # The end of an edge, at a rare run or the end of a piece, is a null, which joining leaves out.
            spelled = pa.concat_arrays([names, pa.array([None, RARE], type=names.type)])
            word = [spelled.take(pa.array(c[first])) for c in columns]
            node = pc.binary_join_element_wise(*word[:-1], pa.scalar(" ", names.type), null_handling="skip")
            counts = pa.array(times)
            for at in range(0, len(node), _BATCH_ROWS):
                part = [x[at : at + _BATCH_ROWS] for x in (node, word[-1], counts)]
                langs = pa.array([lang] * len(part[0]), pa.string())
                yield pa.RecordBatch.from_arrays([langs, part[0].cast(pa.string()), part[1].cast(pa.string()), part[2]],
                                                 names=["lang", "phrase", "last", "n"])

    return counted


def _pack_edges(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of one language and one share of the nodes in a row, compressed."""
    for batch in edges:
        share = (pd.util.hash_array(batch["phrase"].to_numpy(zero_copy_only=False), categorize=False) % _EDGE_SHARES).astype(np.int32)
        order = np.argsort(share, kind="stable")
        share, n = share[order], batch["n"].to_numpy()[order]
        phrase, last = (batch[c].take(pa.array(order)).cast(pa.large_string()) for c in ("phrase", "last"))
        # No word holds a line end.
        lines = pc.binary_join_element_wise(phrase, pc.fill_null(last, ""), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        cuts = np.append(np.flatnonzero(np.append(True, share[1:] != share[:-1])), len(share))
        places = np.frombuffer(lines.buffers()[1], dtype=np.int64)[cuts].tolist()
        text = lines.buffers()[2]
        yield pa.RecordBatch.from_pydict({
            "share": pa.array(share[cuts[:-1]]), "lang": batch["lang"][: len(cuts) - 1],
            "size": pa.array(np.diff(cuts)), "length": pa.array(np.diff(places)),
            "edges": pa.array([pa.compress(text[a:b], codec="zstd", asbytes=True) for a, b in zip(places, places[1:])], pa.binary()),
            "n": pa.array([pack_numbers(n[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        })


def _sum_edges(least: int) -> Callable[[pa.Table], pa.Table]:
    """Sums up the edges of a share: the count of every node, and of every edge found ``least`` times or more."""

    def summed(part: pa.Table) -> pa.Table:
        found = []
        for lang, size, length, edges, n in zip(*(part[c].to_pylist() for c in ("lang", "size", "length", "edges", "n"))):
            text = pa.decompress(edges, decompressed_size=length, codec="zstd", asbytes=True).decode()
            words = pc.split_pattern(pa.array([text], pa.large_string()), "\n").flatten()
            found.append(pa.table({"lang": pa.repeat(lang, size), "phrase": words.take(pa.array(np.arange(0, 2 * size, 2))),
                                   "last": words.take(pa.array(np.arange(1, 2 * size, 2))), "n": unpack_numbers(n, size)}))
        edges = pa.concat_tables(found).group_by(["lang", "phrase", "last"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "last", "n"])
        nodes = edges.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])
        heavy = edges.filter((pc.field("last") != "") & (pc.field("n") >= least))
        whole = pc.binary_join_element_wise(heavy["phrase"], heavy["last"], pa.scalar(" ", pa.large_string()))
        both = pa.concat_tables([nodes, pa.table({"lang": heavy["lang"], "phrase": whole, "n": heavy["n"]})])
        return both.set_column(1, "phrase", both["phrase"].cast(pa.string()))

    return summed


def _size(phrase: Column) -> Column:
    return F.when(phrase == "", 0).otherwise(F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                  longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of up to ``longest`` words found ``least`` times or more.

    The empty phrase counts all words of a language.
    """
    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_words(rows, least))
    count = _count_edges(lambda: bitmap.value, longest)
    edges = rows.mapInArrow(lambda batches: _pack_edges(count(batches)),
                            "share int, lang string, size long, length long, edges binary, n binary")
    # All edges of a node meet in one share, so that edges and the flow out of their node need a single exchange.
    counts = edges.groupBy("share").applyInArrow(_sum_edges(least), "lang string, phrase string, n long")
    for size in range(longest - 2, -1, -1):
        # All that flows out of a phrase's node begins with the phrase; what has no more words than it ends a piece there.
        words, phrase = _size(F.col("phrase")), F.col("phrase")
        stays = (words == size + 1) & (F.col("n") >= least) & ~phrase.contains(RARE) | (words > size + 1)
        begins = F.when(words <= size + 1, F.substring_index("phrase", " ", size) if size else F.lit(""))
        flows = counts.select("lang", "n", F.explode(F.array(F.when(stays, phrase), begins)).alias("phrase"))
        counts = flows.where("phrase is not null").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts


def unbranched_paths(edges: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, passage_words)``: how many words the unbranched path through each edge spells.

    ``edges`` holds distinct phrases of ``longest`` words.  Two are joined if
    the node between them has no other edge.  Each edge looks twice as far back
    in every round until it sees its path's first edge.  Edges on a closed ring
    never do; they stay alone.
    """
    ends = lambda node: edges.groupBy("lang", node.alias("node")).agg(F.count("*").alias("n"), F.first("phrase").alias("edge"))
    into = ends(F.substring_index("phrase", " ", 1 - longest)).where("n = 1")
    out = ends(F.substring_index("phrase", " ", longest - 1)).where("n = 1")
    links = into.select("lang", "node", F.col("edge").alias("before")).join(out.select("lang", "node", "edge"), ["lang", "node"])
    links = links.select("lang", F.col("edge").alias("phrase"), "before")
    paths = edges.select("lang", "phrase").join(links, ["lang", "phrase"], "left")
    paths = materialize(paths.select("lang", "phrase", F.coalesce("before", "phrase").alias("head"), F.col("before").isNull().alias("done")))
    waiting, before = paths.where("not done").count(), None
    while waiting and waiting != before:
        seen = paths.select("lang", F.col("phrase").alias("head"), F.col("head").alias("further"), F.col("done").alias("reached"))
        moved = paths.where("not done").join(seen, ["lang", "head"]).select("lang", "phrase", F.col("further").alias("head"), F.col("reached").alias("done"))
        paths = materialize(paths.where("done").union(moved))
        waiting, before = paths.where("not done").count(), waiting
    paths = paths.withColumn("head", F.when(F.col("done"), F.col("head")).otherwise(F.col("phrase")))
    lengths = paths.groupBy("lang", "head").agg((F.count("*") + longest - 1).alias("passage_words"))
    return paths.join(lengths, ["lang", "head"]).select("lang", "phrase", "passage_words")


def _whole(x: Column) -> Column:
    return x.cast("decimal(19,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                 longest: int = LONGEST, most: int = PHRASES_PER_LANGUAGE, inside_percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of each language, ranked.

    A phrase's score is a million times ``a * a / (l * r)``: its count squared
    over the counts of the two parts at its weakest cut.  Phrases that make up
    their place in a longer one are left out: those of which
    ``inside_percent`` or more occur inside it.  ``n`` counts the language's
    words, ``passage_words`` the words of the repeated passage around the phrase.
    """
    counts = materialize(phrase_counts(docs, text_col, lang_col, least, longest))
    sized = counts.withColumn("size", _size(F.col("phrase")))
    found = sized.where("size >= 2").withColumnRenamed("n", "a")
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = cuts.withColumns({"top": _whole(F.col("a")) * _whole(F.col("a")) * F.lit(1_000_000), "bottom": _whole(F.col("l")) * _whole(F.col("r"))})
    scored = exact.withColumn("score", F.expr("top div bottom"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    passages = unbranched_paths(found.where(F.col("size") == longest), longest)
    longer = found.where("size > 2 or size = %d" % longest).join(passages, ["lang", "phrase"], "left")
    words = F.split("phrase", " ")
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size")), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda at: F.array_join(F.slice(words, at, m), " ")))))
    inside = longer.select("lang", F.col("phrase").alias("whole"), "a", "passage_words", inner.alias("phrase"))
    own = F.col("whole") == F.col("phrase")
    inside = inside.groupBy("lang", "phrase").agg(F.max(F.when(~own, F.col("a"))).alias("inside"), F.max("passage_words").alias("passage_words"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("a")))

    # The best of each of many parts come first, so that no task ranks all phrases of a large language.
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    within = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    dealt = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    dealt = dealt.withColumn("rank", within("lang", "part")).where(F.col("rank") <= most)
    ranked = dealt.withColumn("rank", within("lang")).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").alias("score"), F.coalesce("passage_words", _size(F.col("phrase"))).cast("long").alias("passage_words"))
