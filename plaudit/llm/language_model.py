"""Scores texts with a context-mixing language model learned from the corpus.

1. Every training text adds its words and bytes to corpus-wide counts.
2. Texts are gathered in batches of a few megabytes.  Each batch lists which
   bytes follow which contexts in it, and how often.
3. These lists meet by context.  The counts of all training texts are added up
   there, and each batch gets back the counts of the contexts it holds.  So what
   is known grows with the training texts, and no two contexts share counts.
4. The mixing weights are fitted to every batch of training texts, with its own
   counts taken off, as a new text has none.  The fits are merged.
5. Every text is scored with the counts of its batch, from the merged weights on.

A word-count score is returned beside the model's, as a yardstick.  The counts
of frequent words are sent to the tasks, at most ``SENT_WORDS`` of them; the
other words' counts are joined.

A text is its words with A-Z in lower case, parted by one space, and an end.

Defined results: a null or empty text is its end alone.  Repeated rows are
scored each for itself.  Without training texts every bit costs one bit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import mixing
from plaudit.llm.common import pack_numbers, unpack_numbers
from plaudit.session import materialize

SENT_WORDS = 500_000
_END = b"\n"
_CHUNK = 1 << 18  # bytes of text handled at once
_BATCH = 1 << 23  # bytes of text that ask for their contexts together
_SHARE_BYTES = 1 << 24  # bytes of text for each share of the contexts
_LEAST_SHARES = 64
_SEED = 42


def _plain(text: str | None) -> bytes:
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + _END


def _word_ids(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words, repeat(_SEED)), dtype=np.uint64, count=len(words)).view(np.int64)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    some, size = [], 0
    for t in texts:
        some.append(_plain(t))
        size += len(some[-1])
        if size >= _CHUNK:
            yield some
            some, size = [], 0
    if some:
        yield some


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.append(0, ends[:-1])


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``(is_word, key, n)``: how often each word, by its hash, and each byte occurs in the column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, bytes_ = Counter(), np.zeros(256, dtype=np.int64)
        frame = lambda is_word, key, n: pd.DataFrame({"is_word": is_word, "key": key, "n": n})
        for batch in batches:
            for some in _chunks(batch["text"]):
                bytes_ += np.bincount(_joined(some)[0], minlength=256)
                words[_END] += len(some)
                for t in some:
                    words.update(t.split())
                if len(words) > 500_000:
                    yield frame(True, _word_ids(list(words)), list(words.values()))
                    words.clear()
        if words:
            yield frame(True, _word_ids(list(words)), list(words.values()))
        yield frame(False, np.arange(256), bytes_)

    return texts.mapInPandas(count, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


def gather_batches(rows: DataFrame) -> DataFrame:
    """``(batch, held_out, ids, sizes, text)``: the plain texts of ``rows``, many to a row and compressed."""
    kind = rows.schema["id"].dataType.simpleString()

    def gather(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        waiting = {False: ([], []), True: ([], [])}

        def packed(held_out: bool) -> pa.RecordBatch:
            nonlocal batch
            batch += 1
            ids, texts = waiting[held_out]
            waiting[held_out] = ([], [])
            ids = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([batch]), pa.array([held_out]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                pa.array([pa.compress(b"".join(texts), codec="zstd", asbytes=True)], pa.binary()),
            ], ["batch", "held_out", "ids", "sizes", "text"])

        size = {False: 0, True: 0}
        for frame in frames:
            for k, (held_out, text) in enumerate(zip(frame["held_out"].to_pylist(), frame["text"].to_pylist())):
                ids, texts = waiting[held_out]
                ids.append(frame["id"].slice(k, 1))
                texts.append(_plain(text))
                size[held_out] += len(texts[-1])
                if size[held_out] >= _BATCH:
                    yield packed(held_out)
                    size[held_out] = 0
        for held_out in (False, True):
            if waiting[held_out][1]:
                yield packed(held_out)

    return rows.mapInArrow(gather, f"batch long, held_out boolean, ids array<{kind}>, sizes array<long>, text binary")


def _texts(sizes: list[int], text: bytes) -> list[bytes]:
    whole = pa.decompress(text, decompressed_size=sum(sizes), codec="zstd", asbytes=True)
    ends = np.cumsum(sizes)
    return [whole[b - n : b] for b, n in zip(ends, sizes)]


def _split(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about ``_CHUNK`` bytes."""
    run = np.cumsum([len(t) for t in texts]) // _CHUNK
    for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(run)) + 1):
        yield texts[some[0] : some[-1] + 1]


def context_counts(batches: DataFrame, code: mixing.BitCode, shares: int) -> DataFrame:
    """``(batch, share, passed)``: ``path_counts`` of a batch's keys, in key order, over all training texts.

    ``shares``, a power of two, is the number of parts the contexts are dealt into.
    """
    shift = np.uint64(64 - (shares.bit_length() - 1))

    def uses(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, held_out, sizes, text in zip(frame["batch"], frame["held_out"], frame["sizes"], frame["text"]):
                keys = [mixing.keys_of(code, *_joined(some)) for some in _split(_texts(sizes, text))]
                keys = np.sort(np.concatenate(keys, axis=1).ravel())
                begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                n = np.diff(np.append(begin, len(keys)))
                keys = keys[begin]
                cuts = np.flatnonzero(np.diff(keys >> shift)) + 1
                parts = [(int(k[0] >> shift), len(k), pack_numbers(np.diff(k, prepend=np.uint64(0)).view(np.int64)), pack_numbers(m))
                         for k, m in zip(np.split(keys, cuts), np.split(n, cuts))]
                yield pd.DataFrame(parts, columns=["share", "size", "keys", "n"]).assign(batch=batch, held_out=held_out)

    def add_up(part: pa.Table) -> pa.Table:
        sizes = part["size"].to_pylist()
        keys = [np.cumsum(unpack_numbers(x, m).view(np.uint64), dtype=np.uint64) for x, m in zip(part["keys"].to_pylist(), sizes)]
        # Held-out texts ask and add nothing.
        n = [unpack_numbers(x, m) * (not h) for x, m, h in zip(part["n"].to_pylist(), sizes, part["held_out"].to_pylist())]
        every = np.concatenate(keys)
        order = np.argsort(every)
        every = every[order]
        begin = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        known = every[begin]
        passed = mixing.path_counts(code, known, np.add.reduceat(np.concatenate(n)[order], begin))
        nodes = code.length[known & np.uint64(255)] + 1
        first = np.cumsum(nodes) - nodes
        found = (np.searchsorted(known, k) for k in keys)
        answers = [pack_numbers(passed[mixing.places(first[at], nodes[at])]) for at in found]
        return pa.table({"batch": part["batch"], "share": part["share"], "passed": pa.array(answers, pa.binary())})

    listed = batches.select("batch", "held_out", "sizes", "text").mapInPandas(
        uses, "share int, size long, keys binary, n binary, batch long, held_out boolean")
    return listed.groupBy("share").applyInArrow(add_up, "batch long, share int, passed binary")


def _keys(code: mixing.BitCode, texts: list[bytes], shares: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Sorted keys of a batch, how often each occurs, where its log-odds begin for each predictor and byte, and the nodes of each share."""
    keys = [list(k) for k in zip(*(mixing.keys_of(code, *_joined(some)) for some in _split(texts)))]
    which, distinct, n = [], [], []
    for k in range(len(keys)):
        at, some = pd.factorize(np.concatenate(keys[k]))
        keys[k] = None
        which.append(at.astype(np.int32))
        distinct.append(some)
        n.append(np.bincount(at))
    every = np.concatenate(distinct)
    order = np.argsort(every)
    known = every[order]
    length = code.length[known & np.uint64(255)]
    first = np.empty(len(every), dtype=np.int32)
    first[order] = np.cumsum(length) - length
    begins = [f[at] for f, at in zip(np.split(first, np.cumsum([len(d) for d in distinct])[:-1]), which)]
    share = (known >> np.uint64(64 - (shares.bit_length() - 1))).astype(np.int64)
    nodes = np.bincount(share, length + 1).astype(np.int64)
    return known, np.concatenate(n)[order], np.stack(begins), nodes[nodes > 0].tolist()


def _passed(answers: list[bytes], nodes: list[int]) -> np.ndarray:
    return np.concatenate([unpack_numbers(x, n) for x, n in zip(answers, nodes)])


def fit_batches(batches: DataFrame, counts: DataFrame, code: mixing.BitCode, shares: int) -> DataFrame:
    """``batches`` with their counts, in ``passed``, and the mixing weights' ``fit`` to each batch of training texts."""

    def fit(batch: pa.Table, answers: pa.Table) -> pa.Table:
        passed = answers.sort_by("share")["passed"].to_pylist()
        fitted = None
        if not batch["held_out"][0].as_py():
            texts = _texts(batch["sizes"][0].as_py(), batch["text"][0].as_py())
            keys, n, begins, nodes = _keys(code, texts, shares)
            others = _passed(passed, nodes) - mixing.path_counts(code, keys, n)
            fitted = mixing.fit_weights(code, mixing.opinions(code, keys, others), begins, _joined(texts)[0]).ravel().tolist()
        batch = batch.append_column("passed", pa.array([passed], pa.list_(pa.binary())))
        return batch.append_column("fit", pa.array([fitted], pa.list_(pa.float64())))

    kind = batches.schema["ids"].dataType.simpleString()
    return batches.groupBy("batch").cogroup(counts.groupBy("batch")).applyInArrow(
        fit, f"batch long, held_out boolean, ids {kind}, sizes array<long>, text binary, passed array<binary>, fit array<double>")


def learned_weights(fitted: DataFrame) -> np.ndarray:
    """Mixing weights from the fits to all training texts."""
    total = np.zeros((mixing.SETS, mixing.PREDICTORS, mixing.PREDICTORS + 1))
    for r in fitted.select(F.posexplode("fit").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value")).collect():
        total.flat[r["place"]] = r["value"]
    return mixing.merged_weights(total)


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of all words from the least count that leaves at most SENT_WORDS of them."""
    size = F.floor(F.log2("n")).cast("int")
    held, least = 0, None
    for row in sorted(words.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > SENT_WORDS:
            break
        least = row["size"]
    if least is None:
        return np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    sent = words.where(size >= least).select("key", "n").toPandas().sort_values("key")
    return sent["key"].to_numpy(), sent["n"].to_numpy()


def _scorer(shared, shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        code, weights, keys, counts = shared.value
        texts = _texts(batch["sizes"][0].as_py(), batch["text"][0].as_py())
        known, _, begins, nodes = _keys(code, texts, shares)
        odds = mixing.opinions(code, known, _passed(batch["passed"][0].as_py(), nodes))
        bits = mixing.cost_in_bits(code, odds, begins, *_joined(texts), weights)
        out = []
        for some in _split(texts):
            words = [Counter(t.split()) for t in some]
            for w in words:
                w[_END] = 1
            each = np.array([len(w) for w in words])
            key = _word_ids([x for w in words for x in w])
            n = np.fromiter((x for w in words for x in w.values()), dtype=np.int64, count=len(key))
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            c = np.where(keys[place] == key, counts[place], 0)
            begin = np.cumsum(each) - each
            rare = [x[c[x] == 0] for x in np.split(np.arange(len(key)), begin[1:])]
            out.append(pd.DataFrame({
                "n_tokens": np.add.reduceat(n, begin), "n_bytes": [len(t) for t in some],
                "n_sent": np.add.reduceat(n * (c > 0), begin), "log_sent": np.add.reduceat(n * np.log10(c + 1), begin),
                "rare": [key[x] for x in rare], "rare_n": [n[x] for x in rare],
            }))
        scores = pd.concat(out).assign(bits=bits)
        lists = pa.list_(pa.int64())
        return pa.RecordBatch.from_pydict({
            "id": batch["ids"].flatten(), "held_out": pa.array([batch["held_out"][0].as_py()] * len(texts)),
            "batch": pa.array([batch["batch"][0].as_py()] * len(texts), pa.int64()), "place": pa.array(range(len(texts)), pa.int64()),
            **{c: pa.array(scores[c], lists if c.startswith("rare") else None) for c in scores},
        })

    return lambda frames: (score(frame.slice(k, 1)) for frame in frames for k in range(frame.num_rows))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, held_out, token counts, total bits, bits_per_byte and both log10 scores.

    The model learns from the rows where ``held_out`` is false.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(f"`{text_col}`").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    seen = materialize(corpus_counts(training))
    bytes_ = np.zeros(256, dtype=np.int64)
    for r in seen.where(~F.col("is_word")).collect():
        bytes_[r["key"]] = r["n"]
    words = seen.where("is_word").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    code = mixing.bit_code(bytes_)
    batches = materialize(gather_batches(rows))
    size = batches.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    shares = max(_LEAST_SHARES, 1 << (size // _SHARE_BYTES).bit_length())
    fitted = materialize(fit_batches(batches, context_counts(batches, code, shares), code, shares))
    shared = spark.sparkContext.broadcast((code, learned_weights(fitted), *_frequent(words)))

    kind = rows.schema["id"].dataType.simpleString()
    scored = materialize(fitted.drop("fit").mapInArrow(
        _scorer(shared, shares),
        f"id {kind}, held_out boolean, batch long, place long, n_tokens long, n_bytes long, n_sent long, log_sent double, "
        "rare array<long>, rare_n array<long>, bits double",
    ))
    others = scored.select("batch", "place", F.inline(F.arrays_zip(F.col("rare").alias("key"), F.col("rare_n").alias("times"))))
    found = others.join(words, "key").groupBy("batch", "place").agg(
        F.sum("times").alias("n_joined"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_joined")
    )
    log_sum = F.col("log_sent") + F.coalesce("log_joined", F.lit(0.0))
    return scored.drop("rare", "rare_n").join(found, ["batch", "place"], "left").select(
        "id", "held_out", "n_tokens", (F.col("n_sent") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_sum - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("word_score"),
        (-F.col("bits") * math.log10(2)).alias("score"), "bits", (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
