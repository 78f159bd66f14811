"""Packing of documents into fixed-length token sequences, in their order.

Each task reads its documents as one stream of token ids and cuts it into
windows of at most ``length`` ids.  A window may end after a document, after a
sentence, or, inside a sentence longer than 1/32 of a window, between any ids.
Dynamic programming finds the cuts with the least padding plus truncation
penalties; a queue of candidate starts with rising cost makes each step constant time.

The stream is solved in blocks.  A block's last window is not closed but starts
the next block, so only the last sequence of a task can be short.

Defined results: a null or empty text is a document of its end id alone.  A
document longer than a window is continued in the next one.  Repeated rows are
packed each for itself.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 4096
END_ID = 2
SENTENCE_PENALTY = 4  # a document cut between sentences counts as so many padding ids
WORD_PENALTY = 16  # and cut inside a sentence
_BLOCK = 64  # windows solved at once
_KNOWN_STEMS = 1_000_000
_STEMS_AT_ONCE = 20_000
_CHUNK_CHARS = 4_000_000  # characters encoded together
_ID = np.dtype("<u4")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers, with the ids of known words kept.

    Where a vocabulary ignores letter case and never joins characters across
    white space, a text's ids are those of its words in a row: each distinct word
    is encoded once, and texts are put together from one array of known ids.
    Any other vocabulary encodes every text directly.
    """

    _MARK = "\x01"
    # Letters, then marks: vocabularies that ignore letter case encode the two apart.
    _PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._direct(self._MARK)
        self.by_words = (self._same("A b", "a", "b") and self._same("Éa\n,\tB", "éa", ",", "b")
                         and self._same("Ab'$.", "ab", "'$.") and len(self._mark) == 1)
        self._forget()

    def _same(self, text: str, *words: str) -> bool:
        return self._direct(text).tolist() == [x for w in words for x in self._direct(w).tolist()]

    def _forget(self) -> None:
        """Start without known stems: the ``k``-th has ``_sizes[k]`` ids from ``_ids[_starts[k]]`` on."""
        self._stems: dict[str, int] = {"": 0}
        self._ids, self._starts, self._sizes = np.zeros(0, dtype=_ID), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def _direct(self, text: str) -> np.ndarray:
        # A batch of one: only batches can leave out the character offsets, which cost time and are not needed.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=_ID)

    def _learn(self, stems: list[str]) -> None:
        """Many are encoded together, with a mark between neighbours."""
        ids, starts, sizes, at = [self._ids], [self._starts], [self._sizes], len(self._ids)
        for k in range(0, len(stems), _STEMS_AT_ONCE):
            some = stems[k : k + _STEMS_AT_ONCE]
            found = self._direct(f" {self._MARK} ".join(some))
            marks = np.flatnonzero(found == self._mark[0])
            if len(marks) != len(some) - 1:  # a stem holds the mark itself
                each = list(map(self._direct, some))
                found = np.concatenate([x for e in each for x in (e, self._mark)])
                marks = np.cumsum([len(e) + 1 for e in each])[:-1] - 1
                found = found[:-1]
            first = np.concatenate([[0], marks + 1])
            starts.append(at + first)
            sizes.append(np.append(marks, len(found)) - first)
            ids.append(found)
            at += len(found)
        self._stems.update(zip(stems, range(len(self._stems), len(self._stems) + len(stems))))
        self._ids, self._starts, self._sizes = np.concatenate(ids), np.concatenate(starts), np.concatenate(sizes)

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        """The number of each part among the known stems, new ones learned first."""
        coded = parts.dictionary_encode()
        stems = coded.dictionary.to_pylist()
        new = [x for x in stems if x not in self._stems]
        if new:
            self._learn(new)
        return np.fromiter(map(self._stems.__getitem__, stems), dtype=np.int64, count=len(stems))[coded.indices.to_numpy()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_words:
            return list(map(self._direct, texts))
        if len(self._stems) > _KNOWN_STEMS:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        plain = pc.extract_regex(words, self._PLAIN)
        letters = pc.utf8_lower(pc.struct_field(plain, "letters"))
        stem = self._numbers(pc.if_else(plain.is_valid(), letters, words))
        marks = self._numbers(pc.if_else(plain.is_valid(), pc.struct_field(plain, "marks"), ""))
        parts = np.stack([stem, marks], axis=1)[coded.indices.to_numpy()].reshape(-1)
        sizes = self._sizes[parts]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[parts] - stops[:-1], sizes) + np.arange(stops[-1])]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return np.split(ids, stops[2 * ends[:-1]])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which so share its known words."""
    return WordEncoder(path)


def choose_cuts(ends: list[int], penalties: list[int], length: int) -> list[int]:
    """Window ends among ``ends`` (rising, the last one included) with the least padding plus penalties.

    No two neighbouring ends, nor 0 and the first, may lie over ``length`` apart.
    """
    at = [0, *ends]
    cost = [0] * len(at)
    came = [0] * len(at)
    starts: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, index), cheapest first
    for j in range(1, len(at)):
        here = at[j]
        while here - at[starts[0][1]] > length:
            starts.popleft()
        key, came[j] = starts[0]
        cost[j] = total = key + length - here + penalties[j - 1]
        key = total + here
        while starts and starts[-1][0] >= key:
            starts.pop()
        starts.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Positions where a window may end, and the penalty of each."""
    sentence = np.flatnonzero(np.isin(ids, sentence_ids)) + 1
    ends = np.union1d(sentence, doc_ends)
    gaps = np.diff(ends, prepend=0)
    step = max(1, length // 32)
    inner = [np.arange(e - g + step, e, step) for e, g in zip(ends[gaps > step], gaps[gaps > step])]
    every = np.union1d(ends, np.concatenate(inner)) if inner else ends
    penalty = np.where(np.isin(every, sentence), SENTENCE_PENALTY, WORD_PENALTY)
    penalty[np.isin(every, doc_ends)] = 0
    return every.tolist(), penalty.tolist()


def _pack_stream(batches: Iterator[pd.DataFrame], path: str, length: int) -> Iterator[pd.DataFrame]:
    encoder = _encoder(path)
    sentence_ids = np.concatenate(encoder.encode([".", "!", "?"]))
    end = np.array([END_ID], dtype=_ID).tobytes()
    sequence = TaskContext.get().partitionId() << 40
    # Documents not yet packed: id, ids, and how many of the ids are packed already.
    waiting: list[tuple[object, bytes, int]] = []
    size = 0

    def flush(last: bool) -> pd.DataFrame:
        nonlocal waiting, size, sequence
        width = _ID.itemsize
        stream = np.frombuffer(b"".join(ids[done * width :] for _, ids, done in waiting), dtype=_ID)
        doc_ends = np.cumsum([len(ids) // width - done for _, ids, done in waiting])
        cuts = choose_cuts(*_candidates(stream, doc_ends, sentence_ids, length), length)
        if not last:
            cuts = cuts[:-1]
        rows, k, position = [], 0, 0
        for cut in cuts:
            offset = 0
            while position < cut:
                name, ids, done = waiting[k]
                n = min(cut - position, len(ids) // width - done)
                rows.append((name, done, n, ids[done * width : (done + n) * width], len(ids) // width, sequence, offset))
                position, offset = position + n, offset + n
                waiting[k] = (name, ids, done + n)
                k += (done + n) * width == len(ids)
            sequence += 1
        waiting, size = waiting[k:], size - position
        return pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        texts = batch["text"].fillna("")
        for _, some in batch.assign(text=texts).groupby((texts.str.len().cumsum() // _CHUNK_CHARS).to_numpy()):
            for name, ids in zip(some["id"], encoder.encode(some["text"].tolist())):
                waiting.append((name, ids.tobytes() + end, 0))
                size += len(ids) + 1
                if size >= _BLOCK * length:
                    yield flush(last=False)
    if waiting:
        yield flush(last=True)


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of documents with their place in the sequences.

    ``tokenizer`` is the path of a vocabulary file that every executor can read;
    the default is ``word_bpe_49k.json`` in the folder named by the environment
    variable TOKENIZER_DIR.  ``ids`` holds a piece's token ids as little-endian
    32-bit integers, ``start`` the number of its document's ids before it.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        lambda batches: _pack_stream(batches, path, length),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
