"""Rearranges documents so that a model learns to fill in their middle.

A document is cut twice between tokens and its parts are put in another order,
each behind a mark that names it.  Nothing is copied for that: a document is a
piece table, an array of descriptors ``(buffer, start, length)`` over two
buffers that never change, the text and the marks.  Cutting splits a
descriptor, an arrangement permutes descriptors, and the inverse permutation
brings the text back.  ``render`` writes a table out; ``digest`` hashes it piece
by piece without writing it out.  Offsets count characters.

Where a document is cut, and whether at all, depends only on a seed and its id,
so that lost partitions are recomputed alike.

Defined results: null and empty texts stay plain, and so do texts that already
hold a mark, because their parts could not be told apart again.  A null id draws
like an empty one.  Repeated rows are cut alike.  An empty table stays empty.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT, MARKS = "text", "marks"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK_BUFFER = PREFIX + SUFFIX + MIDDLE
# The parts in the order in which each form writes them.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


def token_ends(data: bytes) -> np.ndarray:
    """Where each token ends: white space and the word after it, or white space alone at the end."""
    raw = np.frombuffer(data, dtype=np.uint8)
    blank = (raw == 0x20) | (raw - np.uint8(9) < 5)
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(raw)) if len(raw) else ends


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80))


def _cut(text: str | None, draw_a: int, draw_b: int) -> tuple[int, int, int]:
    """Tokens, and the characters of prefix and middle."""
    data = (text or "").encode()
    ends = token_ends(data)
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((draw_a % (len(ends) + 1), draw_b % (len(ends) + 1))))
    return len(ends), _characters(data[:first]), _characters(data[first:second])


def cut(text: Column, draw_a: Column, draw_b: Column) -> Column:
    """Where the two drawn numbers, taken modulo one more than the tokens, cut ``text``."""

    @F.pandas_udf("tokens long, prefix long, middle long")
    def cut_texts(texts: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(_cut, texts, a, b)), columns=["tokens", "prefix", "middle"])

    return cut_texts(text, draw_a, draw_b)


def _piece(buffer: str, start: Column | int, length: Column | int) -> Column:
    as_long = lambda x: (F.lit(x) if isinstance(x, int) else x).cast("long")
    return F.struct(F.lit(buffer).alias("buffer"), as_long(start).alias("start"), as_long(length).alias("length"))


def arrange(text: Column, cuts: Column, form: Column) -> Column:
    """The piece table of a text cut at ``cuts`` and arranged by ``form``."""
    size, rest = F.length(text), cuts["prefix"] + cuts["middle"]
    parts = {
        PREFIX: _piece(TEXT, 0, cuts["prefix"]), MIDDLE: _piece(TEXT, cuts["prefix"], cuts["middle"]),
        SUFFIX: _piece(TEXT, rest, size - rest),
    }
    mark = lambda name: _piece(MARKS, MARK_BUFFER.index(name), len(name))
    pieces = F.array(_piece(TEXT, 0, size))
    for name, order in FORMS.items():
        pieces = F.when(form == name, F.array(*[x for part in order for x in (mark(part), parts[part])])).otherwise(pieces)
    return pieces


def original_order(output: Column, form: Column) -> Column:
    """The piece table over a rearranged text that describes the text it was made from."""
    pieces = F.array(_piece(TEXT, 0, F.length(output)))
    for name, order in FORMS.items():
        at = [F.instr(output, mark) - 1 for mark in order]
        stops = [*at[1:], F.length(output)]
        found = {mark: _piece(TEXT, a + len(mark), b - a - len(mark)) for mark, a, b in zip(order, at, stops)}
        pieces = F.when(form == name, F.array(found[PREFIX], found[MIDDLE], found[SUFFIX])).otherwise(pieces)
    return pieces


def render(text: Column, pieces: Column) -> Column:
    """The text that a piece table over ``text`` describes."""
    buffer = lambda p: F.when(p["buffer"] == TEXT, text).otherwise(F.lit(MARK_BUFFER))
    return F.array_join(F.transform(pieces, lambda p: F.substring(buffer(p), (p["start"] + 1).cast("int"), p["length"].cast("int"))), "")


def digest(text: Column, pieces: Column) -> Column:
    """SHA-256 of the text that a piece table over ``text`` describes, in lower-case hex."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series, tables: pd.Series) -> pd.Series:
        out = []
        for t, table in zip(texts, tables):
            buffers, state = {TEXT: t, MARKS: MARK_BUFFER}, sha256()
            for p in table:
                state.update(buffers[p["buffer"]][p["start"] : p["start"] + p["length"]].encode())
            out.append(state.hexdigest())
        return pd.Series(out, dtype=object)

    return hashed(text, pieces)


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50,
              suffix_first_percent: int = 80) -> DataFrame:
    """``(id, text, tokens, form, prefix_chars, middle_chars, pieces, output)`` of every row.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of those
    with the suffix before the prefix (form ``spm``, else ``psm``).  ``pieces``
    is the piece table over ``text`` (a null one becomes empty) and ``output`` the text it describes.
    """
    name, text = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("drawn", 8 * k + 1, 8), 16, 10).cast("long")
    rows = docs.select(name.alias("id"), text.alias("text"), drawn.alias("drawn"))
    rows = rows.withColumn("cuts", cut(F.col("text"), draw(0), draw(1)))
    marked = F.lit(False)
    for mark in FORMS["psm"]:
        marked = marked | F.col("text").contains(mark)
    plain = (F.col("cuts.tokens") == 0) | marked | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.withColumn("form", form).withColumn("pieces", arrange(F.col("text"), F.col("cuts"), F.col("form")))
    moved = lambda x: F.when(F.col("form") != "plain", F.col(f"cuts.{x}")).alias(f"{x}_chars")
    return rows.select("id", "text", F.col("cuts.tokens").alias("tokens"), "form", moved("prefix"), moved("middle"),
                       "pieces", render(F.col("text"), F.col("pieces")).alias("output"))
