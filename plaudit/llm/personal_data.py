"""Personal data in texts: emails, IP addresses, card and phone numbers, and secrets such as access keys.

Clear cases are found by their written form.  A character-level tagger (a
bidirectional LSTM with CRF transitions) then looks for further spellings, such
as phone numbers without a country code, and for secrets: passwords, tokens and
keys with letters and digits, which only their surroundings tell from other
codes.  It is trained on lines made from templates, whose spans are known exactly.

Every span holds a digit or an ``@``, so the tagger reads the surroundings of
those characters only.  Long surroundings are read in overlapping windows; each
character takes its tag from the window in which it stands farthest from an
edge, and spans are formed from the joined tags.  A tagged span counts if it
has the digits its kind needs and touches none already found.

Defined results: a null or empty text has no spans.  Repeated rows are read one
by one.  Very long texts are read whole, in time near linear to their length.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.tagger import Tagger, train

CLEAR_KINDS = ("email", "ip", "card", "phone")  # also found by their written form
KINDS = (*CLEAR_KINDS, "secret")
Span = tuple[int, int, int]  # index in KINDS, start, end

WINDOW = 64
OVERLAP = 32
_NEAR = 24  # characters read on either side of a digit or @

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CUE = re.compile(r"[0-9@]")
_CODE = re.compile(r"[A-Za-z0-9_+/-]+")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """An address is looked for around each @, so long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield 0, start, m.end()
        free = m.end() if m else at + 1
        at = text.find("@", free)


def clear_spans(text: str) -> list[Span]:
    """Spans whose written form alone is proof, by kind, then start."""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        parts = [x.lstrip("0") or "0" for x in m[0].split(".")]
        if all(len(x) < 4 and int(x) <= 255 for x in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


# --- the tagger --------------------------------------------------------------

def _classes(text: str) -> np.ndarray:
    """Small codes for characters: digits, letters by case, common marks and the rest."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _CODE_OF[np.minimum(codes, 128)]


_MARKS = " \n\t@.-+():/,;=\"'[]_#$%"
_CODE_OF = np.full(129, 3, dtype=np.int64)  # 3: any other character; 0: padding
_CODE_OF[ord("0") : ord("9") + 1] = 1
_CODE_OF[ord("a") : ord("z") + 1] = 2
_CODE_OF[ord("A") : ord("Z") + 1] = 4
_CODE_OF[[ord(c) for c in _MARKS]] = np.arange(5, 5 + len(_MARKS))
_N_CODES = 5 + len(_MARKS)


def _made_up_span(rng: random.Random) -> tuple[str, int | None]:
    """A made-up piece of personal data and its kind, or a look-alike without one.  Bars enclose a span inside a piece."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    w = lambda a, b: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(a, b)))
    some = lambda signs, a, b: "".join(rng.choice(signs) for _ in range(rng.randint(a, b)))
    kind = rng.randrange(12)
    if kind == 0:
        at = rng.choice(["@", "@", " @ "])
        return f"{w(2, 9)}{rng.choice(['', '.', '_', '-'])}{rng.choice([w(1, 6), n(2)])}{at}{w(3, 9)}.{w(2, 4)}", 0
    if kind == 1:
        return ".".join(str(rng.randrange(256)) for _ in range(4)), 1
    if kind == 2:
        gap = rng.choice(["", " ", "-", "."])
        return gap.join(n(4) for _ in range(4)), 2
    if kind in (3, 4):
        area, a, b = n(3), n(3), n(4)
        return rng.choice([f"+{n(1)} ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"+{n(2)} {n(3)} {n(7)}",
                           f"{area}.{a}.{b}", f"00{n(2)} {n(3)} {n(6)}"]), 3
    if kind in (5, 6):
        hexes, low = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"
        value = rng.choice([some(hexes, 24, 64), some(low + low.upper(), 12, 48), some(low, 8, 20) + n(1)])
        quote = rng.choice(['"', '"', "'", ""])
        name = w(3, 8) + rng.choice(["", "", "_" + w(3, 5)])
        return rng.choice([f"{name}{rng.choice([' = ', '=', ': '])}{quote}|{value}|{quote}",
                           "|AKIA" + some("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16, 16) + "|"]), 4
    if kind == 7:  # a checksum or revision: like a secret, but nothing is set to it
        return some("0123456789abcdef", 20, 64), None
    return rng.choice([
        n(rng.randint(1, 6)), f"{n(4)}-{n(2)}-{n(2)}", f"{n(2)}.{n(2)}.{n(4)}", f"{n(1)}.{n(1)}", f"{n(1)}.{n(2)}.{n(1)}", f"${n(2)}.{n(2)}",
        f"{n(2)}:{n(2)}", rng.randbytes(20).hex(), f"{w(2, 6)} = {n(3)}", f"https://{w(3, 8)}.com/{some('abcdef0123456789', 6, 16)}?{w(1, 3)}={n(5)}", f"/{w(2, 6)}/{some('abcdef0123456789', 6, 16)}/{n(3)}", f"{w(2, 5)}={n(1)}", f'{w(2, 6)}="{w(3, 9)}"', f"{n(1)},{n(3)},{n(3)}",
        f"@{w(3, 9)}", f"{n(4)}/{n(4)}",
        f"{n(3)}-{n(1)}-{n(2)}-{n(6)}-{n(1)}", f"{w(2, 5)}{n(3)}", f"{n(2)}%", n(rng.randint(20, 30)),
    ]), None


def labelled_windows(count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Made-up lines cut to windows: character codes and tags, both (time, windows).

    Tag 0 is outside; kind k begins with 2k + 1 and goes on with 2k + 2.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("etaonrishdlu") for _ in range(rng.randint(1, 9))) + rng.choice(["", "", "", ",", "."])
    chars = np.zeros((WINDOW, count), dtype=np.int64)
    tags = np.zeros((WINDOW, count), dtype=np.int64)
    for k in range(count):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            for _ in range(rng.randint(1, 5)):
                text += word() + rng.choice([" "] * 9 + ["\n"])
            piece, kind = _made_up_span(rng)
            before, bar, rest = piece.partition("|")
            if kind is not None:
                inner = rest.partition("|")[0] if bar else piece
                start = len(text) + (len(before) if bar else 0)
                marks.append((kind, start, start + len(inner)))
            text += piece.replace("|", "") + rng.choice([" ", " ", ", ", ". ", "\n"])
        labels = np.zeros(len(text), dtype=np.int64)
        for kind, a, b in marks:
            labels[a:b], labels[a] = 2 * kind + 2, 2 * kind + 1
        start = rng.randint(0, WINDOW)
        chars[:, k] = _classes(text)[start : start + WINDOW]
        tags[:, k] = labels[start : start + WINDOW]
    return chars, tags


@lru_cache(maxsize=1)
def trained_tagger() -> Tagger:
    chars, tags = labelled_windows(6000)
    return train(chars, tags, _N_CODES, 2 * len(KINDS) + 1)


def _surroundings(text: str) -> list[tuple[int, int]]:
    """Merged stretches of text around digits and @."""
    out: list[list[int]] = []
    for m in _CUE.finditer(text):
        a, b = max(0, m.start() - _NEAR), min(len(text), m.end() + _NEAR)
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def tag_texts(tagger: Tagger, texts: list[str], at_once: int = 2048) -> list[dict[int, np.ndarray]]:
    """For each text, the joined tags of each stretch that was read, by its start."""
    stretches = [(k, a, b) for k, t in enumerate(texts) for a, b in _surroundings(t)]
    windows = []  # text, stretch, start and end
    for s, (k, a, b) in enumerate(stretches):
        start = a
        while True:
            windows.append((k, s, start, min(start + WINDOW, b)))
            if start + WINDOW >= b:
                break
            start += WINDOW - OVERLAP
    joined = [np.zeros(b - a, dtype=np.int64) for _, a, b in stretches]
    depth = [np.full(b - a, -1) for _, a, b in stretches]
    for at in range(0, len(windows), at_once):
        some = windows[at : at + at_once]
        chars = np.zeros((WINDOW, len(some)), dtype=np.int64)
        for j, (k, _, a, b) in enumerate(some):
            chars[: b - a, j] = _classes(texts[k][a:b])
        tags = tagger.decode(chars)
        for j, (_, s, a, b) in enumerate(some):
            first, last = stretches[s][1:]
            place = np.arange(b - a)
            # The edge of a stretch is not a cut, so only inner edges count.
            left = place if a > first else place + WINDOW
            right = place[::-1] if b < last else place[::-1] + WINDOW
            inside = np.minimum(left, right)
            part = slice(a - first, b - first)
            better = inside > depth[s][part]
            joined[s][part][better] = tags[: b - a, j][better]
            depth[s][part][better] = inside[better]
    out: list[dict[int, np.ndarray]] = [{} for _ in texts]
    for (k, a, _), tags in zip(stretches, joined):
        out[k][a] = tags
    return out


def _tagged_spans(tags: np.ndarray, start: int) -> Iterator[Span]:
    k = 0
    while k < len(tags):
        if tags[k] == 0:
            k += 1
            continue
        kind, a = (tags[k] - 1) // 2, k
        k += 1
        while k < len(tags) and tags[k] == 2 * kind + 2:
            k += 1
        yield int(kind), start + a, start + k


def _whole_code(text: str, a: int, b: int) -> tuple[int, int]:
    """The longest run of letters, digits and the like that the span touches, from its first to its last character."""
    while a > 0 and _CODE.match(text, a - 1, a):
        a -= 1
    runs = list(takewhile(lambda m: m.start() < b, _CODE.finditer(text, a)))
    return max((m.span() for m in runs), key=lambda s: s[1] - s[0], default=(a, b))


def _plausible(kind: int, text: str) -> bool:
    d = _digits(text)
    if kind == 0:
        name, at, host = text.partition("@")
        return bool(at and name.strip() and "." in host.strip().strip("."))
    if kind == 1:
        return len(p := text.split(".")) == 4 and all(x.isdecimal() and len(x) < 4 and int(x) <= 255 for x in p)
    if kind == 2:
        return 13 <= len(d) <= 19 and passes_luhn(d)
    if kind == 4:
        return len(text) >= 12 and 0 < len(d) < sum(map(str.isalnum, text))
    return 9 <= len(d) <= 15 and not d == text


def find_in(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """All spans of each text by kind, then start: the clear ones, and those that only the tagger finds."""
    out = []
    for text, stretches in zip(texts, tag_texts(tagger, texts)):
        clear = clear_spans(text)
        taken = sorted((a, b) for _, a, b in clear)
        more, k, code_end = [], 0, 0
        for start, tags in sorted(stretches.items()):
            for kind, a, b in _tagged_spans(tags, start):
                if kind == 4:
                    if a < code_end:
                        continue
                    first = a
                    a, b = _whole_code(text, a, b)
                    code_end = b
                    if first > a + 2:  # what a code is shows before it, so a tag that begins inside is a guess
                        continue
                b = a + len(text[a:b].rstrip(" \n\t.,;"))
                while k < len(taken) and taken[k][1] <= a:
                    k += 1
                free = all(y <= a or b <= x for x, y in taken[max(0, k - 1) : k + 1])
                if b > a and free and _plausible(kind, text[a:b]):
                    more.append((kind, a, b))
        out.append(sorted(clear + more))
    return out


_SPANS = "array<struct<kind:string,start:int,end:int,clear:boolean>>"


def find_spans(text: Column) -> Column:
    """Column expression: the text's spans with ``clear`` set for those proven by their form."""
    tagger = trained_tagger()

    @F.pandas_udf(_SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 500):
            some = [t or "" for t in texts.iloc[at : at + 500]]
            for t, found in zip(some, find_in(some, tagger)):
                clear = set(clear_spans(t)) if found else ()
                out.append([{"kind": KINDS[s[0]], "start": s[1], "end": s[2], "clear": s in clear} for s in found])
        return pd.Series(out, dtype=object)

    return spans(text)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of ``text_col`` replaced by its kind in brackets, as in ``[email]``."""
    tagger = trained_tagger()

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 500):
            some = texts.iloc[at : at + 500].tolist()
            for t, found in zip(some, find_in([t or "" for t in some], tagger)):
                parts, end = [], 0
                for kind, a, b in sorted(found, key=lambda s: (s[1], -s[2])):
                    if a >= end:
                        parts += [t[end:a], f"[{KINDS[kind]}]"]
                    end = max(end, b)  # what overlaps the span before goes with it
                out.append("".join(parts) + t[end:] if found else t)
        return pd.Series(out, dtype=object)

    return docs.select(*[redacted(F.col(f"`{c}`")).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
