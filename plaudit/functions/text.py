"""Tokens and n-grams of review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.style import WHITESPACE_CLASS, text_or_empty

# The stop words removed before term counting: exactly these three.
DEFAULT_STOP_WORDS = ("the", "a", "to")

WORD_PATTERN = "[a-z0-9_]+"


def tokenize(text: Column) -> Column:
    """Maximal runs of ASCII letters, digits and ``_`` of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Drop every token equal to a stop word; order and repeats of the rest stay."""
    stops = [F.lit(w) for w in stop_words]
    if not stops:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*stops))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space; fewer than two tokens give []."""
    n = F.size(tokens)
    pairs = F.zip_with(
        F.slice(tokens, 1, n - 1),
        F.slice(tokens, 2, n - 1),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def whitespace_tokens(text: Column) -> Column:
    """Runs of non-white-space characters, case kept (white space as in the style counts)."""
    parts = F.split(text_or_empty(text), WHITESPACE_CLASS + "+")
    return F.filter(parts, lambda p: F.length(p) > 0)


# Characters stripped from both ends of a token when it does not match as written.
EDGE_PUNCTUATION = ".,!?;:\"'()"


def strip_edge_punctuation(token: Column) -> Column:
    cls = "[" + "".join("\\" + c for c in EDGE_PUNCTUATION) + "]"
    return F.regexp_replace(token, F.lit(f"^{cls}+|{cls}+$"), F.lit(""))
