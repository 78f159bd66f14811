"""Writing-style counts of a review text.

The counts are deliberately simple, as the helpfulness model was designed
around them: a sentence is ended by ``.``, ``?`` or ``!`` (plus one for the
text itself), a word by a plain space (plus one), and a shouted word is a run
of two or more ASCII capitals right after a white-space character.  Null text
counts as empty text, which has one sentence and one word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace``/``\s`` sees it: the code points the
# shouted-word rule treats as separators.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STYLE_COUNT_COLUMNS = ("sentence_cnt", "word_cnt", "punctuation_cnt", "capital_cnt", "upper_word_cnt")
STYLE_RATIO_COLUMNS = ("avg_word_cnt", "avg_punc_cnt", "avg_capital_cnt", "avg_upper_cnt")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def count_chars(text: Column, chars: str) -> Column:
    """Occurrences of any of ``chars``: the length lost when they are deleted."""
    t = text_or_empty(text)
    return F.length(t) - F.length(F.translate(t, chars, ""))


def sentence_count(text: Column) -> Column:
    return (count_chars(text, ".?!") + 1).cast("double")


def word_count(text: Column) -> Column:
    return (count_chars(text, " ") + 1).cast("double")


def exclamation_count(text: Column) -> Column:
    return count_chars(text, "!").cast("double")


def capital_count(text: Column) -> Column:
    return count_chars(text, ASCII_CAPITALS).cast("double")


def caps_run_count(text: Column) -> Column:
    """White-space characters immediately followed by two or more ASCII capitals."""
    return F.regexp_count(text_or_empty(text), F.lit(WHITESPACE_CLASS + "[A-Z]{2,}")).cast("double")


def style_count_columns(text: Column) -> dict[str, Column]:
    return {
        "sentence_cnt": sentence_count(text),
        "word_cnt": word_count(text),
        "punctuation_cnt": exclamation_count(text),
        "capital_cnt": capital_count(text),
        "upper_word_cnt": caps_run_count(text),
    }


def style_ratio_columns(prefix: str = "") -> dict[str, Column]:
    """Per-sentence ratios over already computed count columns (divisor always >= 1)."""
    s = F.col(prefix + "sentence_cnt")
    return {
        "avg_word_cnt": F.col(prefix + "word_cnt") / s,
        "avg_punc_cnt": F.col(prefix + "punctuation_cnt") / s,
        "avg_capital_cnt": F.col(prefix + "capital_cnt") / s,
        "avg_upper_cnt": F.col(prefix + "upper_word_cnt") / s,
    }


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of white space (null stays null)."""
    return F.regexp_like(text, F.lit("^" + WHITESPACE_CLASS + "*$"))
