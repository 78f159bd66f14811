"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every document is measured once (length, symbols, stop words, repeated lines
and word windows).  ``RULES`` states the accepted range of each measure, and
``rule_verdict`` turns the table into plain Column expressions, so the whole
filter is a projection over the scan, without user functions or a shuffle.

Defined results: a null or empty text has no words, all counts 0, and fails the
length rule.  Repeated rows are judged alike, one by one.  Columns of the input
are kept; the measures live in one struct column whose name the caller chooses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.common import as_row

SPACE = r"[ \t-\r]+"
NOT_SPACE = r"[^ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that",
    "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_windows", "repeat_share", most=0.5),
)

RULES = (
    Rule("word_length", "mean_word_chars", least=2.0, most=14.0),
    Rule("symbols", "symbols_per_word", most=0.2),
    Rule("exclamations", "exclamations_per_word", most=0.2),
    Rule("stop_words", "stop_word_share", least=0.05),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def with_measures(docs: DataFrame, text_col: str = "text", out_col: str = "measures") -> DataFrame:
    """Add ``out_col``, a struct of counts and ratios of each text; a column of that name is replaced.

    Repeated words are found from hashes of three-word windows: the windows of
    one text are sorted by hash, and those with an equal neighbour are repeats.
    Sorting keeps the cost near linear for very long texts.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    step = as_row(docs).select(
        "row",
        F.array_remove(F.split(text, SPACE), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE)).alias("_lines"),
    )
    w = F.col("_words")
    last = F.size(w) - 3
    window_hashes = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))
    step = step.select("row", "_words", "_lines", window_hashes.alias("_h"))
    h = F.col("_h")
    sorted_windows = F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        F.sort_array(F.arrays_zip(h.alias("h"), F.sequence(F.lit(0), F.size(h) - 1).alias("i"))),
    )
    step = step.select("row", "_words", "_lines", sorted_windows.alias("_s"))
    s = F.col("_s")
    repeats = F.filter(
        s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
    )
    covered = F.flatten(F.transform(repeats, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    counts = {
        # Not a pure function of the row for the optimizer, which else would copy all measures into filters on them.
        "n_words": F.when(F.spark_partition_id() >= 0, F.size(w)),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.when(s.isNotNull(), F.size(F.array_distinct(covered))), F.lit(0)),
    }
    step = step.select("row", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]).alias("_c"))
    c = F.col("_c")
    ratios = {
        "mean_word_chars": _ratio(c["word_chars"], c["n_words"]),
        "symbols_per_word": _ratio(c["n_symbols"], c["n_words"]),
        "exclamations_per_word": _ratio(c["n_exclamations"], c["n_words"]),
        "stop_word_share": _ratio(c["n_stop_words"], c["n_words"]),
        "dup_line_share": _ratio(c["n_dup_lines"], c["n_lines"]),
        "repeat_share": _ratio(c["n_repeat_words"], c["n_words"]),
    }
    measures = F.struct(*[c[k].alias(k) for k in counts], *[r.alias(k) for k, r in ratios.items()])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != out_col]
    return step.select(*kept, measures.alias(out_col))


def broken_rules(measures: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that the measured text breaks, in table order."""
    checks = []
    for r in rules:
        m = measures[r.measure]
        bad = F.lit(False)
        if r.least is not None:
            bad = bad | (m < r.least)
        if r.most is not None:
            bad = bad | (m > r.most)
        checks.append(F.when(bad, F.lit(r.name)))
    return F.array_compact(F.array(*checks))


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + RULES,
          measures_col: str = "measures", broken_col: str = "broken") -> DataFrame:
    """Input rows with their measures and the names of the broken rules."""
    return with_measures(docs, text_col, measures_col).withColumn(broken_col, broken_rules(F.col(measures_col), rules))


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """The rows whose text breaks no rule, with the input's columns."""
    rows = as_row(docs).withColumn("text", F.col("row")[text_col])
    return judge(rows, "text", rules).where(F.size("broken") == 0).select("row.*")
