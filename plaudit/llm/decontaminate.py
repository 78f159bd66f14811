"""Benchmark decontamination by exact n-gram windows.

The benchmark's windows of ``n`` consecutive normalised words form a hash set
that is broadcast after a check of its size.  Every word position of the
corpus is looked up in it, and each hit is verified against the actual words.

Normalisation: A-Z in lower case; words are runs of digits, letters and
non-ASCII characters.  A benchmark item of fewer than ``n`` words is a single
window; an item without words matches nothing.

Defined results: a null text has no words and no hits.  Rows that repeat both
id and text count as one document.  An empty benchmark hits nothing.  Only the
named columns are read, so further columns of any name do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.common import as_row, broadcast_if_fits, lower_ascii

WINDOW_WORDS = 10
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _cut(text: Column) -> Column:
    """Normalised words; an empty string stands at an end where the text has a separator."""
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), _NOT_WORD)


def normal_words(text: Column) -> Column:
    return F.array_remove(_cut(text), "")


def _window_hash(words: Column, at: Column, length: int) -> Column:
    """Hash of ``length`` words from position ``at``; null where the text ends before."""
    h = F.xxhash64(*[F.get(words, at + k) for k in range(length)])
    return F.when(at + length <= F.size(words), h)


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      n: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: their hash, word count, words and the items that hold them."""
    items = benchmark.select(F.col(item_col).alias("item"), normal_words(F.col(text_col)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("len", F.least(F.size("words"), F.lit(n)))
    starts = items.select("item", "words", "len", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("len"))).alias("at"))
    phrases = starts.select("item", "len", F.slice("words", F.col("at") + 1, F.col("len")).alias("phrase"))
    return phrases.groupBy("len", "phrase").agg(F.collect_set("item").alias("items"))


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              item_col: str = "item_id", bench_text_col: str = "text", n: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: id, text_key, n_words, hit word positions and the items found.

    ``text_key`` tells apart rows that share an id but not a text.
    """
    windows = benchmark_windows(benchmark, item_col, bench_text_col, n)
    lengths = [r[0] for r in windows.select("len").distinct().collect()] or [n]  # at most n values
    phrase = F.col("phrase")
    hashed = F.lit(None).cast("long")
    for k in lengths:
        hashed = F.when(F.col("len") == k, _window_hash(phrase, F.lit(0), k)).otherwise(hashed)
    windows = windows.select(hashed.alias("hash"), "len", "phrase", "items")
    size = F.length(F.array_join("phrase", " ")) * 4 + F.size("items") * 8 + 64
    windows = broadcast_if_fits(windows, size)

    text = F.col(f"`{text_col}`")
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), _cut(text).alias("words"))
    at = keyed.select("id", "text_key", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    if len(lengths) == 1:
        probes = at.select("id", "text_key", "words", "at", F.lit(lengths[0]).alias("n"),
                           _window_hash(F.col("words"), F.col("at"), lengths[0]).alias("h"))
    else:
        each = F.array(*[F.struct(F.lit(k).alias("n"), _window_hash(F.col("words"), F.col("at"), k).alias("h"))
                         for k in lengths])
        probes = at.select("id", "text_key", "words", "at", F.inline(each))
    joined = probes.join(windows, (F.col("h") == F.col("hash")) & (F.col("n") == F.col("len")), "left")
    # Equal hashes are only candidates: the words themselves decide.  This stays outside the join's condition, where
    # it would become a key and be built for every position.
    same = F.slice("words", F.col("at") + 1, F.col("n")) == F.col("phrase")
    first = F.col("at") == 0  # stands for the document where nothing is hit
    found = joined.withColumn("items", F.when(F.col("hash").isNotNull() & same, F.col("items"))).where(
        F.col("items").isNotNull() | first
    )
    words = F.col("words")
    lead = (F.get(words, F.lit(0)) == "").cast("int")
    tail = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    per_doc = found.select("id", "text_key", (F.size(words) - lead - tail).cast("long").alias("n_words"),
                           (F.col("at") - lead).alias("at"), "len", "items").groupBy(
        "id", "text_key"
    ).agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct("at", "len"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.flatten(F.transform("hits", lambda x: F.sequence(x["at"], x["at"] + x["len"] - 1)))
    return per_doc.select("id", "text_key", "n_words", F.array_sort(F.array_distinct(covered)).alias("hit_words"), "items")


def _with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    row = F.col("row")
    return as_row(docs).select("row", row[id_col].alias("row_id"), F.xxhash64(row[text_col]).alias("row_key"))


def _same_text(found: DataFrame) -> Column:
    return F.col("row_id").eqNullSafe(found["id"]) & (F.col("row_key") == found["text_key"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with the input's columns."""
    bad = find_hits(docs, benchmark, id_col, text_col, n=n).where(F.size("hit_words") > 0)
    return _with_keys(docs, id_col, text_col).join(bad, _same_text(bad), "left_anti").select("row.*")


def cut_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             n: int = WINDOW_WORDS) -> DataFrame:
    """All rows of ``docs``, with hit words and the separators after them cut from the text."""
    bad = find_hits(docs, benchmark, id_col, text_col, n=n).where(F.size("hit_words") > 0)
    word, gap = r"[0-9A-Za-z\x{80}-\x{10FFFF}]", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"
    text = F.col("row")[text_col]
    hit = F.col("hit_words").isNotNull()
    parts = F.when(hit, F.regexp_extract_all(text, F.lit(f"({word}+{gap}*)"), F.lit(1)))
    staged = _with_keys(docs, id_col, text_col).join(bad, _same_text(bad), "left").select("row", "hit_words", parts.alias("parts"))
    rest = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("hit_words"))
    kept = F.concat(F.regexp_extract(text, f"^{gap}*", 0), F.array_join(F.transform(rest, lambda i: F.get("parts", i)), ""))
    cleaned = F.when(hit, kept).otherwise(text)
    return staged.select(*[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
