"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page or piece, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import (
    decontaminate, fill_in_middle, html_text, language_model, licenses, packing, personal_data, phrases, quality_model,
    quality_rules, sharding, simhash, toxicity_model,
)
from plaudit.llm.common import read_table
from plaudit.session import materialize


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words are part of them."""
    found = decontaminate.find_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs)
    m = F.col("measures")
    base = F.size(quality_rules.broken_rules(m, quality_rules.BASE_RULES)) > 0
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        base.alias("base_failed"), (F.size("broken") == 0).alias("kept"), "broken",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def byte_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Each document's place in one of eight shards of near-equal bytes."""
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    key = sharding.sort_key(F.col("text"), F.col("doc_id"))
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards, size, key)
    return placed.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that each document states, as its whole text or on a line of its own."""
    found = licenses.scan(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "whole_license", F.array_join("line_licenses", ",").alias("line_licenses"),
                        "n_license_lines")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    measured = materialize(docs.select("doc_id", held_out.alias("held_out"),
                                       quality_model.with_measures(F.col("text")).alias("measures")))
    rows = measured.join(labels, "doc_id", "left").withColumn("may_learn", ~F.col("held_out"))
    model = quality_model.fit_from(rows)
    scored = measured.select("doc_id", "held_out", quality_model.score(model, F.col("measures")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds emails, IP addresses, card and phone numbers, and secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_data.find_spans(F.col("text")).alias("spans"))
    # Spans come by kind, then start.
    written = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    clear = F.filter("spans", lambda s: s["clear"])
    staged = docs.select("doc_id", "spans", clear.alias("clear"))
    count = lambda kind: F.size(F.filter("clear", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.CLEAR_KINDS]
    return staged.select(
        "doc_id", *counts, F.sha2(F.array_join(F.transform("clear", written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under a language model learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, data_dir, "documents"), held_out)
    return scored.select(F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens",
                         F.col("word_score").alias("base_score"), "score", "bits_per_byte")


def middle_arrangements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, with digests of both texts."""
    made = fill_in_middle.rearrange(read_table(spark, data_dir, "documents"))
    output, form = F.col("output"), F.col("form")
    return made.select(
        F.col("id").alias("doc_id"), F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        fill_in_middle.digest(F.col("text"), F.col("pieces")).alias("output_sha256"),
        fill_in_middle.digest(output, fill_in_middle.original_order(output, form)).alias("restored_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words most keep together."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity_model.fit(toxicity_model.labelled_texts(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_model.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
