"""Tokens, vocabularies and sparse text vectors as (review, index, value) rows.

These are the inspectable, SQL-comparable forms of the text features.  The
model-training path (``plaudit.plans.features``) builds the same numbers as
Spark ML vectors; vocabularies fitted here feed it directly.

Per-review term counts are computed right after the reviews are de-duplicated,
so they stay partitioned by ``review_id`` and need no further shuffle; only
per-term totals (after map-side combining) cross the network.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions import text
from plaudit.functions.vectors import vector_entries
from plaudit.operators.reviews import distinct_reviews
from plaudit.session import materialize


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Lower-case word tokens of each distinct review."""
    return distinct_reviews(reviews, {"tokens": text.tokenize(F.col("review_text"))})


def review_filtered_tokens(reviews: DataFrame, stop_words=text.DEFAULT_STOP_WORDS) -> DataFrame:
    return distinct_reviews(
        reviews, {"filtered": text.remove_stop_words(text.tokenize(F.col("review_text")), stop_words)}
    )


def review_ngrams(reviews: DataFrame) -> DataFrame:
    toks = review_tokens(reviews)
    return toks.select("review_id", F.col("tokens").alias("unigrams"), text.bigrams(F.col("tokens")).alias("bigrams"))


def term_frequencies(docs: DataFrame, tokens_col: str, term_col: str = "term") -> DataFrame:
    """(review_id, term, count) for every term of every document."""
    exploded = docs.select("review_id", F.explode(tokens_col).alias(term_col))
    return exploded.groupBy("review_id", term_col).agg(F.count("*").cast("double").alias("count"))


def fit_vocabulary(tf: DataFrame, vocab_size: int, min_docs: int = 1, term_col: str = "term") -> DataFrame:
    """Top ``vocab_size`` terms by occurrences (ties: term in code-point order).

    Only terms found in at least ``min_docs`` documents qualify.  Returns
    (term_index, term, occurrences, reviews) with at most ``vocab_size`` rows;
    the order is total, so the result does not depend on partitioning.
    """
    stats = tf.groupBy(term_col).agg(
        F.sum("count").cast("bigint").alias("occurrences"),
        F.count("*").alias("reviews"),
    ).where(F.col("reviews") >= min_docs)
    top = stats.orderBy(F.col("occurrences").desc(), F.col(term_col).asc()).limit(vocab_size)
    # ``top`` holds at most vocab_size rows, so this window is bounded by the parameter.
    w = Window.orderBy(F.col("occurrences").desc(), F.col(term_col).asc())
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_index"),
        term_col, "occurrences", "reviews",
    )


def term_vocabulary(labeled: DataFrame, vocab_size: int = 5000, min_docs: int = 5,
                    stop_words=text.DEFAULT_STOP_WORDS) -> DataFrame:
    docs = labeled.select("review_id", text.remove_stop_words(text.tokenize(F.col("text")), stop_words).alias("filtered"))
    return fit_vocabulary(term_frequencies(docs, "filtered"), vocab_size, min_docs)


def count_vector_rows(labeled: DataFrame, vocabulary: DataFrame, stop_words=text.DEFAULT_STOP_WORDS) -> DataFrame:
    """(review_id, term_index, term, count) for in-vocabulary terms of each review."""
    docs = labeled.select("review_id", text.remove_stop_words(text.tokenize(F.col("text")), stop_words).alias("filtered"))
    tf = term_frequencies(docs, "filtered")
    # The vocabulary is capped by its size parameter, so broadcasting it is bounded.
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return tf.join(vocab, "term").select("review_id", "term_index", "term", "count")


def hashed_term_count_rows(labeled: DataFrame, num_buckets: int = 5000,
                           stop_words=text.DEFAULT_STOP_WORDS) -> DataFrame:
    """(review_id, bucket, count): filtered terms folded into hash buckets as HashingTF does."""
    docs = labeled.select("review_id", text.remove_stop_words(text.tokenize(F.col("text")), stop_words).alias("filtered"))
    hashed = HashingTF(numFeatures=num_buckets, inputCol="filtered", outputCol="counts").transform(docs.where(F.col("filtered").isNotNull()))
    entries = hashed.select("review_id", F.inline(vector_entries(F.col("counts"))))
    return entries.select("review_id", F.col("index").alias("bucket"), F.col("value").alias("count"))


def tfidf_rows(hashed: DataFrame, documents: DataFrame, min_doc_freq: int = 5) -> DataFrame:
    """TF-IDF weights of hashed counts: ``tf * ln((N + 1) / (df + 1))``, 0 when df < min_doc_freq.

    ``N`` is the number of ``documents``; df comes from ``hashed`` restricted
    to those documents, so fitting on a training side is a matter of passing it.
    """
    hashed = materialize(hashed)
    fit_rows = hashed.join(documents.select("review_id"), "review_id", "left_semi")
    n_docs = documents.select(F.count("*")).scalar()
    df_table = fit_rows.groupBy("bucket").agg(F.count("*").alias("df"))
    weights = df_table.select(
        "bucket",
        F.when(F.col("df") >= min_doc_freq, F.ln((n_docs + 1.0) / (F.col("df") + 1.0))).otherwise(0.0).alias("weight"),
    )
    # One row per bucket: bounded by the bucket count parameter.
    out = hashed.join(F.broadcast(weights), "bucket", "left")
    return out.select(
        "review_id", "bucket", F.col("count").alias("tf"),
        (F.col("count") * F.coalesce(F.col("weight"), F.lit(0.0))).alias("value"),
    )


def ngram_count_vector_rows(labeled: DataFrame, vocab_size: int = 2500) -> DataFrame:
    """Counts of the top unigrams, then the top bigrams (index offset by the unigram vocabulary size)."""
    toks = labeled.select("review_id", text.tokenize(F.col("text")).alias("unigrams"))
    grams = toks.select("review_id", "unigrams", text.bigrams(F.col("unigrams")).alias("bigrams"))
    uni_tf = materialize(term_frequencies(grams, "unigrams", "ngram"))
    bi_tf = materialize(term_frequencies(grams, "bigrams", "ngram"))
    uni_vocab = fit_vocabulary(uni_tf, vocab_size, 1, "ngram")
    bi_vocab = fit_vocabulary(bi_tf, vocab_size, 1, "ngram")
    n_uni = uni_vocab.select(F.count("*")).scalar()
    uni = uni_tf.join(F.broadcast(uni_vocab.select("ngram", F.col("term_index").alias("feature_index"))), "ngram")
    bi = bi_tf.join(
        F.broadcast(bi_vocab.select("ngram", (F.col("term_index") + n_uni).cast("int").alias("feature_index"))),
        "ngram",
    )
    cols = ["review_id", "feature_index", "ngram", "count"]
    return uni.select(*cols).unionByName(bi.select(*cols))


def top_terms_by_label(labeled: DataFrame, k: int = 20, stop_words=text.DEFAULT_STOP_WORDS) -> DataFrame:
    """Per label, the ``k`` filtered terms found in the most reviews of that label."""
    docs = labeled.select(
        "review_id", "label",
        F.array_distinct(text.remove_stop_words(text.tokenize(F.col("text")), stop_words)).alias("terms"),
    )
    per_label = materialize(docs.select("label", F.explode("terms").alias("term")).groupBy("label", "term").agg(
        F.count("*").alias("reviews")
    ))
    label_sizes = labeled.groupBy("label").agg(F.count("*").alias("n"))
    parts = []
    for lab in (0, 1):
        # A distributed top-k per label value; labels are exactly 0 and 1.
        top = per_label.where(F.col("label") == lab).orderBy(F.col("reviews").desc(), F.col("term").asc()).limit(k)
        w = Window.orderBy(F.col("reviews").desc(), F.col("term").asc())
        parts.append(top.withColumn("rank", F.row_number().over(w).cast("int")))
    ranked = parts[0].unionByName(parts[1])
    return ranked.join(F.broadcast(label_sizes), "label").select(
        F.col("label").cast("int"), "rank", "term", "reviews",
        (F.col("reviews") / F.col("n")).alias("share"),
    )
