"""Toxicity classifier over character n-grams, weighted by naive Bayes log-count ratios.

A text's n-grams of 3 to 6 characters fall into ``2 ** BITS`` hashed features.
One pass over the labelled texts counts, for each feature, the toxic and the
clean texts that hold it.  The features that tell the two classes apart best are
kept, each scaled by the logarithm of its two shares' ratio, and a linear
classifier is fitted to them.  A feature's value is how often it occurs in a
thousand characters, so that texts of every length are judged alike.

The classifier learns from at most ``MOST_LABELLED`` labelled texts, drawn by the
hash of their id, so that only those texts are moved.  The fit runs as a Spark ML
job; only the kept features' numbers reach the driver.

Defined results: a null text is scored like an empty one, by the classifier's
intercept.  Repeated rows count and score each for themselves.  Labels other than
0 and 1 are ignored.  Every score is 1 if all labels are toxic, and 0 if none is
or there are no labels.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.session import materialize

SHORTEST, LONGEST = 3, 6
BITS = 20
KEPT_FEATURES = 4096
MOST_LABELLED = 40_000
PENALTY = 1e-3
_MOST = 3.0  # occurrences in a thousand characters beyond which a feature says no more
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 20  # characters hashed at once
_FITTING_TASKS = 16


def ngram_features(text: str | None) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of a text, in blocks of bounded size.

    Letter case is ignored, and white space of any kind and length is one space.
    """
    letters = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le", "replace"), dtype="<u4")
    for start in range(0, len(letters), _BLOCK):
        block = letters[start : start + _BLOCK + LONGEST - 1].astype(np.uint64)
        own = min(_BLOCK, len(letters) - start)
        value = np.zeros(len(block), dtype=np.uint64)
        for n in range(1, LONGEST + 1):
            if len(block) < n:
                break
            value = value[: len(block) - n + 1] * _STEP + block[n - 1 :] + np.uint64(1)
            if n >= SHORTEST:
                yield (value[:own] * _SPREAD >> np.uint64(64 - BITS)).astype(np.int64)


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each feature met in a task, the clean and the toxic texts that hold it."""
    found = np.zeros((2, 1 << BITS), dtype=np.int64)
    last = np.full(1 << BITS, -1, dtype=np.int64)  # the text that held a feature last
    place = np.zeros(1 << BITS, dtype=np.int64)
    k = 0
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            for features in ngram_features(text):
                new = features[last[features] != k]
                last[new] = k
                order = np.arange(len(new))
                place[new] = order  # of equal features, only the one written last finds its own number again
                found[label, new[place[new] == order]] += 1
            k += 1
    held = np.flatnonzero(found.any(axis=0))
    yield pd.DataFrame({"feature": held, "clean": found[0, held], "toxic": found[1, held]})


@dataclass(frozen=True)
class ToxicityModel:
    """Column ``k`` of the classifier is feature ``features[k]``, scaled by ``ratios[k]``."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def places(self) -> np.ndarray:
        """The column of every feature, -1 for those not kept."""
        places = np.full(1 << BITS, -1, dtype=np.int32)
        places[self.features] = np.arange(len(self.features), dtype=np.int32)
        return places

    def values(self, text: str | None, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns that a text fills, and their scaled values."""
        counts = np.zeros(len(self.features), dtype=np.int64)
        for features in ngram_features(text):
            columns = places[features]
            counts += np.bincount(columns[columns >= 0], minlength=len(counts))
        filled = np.flatnonzero(counts)
        rate = np.minimum(counts[filled] * 1000 / (len(text or "") + 50), _MOST)
        return filled, rate * self.ratios[filled]


def log_count_ratios(labelled: DataFrame, toxic_texts: int, clean_texts: int, kept: int = KEPT_FEATURES) -> DataFrame:
    """``(feature, ratio)`` of the ``kept`` features whose shares in toxic and clean texts differ most surely."""
    counts = labelled.mapInPandas(_count_texts, "feature long, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = lambda name, n: F.col(name) / F.lit(float(n))
    pooled = (F.col("clean") + F.col("toxic") + 1) / F.lit(float(toxic_texts + clean_texts))
    sureness = F.abs(share("toxic", toxic_texts) - share("clean", clean_texts)) / F.sqrt(pooled)
    smooth = lambda name, n: F.ln((F.col(name) + 1) / F.lit(n + 2.0))
    ratio = smooth("toxic", toxic_texts) - smooth("clean", clean_texts)
    return counts.orderBy(sureness.desc(), "feature").limit(kept).select("feature", ratio.alias("ratio"))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most: int = MOST_LABELLED) -> DataFrame:
    """``(text, label)`` of at most ``most`` labels and their documents; ``labels`` holds ``id_col`` and ``label``."""
    drawn = labels.where(F.col("label").isin(0, 1)).select(F.col(f"`{id_col}`").alias("id"), "label")
    drawn = drawn.orderBy(F.xxhash64("id"), "label").limit(most)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.join(F.broadcast(drawn), "id").select("text", "label")


def fit(labelled: DataFrame, kept: int = KEPT_FEATURES) -> ToxicityModel:
    """Fit on ``labelled`` rows of ``text`` and ``label`` (1 for toxic, 0 for clean)."""
    labelled = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int").alias("label"))
    labelled = materialize(labelled.repartition(_FITTING_TASKS))
    toxic, every = labelled.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    none = np.zeros(0)
    if not toxic or toxic == every:
        return ToxicityModel(none.astype(np.int64), none, none, float("inf") if toxic else float("-inf"))
    chosen = sorted(log_count_ratios(labelled, toxic, every - toxic, kept).collect())
    features = np.array([r["feature"] for r in chosen], dtype=np.int64)
    bare = ToxicityModel(features, np.array([r["ratio"] for r in chosen]), np.zeros(len(features)), 0.0)

    @F.pandas_udf("columns array<int>, values array<double>")
    def scaled(texts: pd.Series) -> pd.DataFrame:
        places = bare.places()
        rows = [bare.values(t, places) for t in texts]
        return pd.DataFrame({"columns": [r[0] for r in rows], "values": [r[1] for r in rows]})

    width = len(features)
    vector = F.udf(lambda columns, values: Vectors.sparse(width, columns, values), VectorUDT())
    rows = materialize(labelled.select(F.col("label").cast("double").alias("label"), scaled(F.col("text")).alias("x")))
    rows = rows.select("label", vector("x.columns", "x.values").alias("features")).persist()
    learner = LogisticRegression(maxIter=100, regParam=PENALTY, elasticNetParam=0.0, standardization=False)
    fitted = learner.fit(rows)
    rows.unpersist()
    return ToxicityModel(features, bare.ratios, fitted.coefficients.toArray(), float(fitted.intercept))


def score(model: ToxicityModel, text: Column) -> Column:
    """How likely each text is toxic, from 0 to 1."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        places = model.places()
        sums = []
        for t in texts:
            columns, values = model.values(t, places)
            sums.append(model.intercept + float(values @ model.weights[columns]))
        return pd.Series(0.5 * (1 + np.tanh(0.5 * np.array(sums, dtype=float))), dtype=float)

    return scored(text)
