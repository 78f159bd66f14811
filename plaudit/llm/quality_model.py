"""Quality classifier learned from trusted positives and unlabelled text.

A logistic model over text measures minimises the non-negative unbiased risk of
positive-unlabelled learning.  The loss of unlabelled rows, taken as negatives,
is reduced by the share that positives cause in it; that share is the estimated
class prior times the positives' own loss.  A difference below zero counts as
zero: there the model has begun to fit the sample, and the fit ends.

The measures of every document are computed once.  Each step of the fit sums
loss, gradient and curvature over all rows in their partitions; only these sums,
whose size is that of the model, reach the driver.

Defined results: a null or empty text has measures of zero and is scored like
any other.  Repeated rows are scored alike.  Without any positive or any
unlabelled row every score is 0.5.  An empty table has no scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.quality_rules import STOP_WORDS
from plaudit.session import materialize

_STOP = frozenset(STOP_WORDS)
_MARKS = "!?|#$%&*<>=_/\\{}[]~^"


def measures(text: str | None) -> list[float]:
    """Numbers that describe a text's form, none of which grows with its length."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * 13
    lower = text.lower().split()
    lines = [x for x in text.split("\n") if x.strip()]
    chars = sum(map(len, words))
    marks = [text.count(c) for c in _MARKS]
    return [
        min(n, 50) / 50,
        chars / n / 10,
        len(set(lower)) / n ** 0.9,
        sum(map(eq, lower, lower[1:])) / n,
        sum(map(_STOP.__contains__, lower)) / n,
        sum(map(str.isupper, words)) / n,
        min(marks[0] / n, 1.0),
        min(marks[2] / n, 1.0),
        min(sum(marks[3:]) / n, 1.0),
        min((text.count(".") + text.count(",")) / n, 1.0),
        min(sum(map(text.count, "0123456789")) / chars, 1.0),
        len(set(lines)) / len(lines),
        min(len(lines) / n, 1.0),
    ]


def with_measures(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts], dtype=object)

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the intercept
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_expand((x - self.mean) / self.scale) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def _expand(z: np.ndarray) -> np.ndarray:
    """Bounded values, their squares and a constant."""
    z = np.clip(z, -4, 4)
    return np.concatenate([z, z * z / 4, np.ones((len(z), 1))], axis=1)


def _sums(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Count and sum of expanded rows, and their loss as negatives with its gradient and curvature, in one array."""
    f = x @ w
    s = _sigmoid(f)
    curvature = (x * (s * (1 - s))[:, None]).T @ x
    return np.concatenate([[len(x), np.logaddexp(0, f).sum()], x.sum(axis=0), s @ x, curvature.ravel()])


def minimise(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, prior: float, steps: int = 30,
             decay: float = 1e-2) -> np.ndarray:
    """Weights of least non-negative risk, by Newton steps.

    ``sums`` gives those of the positive and of the unlabelled rows for some weights.
    A positive's loss as a positive is its loss as a negative less its value, so
    the whole risk is the unlabelled loss less the positives' mean value, times ``prior``.
    """

    def risk(w: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        p, u = (total / total[0] for total in sums(w))
        centre = prior * p[2 : 2 + width]
        negative = u[1] - prior * p[1]
        return (prior * p[1] - centre @ w + max(0.0, negative) + decay / 2 * w @ w, negative,
                u[2 + width : 2 + 2 * width] - centre + decay * w, u[2 + 2 * width :].reshape(width, width) + decay * np.eye(width))

    w = np.zeros(width)
    value, negative, gradient, curvature = risk(w)
    for _ in range(steps):
        move = np.linalg.solve(curvature, gradient)
        tried = risk(w - move)
        while tried[0] > value and np.abs(move).max() > 1e-3:
            move = move / 2
            tried = risk(w - move)
        gain = value - tried[0]
        if gain > 0:
            w, (value, negative, gradient, curvature) = w - move, tried
        if gain < 1e-5 or negative < 0:
            break
    return w


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Fit to measures held in memory."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    p, u = _expand((positive - mean) / scale), _expand((unlabelled - mean) / scale)
    return QualityModel(mean, scale, minimise(lambda w: (_sums(p, w), _sums(u, w)), p.shape[1], prior), prior)


def fit_from(rows: DataFrame, quality: str = "quality", vector: str = "measures", may_learn: str = "may_learn") -> QualityModel | None:
    """Fit from measured ``rows``; ``quality`` is 1, 0 or null, and counts only where ``may_learn`` holds.

    Rows of quality 1 are the trusted positives.  The prior is their share among
    labelled rows; rows without a usable label are the unlabelled text.
    """
    label = F.when(F.col(may_learn), F.col(quality))
    known = materialize(rows.select(label.alias("label"), F.col(vector).alias("measures")))
    n = len(measures(None))
    at = [F.col("measures")[k] for k in range(n)]
    found = known.agg(F.avg("label"), F.count_if(F.col("label") == 1), F.count_if(F.col("label").isNull()),
                      *map(F.avg, at), *map(F.stddev_pop, at)).first()
    prior, positives, unlabelled = found[:3]
    if not positives or not unlabelled:
        return None
    mean, scale = np.array(found[3 : 3 + n]), np.array(found[3 + n :]) + 1e-3
    used = known.where("label = 1 or label is null").select(F.col("label").isNotNull().alias("positive"), "measures")

    def sums(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {True: 0.0, False: 0.0}
            for batch in batches:
                x = _expand((batch.column("measures").flatten().to_numpy().reshape(-1, n) - mean) / scale)
                positive = batch.column("positive").to_numpy(zero_copy_only=False)
                for which in totals:
                    totals[which] = totals[which] + _sums(x[positive == which], w)
            some = {k: v for k, v in totals.items() if np.ndim(v)}
            yield pa.RecordBatch.from_pydict({"positive": pa.array(some.keys(), pa.bool_()),
                                              "sums": pa.array(list(some.values()), pa.list_(pa.float64()))})

        parts = used.mapInArrow(of_part, "positive boolean, sums array<double>")
        places = parts.select("positive", F.posexplode("sums").alias("place", "value"))
        total = places.groupBy("positive", "place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
        return total.loc[total["positive"], "value"].to_numpy(), total.loc[~total["positive"], "value"].to_numpy()

    prior = min(float(prior), 0.99)
    return QualityModel(mean, scale, minimise(sums, 2 * n + 1, prior), prior)


def score(model: QualityModel | None, vector: Column) -> Column:
    if model is None:
        return F.lit(0.5)
    scorer: Callable[[np.ndarray], np.ndarray] = model.scores

    @F.pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(scorer(np.array(x.tolist(), dtype=float)) if len(x) else [], dtype=float)

    return scored(vector)
