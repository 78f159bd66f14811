"""Evaluation of predictions against labels, each in one pass over the rows.

Input rows carry a ``label``, a 0/1 ``prediction`` and optionally a continuous
``score``.  Undefined ratios (an empty side, no predicted positives) are null
rather than errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = (
    "tp", "tn", "fp", "fn", "total", "accuracy", "precision", "recall", "f1", "auc_label", "auc_score",
)


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """TP, TN, FP, FN and total; rows outside 0/1 count only in the total."""
    y, p = F.col(label), F.col(prediction)
    return pred.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count("*").alias("total"),
    )


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_scores(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 and the 0/1 ROC area to a counts row."""
    tp, tn, fp, fn, total = (F.col(c) for c in ("tp", "tn", "fp", "fn", "total"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    out = counts.withColumns({
        "accuracy": _ratio(tp + tn, total),
        "precision": precision,
        "recall": recall,
    })
    out = out.withColumn(
        "f1", F.try_divide(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    # With the 0/1 prediction as the score the ROC curve has one inner point,
    # so its area is the mean of the true positive and true negative rates.
    return out.withColumn("auc_label", (recall + _ratio(tn, tn + fp)) / 2.0)


def classification_scores(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return with_scores(confusion_counts(pred, label, prediction)).select(
        "accuracy", "precision", "recall", "f1"
    )


def score_auc(pred: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC area of a continuous score, ties counting one half, as a one-row table.

    Rows are grouped by distinct score (a shuffle with map-side combining), the
    distinct scores are range-partitioned and sorted, and each score's count of
    lower-scored negatives is its partition's running sum plus the totals of
    all earlier partitions.  Only one number per partition reaches the driver.
    """
    from plaudit.operators.ranking import prefix_sums

    y = F.col(label)
    by_score = (
        pred.where(F.col(score).isNotNull() & y.isin(0, 1))
        .groupBy(F.col(score).cast("double").alias("s"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )
    ranked = prefix_sums(by_score, "s", ["neg"])
    # ``neg_before`` counts negatives with a strictly lower score.
    return ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    ).select(F.try_divide(F.col("u"), F.col("n_pos") * F.col("n_neg")).alias("auc_score"))


def metrics_by(pred: DataFrame, key: str, label: str = "label", prediction: str = "prediction",
               score: str = "score") -> DataFrame:
    """The metrics of :func:`metrics_row` for every value of ``key``, from one pass over the rows.

    Rows are aggregated by key and score.  The running count of negatives goes
    on over all keys in a row; what earlier keys add to it is taken off again.
    """
    from plaudit.operators.ranking import prefix_sums

    y, p = F.col(label), F.col(prediction)
    scored = F.col("at.s").isNotNull()
    by_score = pred.groupBy(F.struct(F.col(key).alias("k"), F.col(score).cast("double").alias("s")).alias("at")).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count("*").alias("total"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"),
    ).withColumns({c: F.when(scored, F.col(c)).otherwise(0) for c in ("pos", "neg")})
    sums = prefix_sums(by_score, "at", ["neg"]).groupBy(F.col("at.k").alias(key)).agg(
        *[F.sum(c).alias(c) for c in ("tp", "tn", "fp", "fn", "total")],
        F.try_divide(
            F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)) - F.sum("pos") * F.min("neg_before"),
            F.sum("pos") * F.sum("neg"),
        ).alias("auc_score"),
    )
    return with_scores(sums).select(key, *METRIC_COLUMNS)


def metrics_row(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                score: str | None = "score") -> DataFrame:
    """One row: confusion counts, scores and both ROC areas."""
    counts = with_scores(confusion_counts(pred, label, prediction))
    if score is None:
        return counts.withColumn("auc_score", F.lit(None).cast("double")).select(*METRIC_COLUMNS)
    auc = score_auc(pred, label, score)
    both = counts.join(auc, how="left")
    return both.select(*METRIC_COLUMNS)
