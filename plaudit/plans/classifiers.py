"""Classifiers, their tuning grids and how their predictions are scored.

Every classifier trains on rows with ``features`` and a double ``label``, and
its predictions carry ``prediction`` (0 or 1) and ``score``: the probability
of label 1, or the margin for the linear SVM, which has no probability.
Estimators are seeded so that repeated runs give the same models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators import metrics

CLASSIFIERS = (
    "logistic_regression", "logistic_cv", "naive_bayes", "random_forest", "random_forest_cv",
    "gradient_boost", "linear_svc",
)
TUNED = ("logistic_cv", "random_forest_cv")


@dataclass(frozen=True)
class ClassifierSpec:
    seed: int = 42
    folds: int = 5
    parallelism: int = 8


def base_estimator(name: str, spec: ClassifierSpec = ClassifierSpec()):
    common = {"featuresCol": "features", "labelCol": "label"}
    # Tree learners: more memory per pass and cached node ids mean fewer passes
    # over the data per tree level; the fitted trees are the same.
    trees = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
    if name == "logistic_regression":
        return LogisticRegression(maxIter=30, regParam=0.3, elasticNetParam=0.0, threshold=0.5, **common)
    if name == "logistic_cv":
        return LogisticRegression(maxIter=20, threshold=0.5, **common)
    if name == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    if name in ("random_forest", "random_forest_cv"):
        return RandomForestClassifier(numTrees=100, maxDepth=5, maxBins=32, impurity="gini", seed=spec.seed,
                                      **trees, **common)
    if name == "gradient_boost":
        return GBTClassifier(maxIter=30, maxDepth=5, stepSize=0.1, lossType="logistic", seed=spec.seed,
                             **trees, **common)
    if name == "linear_svc":
        return LinearSVC(maxIter=30, regParam=0.0, fitIntercept=True, **common)
    raise ValueError(f"unknown classifier {name!r}; expected one of {CLASSIFIERS}")


def param_grid(name: str, est):
    """The tuning grid; the first parameter varies slowest, as in the result rows."""
    if name == "logistic_cv":
        return ([0.1, 0.3], [0.0, 0.1]), (
            ParamGridBuilder().addGrid(est.regParam, [0.1, 0.3]).addGrid(est.elasticNetParam, [0.0, 0.1]).build()
        ), (est.regParam, est.elasticNetParam)
    if name == "random_forest_cv":
        return ([50, 100, 150], [3, 4, 5]), (
            ParamGridBuilder().addGrid(est.numTrees, [50, 100, 150]).addGrid(est.maxDepth, [3, 4, 5]).build()
        ), (est.numTrees, est.maxDepth)
    raise ValueError(f"{name!r} has no tuning grid")


class LabelAreaEvaluator(Evaluator):
    """ROC area of the 0/1 prediction, the tuning criterion, in one aggregation.

    With two values to tell apart, the area is the mean of the true positive and
    the true negative rate.  It is 0 where a label is missing.
    """

    def _evaluate(self, dataset: DataFrame) -> float:
        area = metrics.with_scores(metrics.confusion_counts(dataset)).first()["auc_label"]
        return 0.0 if area is None else area


def score_column(name: str):
    if name == "linear_svc":
        return vector_to_array(F.col("rawPrediction"))[1]
    return vector_to_array(F.col("probability"))[1]


@dataclass
class FittedClassifier:
    name: str
    model: object
    cv_table: list | None = None  # (grid_a, grid_b, mean_cv_auc) per grid point, in grid order

    def predict(self, features: DataFrame) -> DataFrame:
        out = self.model.transform(features)
        return out.withColumn("score", score_column(self.name)).withColumn(
            "prediction", F.col("prediction").cast("int")
        )


def fit_classifier(name: str, train: DataFrame, spec: ClassifierSpec = ClassifierSpec(),
                   features_can_be_negative: bool = False) -> FittedClassifier:
    """Fit ``name`` on training rows (``features``, double ``label`` and, for tuning, ``fold``)."""
    if name == "naive_bayes" and features_can_be_negative:
        raise ValueError("multinomial naive Bayes needs non-negative features; this feature chain can be negative")
    est = base_estimator(name, spec)
    if name not in TUNED:
        return FittedClassifier(name, est.fit(train))
    (values_a, values_b), grid, _ = param_grid(name, est)
    cv = CrossValidator(
        estimator=est, estimatorParamMaps=grid, evaluator=LabelAreaEvaluator(),
        numFolds=spec.folds, foldCol="fold", parallelism=spec.parallelism, seed=spec.seed,
    )
    cv_model = cv.fit(train)
    table = []
    i = 0
    for a in values_a:
        for b in values_b:
            table.append((float(a), float(b), float(cv_model.avgMetrics[i])))
            i += 1
    return FittedClassifier(name, cv_model.bestModel, table)


def evaluate(fitted: list[FittedClassifier], test: DataFrame) -> dict[str, dict]:
    """Each classifier's metrics on the same test rows, computed together: counts, scores and both ROC areas."""
    scored = [f.predict(test).select(F.lit(f.name).alias("classifier"), "label", "prediction", "score") for f in fitted]
    found = {r["classifier"]: r.asDict() for r in metrics.metrics_by(reduce(DataFrame.union, scored), "classifier").collect()}
    nothing = dict.fromkeys(metrics.METRIC_COLUMNS) | dict.fromkeys(("tp", "tn", "fp", "fn", "total"), 0)
    return {f.name: found.get(f.name, nothing) for f in fitted}


def cv_rows(fitted: FittedClassifier, test_metrics: dict) -> list[dict]:
    """One row per grid point; test metrics only on the chosen (first best) point."""
    best = max(range(len(fitted.cv_table)), key=lambda i: (fitted.cv_table[i][2], -i))
    rows = []
    for i, (a, b, auc) in enumerate(fitted.cv_table):
        row = {"grid_a": a, "grid_b": b, "mean_cv_auc": auc, "chosen": i == best}
        for c in metrics.METRIC_COLUMNS:
            row[c] = test_metrics.get(c) if i == best else None
        rows.append(row)
    return rows
