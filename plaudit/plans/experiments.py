"""Experiment runs: features fitted on the training side, classifiers scored on the test side.

The standard experiment grid compares four vectorisers, each with no reduction, PCA and
chi-square selection, training tuned logistic regression and boosted trees
(plus a linear SVM in the first cell); any other list of classifiers can be
compared the same way.  The labelled reviews, their split and folds are computed
once and persisted; each vectoriser is fitted once on the training side and shared
by its three reductions.  Cells do not depend on each other, so several run at the
same time and fill the executors that a single small fit leaves idle.  A cell's
metric rows are written to the results table as soon as it finishes, and a re-run
skips what is already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from plaudit.operators import reviews as review_ops
from plaudit.operators import sentiment, split
from plaudit.plans import classifiers as clf
from plaudit.plans import features as feat
from plaudit.session import cached, sized_for_training
from plaudit.sources import results

# Cells of the standard experiment grid: name -> (vectoriser, reduction).
CELLS = {
    "tfidf_models": ("tfidf", "none"),
    "tfidf_pca_models": ("tfidf", "pca"),
    "tfidf_chisq_models": ("tfidf", "chisq"),
    "counts_models": ("countvectorizer", "none"),
    "counts_pca_models": ("countvectorizer", "pca"),
    "counts_chisq_models": ("countvectorizer", "chisq"),
    "ngram_models": ("bigram", "none"),
    "ngram_pca_models": ("bigram", "pca"),
    "ngram_chisq_models": ("bigram", "chisq"),
    "word2vec_models": ("word2vec", "none"),
    "word2vec_pca_models": ("word2vec", "pca"),
    "word2vec_chisq_models": ("word2vec", "chisq"),
}
GRID_CLASSIFIERS = ("logistic_cv", "gradient_boost")
COMPARED_CLASSIFIERS = ("logistic_regression", "linear_svc", "random_forest", "gradient_boost")
CELLS_AT_ONCE = 6


def cell_classifiers(experiment: str) -> tuple[str, ...]:
    if experiment == "tfidf_models":
        return (*GRID_CLASSIFIERS, "linear_svc")
    return GRID_CLASSIFIERS


def cell_spec(experiment: str, base: feat.FeatureSpec = feat.FeatureSpec()) -> feat.FeatureSpec:
    vectorizer, reduction = CELLS[experiment]
    return replace(base, vectorizer=vectorizer, reduction=reduction)


def experiment_rows(reviews: DataFrame, rule: review_ops.LabelRule = review_ops.DEFAULT_RULE,
                    split_rule: split.SplitRule = split.DEFAULT_SPLIT,
                    lexicon: DataFrame | None = None, modifiers: DataFrame | None = None) -> DataFrame:
    """Labelled reviews with side and fold.

    Labels are fixed before anything is fitted; ``label`` is a double, as
    Spark ML expects.  With a lexicon, the four sentiment scores are joined on.
    """
    labeled = review_ops.labeled_reviews(reviews, rule)
    rows = labeled.select(
        "review_id", "reviewer_id", "item_id", "category", "text", "rating",
        F.col("label").cast("double").alias("label"),
        split.side_column(split_rule).alias("side"),
        split.fold_column(split_rule).alias("fold"),
    )
    if lexicon is not None:
        scores = sentiment.sentiment_scores(rows.select("review_id", "text"), lexicon, modifiers)
        rows = rows.join(scores, "review_id", "left").fillna(0.0, list(feat.SENTIMENT_INPUTS))
    return rows


def train_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("side") == "train")


def test_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("side") == "test")


def _result_row(experiment: str, spec: feat.FeatureSpec, classifier: str, m: dict) -> dict:
    total = m["total"]
    positives = (m["tp"] or 0) + (m["fn"] or 0)
    row = {
        "experiment": experiment, "vectorizer": spec.vectorizer, "reduction": spec.reduction,
        "classifier": classifier, "class_balance": positives / total if total else None,
    }
    row.update({c: m.get(c) for c in ("tp", "tn", "fp", "fn", "total", "accuracy", "precision",
                                      "recall", "f1", "auc_label", "auc_score")})
    return row


class CellRun:
    """Fitted pieces of one cell, kept for callers that score more rows later."""

    def __init__(self, featurizer: feat.Featurizer, models: dict, rows: DataFrame):
        self.featurizer = featurizer
        self.models = models
        self.rows = rows


def run_cell(spark: SparkSession, rows: DataFrame, experiment: str, spec: feat.FeatureSpec,
             classifiers=None, results_path: str | None = None,
             text_stage: feat.TextStage | None = None,
             cls_spec: clf.ClassifierSpec = clf.ClassifierSpec()) -> CellRun:
    """Fit features on the training side, train each classifier, score the test side.

    All classifiers are scored in one pass.  The metric rows (one per classifier)
    are appended to ``results_path``.
    """
    classifiers = tuple(classifiers or cell_classifiers(experiment))
    for name in classifiers:
        if name == "naive_bayes" and spec.can_be_negative:
            raise ValueError("multinomial naive Bayes needs non-negative features; this feature chain can be negative")
    keep = ["review_id", "label", "fold", "features"]
    with ExitStack() as kept:
        train = feat.fit_inputs(feat.prepare(train_side(rows), spec), spec)
        if text_stage is None:
            train = kept.enter_context(cached(train))
            text_stage = feat.fit_text(train, spec)
        train_text = kept.enter_context(cached(text_stage.training_rows(train, spec)))
        featurizer = feat.fit_on_text(train_text, text_stage, spec)
        train_f = kept.enter_context(cached(featurizer.transform_text(train_text).select(*keep)))
        train_f = sized_for_training(train_f)
        test_f = kept.enter_context(cached(featurizer.transform(test_side(rows)).select(*keep)))
        models = {name: clf.fit_classifier(name, train_f, cls_spec, spec.can_be_negative) for name in classifiers}
        scores = clf.evaluate(list(models.values()), test_f)
    out = [_result_row(experiment, spec, name, scores[name]) for name in classifiers]
    table = spark.createDataFrame(out, results.RESULT_SCHEMA)
    if results_path:
        results.write_results(table, results_path)
    return CellRun(featurizer, models, table)


def at_once(jobs: Iterable[Callable[[], object]], most: int) -> Iterator:
    """Results of ``jobs``, which submit Spark jobs from up to ``most`` threads, in the order they finish.

    After a failure no further job starts, and the failure is raised.
    """
    with ThreadPoolExecutor(max_workers=most) as pool:
        running = [pool.submit(inheritable_thread_target(job)) for job in jobs]
        try:
            for done in as_completed(running):
                yield done.result()
        finally:
            for job in running:
                job.cancel()


def run_grid(spark: SparkSession, reviews: DataFrame, results_path: str, cells=tuple(CELLS),
             classifiers: tuple[str, ...] | None = None, base: feat.FeatureSpec = feat.FeatureSpec(),
             most_at_once: int = CELLS_AT_ONCE) -> DataFrame:
    """Train and score every classifier of every cell that is not yet in the results table; return the rows of all.

    Without ``classifiers``, each cell trains those of the standard grid.  Cells
    sharing a vectoriser reuse one fitted text stage.
    """
    wanted = {(cell, name) for cell in cells for name in classifiers or cell_classifiers(cell)}
    missing = wanted - results.stored_runs(spark, results_path)
    todo = {cell: tuple(n for n in classifiers or cell_classifiers(cell) if (cell, n) in missing) for cell in cells}
    todo = {cell: names for cell, names in todo.items() if names}
    if todo:
        with cached(experiment_rows(reviews)) as rows:
            def fit_text(vectorizer: str) -> tuple[str, feat.TextStage]:
                spec = replace(base, vectorizer=vectorizer, reduction="none")
                with cached(feat.fit_inputs(feat.prepare(train_side(rows), spec), spec)) as train:
                    return vectorizer, feat.fit_text(train, spec)

            def run(cell: str) -> DataFrame:
                stage = texts[CELLS[cell][0]]
                return run_cell(spark, rows, cell, cell_spec(cell, base), classifiers=todo[cell], text_stage=stage).rows

            vectorizers = dict.fromkeys(CELLS[cell][0] for cell in todo)
            texts = dict(at_once([partial(fit_text, v) for v in vectorizers], most_at_once))
            # The longest come first: dense vectors cost most.
            order = sorted(todo, key=lambda cell: not cell_spec(cell, base).can_be_negative)
            for finished in at_once([partial(run, cell) for cell in order], most_at_once):
                results.write_results(finished, results_path)
    pairs = spark.createDataFrame(sorted(wanted), "experiment string, classifier string")
    return results.read_results(spark, results_path).join(F.broadcast(pairs), ["experiment", "classifier"]).select(
        *results.RESULT_COLUMNS)


def best_experiment(grid: DataFrame) -> DataFrame:
    """The grid row with the highest accuracy (ties: higher F1, then experiment and classifier)."""
    best = grid.orderBy(
        F.col("accuracy").desc_nulls_last(), F.col("f1").desc_nulls_last(),
        F.col("experiment").asc(), F.col("classifier").asc(),
    ).limit(1)
    return best.select("experiment", "vectorizer", "reduction", "classifier", "accuracy", "precision",
                       "recall", "f1", "total")


PER_CATEGORY_SCHEMA = (
    "category string, kept bigint, class_balance double, tp bigint, tn bigint, fp bigint, fn bigint, "
    "total bigint, accuracy double, precision double, recall double, f1 double, auc_label double, auc_score double"
)


def _constant_prediction(rows: DataFrame) -> dict:
    """Metrics when the training side cannot train a classifier (empty or a single label).

    Every test review is predicted as the training side's majority label
    (0 when there is no training review), scored by the training positive share.
    """
    from plaudit.operators import metrics as metric_ops

    train = train_side(rows)
    stats = train.agg(F.count("*").alias("n"), F.avg("label").alias("share")).first()
    share = float(stats["share"]) if stats["n"] else 0.0
    pred = 1 if share > 0.5 else 0
    test = test_side(rows).select("label", F.lit(pred).alias("prediction"), F.lit(share).alias("score"))
    return metric_ops.metrics_row(test).first().asDict()


def per_category_runs(spark: SparkSession, reviews: DataFrame, category_sources: DataFrame,
                      results_path: str, spec: feat.FeatureSpec | None = None) -> DataFrame:
    """Run TF-IDF, chi-square selection and boosted trees separately for each enabled category.

    Only categories enabled in ``category_sources`` are read.  Each category's
    reviews are labelled, split and featurised on their own; sides are the
    same as in the global split because they depend only on the review id.  A
    category that cannot train a classifier is stored as classifier ``constant``.
    """
    spec = spec or cell_spec("tfidf_chisq_models")
    from plaudit.sources.category_sources import enabled_sources

    enabled = {src["category"] for src in enabled_sources(category_sources)}

    def run(category: str) -> dict | None:
        experiment = f"per_category_{category}"
        with cached(experiment_rows(reviews.where(F.col("category") == category))) as rows:
            counts = rows.agg(
                F.count("*").alias("kept"),
                F.count_if((F.col("side") == "train") & (F.col("label") == 1)).alias("train_pos"),
                F.count_if((F.col("side") == "train") & (F.col("label") == 0)).alias("train_neg"),
            ).first()
            if counts["kept"] == 0:
                return None
            if counts["train_pos"] and counts["train_neg"]:
                m = run_cell(spark, rows, experiment, spec, classifiers=("gradient_boost",)).rows.first().asDict()
            else:
                m = _result_row(experiment, spec, "constant", _constant_prediction(rows))
        return {"category": category, "kept": counts["kept"], **m}

    out = [m for m in at_once([partial(run, c) for c in sorted(enabled)], CELLS_AT_ONCE) if m]
    if out:
        table = [{c: m[c] for c in results.RESULT_COLUMNS} for m in out]
        results.write_results(spark.createDataFrame(table, results.RESULT_SCHEMA), results_path)
    shown = [c.split()[0] for c in PER_CATEGORY_SCHEMA.split(", ")]
    out = [{c: m[c] for c in shown} for m in out]
    return spark.createDataFrame(out, PER_CATEGORY_SCHEMA)
