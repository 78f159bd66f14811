"""Job entry points: each reads the tables of a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per table (``reviews.parquet``, ``vote_snapshots.parquet``,
``lexicon.parquet``, ``modifiers.parquet``, ``category_sources.parquet``).
Jobs that write tables (models, results, streams) put them below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators import approx, metrics, reports, reviews, sentiment, split, terms, vote_state
from plaudit.operators import features as feature_rows
from plaudit.session import cached, materialize
from plaudit.sources import tables


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_reviews(spark, data_dir)


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.labeled_reviews(_reviews(spark, data_dir))


# --- votes, labels and style -------------------------------------------------

def style_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the writing style of helpful reviews differs from the rest."""
    return reviews.style_by_label(_reviews(spark, data_dir))


def vote_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.vote_helpfulness(_reviews(spark, data_dir))


def labeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labeled(spark, data_dir)


def style_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.style_count_table(_reviews(spark, data_dir))


def style_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.style_ratio_table(_reviews(spark, data_dir))


def lexicon_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.lexicon_valence(_reviews(spark, data_dir), tables.read_lexicon(spark, data_dir))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound sentiment of each distinct review."""
    docs = reviews.distinct_reviews(_reviews(spark, data_dir), {"text": F.col("review_text")})
    return sentiment.sentiment_scores(docs, tables.read_lexicon(spark, data_dir), tables.read_modifiers(spark, data_dir))


def valence_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    val = sentiment.lexicon_valence(
        _reviews(spark, data_dir), tables.read_lexicon(spark, data_dir), carry={"rating": F.col("overall")}
    )
    return val.groupBy("rating").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("matched") > 0).alias("with_matches"),
        F.avg("valence_sum").alias("mean_valence_sum"),
        F.avg("compound").alias("mean_compound"),
    )


# --- reports -----------------------------------------------------------------

def invalid_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invalid_review_report(_reviews(spark, data_dir))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_threshold_sweep(_reviews(spark, data_dir))


def vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vote_distribution(_reviews(spark, data_dir))


def style_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.style_by_rating(_reviews(spark, data_dir))


def helpfulness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.helpfulness_by_category(_reviews(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reviewer_activity(_reviews(spark, data_dir))


def item_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.item_review_summary(_reviews(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_review_trend(_reviews(spark, data_dir))


def duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_review_texts(_reviews(spark, data_dir))


def split_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = _labeled(spark, data_dir).select("review_id", "text", "label")
    return reports.split_text_leakage(materialize(split.with_side(labeled)))


def top_helpful_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_helpful_per_item(_labeled(spark, data_dir))


# --- split -------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.train_test_split(_labeled(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_counts(_labeled(spark, data_dir))


def test_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.test_class_balance(_labeled(spark, data_dir))


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.cross_validation_folds(_labeled(spark, data_dir))


# --- tokens and term vectors -------------------------------------------------

def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.review_tokens(_reviews(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.review_filtered_tokens(_reviews(spark, data_dir))


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.review_ngrams(_reviews(spark, data_dir))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_vocabulary(_labeled(spark, data_dir))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = materialize(_labeled(spark, data_dir).select("review_id", "text"))
    return terms.count_vector_rows(labeled, terms.term_vocabulary(labeled))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.hashed_term_count_rows(_labeled(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = materialize(_labeled(spark, data_dir).select("review_id", "text"))
    return terms.tfidf_rows(terms.hashed_term_count_rows(labeled), labeled)


def ngram_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.ngram_count_vector_rows(_labeled(spark, data_dir))


def top_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.top_terms_by_label(_labeled(spark, data_dir))


# --- feature rows ------------------------------------------------------------

def author_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows.author_index(_labeled(spark, data_dir))


def author_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows.author_one_hot(_labeled(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows.assembled_rows(_labeled(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = materialize(_labeled(spark, data_dir).select("review_id", "text", "rating"))
    return feature_rows.scaled_rows(feature_rows.assembled_rows(labeled), labeled)


# --- sketches ----------------------------------------------------------------

def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_terms(_reviews(spark, data_dir))


def approx_reviewers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reviewers_per_item(_reviews(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_terms(_reviews(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(_labeled(spark, data_dir))


# --- crawled votes -----------------------------------------------------------

def vote_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged vote state, kept current in one vote table per data folder, keyed by review id.

    Every run merges the latest snapshots into that table; running again with
    the same snapshots leaves its content unchanged.
    """
    from plaudit.plans.scoring import table_dir
    from plaudit.sources import vote_table

    path = table_dir(spark, data_dir, "vote_state")
    merged = vote_state.merged_votes(_reviews(spark, data_dir), tables.read_vote_snapshots(spark, data_dir))
    return vote_table.upsert_votes(spark, merged, path).drop("ingested_at", "snapshot_id")


def label_changes_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_state.label_changes_after_refresh(
        _reviews(spark, data_dir), tables.read_vote_snapshots(spark, data_dir)
    )


def per_category_vote_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return vote_state.per_category_vote_refresh(
        _reviews(spark, data_dir), tables.read_vote_snapshots(spark, data_dir)
    )


# --- features and models -----------------------------------------------------

def _experiment_rows(spark: SparkSession, data_dir: str, with_sentiment: bool = False) -> DataFrame:
    from plaudit.plans import experiments

    lex = tables.read_lexicon(spark, data_dir) if with_sentiment else None
    mods = tables.read_modifiers(spark, data_dir) if with_sentiment else None
    return experiments.experiment_rows(_reviews(spark, data_dir), lexicon=lex, modifiers=mods)


def _results_dir(spark: SparkSession, data_dir: str, name: str = "results") -> str:
    """The results table of these very reviews; changed reviews start a new one."""
    from plaudit.plans.scoring import model_dir

    return model_dir(spark, _reviews(spark, data_dir), name)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default feature chain (TF-IDF, style numbers, scaling) fitted on the training side.

    The fitted featurizer is saved under ``model_dir(spark, reviews, "featurizer")``, where later
    scoring finds it; the result lists every labelled review's non-zero scaled features.
    """
    from plaudit.functions.vectors import vector_entries
    from plaudit.plans import scoring

    rows = materialize(_experiment_rows(spark, data_dir))
    saved = scoring.fit_default_featurizer(spark, _reviews(spark, data_dir), rows)
    scored = saved.transform(rows).select("review_id", "side", F.inline(vector_entries(F.col("features"))))
    return scored.select("review_id", "side", F.col("index").alias("feature_index"), "value")


def featurize_unlabeled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero features of every review with too few votes for a label, by the saved default feature chain."""
    from plaudit.functions.vectors import vector_entries
    from plaudit.plans import scoring

    reviews_df = _reviews(spark, data_dir)
    featurizer = scoring.ensure_default_featurizer(spark, reviews_df)
    made = featurizer.transform(scoring.unlabelled_reviews(reviews_df))
    entries = made.select("review_id", F.inline(vector_entries(F.col("features"))))
    return entries.select("review_id", F.col("index").alias("feature_index"), "value")


_CLASSIFIER_COLUMNS = ("classifier", "tp", "tn", "fp", "fn", "total", "accuracy", "precision", "recall",
                       "f1", "auc_label", "auc_score")


def _single_classifier(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from plaudit.plans import experiments, features

    spec = features.FeatureSpec(vectorizer="tfidf", reduction="none")
    with cached(_experiment_rows(spark, data_dir)) as rows:
        run = experiments.run_cell(spark, rows, name, spec, classifiers=(name,))
    return run.rows.select(*_CLASSIFIER_COLUMNS)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_classifier(spark, data_dir, "logistic_regression")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_classifier(spark, data_dir, "naive_bayes")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_classifier(spark, data_dir, "random_forest")


def gradient_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_classifier(spark, data_dir, "gradient_boost")


def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_classifier(spark, data_dir, "linear_svc")


_CV_SCHEMA = (
    "grid_a double, grid_b double, mean_cv_auc double, chosen boolean, tp bigint, tn bigint, fp bigint, "
    "fn bigint, total bigint, accuracy double, precision double, recall double, f1 double, "
    "auc_label double, auc_score double"
)


def _tuned_classifier(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    from plaudit.plans import classifiers, experiments, features

    spec = features.FeatureSpec(vectorizer="tfidf", reduction="none")
    with cached(_experiment_rows(spark, data_dir)) as rows:
        run = experiments.run_cell(spark, rows, name, spec, classifiers=(name,))
    metrics_row = run.rows.first().asDict()
    table = classifiers.cv_rows(run.models[name], metrics_row)
    return spark.createDataFrame(table, _CV_SCHEMA)


def logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuned_classifier(spark, data_dir, "logistic_cv")


def random_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tuned_classifier(spark, data_dir, "random_forest_cv")


def chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 assembled features (term counts and style numbers) most dependent on the label."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from plaudit.plans import chisq, features

    spec = features.FeatureSpec(vectorizer="countvectorizer", reduction="none")
    labeled = features.prepare(_labeled(spark, data_dir), spec)
    text_stage = features.fit_text(labeled, spec)
    assembled = VectorAssembler(inputCols=features.assembler_inputs(spec), outputCol="assembled").transform(
        text_stage.transform(labeled)
    )
    table = chisq.chi_square_table(assembled, "assembled", "label")
    return chisq.ranked_selection(table, spec.chi_k)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term-count vectors of labelled reviews projected on their top 500 principal axes."""
    from pyspark.ml.functions import vector_to_array
    from plaudit.plans import features
    from plaudit.plans.pca import PrincipalComponents

    spec = features.FeatureSpec(vectorizer="countvectorizer", reduction="none")
    labeled = features.prepare(_labeled(spark, data_dir), spec)
    with_text = features.fit_text(labeled, spec).transform(labeled).select("review_id", "text_vec")
    model = PrincipalComponents(spec.pca_k, "text_vec", "pca_vec").fit(with_text)
    projected = model.transform(with_text)
    return projected.select("review_id", F.posexplode(vector_to_array(F.col("pca_vec"))).alias("component", "value"))


def word2vec_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean skip-gram word vector of each labelled review's tokens."""
    from pyspark.ml.functions import vector_to_array
    from plaudit.plans import features

    spec = features.FeatureSpec(vectorizer="word2vec", reduction="none")
    labeled = features.prepare(_labeled(spark, data_dir), spec)
    vecs = features.fit_text(labeled, spec).transform(labeled)
    return vecs.select("review_id", vector_to_array(F.col("text_vec")).alias("vector"))


def _cell(spark: SparkSession, data_dir: str, experiment: str) -> DataFrame:
    from plaudit.plans import experiments

    path = _results_dir(spark, data_dir)
    with cached(_experiment_rows(spark, data_dir)) as rows:
        return experiments.run_cell(spark, rows, experiment, experiments.cell_spec(experiment), results_path=path).rows


def tfidf_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "tfidf_models")


def tfidf_pca_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "tfidf_pca_models")


def tfidf_chisq_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "tfidf_chisq_models")


def counts_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "counts_models")


def counts_pca_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "counts_pca_models")


def counts_chisq_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "counts_chisq_models")


def ngram_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "ngram_models")


def ngram_pca_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "ngram_pca_models")


def ngram_chisq_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "ngram_chisq_models")


def word2vec_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "word2vec_models")


def word2vec_pca_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "word2vec_pca_models")


def word2vec_chisq_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cell(spark, data_dir, "word2vec_chisq_models")


def tfidf_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF and style numbers plus sentiment scores and the author's indicator vector."""
    from dataclasses import replace
    from plaudit.plans import experiments

    spec = replace(experiments.cell_spec("tfidf_models"), with_sentiment=True, with_author=True)
    with cached(_experiment_rows(spark, data_dir, with_sentiment=True)) as rows:
        return experiments.run_cell(spark, rows, "tfidf_sentiment_models", spec, classifiers=experiments.GRID_CLASSIFIERS,
                                    results_path=_results_dir(spark, data_dir)).rows


def helpfulness_experiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve cells of the experiment grid; cells already in the results table are not re-run."""
    from plaudit.plans import experiments

    return experiments.run_grid(spark, _reviews(spark, data_dir), _results_dir(spark, data_dir))


def published_model_comparison(spark: SparkSession, data_dir: str, classifiers: tuple[str, ...] | None = None) -> DataFrame:
    """Four vectorisers, three reductions and four classifiers compared: 48 models in one table.

    Models already in the results table, the grid's included, are not trained again.
    """
    from plaudit.plans import experiments

    return experiments.run_grid(spark, _reviews(spark, data_dir), _results_dir(spark, data_dir),
                                classifiers=classifiers or experiments.COMPARED_CLASSIFIERS)


def best_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    from plaudit.plans import experiments

    return experiments.best_experiment(helpfulness_experiment_grid(spark, data_dir))


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews scored by the saved best model (trained and saved first if missing)."""
    from plaudit.plans import experiments, scoring

    reviews_df = _reviews(spark, data_dir)
    model = scoring.ensure_model(spark, reviews_df)
    test = experiments.test_side(experiments.experiment_rows(reviews_df))
    scored = model.score(test)
    return scored.select("review_id", F.col("label").cast("int").alias("label"), "prediction", "score")


def rank_unvoted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unvoted reviews scored by the saved model and ranked within each product; written as a table."""
    from plaudit.plans import scoring
    from plaudit.session import work_dir

    reviews_df = _reviews(spark, data_dir)
    model = scoring.ensure_model(spark, reviews_df)
    ranked = scoring.rank_unvoted(model, reviews_df)
    path = work_dir(spark, "ranked_unvoted")
    ranked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("item_id", "review_id", "score", "rank")


def product_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews of each product, most helpful first, by current votes or else the saved model; written as a table."""
    from plaudit.plans import review_order, scoring
    from plaudit.session import work_dir

    reviews_df = _reviews(spark, data_dir)
    model = scoring.ensure_model(spark, reviews_df)
    path = work_dir(spark, "review_order")
    review_order.order_reviews(model, reviews_df, tables.read_vote_snapshots(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def unvoted_prediction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether predictions for reviews nobody had voted on agree with the votes they received later."""
    from plaudit.plans import review_order, scoring

    reviews_df = _reviews(spark, data_dir)
    model = scoring.ensure_model(spark, reviews_df)
    return review_order.check_on_later_votes(model, reviews_df, tables.read_vote_snapshots(spark, data_dir))


def per_category_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid's best configuration (TF-IDF, chi-square, boosted trees) run for each enabled category."""
    from plaudit.plans import experiments

    sources = tables.read_category_sources(spark, data_dir)
    return experiments.per_category_runs(
        spark, _reviews(spark, data_dir), sources, _results_dir(spark, data_dir, "results_by_category")
    )


def reviewer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose display names differ only by case or surrounding spaces."""
    return reports.reviewer_name_variants(_reviews(spark, data_dir))


def helpfulness_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the saved model's scores match the observed helpful share on the test side."""
    from plaudit.plans import scoring

    return scoring.calibration(score_reviews(spark, data_dir))
