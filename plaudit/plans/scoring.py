"""The saved helpfulness model: fitted once, loaded by every job that scores reviews.

The model is the best configuration of the experiment grid: TF-IDF and style numbers,
chi-square selection of 500 features, scaling, and boosted trees, all fitted
on the training side of the labelled reviews.  It is saved under a model
folder; a ``_READY`` note naming the finished copy is written last, so a
reader never sees a half-written model.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import __version__
from plaudit.functions import style, votes
from plaudit.operators.reviews import DEFAULT_RULE, LabelRule, distinct_reviews
from plaudit.operators.split import DEFAULT_SPLIT
from plaudit.plans import classifiers as clf
from plaudit.plans import experiments as X
from plaudit.plans import features as feat
from plaudit.session import cached, checkpoint_root, materialize
from plaudit.sources.fingerprint import content_key
from plaudit.sources.stored import read_if_present

BEST_SPEC = feat.FeatureSpec(vectorizer="tfidf", reduction="chisq")
DEFAULT_SPEC = feat.FeatureSpec(vectorizer="tfidf", reduction="none")


# What models and results are made from; other columns of a review may change without making them stale.
INPUT_COLUMNS = ("review_id", "reviewer_id", "item_id", "category", "votes", "review_text", "overall")


def _state_dir(spark: SparkSession, name: str) -> str:
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "plaudit", "models", name)


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder below the shared checkpoint folder for a table that is kept current for one data folder."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return _state_dir(spark, f"{name}-{__version__}-{hashlib.sha1(where.encode()).hexdigest()[:16]}")


def model_dir(spark: SparkSession, reviews: DataFrame, name: str = "best", *settings: object) -> str:
    """A folder for what is fitted on ``reviews``: other reviews, rules or settings have another folder."""
    used = [c for c in INPUT_COLUMNS if c in reviews.columns]
    key = content_key(reviews.select(*used), DEFAULT_RULE, DEFAULT_SPLIT, BEST_SPEC, clf.ClassifierSpec(), *settings)
    return _state_dir(spark, f"{name}-{__version__}-{key}")


class SavedModel:
    def __init__(self, featurizer: feat.Featurizer, classifier: GBTClassificationModel):
        self.featurizer = featurizer
        self.classifier = classifier

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``prediction`` to rows with text and rating."""
        fitted = clf.FittedClassifier("gradient_boost", self.classifier)
        return fitted.predict(self.featurizer.transform(rows))


def train_best_model(spark: SparkSession, reviews: DataFrame) -> SavedModel:
    with cached(X.experiment_rows(reviews)) as rows:
        run = X.run_cell(spark, rows, "tfidf_chisq_models", BEST_SPEC, classifiers=("gradient_boost",))
    return SavedModel(run.featurizer, run.models["gradient_boost"].model)


def save_model(spark: SparkSession, model: SavedModel, path: str) -> None:
    copy = os.path.join(path, uuid.uuid4().hex)
    model.featurizer.save(os.path.join(copy, "featurizer"))
    model.classifier.write().overwrite().save(os.path.join(copy, "classifier"))
    spark.createDataFrame([(copy,)], "copy string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "_READY"))


def load_model(spark: SparkSession, path: str) -> SavedModel | None:
    note = read_if_present(lambda: spark.read.text(os.path.join(path, "_READY")))
    if note is None:
        return None
    copy = note.first()[0]
    return SavedModel(
        feat.Featurizer.load(os.path.join(copy, "featurizer")),
        GBTClassificationModel.load(os.path.join(copy, "classifier")),
    )


def ensure_model(spark: SparkSession, reviews: DataFrame, path: str | None = None) -> SavedModel:
    """Load the model saved at ``path``, training and saving it first if there is none.

    The default path belongs to these very reviews, so a changed table trains a new model.
    """
    path = path or model_dir(spark, reviews)
    model = load_model(spark, path)
    if model is None:
        save_model(spark, train_best_model(spark, reviews), path)
        model = load_model(spark, path)
    return model


def fit_default_featurizer(spark: SparkSession, reviews: DataFrame, rows: DataFrame) -> feat.Featurizer:
    """Fit the default feature chain on the training side of ``rows``, save it for ``reviews`` and load it again."""
    path = model_dir(spark, reviews, "featurizer")
    feat.fit_featurizer(X.train_side(rows), DEFAULT_SPEC).save(path)
    return feat.Featurizer.load(path)


def ensure_default_featurizer(spark: SparkSession, reviews: DataFrame) -> feat.Featurizer:
    """Load the default feature chain saved for these very reviews, fitting it first if there is none."""
    path = model_dir(spark, reviews, "featurizer")
    # The settings are written last: where they are present, the rest is whole.
    if read_if_present(lambda: spark.read.text(os.path.join(path, "spec"))) is not None:
        return feat.Featurizer.load(path)
    return fit_default_featurizer(spark, reviews, materialize(X.experiment_rows(reviews)))


def unlabelled_reviews(reviews: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Text and rating of the distinct reviews with too few votes for a label."""
    few = F.coalesce(votes.total_votes(F.col("votes")) < rule.min_votes, F.lit(True))
    return distinct_reviews(reviews.where(few),
                            {"text": style.text_or_empty(F.col("review_text")), "rating": F.col("overall")})


def unvoted_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews nobody has voted on (total votes 0 or missing), ready for scoring."""
    per_review = distinct_reviews(
        reviews.where(F.coalesce(votes.total_votes(F.col("votes")), F.lit(0)) == 0),
        {
            "item_id": F.col("item_id"),
            "text": style.text_or_empty(F.col("review_text")),
            "rating": F.col("overall"),
        },
    )
    return per_review


def rank_unvoted(model: SavedModel, reviews: DataFrame) -> DataFrame:
    """Score unvoted reviews and rank them within each product, best first."""
    from plaudit.operators.ranking import rank_within_groups

    scored = model.score(unvoted_reviews(reviews)).select("item_id", "review_id", "score")
    return rank_within_groups(scored, "item_id", [F.col("score").desc(), F.col("review_id").asc()])


CALIBRATION_BINS = 10


def calibration(scored: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Scores cut into equal-width bins: reviews, mean score and observed helpful share per bin.

    ``scored`` holds ``label`` and ``score``; every bin from 0 to ``bins - 1``
    is listed, empty ones with zero reviews and null means.
    """
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    aggs, cells = [], []
    for i in range(bins):
        inside = b == i
        aggs += [
            F.count_if(inside).alias(f"n{i}"),
            F.avg(F.when(inside, F.col("score"))).alias(f"s{i}"),
            F.avg(F.when(inside, F.col("label").cast("double"))).alias(f"y{i}"),
        ]
        cells.append(F.struct(
            F.lit(i).alias("bin"), F.lit(i / bins).alias("score_from"), F.lit((i + 1) / bins).alias("score_to"),
            F.col(f"n{i}").alias("reviews"), F.col(f"s{i}").alias("mean_score"), F.col(f"y{i}").alias("helpful_share"),
        ))
    return scored.agg(*aggs).select(F.inline(F.array(*cells)))
