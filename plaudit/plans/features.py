"""The feature chain: text vectors, style numbers, optional blocks, reduction and scaling.

Feature order: the text vector, then the rating flag, the five style counts
and the four per-sentence ratios, then (when asked for) the four sentiment
scores and the author indicator vector, and with PCA the principal components
last, in place of the text vector.  Every fitted piece (IDF weights,
vocabularies, word vectors, components, selected features, deviations) is
fitted on the rows passed to :func:`fit_featurizer`, which callers restrict to
the training side.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    CountVectorizerModel,
    NGram,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    Word2Vec,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import style, text, votes
from plaudit.operators import terms
from plaudit.plans import chisq
from plaudit.plans.pca import PrincipalComponents, PrincipalComponentsModel

VECTORIZERS = ("tfidf", "countvectorizer", "bigram", "word2vec")
REDUCTIONS = ("none", "pca", "chisq")
STYLE_INPUTS = ("rating_flag", *style.STYLE_COUNT_COLUMNS, *style.STYLE_RATIO_COLUMNS)
SENTIMENT_INPUTS = ("neg", "neu", "pos", "compound")


@dataclass(frozen=True)
class FeatureSpec:
    """Settings of one feature chain; defaults are those of the standard experiment grid."""

    vectorizer: str = "countvectorizer"
    reduction: str = "none"
    num_features: int = 5000          # hash buckets (tfidf) or vocabulary size (countvectorizer)
    min_doc_freq: int = 5             # IDF minimum and vocabulary minimum review count
    ngram_vocab: int = 2500           # unigram and bigram vocabulary sizes
    word2vec_size: int = 5000
    word2vec_tasks: int = 1           # Spark merges several tasks' vectors in order of arrival, so they vary between runs
    pca_k: int = 500
    chi_k: int = 500
    stop_words: tuple = text.DEFAULT_STOP_WORDS
    with_sentiment: bool = False
    with_author: bool = False
    seed: int = 42

    def __post_init__(self):
        if self.vectorizer not in VECTORIZERS:
            raise ValueError(f"unknown vectoriser {self.vectorizer!r}; expected one of {VECTORIZERS}")
        if self.reduction not in REDUCTIONS:
            raise ValueError(f"unknown reduction {self.reduction!r}; expected one of {REDUCTIONS}")

    @property
    def can_be_negative(self) -> bool:
        """Whether some feature may be negative (which multinomial naive Bayes cannot take)."""
        return self.vectorizer == "word2vec" or self.reduction == "pca" or self.with_sentiment


def prepare(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add tokens, stop-word-filtered tokens and the ten style numbers to review rows.

    Input rows need ``text`` and ``rating``; with ``with_sentiment`` also the
    four sentiment columns, and with ``with_author`` a ``reviewer_id``.
    """
    tokens = text.tokenize(F.col("text"))
    out = df.withColumns({
        "tokens": tokens,
        "rating_flag": votes.rating_flag(F.col("rating")).cast("double"),
        **style.style_count_columns(F.col("text")),
    })
    out = out.withColumns(style.style_ratio_columns())
    return out.withColumn("filtered", text.remove_stop_words(F.col("tokens"), spec.stop_words))


def _carried(spec: FeatureSpec) -> list[str]:
    """Columns of a training row, besides its text, that later steps read."""
    return ["review_id", "label", "fold", *STYLE_INPUTS, *(SENTIMENT_INPUTS if spec.with_sentiment else ())]


def fit_inputs(prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
    """What a text stage reads of prepared training rows: one token list each, without the text.  Callers keep these rows."""
    tokens = "tokens" if spec.vectorizer in ("bigram", "word2vec") else "filtered"
    return prepared.select(*_carried(spec), tokens, *(["reviewer_id"] if spec.with_author else []))


def _vocabulary(df: DataFrame, tokens_col: str, size: int, min_docs: int) -> list[str]:
    """Top terms of ``tokens_col`` (ties by term); at most ``size`` terms reach the driver."""
    tf = terms.term_frequencies(df.select("review_id", tokens_col), tokens_col)
    vocab = terms.fit_vocabulary(tf, size, min_docs)
    return [r["term"] for r in vocab.orderBy("term_index").collect()]


def fit_text_stages(train: DataFrame, spec: FeatureSpec) -> list:
    """Fitted stages that turn prepared rows into ``text_vec`` (plus author columns)."""
    stages: list = []
    if spec.vectorizer == "tfidf":
        htf = HashingTF(numFeatures=spec.num_features, inputCol="filtered", outputCol="tf")
        idf = IDF(minDocFreq=spec.min_doc_freq, inputCol="tf", outputCol="text_vec").fit(htf.transform(train))
        stages += [htf, idf]
    elif spec.vectorizer == "countvectorizer":
        vocab = _vocabulary(train, "filtered", spec.num_features, spec.min_doc_freq)
        stages.append(CountVectorizerModel.from_vocabulary(vocab, inputCol="filtered", outputCol="text_vec"))
    elif spec.vectorizer == "bigram":
        ngram = NGram(n=2, inputCol="tokens", outputCol="bigrams")
        with_bi = ngram.transform(train)
        uni = _vocabulary(with_bi, "tokens", spec.ngram_vocab, 1)
        bi = _vocabulary(with_bi, "bigrams", spec.ngram_vocab, 1)
        stages += [
            ngram,
            CountVectorizerModel.from_vocabulary(uni, inputCol="tokens", outputCol="uni_vec"),
            CountVectorizerModel.from_vocabulary(bi or [""], inputCol="bigrams", outputCol="bi_vec"),
            VectorAssembler(inputCols=["uni_vec", "bi_vec"], outputCol="text_vec"),
        ]
    elif spec.vectorizer == "word2vec":
        # Sorted by id, so that the vectors do not depend on how the input is partitioned.
        dealt = train.select("review_id", "tokens").repartition(spec.word2vec_tasks, "review_id").sortWithinPartitions("review_id")
        w2v = Word2Vec(
            vectorSize=spec.word2vec_size, minCount=0, seed=spec.seed, inputCol="tokens",
            outputCol="text_vec", numPartitions=spec.word2vec_tasks,
        )
        stages.append(w2v.fit(dealt))
    if spec.with_author:
        indexer = StringIndexer(inputCol="reviewer_id", outputCol="author_idx", handleInvalid="keep",
                                stringOrderType="frequencyDesc").fit(train)
        indexed = indexer.transform(train)
        encoder = OneHotEncoder(inputCols=["author_idx"], outputCols=["author_vec"], handleInvalid="keep",
                                dropLast=True).fit(indexed)
        stages += [indexer, encoder]
    return stages


def assembler_inputs(spec: FeatureSpec) -> list[str]:
    cols = [] if spec.reduction == "pca" else ["text_vec"]
    cols += list(STYLE_INPUTS)
    if spec.with_sentiment:
        cols += list(SENTIMENT_INPUTS)
    if spec.with_author:
        cols.append("author_vec")
    if spec.reduction == "pca":
        cols.append("pca_vec")
    return cols


@dataclass
class Featurizer:
    """A fitted feature chain.  ``transform`` adds ``features`` to raw review rows."""

    spec: FeatureSpec
    text_model: PipelineModel
    pca: PrincipalComponentsModel | None
    final_model: PipelineModel
    output_col: str = field(default="features")

    def transform(self, df: DataFrame, prepared: bool = False) -> DataFrame:
        out = df if prepared else prepare(df, self.spec)
        out = self.text_model.transform(out)
        if self.pca is not None:
            out = self.pca.transform(out)
        return self.final_model.transform(out)

    def transform_text(self, with_text: DataFrame) -> DataFrame:
        """Apply the reduction and final stages to rows that already carry ``text_vec``."""
        out = with_text
        if self.pca is not None:
            out = self.pca.transform(out)
        return self.final_model.transform(out)

    def save(self, path: str) -> None:
        self.text_model.write().overwrite().save(os.path.join(path, "text"))
        self.final_model.write().overwrite().save(os.path.join(path, "final"))
        from pyspark.sql import SparkSession

        session = SparkSession.getActiveSession()
        if self.pca is not None:
            self.pca.save(session, os.path.join(path, "pca"))
        spec = asdict(self.spec)
        spec["stop_words"] = list(spec["stop_words"])
        session.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1).write.mode(
            "overwrite").text(os.path.join(path, "spec"))

    @classmethod
    def load(cls, path: str) -> "Featurizer":
        from pyspark.sql import SparkSession

        session = SparkSession.getActiveSession()
        raw = json.loads(session.read.text(os.path.join(path, "spec")).first()[0])
        raw["stop_words"] = tuple(raw["stop_words"])
        spec = FeatureSpec(**raw)
        pca = PrincipalComponentsModel.load(session, os.path.join(path, "pca")) if spec.reduction == "pca" else None
        return cls(spec, PipelineModel.load(os.path.join(path, "text")), pca,
                   PipelineModel.load(os.path.join(path, "final")))


@dataclass
class TextStage:
    """A fitted text vectoriser, shared by the reductions built on top of it."""

    spec: FeatureSpec
    model: PipelineModel

    def transform(self, prepared: DataFrame) -> DataFrame:
        return self.model.transform(prepared)

    def training_rows(self, prepared: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Training rows with ``text_vec``, without the token lists and partial vectors it was made from."""
        author = ["author_vec"] if spec.with_author else []
        return self.transform(prepared).select(*_carried(spec), "text_vec", *author)


def fit_text(train_prepared: DataFrame, spec: FeatureSpec) -> TextStage:
    return TextStage(spec, PipelineModel(stages=fit_text_stages(train_prepared, spec)))


def fit_on_text(train_text: DataFrame, text_stage: TextStage, spec: FeatureSpec,
                label_col: str = "label") -> Featurizer:
    """Fit reduction, selection and scaling on training rows that already carry ``text_vec``."""
    pca = None
    current = train_text
    if spec.reduction == "pca":
        pca = PrincipalComponents(spec.pca_k, "text_vec", "pca_vec").fit(current)
        current = pca.transform(current)
    stages = [VectorAssembler(inputCols=assembler_inputs(spec), outputCol="assembled")]
    current = stages[0].transform(current)
    scaled_input = "assembled"
    if spec.reduction == "chisq":
        slicer = chisq.fit_selector(current, "assembled", label_col, spec.chi_k, "selected")
        stages.append(slicer)
        current = slicer.transform(current)
        scaled_input = "selected"
    scaler = StandardScaler(withMean=False, withStd=True, inputCol=scaled_input, outputCol="features").fit(current)
    stages.append(scaler)
    return Featurizer(spec, text_stage.model, pca, PipelineModel(stages=stages))


def fit_featurizer(train: DataFrame, spec: FeatureSpec, label_col: str = "label") -> Featurizer:
    """Fit the whole chain on ``train`` (raw review rows with text, rating and label)."""
    prepared = prepare(train, spec)
    text_stage = fit_text(prepared, spec)
    return fit_on_text(text_stage.transform(prepared), text_stage, spec, label_col)
