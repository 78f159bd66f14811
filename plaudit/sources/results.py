"""The experiment results table: one row per experiment, vectoriser, reduction and classifier.

Rows are written with dynamic partition overwrite, partitioned by the four
key columns, so writing a row replaces any earlier row with the same key and
leaves every other row alone.  Re-running an experiment therefore never
duplicates its rows, and a stopped run can be resumed by skipping the
experiments and classifiers already present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.sources.stored import read_if_present

KEY_COLUMNS = ("experiment", "vectorizer", "reduction", "classifier")
RESULT_COLUMNS = (
    *KEY_COLUMNS, "class_balance", "tp", "tn", "fp", "fn", "total",
    "accuracy", "precision", "recall", "f1", "auc_label", "auc_score",
)
RESULT_SCHEMA = (
    "experiment string, vectorizer string, reduction string, classifier string, class_balance double, "
    "tp bigint, tn bigint, fp bigint, fn bigint, total bigint, accuracy double, precision double, "
    "recall double, f1 double, auc_label double, auc_score double"
)


def write_results(rows: DataFrame, path: str) -> None:
    """Insert or replace ``rows`` (keyed by experiment, vectoriser, reduction, classifier)."""
    (
        rows.select(*RESULT_COLUMNS)
        .repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*KEY_COLUMNS)
        .parquet(path)
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the results table (empty when it does not exist yet)."""
    df = read_if_present(lambda: spark.read.option("basePath", path).parquet(path))
    if df is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return df.select(*[F.col(c).cast(t.split()[1]) for c, t in zip(RESULT_COLUMNS, RESULT_SCHEMA.split(", "))])


def stored_runs(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """The (experiment, classifier) pairs with a row in the results table."""
    return {tuple(r) for r in read_results(spark, path).select("experiment", "classifier").collect()}
