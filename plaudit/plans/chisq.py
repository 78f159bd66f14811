"""Chi-square feature selection that also works for continuous features.

Spark's ``ChiSquareTest`` treats every distinct value of a feature as a
category and refuses features with more than 10,000 of them.  Those features
(found by counting distinct values per feature, which is only needed when
there are more rows than the limit) are tested on quantile bins of their values,
from stored entries alone; all others are tested on their exact values.
Selection keeps the ``k`` features with the smallest p-value, ties broken by
the smaller index, and applies them with a ``VectorSlicer``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.vectors import vector_entries

MAX_CATEGORIES = 10_000
BINS = 100


def _too_many_values(df: DataFrame, features_col: str, limit: int) -> list[int]:
    """Indices of features with more than ``limit`` distinct values (zero counts as a value).

    Only stored non-zero entries are exploded, so sparse vectors cost their
    non-zeros; a feature also takes the value 0 when it has fewer non-zero
    entries than there are rows.
    """
    n_rows = df.count()
    cells = df.select(F.inline(vector_entries(F.col(features_col)))).select(
        F.col("index").alias("j"), F.col("value").alias("v"))
    per_value = cells.groupBy("j", "v").agg(F.count("*").alias("n"))
    per_feature = per_value.groupBy("j").agg(F.count("*").alias("nonzero_values"), F.sum("n").alias("nnz"))
    distinct = F.col("nonzero_values") + F.when(F.col("nnz") < n_rows, 1).otherwise(0)
    return [r["j"] for r in per_feature.where(distinct > limit).select("j").collect()]


def wide_feature_tests(df: DataFrame, features_col: str, label_col: str, wide: list[int], bins: int = BINS) -> DataFrame:
    """Chi-square tests of the ``wide`` features on quantile bins of their stored values.

    Only stored non-zero entries are read.  Zeros are a category of their own,
    counted as the rows of each label that store no entry.  With cell counts n,
    row sums r, column sums c and N rows, the statistic is N * (sum of n * n / (r * c) - 1).
    """
    labels = {r["y"]: r["n"] for r in df.groupBy(F.col(label_col).alias("y")).agg(F.count("*").alias("n")).collect()}
    total = float(sum(labels.values()))
    of_label = F.create_map(*[F.lit(float(x)) for pair in labels.items() for x in pair])
    stored = df.select(F.col(label_col).alias("y"), F.inline(vector_entries(F.col(features_col)))).where(F.col("index").isin(wide))
    cuts = stored.groupBy("index").agg(F.percentile_approx("value", [k / bins for k in range(1, bins)], 100 * bins).alias("cuts"))
    binned = stored.join(F.broadcast(cuts), "index").select(
        "index", "y", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("bin"))
    cells = binned.groupBy("index", "bin", "y").agg(F.count("*").cast("double").alias("n"))
    each = F.explode(F.array(*[F.lit(y) for y in labels]))
    every = df.sparkSession.createDataFrame([(j,) for j in wide], "index int").select("index", each.alias("y"))
    seen = cells.groupBy("index", "y").agg(F.sum("n").alias("seen"))
    zeros = every.join(seen, ["index", "y"], "left").select(
        "index", F.lit(-1).alias("bin"), "y", (of_label[F.col("y")] - F.coalesce("seen", F.lit(0.0))).alias("n"))
    rows = cells.union(zeros.where("n > 0")).groupBy("index", "bin").agg(
        (F.sum(F.col("n") * F.col("n") / of_label[F.col("y")]) / F.sum("n")).alias("part"))
    tests = rows.groupBy("index").agg(
        (F.lit(total) * F.greatest(F.sum("part") - 1, F.lit(0.0))).alias("statistic"),
        ((F.count("*") - 1) * (len(labels) - 1)).cast("int").alias("dof"))

    @F.pandas_udf("double")
    def p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([math.exp(log_p_value(x, k)) for x, k in zip(statistic, dof)], dtype=float)

    return tests.select(F.col("index").alias("feature_index"), "statistic", "dof", p_value("statistic", "dof").alias("p_value"))


def chi_square_table(df: DataFrame, features_col: str, label_col: str,
                     max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """(feature_index, statistic, dof, p_value) of every feature against the label."""
    data = df.select(F.col(features_col).alias("f"), F.col(label_col).cast("double").alias("y"))
    # A feature cannot take more distinct values than there are rows, so the
    # per-feature count is needed only for inputs above the category limit.
    many_rows = data.limit(max_categories + 1).count() > max_categories
    wide = sorted(_too_many_values(data, "f", max_categories)) if many_rows else []
    index = F.col("featureIndex")
    exact = data
    if wide:
        width = data.select(F.coalesce(F.unwrap_udt("f")["size"], F.size(F.unwrap_udt("f")["values"]))).first()[0]
        narrow = sorted(set(range(width)) - set(wide))
        binned = wide_feature_tests(data, "f", "y", wide)
        if not narrow:
            return binned
        exact = VectorSlicer(inputCol="f", outputCol="narrow", indices=narrow).transform(data).select("y", F.col("narrow").alias("f"))
        index = F.get(F.lit(narrow), index)
    table = ChiSquareTest.test(exact, "f", "y", flatten=True).select(
        index.cast("int").alias("feature_index"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    )
    return table.union(binned) if wide else table


def log_p_value(statistic: float, dof: int) -> float:
    """Natural logarithm of the chi-square test's p-value, also far below the smallest double.

    The upper incomplete gamma function is taken from its continued fraction for
    statistics above the degrees of freedom, else as the rest of the lower one's series.
    """
    a, x = dof / 2, statistic / 2
    if not a or x <= 0:
        return 0.0
    scale = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        term = total = 1 / a
        k = a
        while term > total * 1e-16:
            k += 1
            term *= x / k
            total += term
        return math.log1p(-min(total * math.exp(scale), 1 - 1e-16))
    b = x + 1 - a
    c, d = 1e300, 1 / b
    h = d
    for i in range(1, 500):
        an = -i * (i - a)
        b += 2
        d = 1 / (an * d + b)
        c = b + an / c
        h *= c * d
        if abs(c * d - 1) < 1e-14:
            break
    return scale + math.log(h)


def ranked_selection(table: DataFrame, k: int) -> DataFrame:
    """The ``k`` features with the smallest p-value (ties: smaller index), ranked from 1.

    P-values too small for a double read 0; their logarithms still tell them apart.
    """
    from pyspark.sql import Window

    @F.pandas_udf("double")
    def tail(statistic: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([log_p_value(x, k) for x, k in zip(statistic, dof)], dtype=float)

    tiny = F.col("p_value") < 1e-290
    logs = tail(F.when(tiny, F.col("statistic")).otherwise(F.lit(4.0)), F.when(tiny, F.col("dof")).otherwise(F.lit(1)))
    table = table.withColumn("log_p", F.when(tiny, logs).otherwise(F.ln("p_value")))
    order = [F.col("log_p").asc(), F.col("feature_index").asc()]
    top = table.orderBy(*order).limit(k)
    # At most k rows: the window is bounded by the selection size.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature_index", "statistic", "dof", "p_value")


def fit_selector(df: DataFrame, features_col: str, label_col: str, k: int, output_col: str) -> VectorSlicer:
    """A ``VectorSlicer`` keeping the ``k`` features most dependent on the label."""
    chosen = ranked_selection(chi_square_table(df, features_col, label_col), k).select("feature_index").collect()
    indices = sorted(int(r[0]) for r in chosen)
    return VectorSlicer(inputCol=features_col, outputCol=output_col, indices=indices)
