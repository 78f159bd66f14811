"""Principal components of a vector column, fitted by Spark tasks.

Each part of the rows is summed up to its share of the W x W scatter matrix, and
the shares are added up strip by strip.  One task puts the strips together and
takes the symmetric eigendecomposition (LAPACK via NumPy); its memory is bounded
by the feature width.  The driver receives only the W x k axes.  Projection
multiplies a row's stored entries by their rows of the axis matrix, so sparse
vectors stay sparse.  As in Spark ML's ``PCA``, the projected vectors are not centred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STRIP = 1 << 19  # entries of the matrix that travel in one row
DENSE_ROWS = 512  # dense vectors multiplied at once
MOST_PARTS = 32  # each sends a whole matrix


def scatter_strips(df: DataFrame, input_col: str, mean: np.ndarray) -> DataFrame:
    """``(strip, part)``: rows from ``strip`` on of the sum of (x - mean)(x - mean)' over all vectors x.

    Sparse vectors x are summed up as xx'.  What centring takes off is found from
    their number and their sum, which stand in a row of their own, numbered -1.
    """
    width = len(mean)
    high = max(1, STRIP // width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sparse = np.zeros((width, width)), np.zeros(width + 1)
        for batch in batches:
            frame = batch.to_pandas()
            is_dense = frame["indices"].isna()
            dense = frame["values"][is_dense]
            for k in range(0, len(dense), DENSE_ROWS):
                x = np.stack(dense[k : k + DENSE_ROWS]) - mean
                total += x.T @ x
            for j, v in zip(frame["indices"][~is_dense], frame["values"][~is_dense]):
                total[j[:, None], j] += v[:, None] * v
                sparse[j] += v
                sparse[width] += 1
        for k, part in ((-1, sparse), *((k, total[k : k + high]) for k in range(0, width, high))):
            yield pa.RecordBatch.from_pydict({"strip": pa.array([k], pa.int32()), "part": pa.array([part.tobytes()], pa.binary())})

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_buffer()) for p in parts["part"])
        return pa.table({"strip": parts["strip"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    stored = F.unwrap_udt(F.col(input_col))
    entries = df.select(stored["indices"].alias("indices"), stored["values"].alias("values"))
    strips = entries.coalesce(MOST_PARTS).mapInArrow(add_up, "strip int, part binary")
    return strips.groupBy("strip").applyInArrow(merge, "strip int, part binary")


def fit_axes(df: DataFrame, input_col: str, k: int) -> np.ndarray:
    """The ``k`` principal axes of the vectors in ``input_col``, as W x k columns."""
    found = df.select(Summarizer.metrics("mean", "count").summary(F.col(input_col)).alias("s")).head()[0]
    mean, rows = found["mean"].toArray(), found["count"]
    width = len(mean)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cov, sparse = np.zeros((width, width)), None
        for batch in batches:
            for strip, part in zip(batch["strip"].to_pylist(), batch["part"]):
                part = np.frombuffer(part.as_buffer())
                if strip < 0:
                    sparse = part
                else:
                    cov.ravel()[strip * width : strip * width + len(part)] = part
        if sparse is not None:
            total, n = sparse[:width], sparse[width]
            for i in range(width):
                cov[i] += (n * mean[i] - total[i]) * mean - mean[i] * total
            cov /= max(rows - 1, 1)  # divisor of a sample covariance
            yield pa.RecordBatch.from_pydict({"axes": pa.array([principal_axes(cov, k).tobytes()], pa.binary())})

    axes = scatter_strips(df, input_col, mean).repartition(1).mapInArrow(decompose, "axes binary").first()["axes"]
    return np.frombuffer(axes).reshape(width, -1)


def principal_axes(cov: np.ndarray, k: int) -> np.ndarray:
    """Unit eigenvectors of ``cov`` for its ``k`` largest eigenvalues, as W x k columns.

    Each axis's sign is fixed so that its largest-magnitude entry is positive.
    """
    w, v = np.linalg.eigh(cov)
    order = np.argsort(-w, kind="stable")[: min(k, cov.shape[0])]
    axes = v[:, order]
    flip = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    flip[flip == 0] = 1.0
    return axes * flip


class PrincipalComponentsModel:
    """Projects ``input_col`` vectors onto fitted axes, into ``output_col``.

    The axes are sent out once, however often the model is applied, so the driver holds them once.
    """

    def __init__(self, axes: np.ndarray, input_col: str, output_col: str):
        self.axes = np.ascontiguousarray(axes, dtype=np.float64)
        self.input_col = input_col
        self.output_col = output_col
        self._sent = None

    @property
    def k(self) -> int:
        return int(self.axes.shape[1])

    def transform(self, df: DataFrame) -> DataFrame:
        if self._sent is None:
            self._sent = df.sparkSession.sparkContext.broadcast(self.axes)
        sent = self._sent

        @F.pandas_udf("array<double>")
        def project(indices: pd.Series, values: pd.Series) -> pd.Series:
            axes = sent.value
            # A dense vector has no indices: its values stand for all axes' entries.
            return pd.Series([v @ (axes if j is None else axes[j]) for j, v in zip(indices, values)], dtype=object)

        stored = F.unwrap_udt(F.col(self.input_col))
        out = project(stored["indices"], stored["values"])
        if self.k == 0:
            out = F.array().cast("array<double>")
        return df.withColumn(self.output_col, array_to_vector(out))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, self.axes[i].tolist()) for i in range(self.axes.shape[0])]
        meta = spark.createDataFrame(rows, "row int, values array<double>")
        meta.withColumn("input_col", F.lit(self.input_col)).withColumn(
            "output_col", F.lit(self.output_col)
        ).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PrincipalComponentsModel":
        rows = spark.read.parquet(path).orderBy("row").collect()
        axes = np.array([r["values"] for r in rows], dtype=np.float64)
        return cls(axes, rows[0]["input_col"], rows[0]["output_col"])


class PrincipalComponents:
    """Estimator: ``fit`` returns a :class:`PrincipalComponentsModel` of ``k`` axes."""

    def __init__(self, k: int, input_col: str, output_col: str):
        self.k = k
        self.input_col = input_col
        self.output_col = output_col

    def fit(self, df: DataFrame) -> PrincipalComponentsModel:
        return PrincipalComponentsModel(fit_axes(df, self.input_col, self.k), self.input_col, self.output_col)
