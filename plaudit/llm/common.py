"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in bytes of its values, that an operator broadcasts.
BROADCAST_BYTES = 64 * 1024 * 1024

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = ~text.rlike(r"[^\x00-\x7F]")
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def broadcast_if_fits(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its values add up to at most ``limit`` bytes.

    ``row_bytes`` states the size of one row.  A larger table is returned as it
    is, and Spark shuffles both sides of the join.
    """
    total = df.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
    return F.broadcast(df) if total <= limit else df


def as_row(df: DataFrame) -> DataFrame:
    """All columns of ``df`` in one struct column ``row``, so that no helper column can clash with them.

    ``select("row.*")`` brings them back.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """The numbers compressed, first bytes first: the high bytes of small numbers are all alike."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_numbers(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()
