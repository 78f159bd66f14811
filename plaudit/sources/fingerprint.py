"""Keys that tell whether stored results still belong to their input and settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def content_key(df: DataFrame, *settings: object) -> str:
    """A short key of the rows of ``df`` and of ``settings``.

    Row hashes are summed, so neither row order nor partitioning matters, and a
    changed, added or removed row gives another key.  Settings count by their ``repr``.
    """
    rows, total = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((df.dtypes, rows, total, settings)).encode()).hexdigest()[:16]
