"""Spark ML vectors as (index, value) entries, without densifying sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(vec: Column) -> Column:
    """Non-zero entries of a vector column as ``array<struct<index:int, value:double>>``.

    A vector is held as its sparse (indices, values) or dense (values) form, so
    the work is proportional to the stored entries.
    """
    parsed = F.unwrap_udt(vec)
    values = parsed["values"]
    indices = F.coalesce(parsed["indices"], F.sequence(F.lit(0), F.size(values) - 1))
    pairs = F.arrays_zip(indices.alias("index"), values.alias("value"))
    empty = F.array().cast("array<struct<index:int,value:double>>")
    entries = F.when(F.size(values) > 0, pairs).otherwise(empty)
    return F.filter(entries, lambda e: e["value"] != 0)

