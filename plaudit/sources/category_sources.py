"""Read every enabled product-category source into one review set tagged with its category.

The ``category_sources`` table lists one source per category (a location, a
format and whether it is enabled).  It is a short configuration table, so
its enabled rows are read on the driver and each source becomes one scan;
the scans are unioned, each tagged with its category as a literal.
Disabled sources are never opened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.sources.json_reviews import READ_SCHEMA, clean_columns, is_malformed, read_raw_json
from plaudit.sources.stored import read_if_present


def enabled_sources(category_sources: DataFrame) -> list[dict]:
    rows = category_sources.where(F.col("enabled")).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["category"])]


def read_sources(spark: SparkSession, category_sources: DataFrame,
                 locate: Callable[[str], str] = lambda uri: uri) -> DataFrame:
    """Rows of every enabled source (repeats kept), with ``category`` from the source.

    ``locate`` maps a source's ``uri`` to the path to read (identity by
    default).  Compressed files are recognised by their extension.  A source
    with no file yields no rows.
    """
    parts = []
    for src in enabled_sources(category_sources):
        raw = read_if_present(lambda: read_raw_json(spark, locate(src["uri"]), READ_SCHEMA))
        if raw is None:
            continue
        rows = raw.where(~is_malformed()).select(*clean_columns(F.lit(src["category"])))
        parts.append(rows)
    if not parts:
        from plaudit.sources.json_reviews import CLEAN_SCHEMA

        return spark.createDataFrame([], CLEAN_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_summary(spark: SparkSession, category_sources: DataFrame,
                   locate: Callable[[str], str] = lambda uri: uri) -> DataFrame:
    """Per enabled category: its uri and format, lines read and distinct reviews among them."""
    rows = read_sources(spark, category_sources, locate)
    counts = rows.groupBy("category").agg(
        F.count("*").alias("rows"), F.count_distinct("review_id").alias("reviews")
    )
    enabled = category_sources.where(F.col("enabled")).select("category", "uri", "file_format")
    return enabled.join(counts, "category", "left").select(
        "category", "uri", "file_format",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )
