"""Line-delimited JSON review files: declared schema, quarantine, one clean table.

Review archives arrive as one JSON object per line with the archive's own
field names.  Files are read with a declared schema (no inference pass), in
permissive mode: a line that does not parse keeps its raw text in
``_corrupt_record`` and goes to a quarantine table with the file it came
from, never to the review table.  Repeated records (same ``review_id``) are
kept once, and the clean table is written partitioned by category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Field names as review archives write them.
RAW_REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("itemID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])

READ_SCHEMA = T.StructType(RAW_REVIEW_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])

CLEAN_COLUMNS = (
    "review_id", "reviewer_id", "item_id", "reviewer_name", "votes", "text", "rating", "summary",
    "review_time", "category",
)
CLEAN_SCHEMA = (
    "review_id bigint, reviewer_id string, item_id string, reviewer_name string, votes array<bigint>, "
    "text string, rating double, summary string, review_time bigint, category string"
)


def read_raw_json(spark: SparkSession, paths, schema: T.StructType = READ_SCHEMA) -> DataFrame:
    """Read JSON lines with the declared schema, keeping unparsable lines and each row's file."""
    reader = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    df = reader.json(paths)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def clean_columns(category: Column) -> list[Column]:
    return [
        F.col("review_id"),
        F.col("reviewerID").alias("reviewer_id"),
        F.col("itemID").alias("item_id"),
        F.col("reviewerName").alias("reviewer_name"),
        F.col("helpful").alias("votes"),
        F.col("reviewText").alias("text"),
        F.col("overall").alias("rating"),
        F.col("summary"),
        F.col("unixReviewTime").alias("review_time"),
        category.alias("category"),
    ]


CLEAN_SCHEMA = (
    "review_id bigint, reviewer_id string, item_id string, reviewer_name string, votes array<bigint>, text string, "
    "rating double, summary string, review_time bigint, category string"
)


def is_malformed() -> Column:
    return F.col(CORRUPT).isNotNull()


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Lines that do not parse or hold no review id, with the file they came from."""
    parsed = F.to_json(F.struct(*[F.col(f.name) for f in RAW_REVIEW_SCHEMA.fields]))
    unusable = raw.where(is_malformed() | F.col("review_id").isNull())
    return unusable.select(F.col("source_file"), F.coalesce(F.col(CORRUPT), parsed).alias("line"))


def clean_reviews(raw: DataFrame, category: Column) -> DataFrame:
    """Parsed rows renamed to the table's names, one row per ``review_id``."""
    good = raw.where(~is_malformed() & F.col("review_id").isNotNull())
    return good.select(*clean_columns(category)).dropDuplicates(["review_id"])


def category_from_path(path: Column) -> Column:
    """The ``category=<name>`` folder a file sits in; Spark states file paths percent-encoded."""
    folder = F.regexp_extract(path, r"category=([^/]+)/", 1)
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


def ingest_reviews(spark: SparkSession, landing: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Read every JSON file below ``landing`` (``category=<name>/`` folders), write the clean table.

    The raw rows are cached once, because both the clean table and the
    quarantine are derived from them (a query on raw JSON may not reference
    only the corrupt-record column without it).
    """
    raw = read_raw_json(spark, landing).withColumn("category", category_from_path(F.col("source_file")))
    raw = raw.cache()
    quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_path)
    clean_reviews(raw, F.col("category")).write.mode("overwrite").partitionBy("category").parquet(table_path)
    raw.unpersist()
    return read_clean_table(spark, table_path)


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table, its types declared: a category folder named ``007`` stays text."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(table_path).select(*CLEAN_COLUMNS)
