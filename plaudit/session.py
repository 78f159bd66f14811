"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides of a join at or below this many rows are broadcast; larger ones shuffle.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the folder must be set by whoever runs the job, because only
    they know which file system every executor can reach.  In local mode an
    unset folder is replaced by a fresh one under the system temp folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="plaudit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "plaudit", purpose, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back from there.

    Used where one intermediate feeds several branches of a job: the branches
    read the checkpointed rows instead of each re-scanning and re-shuffling
    the input, and a lost executor only costs re-reading those files.  The
    result keeps the input's partitioning, so a following aggregation on the
    same key does not shuffle again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``limit`` rows.

    The check runs one cheap job (a count over the already-pruned side).  A
    larger side is returned unchanged and Spark plans a shuffle join, with
    adaptive execution free to split skewed partitions.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


# Sizes of the parts that model-training inputs are dealt into.  Iterative learners run
# several jobs per iteration: parts below the lower size cost more to schedule than to read.
# Tree learners also send a histogram of every feature for each part and node, which is
# larger than the part itself unless that holds a few thousand rows.
# They also hold each row as a dense array of bins, however sparse its vector, and read all of a part's at once.
LEAST_TRAINING_BYTES = 1 << 20
MOST_TRAINING_BYTES = 64 << 20
LEAST_TRAINING_ROWS = 2_000
MOST_DENSE_BYTES = 768 << 20
DENSE_BYTES = 16  # of a feature, as Spark estimates them for its kept rows


def sized_for_training(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """``df`` in as many partitions as its vectors' bytes and the session's cores ask for.

    Every core gets a part if the parts reach the lower size and row count; none
    exceeds the upper sizes, of the vectors as stored and as dense arrays.  ``df``
    is read once to be measured, so callers persist it first.
    """
    stored = F.unwrap_udt(F.col(vector_col))
    values = F.size(stored["values"])
    size, dense, rows = df.agg(
        F.coalesce(F.sum(values * 12 + 64), F.lit(0)),
        F.coalesce(F.sum(F.coalesce(stored["size"], values).cast("long") * DENSE_BYTES), F.lit(0)),
        F.count("*"),
    ).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    n = max(1, -(-size // MOST_TRAINING_BYTES), -(-dense // MOST_DENSE_BYTES),
            min(cores, size // LEAST_TRAINING_BYTES, rows // LEAST_TRAINING_ROWS))
    current = df.rdd.getNumPartitions()
    return df.coalesce(n) if n < current else df.repartition(n) if n > current else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by the executors until the block ends."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
