"""Ranks and running sums over a total order, without single-task windows.

A window with ``orderBy`` and no ``partitionBy`` (or one whose partition key
holds a third of the rows) runs in a single task.  These helpers instead sort
with range partitioning, so every partition holds a slice of the order, count
rows per partition, and add each partition's offset afterwards.  Only one small
row per partition (or per partition and group) is aggregated separately.
Rows are checkpointed together with their partition number: they are read twice,
and a second range partitioning could draw other bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.session import materialize

_PART = "_plaudit_part"


def prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str]) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over all rows earlier in ``order_col`` order.

    ``order_col`` must be unique per row (aggregate to distinct values first).
    """
    tagged = materialize(df.repartitionByRange(F.col(order_col)).withColumn(_PART, F.spark_partition_id()))
    part_totals = tagged.groupBy(_PART).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    # One row per partition: a window over it is bounded by the partition count.
    w_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        _PART, *[F.coalesce(F.sum(f"_t_{c}").over(w_parts), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    w_local = Window.partitionBy(_PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(c).over(w_local), F.lit(0)).alias(f"_l_{c}") for c in sum_cols]
    )
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{c}_before") for c in sum_cols],
    )


def rank_within_groups(df: DataFrame, group_col: str, order_cols: list, rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its group under a total order.

    ``order_cols`` (Columns, possibly descending) must make the order total.
    Rows are sorted globally by (group, order) with range partitioning, so a
    group holding a third of all rows spans many partitions.  The position is
    the row's index inside its partition and group, plus the group's rows in
    earlier partitions; that correction table has one row per partition and
    group it touches.
    """
    sort_keys = [F.col(group_col)] + list(order_cols)
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tagged = materialize(
        ordered.withColumn(_PART, F.spark_partition_id()).withColumn("_plaudit_pos", F.monotonically_increasing_id())
    )
    per_part = tagged.groupBy(_PART, group_col).agg(
        F.count("*").alias("_cnt"), F.min("_plaudit_pos").alias("_first")
    )
    w = Window.partitionBy(group_col).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART, group_col, "_first", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_before")
    )
    joined = tagged.join(offsets, [_PART, group_col])
    return joined.select(
        *df.columns,
        (F.col("_plaudit_pos") - F.col("_first") + F.col("_before") + 1).cast("int").alias(rank_col),
    )


def global_positions(df: DataFrame, order_cols: list, position_col: str = "position") -> DataFrame:
    """0-based position of each row in a total order over the whole table."""
    keyed = df.withColumn("_plaudit_all", F.lit(0))
    ranked = rank_within_groups(keyed, "_plaudit_all", order_cols, "_plaudit_rank")
    return ranked.select(*df.columns, (F.col("_plaudit_rank") - 1).alias(position_col))


def top_k_per_group(df: DataFrame, group_col: str, order_cols: list, k: int,
                    salt_key: str, rank_col: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group under a total order, ranked 1..k.

    Rows are first cut to the top ``k`` within (group, salt) slices, so a hot
    group is spread over ``salt_buckets`` tasks; the final ranking then sees at
    most ``k * salt_buckets`` rows per group.  The salt is a hash of
    ``salt_key``, so a recomputed task puts every row in the same slice.
    """
    salted = df.withColumn("_plaudit_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group_col, "_plaudit_salt").orderBy(*order_cols)
    partial = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(group_col).orderBy(*order_cols)
    final = partial.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return final.select(*df.columns, F.col(rank_col).cast("int").alias(rank_col))
