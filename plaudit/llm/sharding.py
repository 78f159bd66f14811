"""Near-equal shards by histogram sort.

Documents are ordered by a key made of the text's hash, then the id's hash, so
equal texts are neighbours.  The key range is refined like a histogram: each
round counts the exact bytes in equal slices of every interval that still holds
an open splitter, until each splitter's byte count is within the tolerance.
Slices follow the key's leading bits, so a group of equal texts is cut only if
it is larger than the tolerance allows.  The rows are exchanged once.

Only counts per slice reach the driver: at most ``shards - 1`` intervals of
``SLICES`` slices a round.

Defined results: a null text counts as empty.  Repeated rows are kept, each with
its own place.  An empty table gives empty shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.session import materialize

KEY_BITS = 63
_ID_BITS = 24
_SLICE_BITS = 9
SLICES = 1 << _SLICE_BITS


def sort_key(text: Column, doc_id: Column) -> Column:
    """63-bit key: 39 bits of the text's hash, then 24 bits of the id's hash."""
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - (KEY_BITS - _ID_BITS))
    return F.shiftleft(high, _ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ID_BITS))


def find_splitters(rows: DataFrame, shards: int, tolerance: float, key: str = "key", size: str = "size") -> list[int]:
    """Keys that part ``rows`` into ``shards`` runs whose bytes are near equal.

    A splitter is accepted once the bytes below it are within ``tolerance`` of a
    shard's share, or once no finer key exists.
    """
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    targets = [total * (i + 1) / shards for i in range(shards - 1)]
    slack = tolerance * total / shards
    # Each open splitter: (start of its interval, bytes below that start).  All intervals are equally wide.
    open_at = dict.fromkeys(range(shards - 1), (0, 0))
    width_bits, found = KEY_BITS, {}
    while open_at:
        step_bits = max(width_bits - _SLICE_BITS, 0)
        starts = sorted({s >> width_bits for s, _ in open_at.values()})
        inside = rows if width_bits == KEY_BITS else rows.where(F.shiftright(key, width_bits).isin(starts))
        counted = inside.groupBy(F.shiftright(key, step_bits).alias("slice")).agg(F.sum(size).alias("bytes"))
        counts = {r["slice"]: r["bytes"] for r in counted.collect()}
        still_open = {}
        for i, (start, below) in open_at.items():
            first = start >> step_bits
            for s in range(first, first + (1 << (width_bits - step_bits))):
                upto = below + counts.get(s, 0)
                if upto >= targets[i]:
                    break
                below = upto
            nearer, side = min((targets[i] - below, s), (upto - targets[i], s + 1))
            if nearer <= slack or step_bits == 0:
                found[i] = side << step_bits
            else:
                still_open[i] = (s << step_bits, below)
        open_at, width_bits = still_open, step_bits
    return [found[i] for i in range(shards - 1)]


def shard_by_bytes(docs: DataFrame, shards: int, size: Column, key: Column, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, each row's gapless place in its shard.

    ``size`` and ``key`` are expressions over ``docs``; columns named shard or slot are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    whole = docs.select(size.alias("size"), key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    splitters = find_splitters(materialize(whole.select("size", "key")), shards, tolerance)
    shard = sum((F.when(F.col("key") >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards)
    dealt = whole.select("row", "key", shard.alias("shard")).repartitionByRange(n, "shard", "key").sortWithinPartitions("shard", "key")
    # Written once: the places below are counted in one pass and used in another.
    dealt = materialize(dealt.select("row", "shard", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    # One row for each shard and partition, whose rows are numbered without a gap from ``first`` on.
    runs = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = dealt.join(F.broadcast(runs), ["shard", "part"])
    slot = (F.col("before") + F.col("at") - F.col("first")).cast("long").alias("slot")
    return placed.select(*[F.col("row")[c].alias(c) for c in kept], "shard", slot)
