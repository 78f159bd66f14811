"""SimHash near-duplicate groups by one-wildcard segment signatures.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all word shingles.  Two fingerprints that differ in at most two bits
agree on one of two 32-bit segments but for one bit.  So every distinct
fingerprint is indexed under each segment with each bit left out in turn, equal
signatures are joined, and the full distance is verified.

A bucket of two fingerprints is verified as it is aggregated.  Buckets of more
are never paired out: their members are listed once under their own value and
under every value one bit away.  Two of them share such a value exactly if they
differ in at most two bits, and at most 65 fingerprints can share one.

Defined results: a null or empty text has fingerprint 0 and is grouped like any
other.  Equal texts share a fingerprint, hence a group.  A row without an id
belongs to a group but never names it; a group of such rows only has no name.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.common import as_row
from plaudit.llm.components import connected_components
from plaudit.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_SEGMENT_BITS = 64 // (MAX_BITS // 2 + 1)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of one text."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(_SEED))), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):  # bounded memory for very long texts
        part = hashes[start : start + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, text_key, fingerprint)`` of every row; the fingerprint's bits are held in a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), simhash(text).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _segment_masks() -> list[int]:
    """For each bit, its segment without that bit."""
    segment = (1 << _SEGMENT_BITS) - 1
    return [_signed((segment << (b - b % _SEGMENT_BITS)) ^ (1 << b)) for b in range(64)]


def links_between(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints reachable in steps of at most two bits.

    ``prints`` holds distinct values in the column ``fingerprint``.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _segment_masks()])
    fp = F.col("fingerprint")
    variants = prints.select(fp, F.explode(F.sequence(F.lit(0), F.lit(63))).alias("wildcard")).select(
        "fingerprint", F.col("wildcard").cast("byte").alias("wildcard"),
        fp.bitwiseAND(F.get(masks, F.col("wildcard"))).alias("rest"),
    )
    buckets = materialize(
        variants.groupBy("wildcard", "rest")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where(F.col("n") > 1)
    )
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")

    crowded = buckets.where(F.col("n") > 2).select("wildcard", "rest")
    members = variants.join(crowded, ["wildcard", "rest"], "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)).cast("long") for b in range(64)])
    near = members.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", fp.bitwiseXOR(F.col("flip")).alias("middle")
    )
    hubs = near.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
    stars = hubs.where(F.size("all") > 1).select("a", F.explode("all").alias("b"))
    return pairs.union(stars).where(F.col("a") != F.col("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, text_key, fingerprint, root, component_id)`` of every row.

    Rows of one group share ``root``, its smallest fingerprint; ``component_id``, its smallest id, is only a label.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    linked = connected_components(links_between(prints.select("fingerprint")))
    members = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    members = materialize(members)
    names = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = members.join(names, "root").select("fingerprint", "root", "component_id")
    return rows.join(named, "fingerprint").select("id", "text_key", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group: the smallest id, then the smallest text hash.  Columns stay as they are."""
    groups = materialize(near_duplicate_groups(docs, id_col, text_col, shingle_words))
    stay = groups.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")
    ).select(F.col("first.id").alias("_id"), F.col("first.text_key").alias("_key"))
    first = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    leave = groups.join(stay, first, "left_anti").select(F.col("id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    row = F.col("row")
    rows = as_row(docs).select("row", row[id_col].alias("id"), F.xxhash64(row[text_col]).alias("text_key"))
    kept = rows.join(leave, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_anti")
    if not groups.groupBy("id", "text_key").count().where(F.col("count") > 1).isEmpty():
        kept = kept.dropDuplicates(["id", "text_key"])  # repeated rows have nothing else to tell them apart
    return kept.select("row.*")
