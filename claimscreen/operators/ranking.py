"""Exact positions within groups without a single-task window.

``row_number()`` over a group runs in one task per group; with two classes
that means one task for most of the data.  ``positions`` gives the same
1-based positions by splitting each group into buckets of a monotone
bucket key, counting each bucket (a small table), turning the counts into
offsets, and numbering rows inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets of a 52-bit seeded hash: its top 12 bits.
HASH_BUCKET_BITS = 12


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Bucket of a 52-bit hash from its top bits; monotone in the hash."""
    return F.shiftright(h, 52 - bits).cast("int")


def lowest(df: DataFrame, order: Column, limit: int) -> DataFrame:
    """The ``limit`` rows of ``df`` with the smallest 64-bit hash ``order``, lowest first.

    Counts of the hash's top bits tell below which value these rows lie, so the
    others are never sorted, and the hash is computed once per row, not per comparison.
    """
    hashed = df.withColumn("_order", order)
    top = F.shiftright("_order", 64 - HASH_BUCKET_BITS)
    last, found = None, 0
    for last, count in sorted(hashed.groupBy(top).count().collect()):  # at most 2^12 rows
        found += count
        if found >= limit:
            break
    return hashed.where(top <= F.lit(last)).orderBy("_order").limit(limit).drop("_order")


def positions(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
              out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``by`` group in ``order``.

    ``bucket`` must be monotone in ``order`` (rows of a lower bucket come first)
    and ``order`` must be unique within a group.
    """
    b = df.withColumn("_pbucket", bucket)
    counts = b.groupBy(*by, "_pbucket").agg(F.count(F.lit(1)).alias("_pcount"))
    before = Window.partitionBy(*by).orderBy("_pbucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_pbucket", F.coalesce(F.sum("_pcount").over(before), F.lit(0)).alias("_poff"))
    within = Window.partitionBy(*by, "_pbucket").orderBy(*order)
    return (
        b.join(offsets, [*by, "_pbucket"], "inner")
        .withColumn(out, (F.col("_poff") + F.row_number().over(within)).cast("bigint"))
        .drop("_pbucket", "_poff")
    )
