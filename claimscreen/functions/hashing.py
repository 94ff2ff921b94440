"""Seeded, partition-independent pseudo-random numbers.

``rand(seed)`` depends on how rows are spread over partitions, so a split
made with it changes when the cluster changes.  These helpers derive the
number from the row's own key instead: the first 13 hex digits of
``md5('<seed>:<purpose>:<key>')`` read as an integer (52 bits), and divided by
2^52 for a uniform value in [0, 1).  The same key always gets the same number
on any cluster, and other engines can compute it too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2 ** 52)


def seeded_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """A 52-bit integer from md5 of the seed, a purpose tag and the keys."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def seeded_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform value in [0, 1) determined by the seed, purpose and keys."""
    return seeded_hash(seed, purpose, *keys).cast("double") / F.lit(_TWO_POW_52)
