"""Reproducible stratified split and cross-validation folds.

Which claims go to the test set, and to which fold, is decided by a seeded
hash of the claim id (``claimscreen.functions.hashing``), so the split is the
same on every run and every cluster layout.  Sizes are exact: each class's
test quota follows the largest-remainder rule, and rows are taken in hash
order up to the quota using exact, distributed positions
(``claimscreen.operators.ranking``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscreen.functions.hashing import seeded_hash
from claimscreen.operators.ranking import hash_bucket, positions


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class; a handful of numbers, so they come to the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Per-class test rows: floor shares of ceil(test_size * n), remainder by largest fraction.

    Ties in the fraction go to the larger class label (the fraud class first).
    """
    n = sum(counts.values())
    t = math.ceil(test_size * n - 1e-9)
    exact = {c: t * k / n for c, k in counts.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    short = t - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), -c))
    for c in order[:max(short, 0)]:
        quotas[c] += 1
    return quotas


def _ranked(df: DataFrame, label: str, seed: int, purpose: str) -> DataFrame:
    h = seeded_hash(seed, purpose, F.col("claim_id"))
    return positions(df.withColumn("_h", h), [label], ["_h", "claim_id"], hash_bucket(F.col("_h")), "_pos")


def stratified_split(df: DataFrame, label: str = "is_fraud", test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact class-proportional test quotas."""
    quotas = test_quotas(class_counts(df, label), test_size)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return (
        _ranked(df, label, seed, "split")
        .withColumn("split", F.when(F.col("_pos") <= quota, F.lit("test")).otherwise(F.lit("train")))
        .drop("_h", "_pos")
    )


def in_test_set(split: DataFrame, label: str = "is_fraud", seed: int = 42, of: str = "label") -> Column:
    """Whether a row with a claim_id and its class in ``of`` belongs to the test rows of ``split``.

    The test rows of a class are the first ones in hash order, so the last of them tells
    for any table of the same claims which rows are drawn; nothing is joined.
    """
    place = F.struct(seeded_hash(seed, "split", F.col("claim_id")).alias("hash"), F.col("claim_id").alias("claim_id"))
    last = split.where(F.col("split") == "test").groupBy(label).agg(F.max(place).alias("last")).collect()  # a row per class
    drawn = F.lit(False)
    for row in last:
        end = F.struct(F.lit(row["last"]["hash"]).cast("bigint").alias("hash"), F.lit(row["last"]["claim_id"]).alias("claim_id"))
        drawn = F.when(F.col(of) == F.lit(row[label]), place <= end).otherwise(drawn)
    return drawn


def stratified_folds(train: DataFrame, label: str = "is_fraud", k: int = 3, seed: int = 42,
                     key: str = "claim_id") -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    h = seeded_hash(seed, "fold", F.col(key))
    ranked = positions(train.withColumn("_h", h), [label], ["_h", key], hash_bucket(F.col("_h")), "_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")


def positive_class_weight(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Negatives, positives and their ratio, the weight of the fraud class."""
    return train.agg(F.count_if(F.col(label) == 0).alias("negatives"),
                     F.count_if(F.col(label) == 1).alias("positives")).select(
        F.col("negatives").cast("bigint"), F.col("positives").cast("bigint"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("weight"))
