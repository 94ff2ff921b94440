"""SMOTE oversampling of the fraud class, as Spark joins.

The training set gains ``s = max(0, floor(ratio * M - m))`` synthetic fraud
rows, where ``M`` and ``m`` count the non-fraud and fraud training rows.
Synthetic row ``j`` picks, from seeded hashes of ``j``, a base fraud row
``x`` (uniformly), one of ``x``'s ``k`` nearest fraud neighbours ``z`` and a
gap ``u`` in [0, 1); its features are ``x + u * (z - x)``.

The rows are generated by ``spark.range(s)`` - spread evenly over tasks -
and joined to the fraud rows by their exact position in hash order and to
the neighbour table by (base, rank), so no task holds the fraud class.  Only
complete fraud rows (no null feature) serve as bases and neighbours.
Only training rows are ever oversampled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.functions.hashing import seeded_hash, seeded_uniform
from claimscreen.operators.neighbors import complete_points, exact_neighbors
from claimscreen.operators.ranking import hash_bucket, positions

SMOTE_COLUMNS = ["row_id", "synthetic", "label", "features", "base_id", "neighbor_id"]


def synthetic_count(negatives: int, positives: int, ratio: float) -> int:
    """``max(0, floor(ratio * negatives - positives))`` in exact arithmetic."""
    return max(0, math.floor(Fraction(str(ratio)) * negatives - positives))


def smote(spark: SparkSession, train: DataFrame, ratio: float = 0.7, k: int = 5, seed: int = 42,
          neighbors: DataFrame | None = None) -> DataFrame:
    """Training rows (claim_id, features, label) plus synthetic fraud rows.

    ``neighbors`` (claim_id, rank, neighbor_id) may be given, for example from
    approximate search; by default exact neighbours among the complete fraud
    training rows are used.
    """
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    s = synthetic_count(counts.get(0, 0), counts.get(1, 0), ratio)
    originals = train.select(
        F.col("claim_id").alias("row_id"), F.lit(False).alias("synthetic"), F.col("label").cast("int"),
        "features", F.lit(None).cast("string").alias("base_id"), F.lit(None).cast("string").alias("neighbor_id"))
    if s == 0:
        return originals
    minority = complete_points(train.where(F.col("label") == 1)).select("claim_id", "features")
    m = minority.count()
    if m <= k:
        raise ValueError(f"SMOTE needs more than {k} complete fraud rows, got {m}")
    h = seeded_hash(seed, "smote-base-order", F.col("claim_id"))
    placed = positions(minority.withColumn("_h", h), [], ["_h", "claim_id"], hash_bucket(F.col("_h")), "_pos")
    j = F.col("id")
    plan = spark.range(s).select(
        j.alias("_j"),
        (F.floor(seeded_uniform(seed, "smote-base", j) * F.lit(m)) + 1).cast("bigint").alias("_pos"),
        (F.floor(seeded_uniform(seed, "smote-neighbor", j) * F.lit(k)) + 1).cast("int").alias("rank"),
        seeded_uniform(seed, "smote-gap", j).alias("_u"),
    )
    bases = placed.select("_pos", F.col("claim_id").alias("base_id"), F.col("features").alias("_x"))
    if neighbors is None:
        chosen = bases.join(plan.select("_pos").distinct(), "_pos", "left_semi").select(F.col("base_id").alias("claim_id"))
        neighbors = exact_neighbors(minority, k, asked=chosen)
    nbrs = neighbors.select(F.col("claim_id").alias("base_id"), "rank", "neighbor_id")
    others = minority.select(F.col("claim_id").alias("neighbor_id"), F.col("features").alias("_z"))
    synthetic = (
        plan.join(bases, "_pos").join(nbrs, ["base_id", "rank"]).join(others, "neighbor_id")
        .select(
            F.concat(F.lit("synthetic-"), F.col("_j").cast("string")).alias("row_id"),
            F.lit(True).alias("synthetic"), F.lit(1).alias("label"),
            F.zip_with("_x", "_z", lambda a, b: a + F.col("_u") * (b - a)).alias("features"),
            "base_id", "neighbor_id")
    )
    return originals.unionByName(synthetic)
