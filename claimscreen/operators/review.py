"""Review lists for investigators: scored claims beside their claim fields.

Top-k per model version uses ``row_number() <= k``; Spark plans it as a
partial group limit before the shuffle, so each partition sends at most k
rows per version and no task sorts a whole version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscreen.operators.metrics import join_by

REVIEW_FIELDS = ["billed_amount", "paid_amount", "reason_code", "outcome"]


def attach_predictions(scored: DataFrame, claims: DataFrame, thresholds: DataFrame,
                       by: Sequence[str] = ("model_version",), cut: float = 0.5) -> DataFrame:
    """Scores with the claim's review fields, both predictions and the probability.

    ``claims`` holds one current row per claim_id; scores without a claim are dropped.
    """
    fields = claims.select("claim_id", *REVIEW_FIELDS)
    return (
        join_by(scored, thresholds.select(*by, F.col("threshold").alias("_t")), by)
        .join(fields, "claim_id", "inner")
        .select(
            *by, "claim_id", *REVIEW_FIELDS,
            F.col("probability").alias("fraud_probability"),
            (F.col("probability") > F.lit(cut)).cast("int").alias("predicted_is_fraud_default_threshold"),
            (F.col("probability") >= F.col("_t")).cast("int").alias("predicted_is_fraud_optimal_threshold"),
            F.col("label").cast("int").alias("is_fraud"),
        )
    )


REVIEW_COLUMNS = ["rank", "claim_id", *REVIEW_FIELDS, "fraud_probability",
                  "predicted_is_fraud_optimal_threshold", "is_fraud"]


def top_claims(predictions: DataFrame, condition, by: Sequence[str] = ("model_version",), k: int = 10) -> DataFrame:
    """The ``k`` rows meeting ``condition`` with the highest probability per group, ties to the smaller claim_id."""
    order = Window.partitionBy(*by).orderBy(F.desc("fraud_probability"), F.asc("claim_id"))
    return (
        predictions.where(condition)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*by, F.col("rank").cast("int"), *REVIEW_COLUMNS[1:])
    )


def flagged():
    return F.col("predicted_is_fraud_optimal_threshold") == 1


def missed():
    return (F.col("is_fraud") == 1) & (F.col("predicted_is_fraud_optimal_threshold") == 0)


def false_alarm():
    return (F.col("is_fraud") == 0) & (F.col("predicted_is_fraud_optimal_threshold") == 1)


def top_flagged_claims(predictions: DataFrame, by=("model_version",), k: int = 10) -> DataFrame:
    """Claims predicted fraud at the tuned threshold, highest probability first."""
    return top_claims(predictions, flagged(), by, k)


def top_false_negatives(predictions: DataFrame, by=("model_version",), k: int = 10) -> DataFrame:
    """Confirmed fraud the model missed, nearest misses first."""
    return top_claims(predictions, missed(), by, k)


def top_false_positives(predictions: DataFrame, by=("model_version",), k: int = 10) -> DataFrame:
    """Cleared claims the model flagged, highest probability first."""
    return top_claims(predictions, false_alarm(), by, k)
