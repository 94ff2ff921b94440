"""History and peer features of a claim.

Windows over a provider's claims run over a per-(key, day) aggregate, never over raw claims:

1. count the claims of each (key, service day) - a hash aggregate that
   combines rows map-side, so a provider with a tenth of all claims is
   reduced before the shuffle;
2. run the range window over the days of each key - a key has at most one
   row per calendar day, so even the busiest provider's window partition
   holds a few thousand rows;
3. join the per-day result back to the claims on (key, day).  Join keys
   include the day, so rows spread evenly; adaptive execution splits any
   partition that is still skewed.

Claims on the same day as the current one never count, in any order, and
copies of a claim cannot inflate a count because the input has one row per
claim.  A null key matches nothing: history counts are then 0 and the peer
mean is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_day"


def _with_day(claims: DataFrame, date_col: str) -> DataFrame:
    return claims.withColumn(_DAY, F.unix_date(F.col(date_col)))


def _keys_present(keys: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def trailing_count(claims: DataFrame, keys: Sequence[str], days: int, out: str,
                   date_col: str = "date_of_service") -> DataFrame:
    """Add ``out``: claims of the same ``keys`` with a service day in [d - days, d - 1]."""
    keyed = _with_day(claims, date_col)
    daily = (
        keyed.where(_keys_present(keys))
        .groupBy(*keys, _DAY)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    window = Window.partitionBy(*keys).orderBy(_DAY).rangeBetween(-days, -1)
    history = daily.select(*keys, _DAY, F.sum("_n").over(window).alias("_prior"))
    return (
        keyed.join(history, [*keys, _DAY], "left")
        .withColumn(out, F.coalesce(F.col("_prior"), F.lit(0)).cast("bigint"))
        .drop("_prior", _DAY)
    )


def patient_provider_claims(claims: DataFrame, days: int = 365,
                            out: str = "patient_provider_claims_365d") -> DataFrame:
    """The patient's claims with the same provider in the previous ``days`` days."""
    return trailing_count(claims, ["patient_id", "provider_id"], days, out)


def provider_claims(claims: DataFrame, days: int = 30, out: str = "provider_claims_30d") -> DataFrame:
    """The provider's claims in the previous ``days`` days."""
    return trailing_count(claims, ["provider_id"], days, out)


def days_since_last_claim(claims: DataFrame, key: str = "patient_id",
                          out: str = "days_since_last_patient_claim",
                          date_col: str = "date_of_service") -> DataFrame:
    """Whole days since the key's previous claim in (service date, claim_id) order.

    Only the first claim of a day (smallest claim_id) can be after a gap; the
    others follow a claim of the same day and get 0, as does the first claim
    of the key and any claim with a null key.  So the lag runs over one row
    per (key, day) carrying the day's first claim_id.
    """
    keyed = _with_day(claims, date_col)
    daily = (
        keyed.where(F.col(key).isNotNull())
        .groupBy(key, _DAY)
        .agg(F.min("claim_id").alias("_first_id"))
    )
    window = Window.partitionBy(key).orderBy(_DAY)
    gaps = daily.select(key, _DAY, "_first_id", (F.col(_DAY) - F.lag(_DAY).over(window)).alias("_gap"))
    return (
        keyed.join(gaps, [key, _DAY], "left")
        .withColumn(
            out,
            F.when(F.col("claim_id") == F.col("_first_id"), F.coalesce(F.col("_gap"), F.lit(0)))
            .otherwise(F.lit(0)).cast("int"),
        )
        .drop("_first_id", "_gap", _DAY)
    )


def patient_histories(claims: DataFrame, days: int = 365, pair_out: str = "patient_provider_claims_365d",
                      gap_out: str = "days_since_last_patient_claim") -> DataFrame:
    """Add what ``patient_provider_claims`` and ``days_since_last_claim`` do, with a single shuffle of the claims.

    All claims of a patient meet in one task, which a person's few hundred claims allow; those
    without a patient stay apart from each other.
    """
    keyed = _with_day(claims, "date_of_service").withColumn("_alone", F.when(F.col("patient_id").isNull(), F.col("claim_id")))
    patient = Window.partitionBy("patient_id", "_alone").orderBy(_DAY, "claim_id")
    pair = Window.partitionBy("patient_id", "_alone", "provider_id").orderBy(_DAY).rangeBetween(-days, -1)
    return (
        keyed.withColumn(gap_out, F.coalesce(F.col(_DAY) - F.lag(_DAY).over(patient), F.lit(0)).cast("int"))
        .withColumn(pair_out, F.when(_keys_present(["patient_id", "provider_id"]), F.count(F.lit(1)).over(pair))
                    .otherwise(F.lit(0)).cast("bigint"))
        .drop("_alone", _DAY)
    )


def provider_procedure_deviation(claims: DataFrame,
                                 mean_out: str = "avg_billed_per_proc_by_provider",
                                 dev_out: str = "billed_amt_dev_from_avg_proc_by_provider") -> DataFrame:
    """Mean billed per (provider, procedure) over all claims, and each claim's signed deviation.

    The mean includes the claim itself and later claims: it describes the
    provider's pricing of the procedure over the whole history.
    """
    keys = ["provider_id", "procedure_code"]
    means = (
        claims.where(_keys_present(keys))
        .groupBy(*keys)
        .agg(F.avg("billed_amount").alias(mean_out))
    )
    return claims.join(means, keys, "left").withColumn(dev_out, F.col("billed_amount") - F.col(mean_out))
