"""Rule-based fraud labels.

Four rules mark a claim as suspicious:

1. its reason code is a listed reason (duplicate claim, incorrect billing);
2. billed is more than twice allowed (inflated billing);
3. its provider bills unusually many high-cost procedures;
4. nothing was paid on a bill over 50 without an exempt reason.

``is_fraud`` is 1 when any rule holds.  Rules 1, 2 and 4 look at one row.
Rule 3 is a chain of small aggregates: mean billed per procedure code, the
top tenth of codes by that mean, per-provider counts of claims with those
codes, and the interpolated 0.95 quantile of the counts.  Every claim of a
provider strictly above the quantile breaks rule 3, cheap claims included.

Rule 3 looks at all current claims, later ones included; the label describes
the claim history as a whole, not what was known when the claim arrived.

The aggregates are hash aggregations with map-side combining, so a provider
or code that holds a large share of all claims is reduced before the shuffle.
The per-code table is bounded by the number of procedure codes, and the
quantile uses Spark's exact ``percentile``, which keeps one counter per
distinct count value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscreen.config import ScreeningConfig
from claimscreen.functions import rules as R

_CFG = ScreeningConfig()


def procedure_mean_billed(claims: DataFrame) -> DataFrame:
    """Per non-null procedure code: number of claims and mean non-null billed amount."""
    return (
        claims.where(F.col("procedure_code").isNotNull())
        .groupBy("procedure_code")
        .agg(F.count(F.lit(1)).alias("claims"), F.avg("billed_amount").alias("mean_billed"))
    )


def distinct_procedure_count(claims: DataFrame, fraction: float = _CFG.high_cost_fraction) -> DataFrame:
    """Distinct procedure codes, a missing code counting as one, and the high-cost list size."""
    n = (F.count_distinct("procedure_code")
         + F.coalesce(F.max(F.col("procedure_code").isNull().cast("int")), F.lit(0))).cast("bigint")
    return claims.agg(n.alias("distinct_codes")).select(
        "distinct_codes",
        F.floor(F.col("distinct_codes") * F.lit(fraction)).cast("bigint").alias("high_cost_slots"),
    )


def high_cost_procedures(claims: DataFrame, fraction: float = _CFG.high_cost_fraction) -> DataFrame:
    """The top ``floor(fraction * N)`` codes by mean billed, ties to the smaller code.

    ``N`` counts distinct codes with a missing code as one.  With fewer than
    ``1 / fraction`` codes the list is empty, which switches rule 3 off.  The
    ranking runs over the per-code aggregate, one row per code.
    """
    return top_procedures(procedure_mean_billed(claims), distinct_procedure_count(claims, fraction))


def top_procedures(means: DataFrame, slots: DataFrame) -> DataFrame:
    """The codes of ``means`` with the highest mean_billed, as many as the one row of ``slots`` allows."""
    ranked = means.where(F.col("mean_billed").isNotNull()).withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("mean_billed"), F.asc("procedure_code"))),
    )
    # One-row frame: broadcasting it is always safe.
    return (
        ranked.join(F.broadcast(slots.select("high_cost_slots")), F.col("rank") <= F.col("high_cost_slots"), "inner")
        .select(F.col("rank").cast("int"), "procedure_code", "mean_billed")
    )


def high_cost_claims(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Claims whose procedure code is in ``codes`` (a semi join on the code)."""
    return claims.join(codes.select("procedure_code"), "procedure_code", "left_semi")


def provider_high_cost_counts(high_cost: DataFrame) -> DataFrame:
    """Per non-null provider, its number of high-cost claims; providers with none are absent."""
    return (
        high_cost.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("high_cost_claims"))
    )


def provider_count_quantile(counts: DataFrame, q: float = _CFG.provider_quantile) -> DataFrame:
    """Number of providers and the exact, linearly interpolated ``q`` quantile of their counts."""
    return counts.agg(
        F.count(F.lit(1)).alias("providers"),
        F.percentile(F.col("high_cost_claims").cast("double"), F.lit(q)).cast("double").alias("threshold"),
    )


def provider_count_quantile_approx(counts: DataFrame, q: float = _CFG.provider_quantile,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quantile for very many providers: a mergeable sketch per partition.

    ``percentile_approx`` with relative error ``1 / accuracy`` returns one of
    the observed counts whose rank is within ``n / accuracy`` of ``q * n``.
    """
    return counts.agg(
        F.count(F.lit(1)).alias("providers"),
        F.percentile_approx(F.col("high_cost_claims"), F.lit(q), F.lit(accuracy)).cast("double").alias("threshold"),
    )


def suspicious_providers(counts: DataFrame, threshold: DataFrame) -> DataFrame:
    """Providers whose high-cost count is strictly above the quantile threshold."""
    # ``threshold`` is a one-row global aggregate, so the broadcast is bounded.
    return (
        counts.join(F.broadcast(threshold.select("threshold")), F.col("high_cost_claims") > F.col("threshold"))
        .select("provider_id", "high_cost_claims", "threshold")
    )


def rule_three_providers(claims: DataFrame, fraction: float = _CFG.high_cost_fraction,
                         q: float = _CFG.provider_quantile) -> DataFrame:
    """Suspicious providers of ``claims`` with their count and the threshold."""
    codes = high_cost_procedures(claims, fraction)
    counts = provider_high_cost_counts(high_cost_claims(claims, codes))
    return suspicious_providers(counts, provider_count_quantile(counts, q))


def label_claims(claims: DataFrame, cfg: ScreeningConfig = _CFG) -> DataFrame:
    """Add ``rule_1`` .. ``rule_4`` and ``is_fraud`` to every claim.

    Rule 3 joins the claims to the set of suspicious providers.  That set is
    at most a twentieth of the providers, so it is broadcast: the claims are
    neither shuffled nor sorted, however many a provider has.
    """
    flagged = rule_three_providers(claims, cfg.high_cost_fraction, cfg.provider_quantile).select(
        "provider_id", F.lit(True).alias("_suspicious")
    )
    return (
        claims.withColumns({
            "rule_1": R.listed_reason(),
            "rule_2": R.inflated_billing(factor=cfg.inflation_factor),
            "rule_4": R.zero_paid(min_billed=cfg.zero_paid_min_billed),
        })
        .join(F.broadcast(flagged), "provider_id", "left")
        .withColumn("rule_3", F.coalesce(F.col("_suspicious"), F.lit(False)))
        .drop("_suspicious")
        .withColumn(
            "is_fraud",
            (F.col("rule_1") | F.col("rule_2") | F.col("rule_3") | F.col("rule_4")).cast("int"),
        )
    )


LABEL_COLUMNS = ["claim_id", "provider_id", "rule_1", "rule_2", "rule_3", "rule_4", "is_fraud"]


def flagged_claims(labelled: DataFrame) -> DataFrame:
    """Claims breaking at least one rule, with amounts, reason and rule flags."""
    return labelled.where(F.col("is_fraud") == 1).select(
        "claim_id", "provider_id", "billed_amount", "allowed_amount", "paid_amount", "reason_code",
        "rule_1", "rule_2", "rule_3", "rule_4",
    )


def rule_hit_counts(labelled: DataFrame) -> DataFrame:
    """Claims per rule, overall and in total, with their share of all claims."""
    names = ["rule_1", "rule_2", "rule_3", "rule_4", "is_fraud", "all"]
    totals = labelled.agg(
        *[F.count_if(F.col(c)).alias(c) for c in ["rule_1", "rule_2", "rule_3", "rule_4"]],
        F.count_if(F.col("is_fraud") == 1).alias("is_fraud"),
        F.count(F.lit(1)).alias("all"),
    )
    stacked = totals.select(
        F.col("all").alias("_n"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("claims")) for n in names])).alias("_r"),
    )
    return stacked.select(
        "_r.rule",
        F.col("_r.claims").cast("bigint").alias("claims"),
        F.try_divide(F.col("_r.claims").cast("double"), F.col("_n").cast("double")).alias("share"),
    )


def provider_flag_summary(labelled: DataFrame) -> DataFrame:
    """Per provider: claims, hits per rule, fraud share, billed total, suspicious flag."""
    return (
        labelled.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            *[F.count_if(F.col(f"rule_{i}")).alias(f"rule_{i}_claims") for i in range(1, 5)],
            F.count_if(F.col("is_fraud") == 1).alias("fraud_claims"),
            F.sum("billed_amount").alias("billed_total"),
            F.bool_or("rule_3").alias("suspicious"),
        )
        .withColumn("fraud_share", F.col("fraud_claims") / F.col("claims"))
        .select("provider_id", "claims", "rule_1_claims", "rule_2_claims", "rule_3_claims", "rule_4_claims",
                "fraud_claims", "fraud_share", "billed_total", "suspicious")
    )


def provider_peer_outliers(claims: DataFrame, min_peers: int = 3) -> DataFrame:
    """Each provider's mean billed per procedure against the providers billing that procedure.

    Per (provider, procedure): claims and mean non-null billed amount.  Per
    procedure: the median of those means and their median absolute deviation;
    ``robust_z`` is ``0.6745 * (mean - median) / MAD`` (null when MAD is 0, or
    when fewer than ``min_peers`` providers bill the procedure).  Both steps are
    hash aggregations - the first combines a busy provider's claims map-side,
    the second holds one row per provider for each procedure.
    """
    keys = ["provider_id", "procedure_code"]
    per_pair = (
        claims.where(F.col("provider_id").isNotNull() & F.col("procedure_code").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("claims"), F.avg("billed_amount").alias("mean_billed"))
        .where(F.col("mean_billed").isNotNull())
    )
    medians = per_pair.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("peer_providers"),
        F.percentile("mean_billed", F.lit(0.5)).alias("peer_median"))
    with_median = per_pair.join(medians, "procedure_code")
    mads = with_median.groupBy("procedure_code").agg(
        F.percentile(F.abs(F.col("mean_billed") - F.col("peer_median")), F.lit(0.5)).alias("peer_mad"))
    return (
        with_median.join(mads, "procedure_code")
        .withColumn("robust_z", F.when((F.col("peer_mad") > 0) & (F.col("peer_providers") >= min_peers),
                                       F.lit(0.6745) * (F.col("mean_billed") - F.col("peer_median")) / F.col("peer_mad")))
        .select("provider_id", "procedure_code", F.col("claims").cast("bigint"), "mean_billed",
                F.col("peer_providers").cast("bigint"), "peer_median", "peer_mad", "robust_z")
    )
