"""Comparing providers with each other: shared patients, and billing habits within a specialty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Providers of one patient that meet the patient's other providers in one group of the join.
GROUP_PROVIDERS = 256

MEASURES = ("mean_billed", "claims_per_patient", "high_cost_share", "zero_paid_share")


def provider_patients(claims: DataFrame) -> DataFrame:
    """Each provider and patient that met, once."""
    return claims.where(F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull()).select(
        "provider_id", "patient_id").distinct()


def shared_patients(pairs: DataFrame) -> DataFrame:
    """Patients shared by every two providers a < b that have any: columns a, b, shared.

    Patients with one provider link nobody and leave first.  Those with very many
    are split: their providers are dealt into groups on one side, and the other
    side is copied to each group, so that no task meets all pairs of a patient.  One side
    is always dealt out, so that the pairs a task counts don't grow with the size of its files.
    """
    groups = pairs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("providers")).where("providers > 1").select(
        "patient_id", F.ceil(F.col("providers") / GROUP_PROVIDERS).cast("int").alias("groups"))
    linking = pairs.join(groups, "patient_id")
    left = linking.select("patient_id", F.pmod(F.xxhash64("provider_id"), "groups").cast("int").alias("group"),
                          F.col("provider_id").alias("a")).repartition("patient_id", "group")
    right = linking.select("patient_id", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"),
                           F.col("provider_id").alias("b"))
    return left.join(right, ["patient_id", "group"]).where("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("shared"))


def provider_patient_network(pairs: DataFrame) -> DataFrame:
    """Per provider: its patients, the providers it shares any with, and the one that overlaps most.

    ``pairs`` comes from ``provider_patients``.  The overlap of two providers is
    the number of shared patients over the patients of the two together; ties go
    to the smaller provider_id.  A provider without links keeps its row.
    """
    sizes = pairs.groupBy("provider_id").agg(F.count(F.lit(1)).alias("patients"))
    size_of = lambda name: sizes.select(F.col("provider_id").alias(name), F.col("patients").alias(f"patients_{name}"))
    links = shared_patients(pairs).join(size_of("a"), "a").join(size_of("b"), "b").withColumn(
        "overlap", F.col("shared") / (F.col("patients_a") + F.col("patients_b") - F.col("shared")))
    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("provider_id"), F.col("b").alias("other"), "shared", "overlap"),
        F.struct(F.col("b").alias("provider_id"), F.col("a").alias("other"), "shared", "overlap"))).alias("link")).select("link.*")
    closest = both.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("linked"),
        F.min_by(F.struct("other", "shared", "overlap"), F.struct(-F.col("overlap"), "other")).alias("closest"))
    return sizes.join(closest, "provider_id", "left").select(
        "provider_id", "patients", F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked_providers"),
        F.col("closest.other").alias("closest_provider_id"), F.col("closest.shared").alias("shared_patients"),
        F.col("closest.overlap").alias("overlap"))


def billing_habits(claims: DataFrame, high_cost_codes: DataFrame) -> DataFrame:
    """One row per provider and measure, with its value or null where it is undefined.

    Claims are first summed per provider and patient, so that a very busy
    provider is spread over the cluster.
    """
    costly = high_cost_codes.select("procedure_code", F.lit(1).alias("costly"))
    sums = (
        claims.where(F.col("provider_id").isNotNull()).join(costly, "procedure_code", "left")
        .groupBy("provider_id", "patient_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("billed_amount").alias("billed"),
             F.count("billed_amount").alias("bills"), F.count("costly").alias("costly"), F.count("paid_amount").alias("paid"),
             F.count_if(F.col("paid_amount") == 0).alias("unpaid"))
        .groupBy("provider_id")
        .agg(*[F.sum(c).alias(c) for c in ("claims", "billed", "bills", "costly", "paid", "unpaid")],
             F.count("patient_id").alias("patients"),
             F.sum(F.when(F.col("patient_id").isNotNull(), F.col("claims"))).alias("patient_claims"))
    )
    ratios = (("billed", "bills"), ("patient_claims", "patients"), ("costly", "claims"), ("unpaid", "paid"))
    return sums.select("provider_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")).alias("value"))
        for name, (a, b) in zip(MEASURES, ratios, strict=True)])).alias("m")).select("provider_id", "m.*")


def specialty_profile(habits: DataFrame, providers: DataFrame) -> DataFrame:
    """Every value of ``habits`` beside the median of its peers, as a robust z-score.

    Peers are the providers with the same specialty, compared in lower case
    without outer spaces, that have a value for the measure.  Providers with no
    known specialty keep their rows without a comparison.
    """
    name = F.lower(F.trim("specialty"))
    listed = providers.select("provider_id", F.when(name != "", name).alias("specialty"))
    rows = habits.join(listed, "provider_id", "left")
    keys = ["specialty", "measure"]
    known = rows.where(F.col("specialty").isNotNull() & F.col("value").isNotNull())
    medians = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("peers"), F.percentile("value", F.lit(0.5)).alias("peer_median"))
    spreads = known.join(medians, keys).groupBy(*keys).agg(
        F.percentile(F.abs(F.col("value") - F.col("peer_median")), F.lit(0.5)).alias("spread"))
    return rows.join(medians.join(spreads, keys), keys, "left").select(
        "provider_id", "measure", "specialty", "value", F.coalesce("peers", F.lit(0)).cast("bigint").alias("peers"), "peer_median",
        F.when(F.col("spread") > 0, 0.6745 * (F.col("value") - F.col("peer_median")) / F.col("spread")).alias("robust_z"))


def duplicate_billing(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Claims that bill a service again: same patient, procedure and day as an earlier received claim.

    ``claims`` are current claims with a service date; ``submissions`` has every
    claim_id and received_at, whose earliest decides which claim came first (ties
    to the smaller claim_id).  The first claims aren't listed.
    """
    service = ["patient_id", "procedure_code", "date_of_service"]
    first = submissions.groupBy("claim_id").agg(F.min("received_at").alias("first_received"))
    billed = claims.where(F.col("patient_id").isNotNull() & F.col("procedure_code").isNotNull()).select(
        "claim_id", *service, "provider_id", "billed_amount", "paid_amount")
    originals = billed.join(first, "claim_id").groupBy(*service).agg(
        F.count(F.lit(1)).alias("claims"),
        F.min(F.struct("first_received", "claim_id", "provider_id")).alias("original")).where("claims > 1")
    return billed.join(originals, service).where(F.col("claim_id") != F.col("original.claim_id")).select(
        "claim_id", F.col("original.claim_id").alias("original_claim_id"), *service, "provider_id",
        F.coalesce(F.col("provider_id") == F.col("original.provider_id"), F.lit(False)).alias("same_provider"),
        "billed_amount", "paid_amount")
