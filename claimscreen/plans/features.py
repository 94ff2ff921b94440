"""Jobs that derive the per-claim history, peer and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscreen.operators import features as FE
from claimscreen.operators import history as H
from claimscreen.plans.labelling import dated_claims_table, labelled_claims_table, screening_workspace
from claimscreen.operators.encoding import CATEGORICAL_FEATURES
from claimscreen.plans.sql_common import LABELS_CTE


def patient_provider_claims_365d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current claim, the pair's claims in the previous 365 days."""
    return H.patient_provider_claims(dated_claims_table(spark, tables_dir)).select(
        "claim_id", "patient_provider_claims_365d")


def provider_claims_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current claim, the provider's claims in the previous 30 days."""
    return H.provider_claims(dated_claims_table(spark, tables_dir)).select("claim_id", "provider_claims_30d")


def days_since_last_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current claim, whole days since the patient's previous claim."""
    return H.days_since_last_claim(dated_claims_table(spark, tables_dir)).select(
        "claim_id", "days_since_last_patient_claim")


def provider_procedure_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current claim, the provider's mean price for the procedure and the deviation from it."""
    return H.provider_procedure_deviation(dated_claims_table(spark, tables_dir)).select(
        "claim_id", "avg_billed_per_proc_by_provider", "billed_amt_dev_from_avg_proc_by_provider")


def claim_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy feature table over the labelled current claims."""
    return FE.claim_features(labelled_claims_table(spark, tables_dir))


def claim_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table (one row per claim) and return it."""
    return feature_stage(spark, tables_dir).select(*FE.FEATURE_COLUMNS)


def feature_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed feature table of the screening workspace, built when missing."""
    ws = screening_workspace(spark, tables_dir)
    return ws.stage("claim_features", lambda: FE.claim_features(
        labelled_claims_table(spark, tables_dir), carry=CATEGORICAL_FEATURES))


FEATURES_CTE = LABELS_CTE + """,
f0 AS (
  SELECT *, CAST(date_of_service - DATE '1970-01-01' AS BIGINT) AS day FROM labels
),
f AS (
  SELECT claim_id, is_fraud, procedure_code, billed_amount, allowed_amount, paid_amount,
         billed_amount * CASE WHEN coalesce(paid_amount = 0 AND outcome = 'Denied', false) THEN 1.0 ELSE 0.0 END
           AS billed_amt_if_zero_paid_denial,
         billed_amount * CASE WHEN coalesce(reason_code IN ('Patient eligibility', 'Pre-existing cond'), false)
           THEN 1.0 ELSE 0.0 END AS billed_amt_if_patient_elig_preexist,
         CAST(CASE WHEN patient_id IS NULL OR provider_id IS NULL THEN 0 ELSE
           count(*) OVER (PARTITION BY patient_id, provider_id ORDER BY day
                          RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) END AS BIGINT)
           AS patient_provider_claims_365d,
         billed_amount / (allowed_amount + 0.000001) AS billed_to_allowed_ratio,
         allowed_amount / (paid_amount + 0.000001) AS allowed_to_paid_ratio,
         CAST(CASE WHEN patient_id IS NULL THEN 0 ELSE
           coalesce(day - lag(day) OVER (PARTITION BY patient_id ORDER BY day, claim_id), 0) END AS INTEGER)
           AS days_since_last_patient_claim,
         CAST(CASE WHEN provider_id IS NULL THEN 0 ELSE
           count(*) OVER (PARTITION BY provider_id ORDER BY day RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) END
           AS BIGINT) AS provider_claims_30d,
         CASE WHEN provider_id IS NULL OR procedure_code IS NULL THEN NULL ELSE
           avg(billed_amount) OVER (PARTITION BY provider_id, procedure_code) END AS avg_billed_per_proc_by_provider
  FROM f0
)
"""

CLAIM_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT claim_id, is_fraud, procedure_code, billed_amount, allowed_amount, paid_amount,
       billed_amt_if_zero_paid_denial, billed_amt_if_patient_elig_preexist, patient_provider_claims_365d,
       billed_to_allowed_ratio, allowed_to_paid_ratio, days_since_last_patient_claim, provider_claims_30d,
       billed_amount - avg_billed_per_proc_by_provider AS billed_amt_dev_from_avg_proc_by_provider
FROM f"""

PATIENT_PROVIDER_CLAIMS_365D_SQL = "WITH " + FEATURES_CTE + " SELECT claim_id, patient_provider_claims_365d FROM f"
PROVIDER_CLAIMS_30D_SQL = "WITH " + FEATURES_CTE + " SELECT claim_id, provider_claims_30d FROM f"
DAYS_SINCE_LAST_CLAIM_SQL = "WITH " + FEATURES_CTE + " SELECT claim_id, days_since_last_patient_claim FROM f"
PROVIDER_PROCEDURE_DEVIATION_SQL = "WITH " + FEATURES_CTE + """
SELECT claim_id, avg_billed_per_proc_by_provider,
       billed_amount - avg_billed_per_proc_by_provider AS billed_amt_dev_from_avg_proc_by_provider FROM f"""
