"""Jobs that look for unusual providers and for services billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscreen.operators import labels as L
from claimscreen.operators import providers as P
from claimscreen.plans.labelling import dated_claims_table, screening_workspace
from claimscreen.plans.sql_common import CURRENT_CLAIMS_CTE, LABELS_CTE
from claimscreen.sources.tables import read_claims, read_providers


def provider_patient_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider, the providers that treat the same patients and the one that overlaps most."""
    ws = screening_workspace(spark, tables_dir)
    return ws.stage("provider_patient_network", lambda: P.provider_patient_network(ws.stage(
        "provider_patients", lambda: P.provider_patients(dated_claims_table(spark, tables_dir)))))


PROVIDER_PATIENT_NETWORK_SQL = "WITH " + CURRENT_CLAIMS_CTE + """,
pairs AS (SELECT DISTINCT provider_id, patient_id FROM dated WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL),
sizes AS (SELECT provider_id, count(*) AS patients FROM pairs GROUP BY provider_id),
links AS (
  SELECT x.provider_id, y.provider_id AS other, count(*) AS shared
  FROM pairs x JOIN pairs y ON x.patient_id = y.patient_id AND x.provider_id <> y.provider_id
  GROUP BY x.provider_id, y.provider_id
),
ranked AS (
  SELECT l.*, l.shared / (a.patients + b.patients - l.shared) AS overlap,
         count(*) OVER (PARTITION BY l.provider_id) AS linked,
         row_number() OVER (PARTITION BY l.provider_id
                            ORDER BY l.shared / (a.patients + b.patients - l.shared) DESC, l.other) AS place
  FROM links l JOIN sizes a ON a.provider_id = l.provider_id JOIN sizes b ON b.provider_id = l.other
)
SELECT s.provider_id, s.patients, coalesce(r.linked, 0) AS linked_providers, r.other AS closest_provider_id,
       r.shared AS shared_patients, r.overlap
FROM sizes s LEFT JOIN ranked r ON r.provider_id = s.provider_id AND r.place = 1"""


def provider_specialty_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's billing habits beside those of its specialty."""
    claims = dated_claims_table(spark, tables_dir)
    return P.specialty_profile(P.billing_habits(claims, L.high_cost_procedures(claims)), read_providers(spark, tables_dir))


PROVIDER_SPECIALTY_PROFILE_SQL = "WITH " + LABELS_CTE + """,
sums AS (
  SELECT provider_id, avg(billed_amount) AS mean_billed,
         count(patient_id) / nullif(count(DISTINCT patient_id), 0) AS claims_per_patient,
         count(*) FILTER (WHERE procedure_code IN (SELECT procedure_code FROM hc_codes)) / count(*) AS high_cost_share,
         count(*) FILTER (WHERE paid_amount = 0) / nullif(count(paid_amount), 0) AS zero_paid_share
  FROM dated WHERE provider_id IS NOT NULL GROUP BY provider_id
),
habits AS (
  SELECT provider_id, 'mean_billed' AS measure, mean_billed AS value FROM sums
  UNION ALL SELECT provider_id, 'claims_per_patient', claims_per_patient FROM sums
  UNION ALL SELECT provider_id, 'high_cost_share', high_cost_share FROM sums
  UNION ALL SELECT provider_id, 'zero_paid_share', zero_paid_share FROM sums
),
listed AS (
  SELECT h.*, nullif(lower(trim(p.specialty)), '') AS specialty FROM habits h LEFT JOIN providers p USING (provider_id)
),
medians AS (
  SELECT specialty, measure, count(*) AS peers, quantile_cont(value, 0.5) AS peer_median
  FROM listed WHERE specialty IS NOT NULL AND value IS NOT NULL GROUP BY specialty, measure
),
spreads AS (
  SELECT l.specialty, l.measure, quantile_cont(abs(l.value - m.peer_median), 0.5) AS spread
  FROM listed l JOIN medians m USING (specialty, measure) WHERE l.value IS NOT NULL GROUP BY l.specialty, l.measure
)
SELECT provider_id, measure, specialty, value, coalesce(peers, 0) AS peers, peer_median,
       CASE WHEN spread > 0 THEN 0.6745 * (value - peer_median) / spread END AS robust_z
FROM listed LEFT JOIN medians USING (specialty, measure) LEFT JOIN spreads USING (specialty, measure)"""


def duplicate_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services billed again under another claim id, beside the claim that came first."""
    return P.duplicate_billing(dated_claims_table(spark, tables_dir),
                               read_claims(spark, tables_dir).select("claim_id", "received_at"))


DUPLICATE_BILLING_SQL = "WITH " + CURRENT_CLAIMS_CTE + """,
firsts AS (SELECT claim_id, min(received_at) AS first_received FROM claims GROUP BY claim_id),
ordered AS (
  SELECT d.*, row_number() OVER w AS place, first_value(d.claim_id) OVER w AS original_claim_id,
         first_value(d.provider_id) OVER w AS original_provider
  FROM dated d JOIN firsts USING (claim_id) WHERE patient_id IS NOT NULL AND procedure_code IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id, procedure_code, date_of_service ORDER BY first_received, claim_id)
)
SELECT claim_id, original_claim_id, patient_id, procedure_code, date_of_service, provider_id,
       coalesce(provider_id = original_provider, false) AS same_provider, billed_amount, paid_amount
FROM ordered WHERE place > 1"""
