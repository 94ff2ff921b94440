"""Shared SQL text of the reference queries used to test the jobs.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names.  Each job module keeps the SQL of what it computes
as a top-level constant built from these common parts.
"""

# Current claims with the service date read and NaN amounts as null, plus versions.
CURRENT_CLAIMS_CTE = """
cur_raw AS (
  SELECT * FROM (
    SELECT c.*,
           row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS _rn,
           count(DISTINCT received_at) OVER (PARTITION BY claim_id) AS versions
    FROM claims c
  ) WHERE _rn = 1
),
cur AS (
  SELECT claim_id, provider_id, patient_id,
         CASE WHEN regexp_full_match(date_of_service, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(date_of_service, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date_of_service, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_of_service, '%m/%d/%Y') AS DATE) END AS date_of_service,
         procedure_code,
         CASE WHEN isnan(billed_amount) THEN NULL ELSE billed_amount END AS billed_amount,
         CASE WHEN isnan(allowed_amount) THEN NULL ELSE allowed_amount END AS allowed_amount,
         CASE WHEN isnan(paid_amount) THEN NULL ELSE paid_amount END AS paid_amount,
         reason_code, claim_status, outcome, follow_up_required, ar_status, service_type, plan_type,
         received_at, CAST(versions AS BIGINT) AS versions
  FROM cur_raw
),
dated AS (SELECT * FROM cur WHERE date_of_service IS NOT NULL)
"""

# Rule 3 chain and the labels over the dated current claims.
LABELS_CTE = CURRENT_CLAIMS_CTE + """,
n_codes AS (
  SELECT CAST(count(DISTINCT procedure_code) + max(CASE WHEN procedure_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_codes
  FROM dated
),
code_means AS (
  SELECT procedure_code, count(*) AS claims, avg(billed_amount) AS mean_billed
  FROM dated WHERE procedure_code IS NOT NULL GROUP BY procedure_code
),
hc_codes AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY mean_billed DESC, procedure_code ASC) AS INTEGER) AS rank,
           procedure_code, mean_billed
    FROM code_means WHERE mean_billed IS NOT NULL
  ) WHERE rank <= (SELECT floor(distinct_codes * 0.1) FROM n_codes)
),
hc_counts AS (
  SELECT provider_id, CAST(count(*) AS BIGINT) AS high_cost_claims
  FROM dated WHERE procedure_code IN (SELECT procedure_code FROM hc_codes) AND provider_id IS NOT NULL
  GROUP BY provider_id
),
hc_threshold AS (
  SELECT CAST(count(*) AS BIGINT) AS providers, CAST(quantile_cont(high_cost_claims, 0.95) AS DOUBLE) AS threshold
  FROM hc_counts
),
susp AS (
  SELECT provider_id, high_cost_claims, threshold FROM hc_counts, hc_threshold WHERE high_cost_claims > threshold
),
labelled AS (
  SELECT d.*,
         coalesce(reason_code IN ('Duplicate claim', 'Incorrect billing'), false) AS rule_1,
         coalesce(billed_amount > 2 * allowed_amount, false) AS rule_2,
         d.provider_id IN (SELECT provider_id FROM susp) AND d.provider_id IS NOT NULL AS rule_3,
         coalesce(paid_amount = 0 AND billed_amount > 50, false)
           AND NOT coalesce(reason_code IN ('Authorization not', 'Patient eligibility'), false) AS rule_4
  FROM dated d
),
labels AS (
  SELECT *, CAST(rule_1 OR rule_2 OR rule_3 OR rule_4 AS INTEGER) AS is_fraud FROM labelled
)
"""
