"""Jobs over current claims: the current table, rule labels and rule-3 parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.operators import current as C
from claimscreen.operators import labels as L
from claimscreen.plans.sql_common import CURRENT_CLAIMS_CTE, LABELS_CTE
from claimscreen.sources.tables import read_claims, table_path
from claimscreen.workspace import Workspace


def screening_workspace(spark: SparkSession, tables_dir: str) -> Workspace:
    """Stage folder of the screening job for the claims tables in ``tables_dir``."""
    return Workspace.for_inputs(spark, "screening", [table_path(tables_dir, "claims")])


def current_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed current claims table (one row per claim) of ``tables_dir``.

    It is computed once - one aggregation keyed by claim_id over the raw
    feed - and written; every later job reads it back, so Parquet column
    pruning and filter pushdown apply instead of repeating the aggregation
    in each branch of a plan.
    """
    ws = screening_workspace(spark, tables_dir)
    return ws.stage("current_claims", lambda: C.current_claims(read_claims(spark, tables_dir)))


def dated_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims with a readable service date."""
    return C.dated_claims(current_claims_table(spark, tables_dir))


def current_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current claims table (one row per claim_id) and return it."""
    return current_claims_table(spark, tables_dir)


CURRENT_CLAIMS_SQL = "WITH " + CURRENT_CLAIMS_CTE + " SELECT * FROM cur"


def labelled_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed labelled claims table: dated current claims with rules 1-4 and is_fraud."""
    ws = screening_workspace(spark, tables_dir)
    return ws.stage("labelled_claims", lambda: L.label_claims(dated_claims_table(spark, tables_dir)))


def fraud_rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled claims table (rules 1-4, is_fraud; one row per claim) and return it."""
    return labelled_claims_table(spark, tables_dir).select(*L.LABEL_COLUMNS)


FRAUD_RULE_LABELS_SQL = "WITH " + LABELS_CTE + """
SELECT claim_id, provider_id, rule_1, rule_2, rule_3, rule_4, is_fraud FROM labels"""


def flagged_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims that break at least one rule, with the rules they break."""
    return L.flagged_claims(labelled_claims_table(spark, tables_dir))


FLAGGED_CLAIMS_SQL = "WITH " + LABELS_CTE + """
SELECT claim_id, provider_id, billed_amount, allowed_amount, paid_amount, reason_code,
       rule_1, rule_2, rule_3, rule_4
FROM labels WHERE is_fraud = 1"""


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per rule and overall, with shares."""
    return L.rule_hit_counts(labelled_claims_table(spark, tables_dir))


RULE_HIT_COUNTS_SQL = "WITH " + LABELS_CTE + """,
t AS (
  SELECT count(*) FILTER (WHERE rule_1) AS rule_1, count(*) FILTER (WHERE rule_2) AS rule_2,
         count(*) FILTER (WHERE rule_3) AS rule_3, count(*) FILTER (WHERE rule_4) AS rule_4,
         count(*) FILTER (WHERE is_fraud = 1) AS is_fraud, count(*) AS "all" FROM labels
)
SELECT rule, CAST(claims AS BIGINT) AS claims, claims / (SELECT "all" FROM t) AS share FROM (
  SELECT 'rule_1' AS rule, rule_1 AS claims FROM t UNION ALL SELECT 'rule_2', rule_2 FROM t
  UNION ALL SELECT 'rule_3', rule_3 FROM t UNION ALL SELECT 'rule_4', rule_4 FROM t
  UNION ALL SELECT 'is_fraud', is_fraud FROM t UNION ALL SELECT 'all', "all" FROM t)"""


def procedure_mean_billed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and mean billed amount per procedure code."""
    return L.procedure_mean_billed(dated_claims_table(spark, tables_dir)).select(
        "procedure_code", F.col("claims").cast("bigint"), "mean_billed")


PROCEDURE_MEAN_BILLED_SQL = "WITH " + LABELS_CTE + """
SELECT procedure_code, CAST(claims AS BIGINT) AS claims, mean_billed FROM code_means"""


def distinct_procedure_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct procedure codes (missing as one) and the high-cost list size."""
    return L.distinct_procedure_count(dated_claims_table(spark, tables_dir))


DISTINCT_PROCEDURE_COUNT_SQL = "WITH " + LABELS_CTE + """
SELECT distinct_codes, CAST(floor(distinct_codes * 0.1) AS BIGINT) AS high_cost_slots FROM n_codes"""


def distinct_procedure_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct procedure codes over the raw feed (HyperLogLog++, 1% error)."""
    raw = read_claims(spark, tables_dir)
    return raw.agg(
        (F.approx_count_distinct("procedure_code", 0.01)
         + F.coalesce(F.max(F.col("procedure_code").isNull().cast("int")), F.lit(0))).cast("bigint")
        .alias("distinct_codes")
    )


def high_cost_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top tenth of procedure codes by mean billed amount."""
    return L.high_cost_procedures(dated_claims_table(spark, tables_dir))


HIGH_COST_PROCEDURES_SQL = "WITH " + LABELS_CTE + " SELECT rank, procedure_code, mean_billed FROM hc_codes"


def high_cost_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims with a high-cost procedure code."""
    dated = dated_claims_table(spark, tables_dir)
    return L.high_cost_claims(dated, L.high_cost_procedures(dated)).select(
        "claim_id", "provider_id", "procedure_code", "billed_amount")


HIGH_COST_CLAIMS_SQL = "WITH " + LABELS_CTE + """
SELECT claim_id, provider_id, procedure_code, billed_amount FROM dated
WHERE procedure_code IN (SELECT procedure_code FROM hc_codes)"""


def _provider_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    dated = dated_claims_table(spark, tables_dir)
    return L.provider_high_cost_counts(L.high_cost_claims(dated, L.high_cost_procedures(dated)))


def provider_high_cost_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-cost claims per provider."""
    return _provider_counts(spark, tables_dir).select("provider_id", F.col("high_cost_claims").cast("bigint"))


PROVIDER_HIGH_COST_COUNTS_SQL = "WITH " + LABELS_CTE + " SELECT provider_id, high_cost_claims FROM hc_counts"


def provider_count_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated 0.95 quantile of per-provider high-cost counts."""
    return L.provider_count_quantile(_provider_counts(spark, tables_dir)).select(
        F.col("providers").cast("bigint"), "threshold")


PROVIDER_COUNT_QUANTILE_SQL = "WITH " + LABELS_CTE + " SELECT providers, threshold FROM hc_threshold"


def provider_count_quantile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.95 quantile of per-provider high-cost counts."""
    return L.provider_count_quantile_approx(_provider_counts(spark, tables_dir)).select(
        F.col("providers").cast("bigint"), "threshold")


def suspicious_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers above the quantile, with the number of their claims that rule 3 flags."""
    dated = dated_claims_table(spark, tables_dir)
    susp = L.rule_three_providers(dated)
    per_provider = dated.where(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("flagged_claims"))
    return susp.join(per_provider, "provider_id", "inner").select(
        "provider_id", F.col("high_cost_claims").cast("bigint"), "threshold",
        F.col("flagged_claims").cast("bigint"))


SUSPICIOUS_PROVIDERS_SQL = "WITH " + LABELS_CTE + """
SELECT s.provider_id, s.high_cost_claims, s.threshold, CAST(count(*) AS BIGINT) AS flagged_claims
FROM susp s JOIN dated d ON d.provider_id = s.provider_id
GROUP BY s.provider_id, s.high_cost_claims, s.threshold"""


def provider_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: claims, rule hits, fraud share, billed total and suspicious flag."""
    return L.provider_flag_summary(labelled_claims_table(spark, tables_dir))


PROVIDER_FLAG_SUMMARY_SQL = "WITH " + LABELS_CTE + """
SELECT provider_id, CAST(count(*) AS BIGINT) AS claims,
       CAST(count(*) FILTER (WHERE rule_1) AS BIGINT) AS rule_1_claims,
       CAST(count(*) FILTER (WHERE rule_2) AS BIGINT) AS rule_2_claims,
       CAST(count(*) FILTER (WHERE rule_3) AS BIGINT) AS rule_3_claims,
       CAST(count(*) FILTER (WHERE rule_4) AS BIGINT) AS rule_4_claims,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_claims,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_share,
       sum(billed_amount) AS billed_total,
       bool_or(rule_3) AS suspicious
FROM labels WHERE provider_id IS NOT NULL GROUP BY provider_id"""


def provider_peer_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider pricing per procedure against peer providers, as a robust z-score."""
    return L.provider_peer_outliers(dated_claims_table(spark, tables_dir))


PROVIDER_PEER_OUTLIERS_SQL = "WITH " + CURRENT_CLAIMS_CTE + """,
pp AS (
  SELECT provider_id, procedure_code, count(*) AS claims, avg(billed_amount) AS mean_billed
  FROM dated WHERE provider_id IS NOT NULL AND procedure_code IS NOT NULL
  GROUP BY provider_id, procedure_code HAVING avg(billed_amount) IS NOT NULL
),
med AS (
  SELECT procedure_code, count(*) AS peer_providers, quantile_cont(mean_billed, 0.5) AS peer_median
  FROM pp GROUP BY procedure_code
),
wm AS (SELECT pp.*, med.peer_providers, med.peer_median FROM pp JOIN med USING (procedure_code)),
mad AS (SELECT procedure_code, quantile_cont(abs(mean_billed - peer_median), 0.5) AS peer_mad
        FROM wm GROUP BY procedure_code)
SELECT provider_id, procedure_code, CAST(claims AS BIGINT) AS claims, mean_billed,
       CAST(peer_providers AS BIGINT) AS peer_providers, peer_median, peer_mad,
       CASE WHEN peer_mad > 0 AND peer_providers >= 3 THEN 0.6745 * (mean_billed - peer_median) / peer_mad END AS robust_z
FROM wm JOIN mad USING (procedure_code)"""
