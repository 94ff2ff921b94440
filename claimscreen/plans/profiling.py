"""Jobs that describe and validate the raw claims table as received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscreen.operators import profile as P
from claimscreen.sources.tables import read_claims

_DATE_SQL = """CASE WHEN regexp_full_match(date_of_service, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(date_of_service, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date_of_service, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_of_service, '%m/%d/%Y') AS DATE) END"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the raw claims table."""
    return P.table_shape(read_claims(spark, tables_dir))


TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(16 AS INTEGER) AS columns FROM claims"


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and present-value count per raw claims column."""
    return P.profile_columns(read_claims(spark, tables_dir))


_PROFILE_TYPES = [
    ("claim_id", "string"), ("provider_id", "bigint"), ("patient_id", "bigint"), ("date_of_service", "string"),
    ("procedure_code", "bigint"), ("billed_amount", "double"), ("allowed_amount", "double"),
    ("paid_amount", "double"), ("reason_code", "string"), ("claim_status", "string"), ("outcome", "string"),
    ("follow_up_required", "string"), ("ar_status", "string"), ("service_type", "string"),
    ("plan_type", "string"), ("received_at", "timestamp"),
]

PROFILE_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS \"column\", '{t}' AS type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if t == "double" else "")
    + ") AS BIGINT) AS non_null FROM claims"
    for i, (c, t) in enumerate(_PROFILE_TYPES)
)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw claims column."""
    return P.null_counts(read_claims(spark, tables_dir))


NULL_COUNTS_SQL = """
SELECT 'claim_id' AS "column", CAST(count(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS missing FROM claims
UNION ALL SELECT 'provider_id', count(*) FILTER (WHERE provider_id IS NULL) FROM claims
UNION ALL SELECT 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM claims
UNION ALL SELECT 'date_of_service', count(*) FILTER (WHERE date_of_service IS NULL) FROM claims
UNION ALL SELECT 'procedure_code', count(*) FILTER (WHERE procedure_code IS NULL) FROM claims
UNION ALL SELECT 'billed_amount', count(*) FILTER (WHERE billed_amount IS NULL OR isnan(billed_amount)) FROM claims
UNION ALL SELECT 'allowed_amount', count(*) FILTER (WHERE allowed_amount IS NULL OR isnan(allowed_amount)) FROM claims
UNION ALL SELECT 'paid_amount', count(*) FILTER (WHERE paid_amount IS NULL OR isnan(paid_amount)) FROM claims
UNION ALL SELECT 'reason_code', count(*) FILTER (WHERE reason_code IS NULL) FROM claims
UNION ALL SELECT 'claim_status', count(*) FILTER (WHERE claim_status IS NULL) FROM claims
UNION ALL SELECT 'outcome', count(*) FILTER (WHERE outcome IS NULL) FROM claims
UNION ALL SELECT 'follow_up_required', count(*) FILTER (WHERE follow_up_required IS NULL) FROM claims
UNION ALL SELECT 'ar_status', count(*) FILTER (WHERE ar_status IS NULL) FROM claims
UNION ALL SELECT 'service_type', count(*) FILTER (WHERE service_type IS NULL) FROM claims
UNION ALL SELECT 'plan_type', count(*) FILTER (WHERE plan_type IS NULL) FROM claims
UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM claims
"""


def preview_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five raw claims rows by (claim_id, received_at)."""
    return P.preview(read_claims(spark, tables_dir), ["claim_id", "received_at"], 5)


PREVIEW_CLAIMS_SQL = "SELECT * FROM claims ORDER BY claim_id, received_at LIMIT 5"


def parse_service_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its service date read, and whether it could be read."""
    return P.parse_service_dates(read_claims(spark, tables_dir))


PARSE_SERVICE_DATE_SQL = f"""
SELECT claim_id, received_at, date_of_service, {_DATE_SQL} AS service_date,
       ({_DATE_SQL}) IS NOT NULL AS date_ok
FROM claims"""


def claims_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts of the raw claims feed; fails on a missing or mistyped column."""
    return P.claims_quality_report(read_claims(spark, tables_dir))


CLAIMS_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT *, {_DATE_SQL} AS sd FROM claims),
r AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE sd IS NULL) AS unreadable_date,
         count(*) FILTER (WHERE provider_id IS NULL) AS null_provider,
         count(*) FILTER (WHERE patient_id IS NULL) AS null_patient,
         count(*) FILTER (WHERE procedure_code IS NULL) AS null_procedure,
         count(*) FILTER (WHERE billed_amount IS NULL OR isnan(billed_amount) OR allowed_amount IS NULL
                          OR isnan(allowed_amount) OR paid_amount IS NULL OR isnan(paid_amount)) AS missing_amount,
         count(*) FILTER (WHERE billed_amount < 0 AND NOT isnan(billed_amount)) AS negative_billed,
         count(*) FILTER (WHERE sd IS NOT NULL AND received_at >= CAST(sd AS TIMESTAMPTZ) + INTERVAL 90 DAY) AS late_arrival
  FROM d
),
x AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM claims)),
c AS (SELECT count(*) AS corrected_claims FROM (
        SELECT claim_id FROM claims GROUP BY claim_id HAVING count(DISTINCT received_at) > 1))
SELECT "check", CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'rows' AS "check", rows FROM r UNION ALL
  SELECT 'exact_repeats', (SELECT rows FROM r) - distinct_rows FROM x UNION ALL
  SELECT 'corrected_claims', corrected_claims FROM c UNION ALL
  SELECT 'unreadable_date', unreadable_date FROM r UNION ALL
  SELECT 'null_provider', null_provider FROM r UNION ALL
  SELECT 'null_patient', null_patient FROM r UNION ALL
  SELECT 'null_procedure', null_procedure FROM r UNION ALL
  SELECT 'missing_amount', missing_amount FROM r UNION ALL
  SELECT 'negative_billed', negative_billed FROM r UNION ALL
  SELECT 'late_arrival', late_arrival FROM r)
"""
