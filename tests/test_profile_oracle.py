"""Profiles of the raw claims table against the SQL reference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimscreen.functions.dates import received_late
from claimscreen.plans import profiling as J
from claimscreen.sources.tables import SchemaError, require_columns, CLAIMS_COLUMNS
from tests.conftest import assert_same_rows, duck

CASES = [
    ("table_shape", J.table_shape, J.TABLE_SHAPE_SQL),
    ("profile_columns", J.profile_columns, J.PROFILE_COLUMNS_SQL),
    ("null_counts", J.null_counts, J.NULL_COUNTS_SQL),
    ("preview_claims", J.preview_claims, J.PREVIEW_CLAIMS_SQL),
    ("parse_service_date", J.parse_service_date, J.PARSE_SERVICE_DATE_SQL),
    ("claims_quality_report", J.claims_quality_report, J.CLAIMS_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_profile_and_nulls_add_up(spark, odd):
    prof = {r["column"]: r for r in J.profile_columns(spark, odd).collect()}
    nulls = {r["column"]: r["missing"] for r in J.null_counts(spark, odd).collect()}
    rows = J.table_shape(spark, odd).first()["rows"]
    assert [prof[c]["position"] for c, _ in CLAIMS_COLUMNS] == list(range(16))
    assert prof["received_at"]["type"] == "timestamp" and prof["billed_amount"]["type"] == "double"
    for c in prof:
        assert prof[c]["non_null"] + nulls[c] == rows


def test_schema_check_fails_on_wrong_type(spark):
    bad = spark.createDataFrame([("x", "1")], "claim_id string, provider_id string")
    with pytest.raises(SchemaError):
        require_columns(bad, CLAIMS_COLUMNS, "claims")


def test_dates_read_exactly(spark):
    from pyspark.sql import functions as F
    from claimscreen.functions.dates import service_date
    # Date texts made up for the test.
    texts = ["2024-07-15", "7/15/2024", "2023-02-30", "13/45/2023", "2024/07/15", "unknown", "",
             " 2024-07-15", "2/29/2024", "2/29/2023", "0000-00-00", "N/A", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string")
           .select(service_date(F.col("d")).cast("string")).collect()]
    assert got == ["2024-07-15", "2024-07-15", None, None, None, None, None, None,
                   "2024-02-29", None, None, None, None]


def test_lateness_counts_from_midnight_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = spark.sql("SELECT timestamp_seconds(s) AS at, DATE'1970-01-02' AS d FROM VALUES (259199), (259200) AS t(s)")
        late = rows.select(received_late(F.col("at"), F.col("d"), 2).alias("late")).collect()
        assert [r.late for r in late] == [False, True]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
