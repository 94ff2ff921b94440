"""Rule labels and the rule-3 chain against the SQL reference, on real tables."""

from __future__ import annotations

import pytest

from claimscreen.operators.current import latest_versions
from claimscreen.operators.labels import label_claims
from claimscreen.plans import labelling as J
from tests.conftest import assert_same_rows, duck

CASES = [
    ("fraud_rule_labels", J.fraud_rule_labels, J.FRAUD_RULE_LABELS_SQL),
    ("flagged_claims", J.flagged_claims, J.FLAGGED_CLAIMS_SQL),
    ("rule_hit_counts", J.rule_hit_counts, J.RULE_HIT_COUNTS_SQL),
    ("procedure_mean_billed", J.procedure_mean_billed, J.PROCEDURE_MEAN_BILLED_SQL),
    ("distinct_procedure_count", J.distinct_procedure_count, J.DISTINCT_PROCEDURE_COUNT_SQL),
    ("high_cost_procedures", J.high_cost_procedures, J.HIGH_COST_PROCEDURES_SQL),
    ("high_cost_claims", J.high_cost_claims, J.HIGH_COST_CLAIMS_SQL),
    ("provider_high_cost_counts", J.provider_high_cost_counts, J.PROVIDER_HIGH_COST_COUNTS_SQL),
    ("provider_count_quantile", J.provider_count_quantile, J.PROVIDER_COUNT_QUANTILE_SQL),
    ("suspicious_providers", J.suspicious_providers, J.SUSPICIOUS_PROVIDERS_SQL),
    ("provider_flag_summary", J.provider_flag_summary, J.PROVIDER_FLAG_SUMMARY_SQL),
    ("current_claims", J.current_claims, J.CURRENT_CLAIMS_SQL),
    ("provider_peer_outliers", J.provider_peer_outliers, J.PROVIDER_PEER_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_latest_versions_meet_in_one_shuffle(spark):
    # Made-up versions of three claims: a correction, an exact repeat and a row without a time.
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("a", None, "unknown"), ("b", 2, "only"), ("c", None, "unknown")]
    found = latest_versions(spark.createDataFrame(rows, "claim_id string, received_at int, reason_code string"))
    assert sorted(map(tuple, found.select("claim_id", "received_at", "reason_code", "versions").collect())) == [
        ("a", 3, "new", 2), ("b", 2, "only", 1), ("c", None, None, 0)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_labelling_does_not_shuffle_the_claims(spark):
    # Made-up claims; one provider has nearly all.
    claims = spark.range(200).selectExpr(
        "concat('c', id) AS claim_id", "IF(id < 190, 1L, id) AS provider_id", "id % 20 AS procedure_code", "10.0D AS billed_amount",
        "9.0D AS allowed_amount", "8.0D AS paid_amount", "CAST(NULL AS STRING) AS reason_code")
    plan = label_claims(claims)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in next(line for line in plan.splitlines() if "Join LeftOuter" in line)
