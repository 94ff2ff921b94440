"""History, peer and model features against the SQL reference and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from claimscreen.operators import history as H
from claimscreen.plans import features as J
from tests.conftest import assert_same_rows, duck

CASES = [
    ("patient_provider_claims_365d", J.patient_provider_claims_365d, J.PATIENT_PROVIDER_CLAIMS_365D_SQL),
    ("provider_claims_30d", J.provider_claims_30d, J.PROVIDER_CLAIMS_30D_SQL),
    ("days_since_last_claim", J.days_since_last_claim, J.DAYS_SINCE_LAST_CLAIM_SQL),
    ("provider_procedure_deviation", J.provider_procedure_deviation, J.PROVIDER_PROCEDURE_DEVIATION_SQL),
    ("claim_features", J.claim_features, J.CLAIM_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_history_edges(spark):
    d = dt.date
    # Claims of one provider made up for the test.
    rows = [
        ("h1", 1, 7, d(2024, 1, 1)), ("h2", 1, 7, d(2024, 1, 1)), ("h3", 2, 7, d(2024, 1, 31)),
        ("h4", 1, 7, d(2024, 2, 1)), ("h5", 1, 7, d(2024, 12, 31)), ("h6", 1, 7, d(2025, 1, 1)),
        ("h7", None, 7, d(2025, 1, 2)), ("h8", None, 7, d(2025, 1, 3)),
    ]
    df = spark.createDataFrame(rows, "claim_id string, patient_id bigint, provider_id bigint, date_of_service date")
    out = H.days_since_last_claim(H.provider_claims(H.patient_provider_claims(df)))
    got = {r["claim_id"]: (r["patient_provider_claims_365d"], r["provider_claims_30d"],
                           r["days_since_last_patient_claim"]) for r in out.collect()}
    assert got == {
        "h1": (0, 0, 0), "h2": (0, 0, 0), "h3": (0, 2, 0), "h4": (2, 1, 31), "h5": (3, 0, 334),
        "h6": (2, 1, 1), "h7": (0, 2, 0), "h8": (0, 3, 0),
    }


def test_patient_histories_need_one_shuffle(spark):
    d = dt.date
    # Claims made up for the test: repeated days, claims without a patient or a provider.
    rows = [(f"p{i:02}", i % 3 or None, i % 4 or None, d(2024, 1, 1) + dt.timedelta(days=(i * i) % 700)) for i in range(90)]
    df = spark.createDataFrame(rows, "claim_id string, patient_id bigint, provider_id bigint, date_of_service date")
    found = H.patient_histories(df)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    expected = H.days_since_last_claim(H.patient_provider_claims(df)).select(found.columns)
    assert {r.claim_id: r for r in found.collect()} == {r.claim_id: r for r in expected.collect()}
