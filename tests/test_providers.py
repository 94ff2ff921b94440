"""Provider comparisons and repeated billing: hand-worked values, brute force and SQL."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import pytest

from claimscreen.operators import metrics as M
from claimscreen.operators import providers as P
from claimscreen.plans import evaluation as EV
from claimscreen.plans import providers as PV
from tests.conftest import assert_same_rows, duck

JOBS = {
    "network": (PV.provider_patient_network, PV.PROVIDER_PATIENT_NETWORK_SQL),
    "specialty": (PV.provider_specialty_profile, PV.PROVIDER_SPECIALTY_PROFILE_SQL),
    "duplicates": (PV.duplicate_billing, PV.DUPLICATE_BILLING_SQL),
    "drift": (EV.score_drift, EV.SCORE_DRIFT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_match_sql(spark, sf001, job, folder):
    tables = os.path.join(os.path.dirname(sf001), folder)
    compute, sql = JOBS[job]
    assert_same_rows(compute(spark, tables), duck(tables, sql))


def test_network_with_a_very_busy_patient(spark):
    # Made-up visits: patient 0 sees 2,000 providers, the others a few each; repeats don't count.
    visits = {(p, 0) for p in range(2000)} | {(p, 1 + (p * p) % 97) for p in range(0, 2000, 7)} | {(5000, 999)}
    rows = [(p, q) for p, q in visits] + [(3, 0)] * 50 + [(None, 0), (4, None)]
    pairs = P.provider_patients(spark.createDataFrame(rows, "provider_id bigint, patient_id bigint"))
    patients, of_patient = defaultdict(set), defaultdict(set)
    for p, q in visits:
        patients[p].add(q)
        of_patient[q].add(p)
    found = {r.provider_id: tuple(r)[1:] for r in P.provider_patient_network(pairs).collect()}
    assert len(found) == len(patients)
    for p in [*range(0, 2000, 97), 1, 7, 14, 5000]:
        linked = set().union(*(of_patient[q] for q in patients[p])) - {p}
        best = min(((-len(patients[p] & patients[o]) / len(patients[p] | patients[o]), o) for o in linked), default=None)
        closest = (best[1], len(patients[p] & patients[best[1]]), -best[0]) if best else (None, None, None)
        assert found[p] == (len(patients[p]), len(linked), *closest)


def test_first_received_claim_is_the_original(spark):
    # Made-up claims of one service; B was received first, though a later version of it is current.
    day, at = datetime.date(2024, 1, 5), lambda d: datetime.datetime(2024, 2, d)
    claims = spark.createDataFrame(
        [("A", 1, 9, day, 7, 10.0, 1.0), ("B", 2, 9, day, 7, 11.0, 2.0), ("C", None, 9, day, 7, None, 3.0),
         ("D", 2, 9, day, 7, 12.0, None), ("E", 2, None, day, 7, 1.0, 1.0), ("F", 2, None, day, 7, 1.0, 1.0), ("G", 2, 9, day, 8, 1.0, 1.0)],
        "claim_id string, provider_id bigint, patient_id bigint, date_of_service date, procedure_code bigint, billed_amount double, paid_amount double")
    arrivals = spark.createDataFrame(
        [("A", at(3)), ("B", at(2)), ("B", at(9)), ("C", at(2)), ("D", at(4)), ("E", at(1)), ("F", at(2)), ("G", at(1))],
        "claim_id string, received_at timestamp")
    found = {r.claim_id: (r.original_claim_id, r.same_provider) for r in P.duplicate_billing(claims, arrivals).collect()}
    assert found == {"A": ("B", False), "C": ("B", False), "D": ("B", True)}


def test_peers_share_a_specialty(spark):
    # Made-up values: four surgeons with 1, 2, 3 and 10, so the median is 2.5 and the spread 1.
    habits = spark.createDataFrame([(1, "m", 1.0), (2, "m", 2.0), (3, "m", 3.0), (4, "m", 10.0), (5, "m", 4.0), (6, "m", None), (7, "m", 1.0)],
                                   "provider_id bigint, measure string, value double")
    listed = spark.createDataFrame([(1, "Surgery"), (2, "surgery "), (3, "SURGERY"), (4, "Surgery"), (5, " "), (6, "surgery")],
                                   "provider_id bigint, specialty string")
    found = {r.provider_id: (r.specialty, r.peers, r.peer_median, r.robust_z) for r in P.specialty_profile(habits, listed).collect()}
    assert found[4] == ("surgery", 4, 2.5, pytest.approx(0.6745 * 7.5)) and found[6] == ("surgery", 4, 2.5, None)
    assert found[5] == found[7] == (None, 0, None, None)


def test_drift_counts_each_claim_once_a_month(spark):
    # Made-up scores; the best threshold is 0.8, and claim b was scored twice in January.
    at = lambda m, d, h=0: datetime.datetime(2024, m, d, h, tzinfo=datetime.timezone.utc)
    scores = spark.createDataFrame(
        [(1, "a", "v", 0.9, 1, at(1, 31, 23)), (2, "b", "v", 0.9, 0, at(1, 2)), (3, "b", "v", 0.1, 0, at(1, 3)), (4, "c", "v", 0.8, 1, at(2, 1)),
         (5, "d", "v", 0.95, None, at(2, 2)), (6, "e", "open", 0.5, None, at(2, 2))],
        "score_id bigint, claim_id string, model_version string, probability double, label int, scored_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {(r.model_version, r.month.month): tuple(r)[2:] for r in M.score_drift(scores).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {("v", 1): (0.8, 2, 1, 0.5, 2, 1, 0.5), ("v", 2): (0.8, 2, 2, 1.0, 1, 1, 1.0), ("open", 2): (None, 1, None, None, 0, 0, None)}


def test_pairs_of_providers_are_counted_in_dealt_tasks(spark, tmp_path):
    # Made-up visits in a single small file, which a single task would read.
    spark.range(400).selectExpr("id % 20 AS provider_id", "id % 50 AS patient_id").distinct().coalesce(1).write.parquet(f"{tmp_path}/pairs")
    plan = P.shared_patients(spark.read.parquet(f"{tmp_path}/pairs"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
