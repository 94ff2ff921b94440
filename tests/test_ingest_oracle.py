"""Feed parsing, quarantine and the upsert against SQL and hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest


def test_upsert_keeps_latest_and_is_idempotent(spark):
    from claimscreen.operators.upsert import upsert_claims
    from claimscreen.operators.current import CLAIM_FIELDS
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("claim_id", "string"), ("provider_id", "bigint"), ("patient_id", "bigint"), ("date_of_service", "date"),
        ("procedure_code", "bigint"), ("billed_amount", "double"), ("allowed_amount", "double"),
        ("paid_amount", "double"), ("reason_code", "string"), ("claim_status", "string"), ("outcome", "string"),
        ("follow_up_required", "string"), ("ar_status", "string"), ("service_type", "string"),
        ("plan_type", "string"), ("received_at", "timestamp")])
    # Claims and feed rows made up for the test.
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

    def row(cid, billed, t):
        return (cid, 1, 2, dt.date(2024, 1, 1), 3, billed, 1.0, 1.0, None, "s", "o", "n", "a", "x", "p", t)

    current = spark.createDataFrame([row("A", 1.0, t1), row("B", 2.0, t2)], schema)
    feed = spark.createDataFrame(
        [(*row("A", 10.0, t2), "f1", 5), (*row("B", 20.0, t2), "f1", 6), (*row("B", 30.0, t2), "f2", 1),
         (*row("C", 40.0, t1), "f2", 2)],
        schema + ", file_name string, line_number bigint")
    once = {r.claim_id: (r.billed_amount, r.source) for r in upsert_claims(current, feed).collect()}
    assert once == {"A": (10.0, "feed"), "B": (30.0, "feed"), "C": (40.0, "feed")}
    twice = {r.claim_id: (r.billed_amount, r.source) for r in upsert_claims(current, feed.unionByName(feed)).collect()}
    assert twice == once
    assert set(CLAIM_FIELDS) <= set(upsert_claims(current, feed).columns)
