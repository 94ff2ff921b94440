"""Streaming jobs: their final tables match the batch definitions, for any batch split and restart."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimscreen import workspace
from claimscreen.plans import labelling as LB
from claimscreen.sources.tables import read_claims
from claimscreen.streaming import jobs as ST
from tests.conftest import assert_same_rows, duck


@pytest.fixture(scope="module")
def split_claims(spark, sf001):
    """The sf0.001 claims rewritten as several files, oldest arrivals first."""
    folder = tempfile.mkdtemp(prefix="claimscreen-stream-in-")
    raw = read_claims(spark, sf001)
    bands = raw.withColumn("_band", F.ntile(4).over(Window.orderBy("received_at")))
    for band in range(1, 5):
        bands.where(F.col("_band") == band).drop("_band").coalesce(1).write.parquet(f"{folder}/claims/part={band}")
    return folder


def test_current_state_one_batch(spark, sf001):
    assert_same_rows(ST.claim_stream_current_state(spark, sf001), duck(sf001, LB.CURRENT_CLAIMS_SQL))


def test_rule_flags_one_batch(spark, odd):
    assert_same_rows(ST.claim_stream_rule_flags(spark, odd), duck(odd, ST.CLAIM_STREAM_RULE_FLAGS_SQL))


def test_provider_daily(spark, odd):
    assert_same_rows(ST.provider_daily_claims_stream(spark, odd), duck(odd, ST.PROVIDER_DAILY_CLAIMS_STREAM_SQL))


@pytest.mark.parametrize("name,sql", [("pair_history_as_received", ST.PAIR_HISTORY_AS_RECEIVED_SQL),
                                      ("provider_claims_30d_as_received", ST.PROVIDER_CLAIMS_30D_AS_RECEIVED_SQL)])
def test_as_received_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(ST, name)(spark, sf001), duck(sf001, sql))


def test_batches_and_restart_do_not_change_results(spark, sf001, split_claims):
    path = f"{split_claims}/claims"
    root = tempfile.mkdtemp(prefix="claimscreen-stream-")
    expected = duck(sf001, LB.CURRENT_CLAIMS_SQL)
    # Four micro-batches, one file each.
    assert_same_rows(ST.stream_current_state(spark, path, root, max_files_per_trigger=1), expected)
    # Running again resumes from the checkpoint: nothing is counted twice.
    assert_same_rows(ST.stream_current_state(spark, path, root, max_files_per_trigger=1), expected)
    flags = ST.stream_rule_flags(spark, path, root, max_files_per_trigger=1)
    assert_same_rows(flags, duck(sf001, ST.CLAIM_STREAM_RULE_FLAGS_SQL))
    hist = ST.stream_prior_claims(spark, path, "provider-history", ["provider_id"], 30, root, max_files_per_trigger=1)
    assert_same_rows(hist, duck(sf001, ST.PROVIDER_CLAIMS_30D_AS_RECEIVED_SQL))


def test_late_side_output(spark, odd):
    assert_same_rows(ST.late_submissions(spark, odd), duck(odd, ST.LATE_SUBMISSIONS_SQL))


def test_new_file_is_merged_by_another_process(spark, sf001, split_claims):
    """The first process sees three files; this one gets the fourth and handles nothing else."""
    inputs, root = tempfile.mkdtemp(prefix="claimscreen-grow-"), tempfile.mkdtemp(prefix="claimscreen-stream-")
    files = sorted(Path(split_claims).glob("claims/part=*/*.parquet"))
    new = files.pop(1)
    for k, file in enumerate(files):
        Path(inputs, f"{k}.parquet").write_bytes(file.read_bytes())
    script = ("import sys; from claimscreen.session import build_session; from claimscreen.streaming import jobs\n"
              "spark = build_session(master='local[2]', extra={'spark.sql.shuffle.partitions': '4'})\n"
              "jobs.stream_current_state(spark, *sys.argv[1:])\n"
              "jobs.stream_prior_claims(spark, sys.argv[1], 'pairs', ['patient_id', 'provider_id'], 365, sys.argv[2])\n")
    subprocess.run([sys.executable, "-c", script, inputs, root], check=True, timeout=300,
                   cwd=Path(__file__).parents[1], env={**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])})
    Path(inputs, "new.parquet").write_bytes(new.read_bytes())
    seen = []
    merge = ST.BucketedTable.merge
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ST.BucketedTable, "merge",
                      lambda self, rows, *rest: (seen.append(rows.count()), merge(self, rows, *rest)))
        state = ST.stream_current_state(spark, inputs, root)
    assert seen == [spark.read.parquet(str(new)).select("claim_id").distinct().count()]
    assert_same_rows(state, duck(sf001, LB.CURRENT_CLAIMS_SQL))
    # The new file holds older submissions: answers given before it came are given again.
    pairs = ST.stream_prior_claims(spark, inputs, "pairs", ["patient_id", "provider_id"], 365, root)
    assert_same_rows(pairs, duck(sf001, ST.PAIR_HISTORY_AS_RECEIVED_SQL))


def test_older_rows_change_earlier_answers(spark):
    """Hand-made arrivals: the newest submission comes first, the oldest last."""
    inputs, root = tempfile.mkdtemp(prefix="claimscreen-late-"), tempfile.mkdtemp(prefix="claimscreen-stream-")
    rows = [("c", "2024-01-20", "2024-02-03"), ("b", "2024-01-10", "2024-02-02"), ("a", "2024-01-05", "2024-02-01")]
    expected = [{"c": 0}, {"c": 1, "b": 0}, {"c": 2, "b": 1, "a": 0}]
    for (claim, day, received), answers in zip(rows, expected, strict=True):
        frame = spark.createDataFrame([(claim, 7, day, received)], "claim_id string, provider_id bigint, date_of_service string, r string")
        frame.select("claim_id", "provider_id", "date_of_service", F.to_timestamp("r").alias("received_at")).coalesce(
            1).write.mode("append").parquet(inputs)
        found = ST.stream_prior_claims(spark, inputs, "provider", ["provider_id"], 30, root).collect()
        assert {x.claim_id: x.prior_claims for x in found} == answers


def test_merge_rewrites_only_touched_buckets(spark):
    table = ST.BucketedTable(spark, tempfile.mkdtemp(prefix="claimscreen-state-"), "k",
                             spark.createDataFrame([], "k string, n bigint").schema, buckets=8)
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table.merge(spark.createDataFrame([(str(k), 1) for k in range(50)], table.schema), total, 0)
    before = table.files()
    for _ in range(2):  # the second time is a replay
        table.merge(spark.createDataFrame([("7", 5)], table.schema), total, 1)
    after = table.files()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert {x.k: x.n for x in table.read().collect()} == {str(k): 6 if k == 7 else 1 for k in range(50)}


def test_state_of_large_inputs_is_merged_by_more_tasks(spark, sf001, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(workspace, "BYTES_PER_TASK", workspace.input_bytes(spark, [f"{sf001}/claims.parquet"]) // 12)
    monkeypatch.setattr(ST, "batch_state", lambda batch, state=ST.batch_state: seen.append(
        int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))) or state(batch))
    ST.stream_current_state(spark, f"{sf001}/claims.parquet", str(tmp_path))
    assert min(seen) > int(spark.conf.get("spark.sql.shuffle.partitions"))
