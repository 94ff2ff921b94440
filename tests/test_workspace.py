"""How stages deal their work to tasks."""

from __future__ import annotations

import os

from claimscreen import workspace as W

PARTITIONS = "spark.sql.shuffle.partitions"


def test_stages_of_large_inputs_have_more_tasks(spark, tmp_path):
    before, seen = spark.conf.get(PARTITIONS), []

    def build():
        seen.append(int(spark.conf.get(PARTITIONS)))
        return spark.range(1)

    for size in (0, 1000, 40 * W.BYTES_PER_TASK):
        W.Workspace(spark, str(tmp_path / str(size)), size).stage("rows", build)
    assert seen == [int(before), int(before), 40]
    assert spark.conf.get(PARTITIONS) == before


def test_workspace_knows_the_size_of_its_input(spark, tmp_path):
    path = str(tmp_path / "claims.parquet")
    spark.range(1000).write.parquet(path)
    stored = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path) if not name.startswith("."))
    for find in (W.Workspace.for_inputs, W.Workspace.for_folders):
        assert stored <= find(spark, "job", [path, str(tmp_path / "missing")], str(tmp_path)).size < 2 * stored


def test_stages_are_written_with_strong_compression(spark, tmp_path):
    W.Workspace(spark, str(tmp_path)).stage("rows", lambda: spark.range(1000))
    assert any(name.endswith(".zstd.parquet") for _, _, names in os.walk(tmp_path) for name in names)
