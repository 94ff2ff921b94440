"""Stage tables that make multi-step jobs resumable.

A job that chains several expensive steps writes each step's result as a
Parquet table below the shared work folder.  A stage is committed when Spark's
``_SUCCESS`` marker exists in its folder.  Re-running the job with the same
inputs finds the committed stages and reads them back instead of recomputing,
so a job stopped part-way resumes from its last completed stage.  Attempts
that never committed are ignored; nothing is ever deleted.

The folder of a job is keyed by a fingerprint of its input files (paths,
sizes and modification times), so changed inputs start a fresh run.

Larger inputs are dealt to more tasks (``sized_tasks``), so that a task's memory
stays the same and its sorts need no disk.
"""

from __future__ import annotations

import contextlib
import hashlib
import importlib.resources
import math
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from claimscreen.session import work_root


def code_version() -> str:
    """Hash of the package's source files, so that results of earlier code are never reused."""
    digest = hashlib.sha256()
    folders = [importlib.resources.files("claimscreen")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.read_bytes())
    return digest.hexdigest()[:12]


STAGE_VERSION = code_version()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory())


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of the files under ``paths``; missing paths count as empty."""
    found = (_hadoop_fs(spark, path) for path in paths)
    return sum(fs.getContentSummary(jpath).getLength() for fs, jpath in found if fs.exists(jpath))


# Stored input per task of a shuffle: some 250,000 claims.
BYTES_PER_TASK = 8 << 20


@contextlib.contextmanager
def sized_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this block, work on ``size`` bytes of stored input is dealt to so many tasks that each stays small.

    The session's own number of shuffle partitions is the least, and its settings come back afterwards.  Without a
    known size they stay as they are.
    """
    if not size:
        yield
        return
    wanted = {
        "spark.sql.shuffle.partitions": max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BYTES_PER_TASK)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the files under ``paths``: names, sizes and modification times."""
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, jpath = _hadoop_fs(spark, path)
        if not fs.exists(jpath):
            digest.update(f"missing:{path}".encode())
            continue
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


class Workspace:
    """A folder of committed stage tables for one job run over fixed inputs, which have ``size`` bytes."""

    def __init__(self, spark: SparkSession, root: str, size: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size = size

    @classmethod
    def for_inputs(cls, spark: SparkSession, job: str, input_paths: list[str],
                   root: str | None = None) -> "Workspace":
        base = (root or work_root(spark)).rstrip("/")
        return cls(spark, f"{base}/claimscreen/{STAGE_VERSION}/{job}/{input_fingerprint(spark, input_paths)}",
                   input_bytes(spark, input_paths))

    @classmethod
    def for_folders(cls, spark: SparkSession, job: str, input_paths: list[str],
                    root: str | None = None) -> "Workspace":
        """Workspace that stays the same when files are added to the input folders."""
        base = (root or work_root(spark)).rstrip("/")
        names = "\n".join(sorted(path.rstrip("/") for path in input_paths))
        return cls(spark, f"{base}/claimscreen/{STAGE_VERSION}/{job}/{hashlib.sha256(names.encode()).hexdigest()[:16]}",
                   input_bytes(spark, input_paths))

    def committed(self, stage: str) -> str | None:
        """Folder of a committed attempt of ``stage``, if any."""
        for attempt in list_dirs(self.spark, f"{self.root}/{stage}"):
            if path_exists(self.spark, f"{attempt}/_SUCCESS"):
                return attempt
        return None

    def stage(self, stage: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        """Read the committed table of ``stage`` or build, write and read it."""
        found = self.committed(stage)
        if found is None:
            found = f"{self.root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
            with sized_tasks(self.spark, self.size):
                writer = build().write.mode("errorifexists").option("compression", "zstd")
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.parquet(found)
        return self.spark.read.parquet(found)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.create(jpath, False).close()


def model_stage(ws: Workspace, stage: str, build, loader):
    """Load the committed model of ``stage`` or build, save and return it.

    A saved MLlib model is committed by a ``_COMMITTED`` marker written after
    the whole save has finished, so a save cut short is never loaded.
    """
    for attempt in list_dirs(ws.spark, f"{ws.root}/{stage}"):
        if path_exists(ws.spark, f"{attempt}/_COMMITTED"):
            return loader(attempt)
    model = build()
    target = f"{ws.root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
    model.write().save(target)
    touch(ws.spark, f"{target}/_COMMITTED")
    return model
