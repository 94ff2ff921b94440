"""A keyed table that a stream keeps up to date batch by batch.

Rows lie in buckets by a hash of their key.  A batch reads and rewrites only the
buckets that hold one of its keys, as new files; a manifest then names the files of
every bucket.  The newest committed manifest is the table, so readers never see half
a batch, and a batch that is replayed after a stop starts from the manifest before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.streaming.sink import committed_attempt, write_batch
from claimscreen.workspace import list_dirs


class BucketedTable:
    """Table with one row per key below ``folder``; all its batches need the same number of buckets.

    A bucket may grow over many files and tasks; more buckets only make small batches
    rewrite less.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: T.StructType, buckets: int = 64):
        self.spark, self.folder, self.key, self.schema, self.buckets = spark, folder, key, schema, buckets

    def files(self, before: int | None = None) -> dict[int, str]:
        """Folder of each bucket, after all batches or those before one."""
        for batch in reversed(list_dirs(self.spark, f"{self.folder}/manifest")):
            if before is None or int(batch.rsplit("=", 1)[1]) < before:
                found = committed_attempt(self.spark, batch)
                if found:
                    return {row.bucket: row.path for row in self.spark.read.parquet(found).collect()}  # a row per bucket
        return {}

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._rows(list(self.files().values()))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Merge a batch, which has one row per key, into the table; ``combine`` makes one row per key of several."""
        if committed_attempt(self.spark, f"{self.folder}/manifest/batch={batch_id:012d}"):
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = rows.persist()
        touched = [row.bucket for row in rows.select(bucket.alias("bucket")).distinct().collect()]
        files = self.files(before=batch_id)
        held = [files[b] for b in touched if b in files]
        merged = combine(self._rows(held).unionByName(rows)) if held else rows
        target = f"{self.folder}/data/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        (merged.withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(target))
        rows.unpersist()
        files |= {b: f"{target}/bucket={b}" for b in touched}
        manifest = self.spark.createDataFrame(sorted(files.items()), "bucket int, path string").coalesce(1)
        write_batch(manifest, f"{self.folder}/manifest", batch_id)
