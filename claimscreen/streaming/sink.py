"""Exactly-once micro-batch outputs for ``foreachBatch``.

Each micro-batch writes its result to ``<output>/batch=<id>/attempt-<uuid>``.
A batch is committed once Spark's ``_SUCCESS`` marker is in one of its
attempts; when a restarted query replays a batch that was already committed,
the write is skipped, so a batch is never counted twice.  Readers take one
committed attempt per batch id.  Together with the streaming checkpoint this
makes a stopped and restarted stream produce the same outputs, and nothing is
ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimscreen.workspace import list_dirs, path_exists


def committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    for attempt in list_dirs(spark, batch_dir):
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless that batch is already committed."""
    spark = df.sparkSession
    batch_dir = f"{output}/batch={batch_id:012d}"
    if committed_attempt(spark, batch_dir):
        return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt-{uuid.uuid4().hex[:12]}")


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """All committed batch outputs of ``output`` as one DataFrame."""
    paths = [p for p in (committed_attempt(spark, b) for b in list_dirs(spark, output)) if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_to_end(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
               timeout_s: float | None = None) -> None:
    """Process everything available now through ``handle`` and stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception():
        raise query.exception()
