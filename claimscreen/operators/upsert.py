"""Merging feed submissions into the current claims table.

Both sources are reduced with one aggregation keyed by ``claim_id``: the
version with the latest ``received_at`` wins; on a tie the feed wins, and
among feed versions the larger (file_name, line_number).  Because the merge
is a pure maximum, applying the same feed twice - or re-running after a
stop - gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscreen.operators.current import CLAIM_FIELDS

UPSERT_COLUMNS = [*CLAIM_FIELDS, "source"]


def upsert_claims(current: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per claim_id across current claims and typed feed rows, with its source."""
    base = current.select(*CLAIM_FIELDS, F.lit("claims").alias("source"), F.lit(0).alias("_src"),
                          F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_line"))
    incoming = feed_rows.select(*CLAIM_FIELDS, F.lit("feed").alias("source"), F.lit(1).alias("_src"),
                                F.col("file_name").alias("_file"), F.col("line_number").alias("_line"))
    rest = [c for c in UPSERT_COLUMNS if c != "claim_id"]
    return (
        base.unionByName(incoming)
        .groupBy("claim_id")
        .agg(F.max_by(F.struct(*rest), F.struct("received_at", "_src", "_file", "_line")).alias("_w"))
        .select("claim_id", *[F.col(f"_w.{c}").alias(c) for c in rest])
    )
