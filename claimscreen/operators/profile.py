"""Profiling and validation of the raw claims table.

Every profile is one pass over the table: a single global aggregation whose
partial results are combined across partitions, then unpivoted to one row per
column or check.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.functions.dates import received_late, service_date


def _missing(df: DataFrame, name: str) -> F.Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def _per_column(df: DataFrame, counts: dict[str, F.Column], name: str) -> DataFrame:
    """One global aggregate of per-column counts, unpivoted to (position, column, type, value)."""
    totals = df.agg(*[expr.alias(f"_{i}") for i, expr in enumerate(counts.values())])
    entries = [
        F.struct(F.lit(i).alias("position"), F.lit(col).alias("column"),
                 F.lit(df.schema[col].dataType.simpleString()).alias("type"),
                 F.col(f"_{i}").cast("bigint").alias(name))
        for i, col in enumerate(counts)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, type name and count of present values (not null, not NaN)."""
    counts = {c: F.count_if(~_missing(df, c)) for c in df.columns}
    return _per_column(df, counts, "non_null").select(
        F.col("position").cast("int"), "column", "type", "non_null")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: number of missing values (null, or NaN in floating columns)."""
    counts = {c: F.count_if(_missing(df, c)) for c in df.columns}
    return _per_column(df, counts, "missing").select("column", "missing")


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``; a distributed top-n, not a full sort."""
    return df.orderBy(*order).limit(n)


def parse_service_dates(df: DataFrame) -> DataFrame:
    """Every row with its service date read and a flag for unreadable text."""
    return df.select(
        "claim_id", "received_at", "date_of_service",
        service_date("date_of_service").alias("service_date"),
    ).withColumn("date_ok", F.col("service_date").isNotNull())


QUALITY_CHECKS = ("rows", "exact_repeats", "corrected_claims", "unreadable_date", "null_provider",
                  "null_patient", "null_procedure", "missing_amount", "negative_billed", "late_arrival")


def claims_quality_report(raw: DataFrame, late_days: int = 90) -> DataFrame:
    """Counts of repeated, corrected, undated, keyless and badly priced rows.

    Rows that agree on ``claim_id`` and ``received_at`` are copies of each
    other, so distinct rows are counted on that pair, which keeps the shuffle
    to two columns.  A claim is corrected when it has more than one distinct
    ``received_at``.
    """
    d = service_date("date_of_service")
    amounts_missing = None
    for c in ("billed_amount", "allowed_amount", "paid_amount"):
        m = F.col(c).isNull() | F.isnan(F.col(c))
        amounts_missing = m if amounts_missing is None else (amounts_missing | m)
    late = received_late(F.col("received_at"), d, late_days)
    row_checks = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNull()).alias("unreadable_date"),
        F.count_if(F.col("provider_id").isNull()).alias("null_provider"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patient"),
        F.count_if(F.col("procedure_code").isNull()).alias("null_procedure"),
        F.count_if(amounts_missing).alias("missing_amount"),
        F.count_if(F.col("billed_amount") < 0).alias("negative_billed"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_arrival"),
    )
    versions = raw.groupBy("claim_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    pair_checks = (
        versions.groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .agg(F.sum("_versions").alias("distinct_rows"),
             F.count_if(F.col("_versions") > 1).alias("corrected_claims"))
    )
    both = row_checks.crossJoin(pair_checks).withColumn(
        "exact_repeats", F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0)))
    entries = [F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in QUALITY_CHECKS]
    return both.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
