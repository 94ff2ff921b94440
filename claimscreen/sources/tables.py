"""Reading the claims tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reading is lazy, so Catalyst pushes column selections and filters of the
later steps into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw claims columns and their types, in table order.
CLAIMS_COLUMNS = (
    ("claim_id", T.StringType()),
    ("provider_id", T.LongType()),
    ("patient_id", T.LongType()),
    ("date_of_service", T.StringType()),
    ("procedure_code", T.LongType()),
    ("billed_amount", T.DoubleType()),
    ("allowed_amount", T.DoubleType()),
    ("paid_amount", T.DoubleType()),
    ("reason_code", T.StringType()),
    ("claim_status", T.StringType()),
    ("outcome", T.StringType()),
    ("follow_up_required", T.StringType()),
    ("ar_status", T.StringType()),
    ("service_type", T.StringType()),
    ("plan_type", T.StringType()),
    ("received_at", T.TimestampType()),
)
CLAIMS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLAIMS_COLUMNS])

SCORES_COLUMNS = (
    ("score_id", T.LongType()),
    ("claim_id", T.StringType()),
    ("model_version", T.StringType()),
    ("probability", T.DoubleType()),
    ("label", T.IntegerType()),
    ("scored_at", T.TimestampType()),
)
SCORES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SCORES_COLUMNS])

FEED_LINES_COLUMNS = (
    ("file_name", T.StringType()),
    ("line_number", T.LongType()),
    ("line", T.StringType()),
    ("received_at", T.TimestampType()),
)
FEED_LINES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_LINES_COLUMNS])

PROVIDERS_COLUMNS = (("provider_id", T.LongType()), ("specialty", T.StringType()), ("region", T.StringType()))


class SchemaError(ValueError):
    """A required column is missing or has another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required, table: str = "table") -> DataFrame:
    """Fail when a required column is missing or typed differently."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in required:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype and not (
            isinstance(dtype, T.TimestampType) and isinstance(fields[name], T.TimestampNTZType)
        ):
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaError(f"{table}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw claims table, checked against the claims schema."""
    return require_columns(read_table(spark, tables_dir, "claims"), CLAIMS_COLUMNS, "claims")


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model scores table, checked against its schema."""
    return require_columns(read_table(spark, tables_dir, "claim_scores"), SCORES_COLUMNS, "claim_scores")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of CSV submission files, checked against their schema."""
    return require_columns(read_table(spark, tables_dir, "claim_feed_lines"), FEED_LINES_COLUMNS,
                           "claim_feed_lines")


def read_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reference list of providers, checked against its schema."""
    return require_columns(read_table(spark, tables_dir, "providers"), PROVIDERS_COLUMNS, "providers")
