"""Streaming versions of the incremental screening jobs.

Each job reads its table as a file stream (new files in the table's folder
are new data), handles every micro-batch in ``foreachBatch`` with an
exactly-once batch output (``claimscreen.streaming.sink``) and keeps its
progress in a checkpoint below the shared work folder.  The checkpoint belongs to
the input folder, so a later run handles only the files that are new since then.
Results are the same for any batch boundaries and after any stop and restart:

* ``claim_stream_current_state``  latest version per claim, merged into a table in buckets
* ``claim_stream_rule_flags``     row rules per distinct submission
* ``provider_daily_claims_stream`` claims and billed per provider and day; late
  submissions (90 days or more after the service day) go to a side output
* ``claim_feed_stream_ingest``    typed rows and quarantined lines of the CSV feed
* ``pair_history_as_received`` / ``provider_claims_30d_as_received``  each
  submission answered from the submissions received up to it, and again when a file
  brings older ones
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.config import ScreeningConfig
from claimscreen.functions import rules as R
from claimscreen.functions.amounts import nan_to_null
from claimscreen.functions.dates import received_late, service_date
from claimscreen.operators import arrival_history as AH
from claimscreen.operators.current import CLAIM_FIELDS, clean_claims
from claimscreen.sources import feed as FD
from claimscreen.sources.tables import CLAIMS_SCHEMA, FEED_LINES_SCHEMA, table_path
from claimscreen.streaming.sink import read_batches, run_to_end, write_batch
from claimscreen.streaming.state import BucketedTable
from claimscreen.workspace import Workspace, is_file, sized_tasks

_CFG = ScreeningConfig()


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder, or a single file in its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        # A file stream watches a folder: watch the file's folder for this name only.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    return reader.parquet(path)


class StreamJob:
    """Checkpoint and output folders of one streaming job over one input.

    A folder keeps its job whatever files are added to it.  A table of a single file
    can only change by being replaced, which makes it a new input.
    """

    def __init__(self, spark: SparkSession, name: str, input_path: str, root: str | None = None):
        self.spark = spark
        find = Workspace.for_inputs if is_file(spark, input_path) else Workspace.for_folders
        self.ws = find(spark, f"stream-{name}", [input_path], root)
        self.checkpoint = self.ws.path("checkpoint")

    def output(self, name: str) -> str:
        return self.ws.path(f"out-{name}")


# -- current state ---------------------------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("row", T.StructType([f for f in CLAIMS_SCHEMA.fields if f.name != "claim_id"])),
    T.StructField("times", T.ArrayType(T.TimestampType())),
])


def batch_state(batch: DataFrame) -> DataFrame:
    """Latest row and all arrival times of each claim in a batch."""
    rest = [c for c in CLAIM_FIELDS if c != "claim_id"]
    return batch.groupBy("claim_id").agg(
        F.max_by(F.struct(*rest), F.col("received_at")).alias("row"),
        F.collect_set("received_at").alias("times"))


def merge_state(states: DataFrame) -> DataFrame:
    """One state per claim from several."""
    return states.groupBy("claim_id").agg(
        F.max_by(F.col("row"), F.col("row.received_at")).alias("row"),
        F.array_distinct(F.flatten(F.collect_list("times"))).alias("times"))


def stream_current_state(spark: SparkSession, claims_path: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge new claims files into the current claims table and return it."""
    job = StreamJob(spark, "current-state", claims_path, root)
    table = BucketedTable(spark, job.output("claims"), "claim_id", STATE_SCHEMA)
    with sized_tasks(spark, job.ws.size):
        run_to_end(table_stream(spark, claims_path, CLAIMS_SCHEMA, max_files_per_trigger), job.checkpoint,
                   lambda df, bid: table.merge(batch_state(df), merge_state, bid))
    state = table.read().select("claim_id", "row.*", F.size("times").cast("bigint").alias("versions"))
    return clean_claims(state).select(*CLAIM_FIELDS, "versions")


def claim_stream_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims kept up to date from the claims feed read as a stream."""
    return stream_current_state(spark, table_path(tables_dir, "claims"))


# -- rule flags ------------------------------------------------------------------

FLAG_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("rule_1", T.BooleanType()), T.StructField("rule_2", T.BooleanType()),
    T.StructField("rule_4", T.BooleanType()), T.StructField("flagged", T.BooleanType()),
])


def row_flags(batch: DataFrame, cfg: ScreeningConfig = _CFG) -> DataFrame:
    """Rules 1, 2 and 4 of each distinct submission (NaN amounts count as missing)."""
    b = batch.dropDuplicates(["claim_id", "received_at"]).withColumns(
        {c: nan_to_null(c) for c in ("billed_amount", "allowed_amount", "paid_amount")})
    return b.select(
        "claim_id", "received_at",
        R.listed_reason().alias("rule_1"), R.inflated_billing(factor=cfg.inflation_factor).alias("rule_2"),
        R.zero_paid(min_billed=cfg.zero_paid_min_billed).alias("rule_4"),
    ).withColumn("flagged", F.col("rule_1") | F.col("rule_2") | F.col("rule_4"))


def stream_rule_flags(spark: SparkSession, claims_path: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    job = StreamJob(spark, "rule-flags", claims_path, root)
    out = job.output("flags")
    run_to_end(table_stream(spark, claims_path, CLAIMS_SCHEMA, max_files_per_trigger), job.checkpoint,
               lambda df, bid: write_batch(row_flags(df), out, bid))
    # A repeat that arrives in a later batch carries the same flags; keep one.
    return read_batches(spark, out, FLAG_SCHEMA).dropDuplicates(["claim_id", "received_at"])


def claim_stream_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level rule flags of every distinct arriving submission."""
    return stream_rule_flags(spark, table_path(tables_dir, "claims"))


CLAIM_STREAM_RULE_FLAGS_SQL = """
WITH d AS (
  SELECT DISTINCT claim_id, received_at, reason_code,
         CASE WHEN isnan(billed_amount) THEN NULL ELSE billed_amount END AS b,
         CASE WHEN isnan(allowed_amount) THEN NULL ELSE allowed_amount END AS a,
         CASE WHEN isnan(paid_amount) THEN NULL ELSE paid_amount END AS p
  FROM claims
),
f AS (
  SELECT claim_id, received_at,
         coalesce(reason_code IN ('Duplicate claim', 'Incorrect billing'), false) AS rule_1,
         coalesce(b > 2 * a, false) AS rule_2,
         coalesce(p = 0 AND b > 50, false)
           AND NOT coalesce(reason_code IN ('Authorization not', 'Patient eligibility'), false) AS rule_4
  FROM d
)
SELECT claim_id, received_at, rule_1, rule_2, rule_4, rule_1 OR rule_2 OR rule_4 AS flagged FROM f"""


# -- provider daily counts -------------------------------------------------------

DAILY_PARTIAL_SCHEMA = T.StructType([
    T.StructField("provider_id", T.LongType()), T.StructField("service_date", T.DateType()),
    T.StructField("claim_id", T.StringType()), T.StructField("latest", T.TimestampType()),
    T.StructField("billed_amount", T.DoubleType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("claim_id", T.StringType()), T.StructField("provider_id", T.LongType()),
    T.StructField("service_date", T.DateType()), T.StructField("received_at", T.TimestampType()),
])


def _dated(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("provider_id").isNotNull()).withColumn(
        "service_date", service_date("date_of_service")).where(F.col("service_date").isNotNull())


def _late(late_days: int):
    return received_late(F.col("received_at"), F.col("service_date"), late_days)


def stream_provider_daily(spark: SparkSession, claims_path: str, root: str | None = None,
                          max_files_per_trigger: int | None = None, late_days: int = 90) -> DataFrame:
    job = StreamJob(spark, "provider-daily", claims_path, root)
    on_time_out, late_out = job.output("daily"), job.output("late")

    def handle(batch: DataFrame, bid: int) -> None:
        dated = _dated(batch).persist()
        write_batch(dated.where(_late(late_days)).select("claim_id", "provider_id", "service_date", "received_at")
                    .dropDuplicates(["claim_id", "received_at"]), late_out, bid)
        write_batch(
            dated.where(~_late(late_days)).groupBy("provider_id", "service_date", "claim_id").agg(
                F.max("received_at").alias("latest"),
                F.max_by(nan_to_null("billed_amount"), F.col("received_at")).alias("billed_amount")),
            on_time_out, bid)
        dated.unpersist()

    run_to_end(table_stream(spark, claims_path, CLAIMS_SCHEMA, max_files_per_trigger), job.checkpoint, handle)
    partials = read_batches(spark, on_time_out, DAILY_PARTIAL_SCHEMA)
    per_claim = partials.groupBy("provider_id", "service_date", "claim_id").agg(
        F.max_by("billed_amount", "latest").alias("billed_amount"))
    return per_claim.groupBy("provider_id", "service_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"), F.sum("billed_amount").alias("billed_total"))


def late_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side output of ``provider_daily_claims_stream``: submissions that arrived too late."""
    claims_path = table_path(tables_dir, "claims")
    stream_provider_daily(spark, claims_path)
    job = StreamJob(spark, "provider-daily", claims_path)
    return read_batches(spark, job.output("late"), LATE_SCHEMA).dropDuplicates(["claim_id", "received_at"])


LATE_SUBMISSIONS_SQL = """
SELECT DISTINCT claim_id, provider_id, service_date, received_at FROM (
  SELECT *, CASE WHEN regexp_full_match(date_of_service, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(date_of_service, '%Y-%m-%d') AS DATE)
                 WHEN regexp_full_match(date_of_service, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(date_of_service, '%m/%d/%Y') AS DATE) END AS service_date
  FROM claims WHERE provider_id IS NOT NULL)
WHERE service_date IS NOT NULL AND received_at >= CAST(service_date AS TIMESTAMPTZ) + INTERVAL 90 DAY"""


def provider_daily_claims_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and billed total per provider and service day from the stream, late rows set aside."""
    return stream_provider_daily(spark, table_path(tables_dir, "claims"))


PROVIDER_DAILY_CLAIMS_STREAM_SQL = """
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(date_of_service, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(date_of_service, '%Y-%m-%d') AS DATE)
                 WHEN regexp_full_match(date_of_service, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(date_of_service, '%m/%d/%Y') AS DATE) END AS service_date
  FROM claims WHERE provider_id IS NOT NULL
),
ok AS (SELECT * FROM d WHERE service_date IS NOT NULL
         AND received_at < CAST(service_date AS TIMESTAMPTZ) + INTERVAL 90 DAY),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider_id, service_date, claim_id
                                               ORDER BY received_at DESC) AS rn FROM ok) WHERE rn = 1
)
SELECT provider_id, service_date, CAST(count(*) AS BIGINT) AS claims,
       sum(CASE WHEN isnan(billed_amount) THEN NULL ELSE billed_amount END) AS billed_total
FROM latest GROUP BY provider_id, service_date"""


# -- feed ingest -----------------------------------------------------------------

# Typed feed rows: the claims columns with the date parsed, then file and line.
TYPED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "date_of_service" else f.dataType)
     for f in CLAIMS_SCHEMA.fields]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def stream_feed_ingest(spark: SparkSession, lines_path: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    job = StreamJob(spark, "feed-ingest", lines_path, root)
    typed_out, quarantine_out = job.output("typed"), job.output("quarantine")

    def handle(batch: DataFrame, bid: int) -> None:
        classified = FD.classify_lines(batch).persist()
        write_batch(FD.typed_rows(classified), typed_out, bid)
        write_batch(FD.quarantined_lines(classified), quarantine_out, bid)
        classified.unpersist()

    run_to_end(table_stream(spark, lines_path, FEED_LINES_SCHEMA, max_files_per_trigger), job.checkpoint, handle)
    typed = read_batches(spark, typed_out, TYPED_SCHEMA).dropDuplicates(["file_name", "line_number"])
    quarantine = read_batches(spark, quarantine_out, QUARANTINE_SCHEMA).dropDuplicates(["file_name", "line_number"])
    return typed.select(*FD.TYPED_COLUMNS), quarantine


def claim_feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed claims from submission files ingested continuously; bad lines to quarantine."""
    return stream_feed_ingest(spark, table_path(tables_dir, "claim_feed_lines"))[0]


# -- histories as received -------------------------------------------------------

ARRIVAL_SCHEMA = AH.ANSWER_SCHEMA


def stream_prior_claims(spark: SparkSession, claims_path: str, name: str, keys: list[str], days: int,
                        root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each arriving submission from the submissions received so far."""
    job = StreamJob(spark, name, claims_path, root)
    seen_out, answers_out = job.output("seen"), job.output("answers")
    seen_schema = T.StructType([
        T.StructField("claim_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
        *[T.StructField(k, T.LongType()) for k in keys], T.StructField("_day", T.IntegerType())])

    def handle(batch: DataFrame, bid: int) -> None:
        fresh = AH.arrival_rows(batch, keys).persist()
        first, last = fresh.agg(F.min("_day"), F.max("_day")).first()
        if first is not None:
            # Only service days that share a window with a new row matter.
            known = read_batches(spark, seen_out, seen_schema).where(
                F.col("_day").between(first - days, last + 2 * days))
            everything = known.unionByName(fresh).dropDuplicates(["claim_id", "received_at"])
            asked = fresh.unionByName(AH.changed_answers(known, fresh, keys, days)).dropDuplicates(
                ["claim_id", "received_at"])
            write_batch(AH.prior_claims_as_received(everything, keys, days, queries=asked), answers_out, bid)
            write_batch(fresh.repartitionByRange("_day").sortWithinPartitions("_day"), seen_out, bid)
        fresh.unpersist()

    run_to_end(table_stream(spark, claims_path, CLAIMS_SCHEMA, max_files_per_trigger), job.checkpoint, handle)
    answers = read_batches(spark, answers_out, ARRIVAL_SCHEMA)
    # Rows that arrive out of order can only add claims to an earlier answer, so the largest is the last.
    return answers.groupBy("claim_id", "received_at").agg(F.max("prior_claims").alias("prior_claims"))


def pair_history_as_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission, the pair's claims in the prior 365 days as known on arrival."""
    return stream_prior_claims(spark, table_path(tables_dir, "claims"), "pair-history",
                               ["patient_id", "provider_id"], 365)


def provider_claims_30d_as_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission, the provider's claims in the prior 30 days as known on arrival."""
    return stream_prior_claims(spark, table_path(tables_dir, "claims"), "provider-history", ["provider_id"], 30)


def _as_received_sql(keys: list[str], days: int) -> str:
    date = """CASE WHEN regexp_full_match(date_of_service, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN CAST(try_strptime(date_of_service, '%Y-%m-%d') AS DATE)
                   WHEN regexp_full_match(date_of_service, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN CAST(try_strptime(date_of_service, '%m/%d/%Y') AS DATE) END"""
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    same = " AND ".join(f"s.{k} = q.{k}" for k in keys)
    return f"""
WITH r AS (
  SELECT DISTINCT claim_id, received_at, {", ".join(keys)}, {date} AS d FROM claims
  WHERE {present} AND ({date}) IS NOT NULL
)
SELECT q.claim_id, q.received_at, CAST(count(DISTINCT s.claim_id) AS BIGINT) AS prior_claims
FROM r q LEFT JOIN r s ON {same} AND s.claim_id <> q.claim_id AND s.received_at <= q.received_at
  AND s.d >= q.d - {days} AND s.d <= q.d - 1
GROUP BY q.claim_id, q.received_at"""


PAIR_HISTORY_AS_RECEIVED_SQL = _as_received_sql(["patient_id", "provider_id"], 365)
PROVIDER_CLAIMS_30D_AS_RECEIVED_SQL = _as_received_sql(["provider_id"], 30)
