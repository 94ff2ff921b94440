"""Secret scanning over a ledger of text blobs.

A corpus holds the same text under many ids and in many historical versions.
The ledger addresses every text by the SHA-256 of its content and records, per
blob and version of the rules, what was found.  A scan reads only blobs that the
ledger doesn't have for the current rules, whatever number of documents, paths or
versions hold them, and the findings are then joined back to all of them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.session import work_root
from claimscreen.sources.tables import read_table
from claimscreen.workspace import list_dirs

# Change with the rules: blobs scanned under another version are scanned again.
RULES_VERSION = "1"

_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kind, pattern, group that must have a minimum length, and that length.  The first three are the base rules.
RULES = (
    ("assign", re.compile(_ASSIGNED, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*-----)?"), 0, 1),
    ("web_token", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"), 0, 1),
)
KINDS = tuple(rule[0] for rule in RULES)
BASE_KINDS = KINDS[:3]
# What any text with a match of the rule holds, as patterns that Arrow tests without backtracking.
_HINTS = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]",
    r"AKIA[A-Z0-9]", r"[0-9a-f]{24}", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"eyJ[A-Za-z0-9_-]{8}",
)
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"


def find_secrets(text: str, kinds: tuple[str, ...] = KINDS) -> list[tuple[int, int, int]]:
    """Secrets in a text as (start, number of the kind, end) in code points, end exclusive, in order.

    Matches of a kind are the leftmost ones that don't overlap; those whose
    required group is too short are dropped.
    """
    return sorted((m.start(), n, m.end()) for n, (kind, pattern, group, least) in enumerate(RULES) if kind in kinds
                  for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        hints = [pc.match_substring_regex(batch["text"], hint).to_numpy(zero_copy_only=False) for hint in _HINTS]
        found = [[] for _ in range(len(batch))]
        for i in sum(hints).nonzero()[0]:
            kinds = tuple(k for k, h in zip(KINDS, hints, strict=True) if h[i])
            found[i] = [{"kind": KINDS[n], "start": a, "end": b}
                        for a, n, b in find_secrets(batch["text"][int(i)].as_py(), kinds)]
        yield pa.RecordBatch.from_arrays([batch["blob"], pa.array([RULES_VERSION] * len(batch), pa.string()),
                                          pa.array(found, pa.list_(kind_type))], ["blob", "rules", "findings"])


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All scans recorded in the ledger's folder: blob, rules and findings; empty before the first scan."""
    parts = list_dirs(spark, ledger)
    return spark.read.schema(LEDGER).parquet(*parts) if parts else spark.createDataFrame([], LEDGER)


def scan_versions(documents: DataFrame, ledger: str) -> DataFrame:
    """Findings of every document version, scanning only what the ledger lacks.

    ``documents`` has doc_id and text, one row per version or path; other
    columns are ignored.  New scans are added to the ledger as a folder of their
    own, so a stopped run leaves earlier entries as they were.  Returns one row
    per input row: doc_id, blob and findings (kind, start and end in code points,
    by start).  Null texts count as empty, and copies share their findings.
    """
    spark = documents.sparkSession
    versions = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.sha2("text", 256))
    known = read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION)
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))  # copies meet as one row per task and blob
    unseen = blobs.join(known.select("blob"), "blob", "left_anti")
    unseen.mapInArrow(_scan, LEDGER).write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")
    scans = (read_ledger(spark, ledger).where(F.col("rules") == RULES_VERSION)
             .groupBy("blob").agg(F.first("findings").alias("findings")).checkpoint())  # once, if two runs scanned it
    return versions.select("doc_id", "blob").join(scans, "blob")


def span_list(findings: str, kinds: tuple[str, ...] = KINDS) -> F.Column:
    """The findings of some kinds as text: kind:start:end, comma-joined."""
    chosen = F.filter(findings, lambda f: f["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text in batch["text"].to_pylist():
            parts, done = [], 0
            for start, n, end in find_secrets(text or ""):
                if end > done:
                    parts += [text[done:start], f"[{KINDS[n]}]"] if start >= done else []
                    done = end
            texts.append(text if not parts else "".join(parts) + text[done:])
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def redact_secrets(documents: DataFrame, scanned: DataFrame) -> DataFrame:
    """Replace each secret by its kind in brackets; texts without findings stay as they are.

    ``scanned`` is the result of ``scan_versions``; only documents that it lists
    with findings are touched.  Columns and rows stay the same.
    """
    found = scanned.where(F.size("findings") > 0).select(F.col("doc_id").alias("found_id")).distinct()
    hit = documents["doc_id"].eqNullSafe(found["found_id"])
    clean = documents.join(found, hit, "left_anti")
    return clean.unionByName(documents.join(found, hit, "left_semi").mapInArrow(_redact, documents.schema))


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all documents, as counts and lists of spans.

    Without a ledger of its own the job starts a new one in the shared work
    folder, so that it scans every distinct text once.
    """
    ledger = ledger or f"{work_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    scanned = scan_versions(read_table(spark, tables_dir, "documents"), ledger)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return scanned.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(span_list("findings", BASE_KINDS), 256).alias("base_sha256"), span_list("findings").alias("spans"))
