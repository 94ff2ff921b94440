"""From raw documents to a training mix, stage by stage.

Toxic documents go first, then all but one document of each near-duplicate group,
then documents with benchmark passages.  Secrets in the rest are replaced by
their kind, and the last stage draws the training mix from the sources.  Every
stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last
return the columns of ``documents``, and the last adds how much the mix takes.

Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.llm import decontamination, mixing, near_duplicates, secret_scan, toxicity
from claimscreen.session import work_root
from claimscreen.sources.tables import read_table


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents whose id isn't in ``removed``; those without an id stay."""
    return docs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold of their language."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    return _without(docs, near_duplicates.duplicate_classes(docs).where("doc_id != class_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    found = decontamination.benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep all documents, with secrets replaced by their kind and the length brought up to date."""
    scanned = secret_scan.scan_versions(docs, f"{work_root(spark)}/secret-ledger-{uuid.uuid4().hex}")
    clean = secret_scan.redact_secrets(docs, scanned)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the training mix, with the number of whole copies and the text of a last, partial one."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a table in the shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
