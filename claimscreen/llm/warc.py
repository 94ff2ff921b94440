"""Web archives (WARC): a Spark data source for reading, and a writer.

The reader plans one partition per file.  Within a file it parses a record's
header first; the payload is only decoded if the record passes the pushed-down
filters on its type and headers and the requested columns hold the payload.
Otherwise the reader seeks past it.

The writer stores equal payloads once: the others become ``revisit`` records that
refer to the first.  It uses Spark's own text sink, so files are committed like any
Spark output and a repeated task leaves no half-written archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

# Column and the header it comes from; payload is the record's content without its HTTP head.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_length": "warc-payload-length",
}
SCHEMA = ", ".join(f"{c} {'bigint' if c == 'payload_length' else 'string'}" for c in HEADERS) + ", payload binary"
# Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 100
BATCH_BYTES = 8 << 20
END = "\r\n"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class WarcFile(InputPartition):
    """One file of an archive."""

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    """Reads the columns of a schema from the files below a path."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.path = options["path"]
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests on header columns; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS and column != "payload_length":
                self.wanted.append((HEADERS[column], frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = _located(self.path)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        return [WarcFile(f.path) for f in sorted(files, key=lambda f: f.path)
                if f.is_file and f.size and f.base_name[0] not in "._"]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        store, _ = _located(self.path)
        names = self.schema.fieldNames()
        types = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_length" else pa.string())
                           for n in names])
        rows, size = [], 0
        with store.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            if partition.path.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream)
            for headers, payload in records(stream, self.wanted, "payload" in names):
                row = {n: payload if n == "payload" else headers.get(HEADERS[n]) for n in names}
                if row.get("payload_length") is not None:
                    row["payload_length"] = int(row["payload_length"])
                rows.append(row)
                size += 200 + len(payload or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, types)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)


def records(stream, wanted: list[tuple[str, frozenset]], with_payload: bool) -> Iterator[tuple[dict, bytes | None]]:
    """Headers and payload of the records that hold one of the wanted values in each of the given headers."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        passes = all(headers.get(name) in values for name, values in wanted)
        if not (passes and with_payload):
            stream.seek(length, io.SEEK_CUR)
            if passes:
                yield headers, None
            continue
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"the archive ends within record {headers.get('warc-record-id')}")
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield headers, block


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema with fewer columns saves decoding the others."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of the WARC files below ``path`` (plain or .gz), with the given columns of ``SCHEMA``.

    Headers that a record lacks are null, and so is its payload length unless the
    archive states it.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(columns).load(path)


def write_archives(pages: DataFrame, path: str, captured: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped WARC files below ``path``.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest
    page_id is a response and the others are revisits that refer to it; repeated rows
    with that page_id are all responses.  A null html is an empty payload, a null url
    is left out, and control characters in a url are dropped.  Other columns are ignored.
    ``captured`` is the records' date.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"),
                          F.octet_length(html).cast("bigint").alias("size"))
    first = (hashed.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint())
    told = hashed.join(first, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = lambda label, value: F.concat(F.lit(f"{label}: "), value.cast("string"), F.lit(END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    header("Content-Length", F.col("size")), F.lit(END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", name("page_id")), header("WARC-Date", F.lit(captured)),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"\p{Cntrl}", "")), F.lit("")),
        F.when(again, F.concat(
            header("WARC-Refers-To", name("first")),
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}"),
        )).otherwise(F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), header("WARC-Payload-Length", F.col("size")),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        header("Content-Length", F.octet_length(block)), F.lit(END), block)
    told.select(record.alias("value")).write.option("lineSep", END * 2).text(path, compression="gzip")
