"""Drawing the documents of a corpus that look most like a target set.

Texts are compared by hashed n-grams of their words.  Every n-gram falls into one
of a fixed number of buckets; a bucket's gain is the logarithm of how much more
often the target uses it than the corpus does.  A document's weight is the mean
gain of its n-grams, and a random term that depends on its id turns the largest
weights into a sample: documents are drawn in proportion to their likeness
instead of always the same few kinds.

Hashing is cheap: one table lower-cases the UTF-8 bytes and blanks separators,
splitting gives the words, and the checksum of an n-gram goes on from that of the
n-gram one word shorter.  Texts are read twice, once to count and once to score,
and only counts per bucket leave the first pass.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.operators.ranking import positions
from claimscreen.sources.tables import read_table

BUCKETS = 10_000
LONGEST_NGRAM = 2

# Digits, lower-case letters and the bytes of non-ASCII characters stay; all others separate words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def ngram_buckets(text: bytes, longest: int = LONGEST_NGRAM, buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """Number of words of a UTF-8 text, and the buckets of all its runs of 1 to ``longest`` words."""
    words = text.translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = list(sums)
    spaced = [b" " + word for word in words]
    for length in range(2, longest + 1):
        sums = list(map(crc32, spaced[length - 1:], sums))
        found += sums
    return len(words), [h % buckets for h in found]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch["text"].cast(pa.large_binary()):
        yield text.as_py() or b""


def bucket_counts(texts: DataFrame, longest: int = LONGEST_NGRAM, buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in _texts(batch):
                total.update(ngram_buckets(text, longest, buckets)[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    counts = [0] * buckets
    for row in (texts.select("text").mapInArrow(count, "bucket int, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # a number per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    in_corpus, in_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
            for s, t in zip(corpus, target, strict=True)]


def sampling_noise(seed: int, doc_id: object) -> int:
    """Thousandths of a Gumbel variable fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def importance_scores(documents: DataFrame, target: DataFrame, longest: int = LONGEST_NGRAM, buckets: int = BUCKETS,
                      seed: int = 7) -> DataFrame:
    """Score the likeness of every document to the texts of ``target``.

    ``documents`` needs doc_id and text, ``target`` needs text; other columns are
    ignored, whatever their names.  Returns one row per input row: doc_id,
    ``n_words``, ``n_features`` (its n-grams, repeats counted), ``weight`` and
    ``score``, the weight plus the random term.  Null and empty texts and texts
    without words have no features and weight 0.  Repeated rows count as separate
    documents and get equal scores.  An empty target or corpus works: every
    bucket then has one smoothed count there.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights, scores = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), _texts(batch), strict=True):
                n, found = ngram_buckets(text, longest, buckets)
                weight = sum(map(gains.__getitem__, found)) // len(found) if found else 0
                words.append(n)
                features.append(len(found))
                weights.append(weight)
                scores.append(weight + sampling_noise(seed, doc_id))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, pa.int64()) for column in (words, features, weights, scores))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           *(T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight", "score"))])
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def draw_documents(scored: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the ``percent`` of eligible documents with the highest scores, else null.

    Documents of at least ``min_words`` words are eligible.  Ties go to the
    smaller doc_id.  Ranks are counted within each score value, after a running
    total over the distinct scores, so no task sorts all documents.
    """
    scored = scored.withColumn("eligible", F.col("n_words") >= min_words).checkpoint()  # texts aren't read again
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last(), F.desc("n_features")]
    placed = positions(scored, ["eligible"], order, -F.col("score"), "place")
    return placed.withColumn("rank", F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))).drop(
        "eligible", "place")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document for a corpus drawn towards the benchmark's texts."""
    scored = importance_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return draw_documents(scored).select("doc_id", "n_features", "weight", "score", "rank")
