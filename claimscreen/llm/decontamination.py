"""Finding benchmark passages in a training corpus by a prefix-filtered set join.

Every benchmark item is cut into windows of ten words, and a window is a set of
three-word shingles with their places.  A document holds a window only if it
holds enough of its shingles, so it must hold one of the window's few rarest ones:
its prefix.  Documents are therefore probed for prefixes only.  A probe that
matches fixes where the window would lie; the window must fit into the document
there, and only then are all its shingles compared.

The benchmark is the small side.  Its windows go to every task as a table of
bounded size, in several passes if the benchmark is larger than that, so texts
are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.llm import textbytes
from claimscreen.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Benchmark text held by a task at a time.
BLOCK_BYTES = 16 << 20
FILTER_BITS = 20


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words of runs of texts: (first text, last, hashes, first word of each text)."""
    for first, last, data, offsets in textbytes.pieces(texts):
        data = textbytes.LOWER[data]
        starts, ends, firsts = textbytes.spans(data, offsets, textbytes.LETTERS_DIGITS)
        yield first, last, textbytes.span_hashes(data, starts, ends), firsts


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words."""
    starts = np.arange(max(0, len(words) - size + 1))
    return textbytes.span_hashes(words, starts, starts + size)


class Windows:
    """The windows of one length: the shingles of each, and the item that it belongs to."""

    def __init__(self, length: int, rows: list[np.ndarray], items: list[int]):
        self.length = length
        self.size = min(SHINGLE_WORDS, length)
        self.shingles = np.stack(rows)
        self.items = np.array(items)

    def choose_prefixes(self, known: np.ndarray, frequency: np.ndarray, containment: float) -> None:
        """Keep each window's rarest shingles, as many as a contained window can't all lack."""
        count = self.shingles.shape[1]
        self.needed = max(1, math.ceil(containment * count - 1e-9))
        often = frequency[np.searchsorted(known, self.shingles)]
        rarest = np.argsort(often, axis=1, kind="stable")[:, :count - self.needed + 1]
        keys = np.take_along_axis(self.shingles, rarest, axis=1)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys = keys.ravel()[order]
        self.window = np.repeat(np.arange(len(keys)), keys.shape[1])[order]
        self.place = rarest.ravel()[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, found: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every match in texts given by their shingles."""
        at = np.flatnonzero(self.filter[found >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, found[at], side=s) for s in ("left", "right"))
        at, low, many = at[high > low], low[high > low], (high - low)[high > low]
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        start, window = at - self.place[entry], self.window[entry]
        text = np.searchsorted(firsts, at, side="right") - 1
        fits = (start >= firsts[text]) & (start + self.length <= firsts[text + 1])
        start, window = start[fits], window[fits]
        places = np.arange(self.shingles.shape[1])
        held = np.zeros(len(start), bool)
        for k in range(0, len(start), 1 << 14):
            part = slice(k, k + (1 << 14))
            same = found[start[part, None] + places] == self.shingles[window[part]]
            held[part] = same.sum(axis=1) >= self.needed
        return start[held], window[held]


def item_windows(texts: list[str]) -> list[Windows]:
    """Windows of all items, by length; an item of fewer than ten words is one window."""
    rows: dict[int, tuple[list, list]] = {}
    for first, _, words, firsts in word_hashes(pa.array(texts, pa.string())):
        for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            length = min(WINDOW_WORDS, int(b - a))
            if length:
                own = shingles(words[a:b], min(SHINGLE_WORDS, length))
                held = rows.setdefault(length, ([], []))
                for k in range(b - a - length + 1):
                    held[0].append(own[k:k + length - min(SHINGLE_WORDS, length) + 1])
                    held[1].append(first + i)
    return [Windows(length, *held) for length, held in sorted(rows.items())]


def corpus_frequency(documents: DataFrame, known: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each known shingle occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(known)  # at most a hash per benchmark word

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[known >> np.uint64(64 - FILTER_BITS)] = True
        for batch in batches:
            for _, _, words, _ in word_hashes(batch["text"]):
                for size in sizes:
                    found = shingles(words, size)
                    found = found[likely[found >> np.uint64(64 - FILTER_BITS)]]
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    total += np.bincount(at[known[at] == found], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    rows = (documents.select("text").mapInArrow(count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(len(known), np.int64)
    frequency[rows["shingle"].to_numpy(int)] = rows["n"].to_numpy(int)
    return frequency


def _overlaps_of_block(documents: DataFrame, items: list, containment: float) -> DataFrame:
    names = np.array([None if r["item_id"] is None else str(r["item_id"]) for r in items] + [None], object)
    windows = item_windows([r["text"] for r in items])
    if windows:
        known = np.unique(np.concatenate([w.shingles.ravel() for w in windows]))
        frequency = corpus_frequency(documents, known, sorted({w.size for w in windows}))
        for w in windows:
            w.choose_prefixes(known, frequency, containment)
    shared = documents.sparkSession.sparkContext.broadcast((names, windows))  # grows with BLOCK_BYTES only
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, windows = shared.value
        for batch in batches:
            n_words = np.zeros(len(batch), np.int64)
            spans, held = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for first, last, words, firsts in word_hashes(batch["text"]):
                n_words[first:last] = np.diff(firsts)
                change = np.zeros(len(words) + 1, np.int64)
                pairs = []
                by_size = {size: shingles(words, size) for size in {w.size for w in windows}}
                for w in windows:
                    start, window = w.matches(by_size[w.size], firsts)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + w.length, -1)
                    pairs.append(np.stack([np.searchsorted(firsts, start, side="right") - 1, w.items[window]]))
                if not any(p.size for p in pairs):
                    continue
                hit = np.cumsum(change) > 0
                edges = np.zeros(len(hit) + 1, bool)
                edges[firsts] = True
                starts = np.flatnonzero(hit & (edges[:-1] | ~np.append(False, hit[:-1])))
                ends = np.flatnonzero(hit & (edges[1:] | ~np.append(hit[1:], False))) + 1
                for text, a, b in zip(np.searchsorted(firsts, starts, side="right") - 1, starts, ends, strict=True):
                    spans[first + text].append((a - firsts[text], b - firsts[text]))
                for text, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T:
                    if names[item] is not None:
                        held[first + text].append(names[item])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(spans, pa.list_(span)),
                 pa.array(held, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    schema = (f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
              "spans array<struct<start:bigint,end:bigint>>, items array<string>")
    return documents.select("doc_id", "text").mapInArrow(match, schema)


def benchmark_overlaps(documents: DataFrame, items: DataFrame, containment: float = 1.0,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Words are runs of ASCII letters, digits and non-ASCII characters,
    lower-cased.  A passage is a window of ten consecutive item words, or all of
    a shorter item; with ``containment`` below 1 it may differ in that share of its
    shingles.

    Returns one row per doc_id: n_words, n_hit (words in any passage), spans (word
    positions, one entry per benchmark block and passage) and items (ids of the
    items found, sorted as strings).  Null texts and texts without words have no hits.
    Rows with the same doc_id count as one document: the largest n_words and the
    union of the hits.  Items without an id count as hits but aren't listed.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // block_bytes
    found = None
    for k in range(blocks):
        chosen = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k))
        part = _overlaps_of_block(documents, chosen.select("item_id", "text").collect(), containment)
        found = part if found is None else found.unionByName(part)
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end"))
    covered = F.aggregate(
        F.array_sort("spans"), start,
        lambda done, s: F.struct(
            (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("words"),
            F.greatest(done["end"], s["end"]).alias("end")),
        lambda done: done["words"])
    return (
        found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents: words hit and the items they come from."""
    found = benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
