"""Token counts of whole texts without tokenizing most of them.

A tokenizer with space-separated pieces never merges across the start of a
word, so a text's token count is the sum over its pre-tokens: a word with the
spaces before it, or a line break.  Counts of frequent pre-tokens come from a
compact hash table, built once from the corpus and sent to every task; the rest
are encoded once and then kept in the worker.  Texts are never shuffled, and
neither are their pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.llm import textbytes
from claimscreen.sources.tables import read_table

# Bounds of the table sent to all tasks and of the one that each worker fills itself.
FREQUENT = 1 << 16
CACHE_BITS = 20
SPACE, BREAK = 32, 10


def pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens, and for each text the number of its first one.

    A pre-token starts at a text's start, at a space after another character,
    at a line break and after a line break.
    """
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    first[:-1] |= data == BREAK
    first[1:] |= data == BREAK
    first[offsets] = True
    first[-1] = False
    starts = np.flatnonzero(first)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class PieceCounter:
    """Counts tokens by pre-token, with a fixed-size cache of the ones seen before.

    Each slot of the cache holds one pre-token's hash and its number of tokens;
    another pre-token of the same slot replaces it.
    """

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the tokenizer has pieces that span words or lines, so texts can't be cut there")
        self.keys = np.zeros(1 << CACHE_BITS, np.uint64)
        self.counts = np.zeros(1 << CACHE_BITS, np.int32)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - CACHE_BITS)).astype(np.int64)

    def remember(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        slots = self.slots(hashes)
        _, last = np.unique(slots[::-1], return_index=True)  # one hash and its own count for a slot
        chosen = len(slots) - 1 - last
        self.keys[slots[chosen]], self.counts[slots[chosen]] = hashes[chosen], counts[chosen]

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Tokens of pre-tokens, encoded as they stand inside a text.

        The encoder puts a space before every text.  It stands for a pre-token's
        own first space; before one that follows a line break, a line break is
        put, and its two tokens are taken off again.
        """
        texts = [w[1:].decode() if w[:1] == b" " else "\n" + w.decode() for w in words]
        found = self.encoder.encode(texts, num_threads=1)
        return np.array([1 if w == b" " else 1 if w == b"\n" else len(f) - 2 * (w[:1] != b" ")
                         for w, f in zip(words, found, strict=True)], np.int32)

    def token_counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; null counts as empty."""
        out = np.zeros(len(texts), np.int64)
        shown = pc.replace_substring(texts.fill_null(""), "▁", " ")  # the encoder's own sign for a space
        shown = pc.binary_join_element_wise(pc.if_else(pc.equal(shown, ""), "", " "), shown, "")
        for first, last, data, offsets in textbytes.pieces(shown):
            starts, ends, firsts = pretokens(data, offsets)
            hashes = textbytes.span_hashes(data, starts, ends)
            slots = self.slots(hashes)
            counts = self.counts[slots]
            missed = np.flatnonzero(self.keys[slots] != hashes)
            if len(missed):
                new, where, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
                at = missed[where]
                raw = data.tobytes()
                encoded = self.encode([raw[a:b] for a, b in zip(starts[at], ends[at], strict=True)])
                self.remember(new, encoded)
                counts[missed] = encoded[back]
            total = np.concatenate([[0], np.cumsum(counts)])
            out[first:last] = np.diff(total[firsts])
        return out


def _frequent_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-tokens that make up at least one in ``FREQUENT`` of a few megabytes of text, with their counts.

    What is that frequent in the corpus is so in some piece of it, and a piece
    has at most ``FREQUENT`` of them.
    """
    for batch in batches:
        shown = pc.binary_join_element_wise(" ", batch["text"].fill_null(""), "")
        for _, _, data, offsets in textbytes.pieces(shown, 1 << 22):
            starts, ends, _ = pretokens(data, offsets)
            _, where, counts = np.unique(textbytes.span_hashes(data, starts, ends), return_index=True,
                                         return_counts=True)
            often = np.flatnonzero(counts * FREQUENT >= len(starts))
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[where[often]], ends[where[often]], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts[often])], ["word", "n"])


def frequent_pretokens(documents: DataFrame, most: int = FREQUENT) -> list[bytes]:
    """The most frequent pre-tokens of all documents.

    The choice only decides how often a worker has to encode a pre-token
    itself; token counts are the same whatever is chosen.
    """
    return [bytes(r["word"]) for r in (
        documents.select("text").mapInArrow(_frequent_here, "word binary, n bigint")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect())]


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokens of every whole text as the SentencePiece model at ``model_path`` gives them.

    No begin, end or other special tokens are added.  Returns one row per input
    row: doc_id, n_bytes (UTF-8) and n_tokens; null texts count as empty, other
    columns are ignored.  Only the driver reads ``model_path``.
    """
    context = documents.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        model = context.broadcast(file.read())
    counter = PieceCounter(model.value)
    words = sorted({w for w in frequent_pretokens(documents) if w})
    flat = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words]).astype(np.int64)
    starts = ends - np.array([len(w) for w in words], np.int64)
    table = context.broadcast((textbytes.span_hashes(flat, starts, ends), counter.encode(words)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceCounter(model.value)
        own.remember(*table.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()),
                 pa.array(own.token_counts(batch["text"]))], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType),
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return documents.select("doc_id", "text").mapInArrow(count, schema)


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                    limit: int = 4096) -> DataFrame:
    """Tokens of all documents, and which of them exceed a context of ``limit`` tokens.

    The tokenizer is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names, unless a path is given.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (count_tokens(read_table(spark, tables_dir, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > limit))
