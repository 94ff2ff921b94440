"""Scores of all documents under a byte-level language model and a plain word-frequency model.

Both models are tables with a row per word or byte sequence, of any size.  Tasks
get the most frequent rows, of a fixed number, and look up most of a text there;
what is left of a text is joined with the whole tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscreen.llm import context_tree, textbytes
from claimscreen.session import work_root
from claimscreen.sources.tables import read_table

# Words whose counts go to all tasks; the others are joined.
FREQUENT = 1 << 17
TEXT_END = 1  # stands for the end of a text among the hashes of words


def words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the lower-cased words of runs of texts: (first text, last, hashes, first word of each text)."""
    for first, last, data, offsets in textbytes.pieces(texts):
        data = textbytes.LOWER[data]
        starts, ends, firsts = textbytes.spans(data, offsets, textbytes.NOT_SPACE)
        yield first, last, textbytes.span_hashes(data, starts, ends).view(np.int64), firsts


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [w for _, _, w, _ in words(batch["text"])] + [np.full(len(batch), TEXT_END)]
        word, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])


def _lists(held: list, count: int) -> pa.Array:
    """Runs of (values, first value of each text and the end) as one list per text."""
    sizes = [np.diff(firsts) for _, firsts in held]
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes) if sizes else np.zeros(count, int))])
    values = np.concatenate([v for v, _ in held]) if held else np.zeros(0, np.int64)
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(values)).cast(pa.list_(pa.int64()))


def score_texts(documents: DataFrame, learnt: Column) -> DataFrame:
    """Score every whole text with models learnt from all texts of the rows where ``learnt`` holds.

    ``documents`` needs doc_id and text; other columns are ignored.  Returns a row for
    every row, repeated ones too: doc_id, n_tokens (words and one end), n_known (those
    that training has), train_tokens, base_score (log10 probability under add-half word
    frequencies) and score (log10 probability of the text's bytes under the context
    tree).  Null texts count as empty, a null ``learnt`` as false; an empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    folder = f"{work_root(spark)}/lm-scores-{uuid.uuid4().hex}"
    texts = documents.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    (texts.where("learnt").select("text").mapInArrow(_word_counts, "word bigint, n bigint")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    counts = spark.read.parquet(f"{folder}/words")
    total, distinct, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                       F.coalesce(F.sum(F.when(F.col("word") == TEXT_END, F.col("n"))), F.lit(0))).first()
    often = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    scored = context_tree.score_sequences(texts, folder)
    shared = spark.sparkContext.broadcast(
        (context_tree.frequent_sequences(scored), often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))  # fixed sizes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known, n = shared.value
        table = context_tree.SequenceTable(*frequent)
        known, logs = np.append(known, np.iinfo(np.int64).max), np.append(np.log10(n + 0.5), 0)
        for batch in batches:
            size, held = np.ones(len(batch), int), np.full(len(batch), int(ends > 0))
            base, score = np.full(len(batch), np.log10(ends + 0.5)), np.zeros(len(batch))
            rare_words, rare_sequences = [], []
            for first, last, found, firsts in words(batch["text"]):
                at = np.searchsorted(known, found)
                hit = known[at] == found
                text = np.repeat(np.arange(last - first), np.diff(firsts))
                size[first:last] += np.diff(firsts)
                held[first:last] += np.bincount(text[hit], minlength=last - first)
                base[first:last] += np.bincount(text[hit], logs[at[hit]], minlength=last - first)
                rare_words.append((found[~hit], np.searchsorted(text[~hit], np.arange(last - first + 1))))
            for first, last, sums, missed, firsts in table.scores(batch["text"]):
                score[first:last] = sums
                rare_sequences.append((missed, firsts))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *map(pa.array, (size, held, base, score)),
                 _lists(rare_words, len(batch)), _lists(rare_sequences, len(batch))],
                ["row", "doc_id", "n_tokens", "held", "base", "score", "rare_words", "rare_sequences"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, f"row bigint, doc_id {id_type}, n_tokens bigint, held bigint, base double, score double, "
               "rare_words array<bigint>, rare_sequences array<bigint>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    more_words = (scores.select("row", F.explode("rare_words").alias("word")).join(counts, "word", "left")
                  .groupBy("row").agg(F.count("n").alias("more"),
                                      F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("word_logs")))
    more_sequences = (scores.select("row", F.explode("rare_sequences").alias("code")).join(scored, "code")
                      .groupBy("row").agg(F.sum("log").alias("sequence_logs")))
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    none = F.lit(0.0)
    return scores.drop("rare_words", "rare_sequences").join(more_words, "row", "left").join(more_sequences, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("word_logs", none) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("sequence_logs", none)).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by models that have learnt from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])
