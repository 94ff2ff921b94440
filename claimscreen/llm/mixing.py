"""Mixing text sources to target weights.

A training mix takes a set number of words from every source.  Each document
gets a hash-random key, documents are sorted by key within their source, and a
running total of words cuts the source at its budget; a budget above the
source's size repeats whole epochs first.

The running total is distributed: keys fall into 4,096 ranges per source, the
ranges' totals give offsets, and rows are only ordered within a range.  A source
that holds most of the corpus is therefore spread over as many groups as any
other, and only ids, sizes and keys are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscreen.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the ASCII controls 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words to take from every source, from a table of (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share
    the total of all sizes by weight.  No source gives more than
    ``max_repeats`` times its size; what it can't give is shared again among
    the others by weight.  That has one solution: a common level per unit of
    weight, with every source below the level giving all it can.  The table has
    one small row per source.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(int(w)) for w in weights])
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at")
    return (
        sizes.withColumn("weight", F.element_at(choices, (position % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("needed", F.sum("most").over(filling)
                    + F.col("full_at") * (F.col("all_weight") - F.sum("weight").over(filling)))
        .withColumn("full", F.col("needed") <= F.col("total"))
        .withColumn("given", F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything))
        .withColumn("open_weight", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("most").cast("double")).otherwise(
            F.least(F.col("most").cast("double"),
                    (F.col("total") - F.col("given")) * F.col("weight") / F.col("open_weight"))))
        .select("source", "source_size", "target")
    )


def mix_sources(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 20) -> DataFrame:
    """Decide how many words the mix takes from every document.

    Needs the columns doc_id, source and text; others are ignored, whatever
    their names.  Returns one row per input row: doc_id, source, ``size`` (its
    words), ``source_size``, ``target`` (of its source) and ``taken``: its words
    in the mix with repeats counted.  A document is taken whole as often as its
    source runs through whole epochs; the last epoch stops at the exact word
    where the budget ends, so one document per source may be taken in part.

    The draw depends only on the seed and the doc_id, so reruns agree on any
    cluster.  Null texts and texts without words have size 0 and taken 0; a null
    source is a source of its own; repeated rows count as separate documents;
    an empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = documents.select(
        "doc_id", "source",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("source_key"),
        word_count(F.col("text")).alias("size"), key.alias("key"),
        F.shiftrightunsigned(key, 64 - KEY_RANGE_BITS).alias("key_range"),
    ).checkpoint()  # texts are read once; every later step works on these small rows
    ranges = sized.groupBy("source_key", "key_range").agg(
        F.first("source").alias("source"), F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("source_key"),
        "source_size", "target")
    earlier = Window.partitionBy("source_key").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.select("source_key", "key_range",
                      F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
        .join(targets, "source_key")
    )
    within = (Window.partitionBy("source_key", "key_range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - F.col("epochs") * F.col("source_size")
    return (
        sized.join(offsets, ["source_key", "key_range"])
        .withColumn("start", start)
        .withColumn("epochs", epochs)
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("epochs") * F.col("size")
                 + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))).cast("bigint").alias("taken"))
    )


def mixed_documents(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                    seed: int = 20) -> DataFrame:
    """The documents of the mix with all their columns and how much the mix holds of each.

    Adds ``mix_words`` (words taken, repeats counted), ``mix_copies`` (how often the
    whole text is taken) and ``mix_part`` (the words taken beyond that, as they
    stand in the text, or null).  Documents outside the mix are left out.  Rows that
    repeat a doc_id all get the largest share of one of them; rows without a
    doc_id share theirs in the same way.
    """
    taken = mix_sources(documents, weights, max_repeats, seed).where("taken > 0").groupBy(
        F.col("doc_id").alias("mix_id")).agg(F.max_by(F.struct("taken", "size"), "taken").alias("mix"))
    words = F.regexp_extract_all(F.col("text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    rest = F.col("mix.taken") % F.col("mix.size")
    return documents.join(taken, F.col("doc_id").eqNullSafe(F.col("mix_id"))).select(
        *documents.columns, F.col("mix.taken").alias("mix_words"),
        F.floor(F.col("mix.taken") / F.col("mix.size")).cast("int").alias("mix_copies"),
        F.when(rest > 0, F.array_join(F.slice(words, F.lit(1), rest.cast("int")), "")).alias("mix_part"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from each document when sources weigh 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")
