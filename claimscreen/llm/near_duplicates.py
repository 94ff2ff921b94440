"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a bag of five-word shingles: a shingle that occurs three times
weighs three.  BagMinHash turns the bag into a signature whose components agree
between two documents with a probability equal to their weighted Jaccard
similarity.  Every shingle starts a Poisson process over its weight, which is cut into
levels [0,1), [1,2), [2,4), [4,8) and so on; points arrive in order of
time, each at a random component and a random height of the level, and count if
the height lies below the weight.  A component keeps its earliest point.  Once
all components of a document are filled, only processes that could still be
earlier go on, so a long document costs little more than reading it.

Signatures are cut into bands, and documents that share a band are candidates.
A quick round merges most classes: each document meets the members that stand for its
bands, and for the likeliest of them an exact count of shared shingles decides.

A join then finds every link that is left between classes.  Shingles are put in
order, rarest first.  Two documents that are similar enough share one of the first
shingles of both, at a place that leaves enough others to share, so only pairs that
meet there are compared.  Texts made from one template share its common shingles,
which come last, and hardly meet.  Copies are reduced to one row before all this.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscreen.llm import textbytes
from claimscreen.session import work_root
from claimscreen.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
COMPONENTS = BANDS * BAND_ROWS
# A pair below the wanted similarity by this much in its signatures is ruled out; that is five standard deviations.
SIGNATURE_MARGIN = 0.2
# Exact comparisons that a document asks for in the quick round.
PARTNERS = 2
# Documents with one shingle that a task holds together; more are spread over several.
SPREAD = 2_000
# Texts handled together; short texts need many steps, which many texts share.
GROUP_BYTES = 1 << 18
NO_WORDS = 0


def bags(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Shingle bags of runs of texts.

    Yields (first text, last, text of each shingle, shingle hash, its count, hash
    of all words of each text).  Words are lower-cased runs of letters, digits and
    non-ASCII characters.  A text of fewer than five words is one shingle.
    """
    for first, last, data, offsets in textbytes.pieces(texts, GROUP_BYTES):
        data = textbytes.LOWER[data]
        starts, ends, firsts = textbytes.spans(data, offsets, textbytes.LETTERS_DIGITS)
        words = textbytes.span_hashes(data, starts, ends)
        count = np.diff(firsts)
        number = np.where(count > 0, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
        text = np.repeat(np.arange(len(count)), number)
        begin = firsts[text] + np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        hashes = textbytes.span_hashes(words, begin, np.minimum(begin + SHINGLE_WORDS, firsts[text + 1]))
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(new)
        yield (first, last, text[at], hashes[at], np.diff(np.append(at, len(text))),
               textbytes.span_hashes(words, firsts[:-1], firsts[1:]))


def signatures(texts: int, text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """BagMinHash signature of each text: the identity of the earliest point of every component."""
    levels = np.frexp(weights - 1)[1] + 1  # those that start below the weight
    element = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    text, weight = text[element], weights[element]
    state = textbytes.mix(hashes[element] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(text))
    earliest = np.full(texts * COMPONENTS, np.inf)
    latest = np.full(texts, np.inf)
    while len(text):
        state = textbytes.mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-((state >> np.uint64(11)) / 2.0 ** 53)) / width
        going = time < latest[text]
        text, weight, low, width, state, time = (a[going] for a in (text, weight, low, width, state, time))
        place = textbytes.mix(state ^ np.uint64(0xA0761D6478BD642F))
        counts = low + (place & np.uint64(0xFFFFFFFF)) / 4294967296.0 * width < weight
        component = ((place >> np.uint64(32)) * np.uint64(COMPONENTS) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(earliest, (text * COMPONENTS + component)[counts], time[counts])
        latest = earliest.reshape(texts, COMPONENTS).max(axis=1)
    return earliest.reshape(texts, COMPONENTS).view(np.uint64)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bands of every different text and one byte of each signature component, under the hash of its words."""
    for batch in batches:
        for _, _, text, hashes, counts, own in bags(batch["text"]):
            _, first = np.unique(own, return_index=True)
            chosen = np.zeros(len(own), bool)
            chosen[first] = own[first] != NO_WORDS
            keep, rank = chosen[text], np.cumsum(chosen) - 1
            found = signatures(int(chosen.sum()), rank[text[keep]], hashes[keep], counts[keep])
            begin = np.arange(0, found.size, BAND_ROWS)
            keys = textbytes.span_hashes(found.ravel(), begin, begin + BAND_ROWS)
            keys = textbytes.mix(keys + np.tile(np.arange(BANDS, dtype=np.uint64), len(found)))
            marks = (textbytes.mix(found) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[chosen].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, BANDS, dtype=np.int32), keys.view(np.int64)),
                 pa.array([row.tobytes() for row in marks], pa.binary())],
                ["copy", "bands", "marks"])


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a hash of all words in order before every row."""
    for batch in batches:
        keys = np.zeros(len(batch), np.uint64)
        for first, last, data, offsets in textbytes.pieces(batch["text"]):
            data = textbytes.LOWER[data]
            starts, ends, firsts = textbytes.spans(data, offsets, textbytes.LETTERS_DIGITS)
            keys[first:last] = textbytes.span_hashes(textbytes.span_hashes(data, starts, ends), firsts[:-1], firsts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns], ["copy", *batch.schema.names])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of signature components in which the two texts of each row agree."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8) for c in ("marks", "other_marks"))
        agreed = (one == other).reshape(-1, COMPONENTS).mean(axis=1)
        yield pa.RecordBatch.from_arrays([batch["copy"], batch["other"], pa.array(agreed)], ["copy", "other", "agreed"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the 32-bit hashes of its shingles; repeats of a shingle are told apart by their number."""
    for batch in batches:
        for first, last, text, hashes, counts, _ in bags(batch["text"]):
            repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            marked = textbytes.mix(np.repeat(hashes, counts) + repeat.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
            ends = np.cumsum(np.bincount(text, counts, last - first).astype(np.int64))[:-1]
            sets = [part.tobytes() for part in np.split(marked.astype(np.uint32), ends)]
            yield pa.RecordBatch.from_arrays([batch["copy"].slice(first, last - first), pa.array(sets, pa.binary())],
                                             ["copy", "shingles"])


def similarities(ones: pa.Array, others: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each shingle set and the other one in its place."""
    sizes = [pc.binary_length(side).to_numpy(zero_copy_only=False).astype(np.int64) // 4 for side in (ones, others)]
    begins = np.flatnonzero(np.diff(np.cumsum(sum(sizes)) * 4 // GROUP_BYTES, prepend=-1))
    out = np.zeros(len(ones))
    for begin, end in zip(begins, np.append(begins[1:], len(ones)), strict=True):
        keys = []
        for side, size in zip((ones, others), sizes, strict=True):
            pair = np.repeat(np.arange(end - begin, dtype=np.uint64), size[begin:end])
            hashes = textbytes.flatten(side.slice(begin, end - begin))[0].view(np.uint32)
            keys.append(pair << np.uint64(32) | hashes)
        keys = np.sort(np.concatenate(keys))
        # Each side has a hash once, so a shingle of both stands twice in a row.
        twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)
        both = np.bincount(twice.astype(np.int64), minlength=end - begin)
        out[begin:end] = both / np.maximum(1, sum(size[begin:end] for size in sizes) - both)
    return out


def _listed_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every shingle of a set, with the size of the set."""
    for batch in batches:
        size = pc.binary_length(batch["shingles"]).to_numpy(zero_copy_only=False) // 4
        begins = np.flatnonzero(np.diff(np.cumsum(size.astype(np.int64)) * 4 // GROUP_BYTES, prepend=-1))
        for begin, end in zip(begins, np.append(begins[1:], len(batch)), strict=True):
            part = batch.slice(begin, end - begin)
            rows = np.repeat(np.arange(end - begin), size[begin:end])
            yield pa.RecordBatch.from_arrays(
                [part["copy"].take(pa.array(rows)), part["label"].take(pa.array(rows)),
                 pa.array(size[begin:end][rows].astype(np.int32)),
                 pa.array(textbytes.flatten(part["shingles"])[0].view(np.int32))],
                ["copy", "label", "size", "shingle"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the two shingle sets of each row by their similarity."""
    for batch in batches:
        found = similarities(batch["shingles"], batch["other_shingles"])
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found)], ["a", "b", "similarity"])


def stored(df: DataFrame) -> DataFrame:
    """Write a step's result to the shared work folder and read it back."""
    path = f"{work_root(df.sparkSession)}/near-duplicates-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of the component of every linked node, from links (a, b).

    In every round each node takes the smallest label of its neighbours, and then
    the label of the node that this label names, so long chains halve.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("label")))
    while True:
        offered = (both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("offered"))
                   .join(labels, "a").select("a", "label", F.least("label", "offered").alias("lower")))
        further = labels.select(F.col("a").alias("lower"), F.col("label").alias("further"))
        new = stored(offered.join(further, "lower").select("a", "label", F.least("lower", "further").alias("new")))
        labels = new.select("a", F.col("new").alias("label"))
        if new.where("new < label").isEmpty():
            return labels


def _central_members(members: DataFrame) -> DataFrame:
    """Each member with those that stand for its bands: (copy, other), of different classes.

    Two members of different classes stand for a band: the one with the most
    company, and the first of another class than that.  What a group's texts were
    made from links most of them.
    """
    ranked = F.struct((-F.col("central")).alias("order"), "copy", "label")
    first = members.groupBy("band").agg(F.min(ranked).alias("first"))
    others = members.join(first, "band").where(F.col("label") != F.col("first.label"))
    both = others.groupBy("band").agg(F.first("first").alias("first"), F.min(ranked).alias("second"))
    other = F.when(F.col("label") == F.col("first.label"), F.col("second.copy")).otherwise(F.col("first.copy"))
    return members.join(both, "band").select("copy", other.alias("other")).distinct()


def possible_links(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of different classes that can reach the similarity, from (copy, label, shingles).

    Sets of sizes m and n that are similar enough share at least
    s / (1 + s) * (m + n) shingles.  So the first one they share, in an order that
    holds for all sets, has as many places from it to the end of either set.  Of the
    documents with a shingle, those of its most frequent class only meet the others.
    """
    listed = stored(sets.mapInArrow(_listed_shingles, "copy bigint, label bigint, size int, shingle int"))
    shared = listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("copy")
    # Shingles of one set only come first, and no other set meets them.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle")) - 1
    first = stored(listed.join(shared, "shingle").withColumn("place", place)
                   .where(F.col("place") <= F.col("size") * (1 - similarity) + 1e-6)
                   .select("shingle", "copy", "label", "size", (F.col("size") - F.col("place")).alias("left")))
    mixed = (first.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle")
             .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes"))
             .where("classes > 1").select("shingle", "main", F.ceil(F.col("n") / SPREAD).alias("parts")))
    first = stored(first.join(mixed, "shingle"))
    ones = (first.where("label != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .select("shingle", "part", "copy", "label", "size", "left"))
    others = first.select("shingle", F.pmod(F.xxhash64("copy"), "parts").alias("part"), F.col("copy").alias("other"),
                          F.col("label").alias("other_label"), F.col("size").alias("other_size"), F.col("left").alias("other_left"))
    enough = (F.least("left", "other_left") * (1 + similarity) + 1e-6 >= (F.col("size") + F.col("other_size")) * similarity)
    met = ones.join(others, (ones["shingle"] == others["shingle"]) & (ones["part"] == others["part"])
                    & (F.col("label") != F.col("other_label")) & enough)
    return met.select(F.least("copy", "other").alias("a"), F.greatest("copy", "other").alias("b")).distinct()


def _likeliest(met: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) to compare: each copy with the partners whose signatures agree most with its own."""
    agreed = (met.join(marks, "copy").join(marks.select(F.col("copy").alias("other"), F.col("marks").alias("other_marks")), "other")
              .mapInArrow(_agreement, "copy bigint, other bigint, agreed double").where(F.col("agreed") >= least))
    best = F.row_number().over(Window.partitionBy("copy").orderBy(F.desc("agreed"), "other"))
    return (agreed.withColumn("best", best).where(F.col("best") <= PARTNERS)
            .select(F.least("copy", "other").alias("a"), F.greatest("copy", "other").alias("b")).distinct())


def _similar(pairs: DataFrame, sources: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets have at least the similarity."""
    compared = (pairs.join(sources.withColumnRenamed("copy", "a"), "a")
                .join(sources.select(F.col("copy").alias("b"), F.col("shingles").alias("other_shingles")), "b")
                .mapInArrow(_compared, "a bigint, b bigint, similarity double"))
    return stored(compared.where(F.col("similarity") >= similarity).select("a", "b"))


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Assign near-duplicate documents to classes.

    ``documents`` has doc_id and text; other columns are ignored.  Documents are
    linked if the weighted Jaccard similarity of their five-word shingles is at
    least ``similarity``; a class is a connected component of links.  Returns one
    row per input row: doc_id, class_id (the smallest doc_id of the class) and
    class_size (its rows).

    Texts with the same words in the same order are copies of one text.  Null
    texts and texts without words are alike to nothing, so each is a class of its
    own.  Documents that share a band with another class are compared with all that can be
    similar enough.  A pair at the similarity of 0.8 shares no band, and can be missed unless
    other documents link it, with a probability of about 3 in a million.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text").mapInArrow(_word_keys, f"copy bigint, doc_id {id_type}, text string")
    signed = stored(documents.select("text").mapInArrow(_band_keys, "copy bigint, bands array<bigint>, marks binary"))
    bands = signed.select("copy", F.explode("bands").alias("band"))
    several = bands.groupBy("band").agg(F.min("copy").alias("least"), F.max("copy").alias("most")).where("least < most")
    candidates = stored(bands.join(several, "band", "left_semi").distinct())
    wanted = candidates.select("copy").distinct()
    marks = stored(signed.join(wanted, "copy", "left_semi").groupBy("copy").agg(F.max("marks").alias("marks")))
    sources = stored(texts.groupBy("copy").agg(F.first("text").alias("text")).join(wanted, "copy", "left_semi")
                     .mapInArrow(_shingle_sets, "copy bigint, shingles binary"))
    sizes = candidates.groupBy("band").agg(F.count("*").alias("size"))
    central = candidates.join(sizes, "band").groupBy("copy").agg(F.sum("size").alias("central"))
    members = stored(candidates.join(central, "copy"))
    met = _central_members(members.withColumn("label", F.col("copy")))
    links = _similar(_likeliest(met, marks, similarity - SIGNATURE_MARGIN), sources, similarity)
    labels = connected(links).select(F.col("a").alias("copy"), "label")
    labelled = stored(members.join(labels, "copy", "left").withColumn("label", F.coalesce("label", "copy")))
    mixed = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    apart = labelled.join(mixed, "band", "left_semi").select("copy", "label").distinct()
    links = links.union(_similar(possible_links(sources.join(apart, "copy"), similarity), sources, similarity))
    labels = connected(links).select(F.col("a").alias("copy"), "label")
    copies = stored(texts.select("doc_id", F.when(F.col("copy") != NO_WORDS, F.col("copy")).alias("copy")))
    sizes = copies.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    sizes = sizes.join(labels, "copy", "left").withColumn("label", F.coalesce("label", "copy"))
    classes = sizes.groupBy("label").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    known = stored(sizes.select("copy", "label").join(classes, "label").drop("label"))
    return copies.join(known, "copy", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicate documents in the whole table."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
