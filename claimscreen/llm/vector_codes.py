"""Compressing vectors to one small code per part by a dual-tree version of Lloyd's method.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of a codebook.  Codebooks are fitted in rounds: assign every part
to its nearest entry, then move every entry to the mean of its parts.

The parts of a batch of rows lie in a tree whose nodes know their bounding box,
their count and their sum; the entries lie in a tree of the same kind.  A round
goes down both trees together.  The boxes of two nodes bound the distances
between them, so entries that can't be nearest to any part of a node are dropped.
A node with one entry left is assigned whole by its cached sum.  Only parts in
leaves with several entries left are compared one by one.

Everything is in whole numbers, so results don't depend on how rows are spread or
in which order they are added.  The trees are built once and written to the
checkpoint folder; a round reads them and returns one sum per entry.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscreen.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LEAF_POINTS = 32
# Rows that share a label are joined to its total in this many groups.
LABEL_GROUPS = 32


class PointTree:
    """Points in the order of a balanced tree; level ``n`` has 2 ** n nodes of equally many places.

    The last places repeat a point to fill the leaves.  They count as nothing.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        self.depth = max(0, math.ceil(math.log2(len(points) / leaf_points)))
        places = math.ceil(len(points) / (1 << self.depth)) << self.depth
        order = np.arange(places)
        values = points[np.minimum(order, len(points) - 1)]
        for level in range(self.depth):
            order = order.reshape(1 << level, -1)
            widest = np.ptp(values[order], axis=1).argmax(axis=1)
            half = np.argpartition(values[order, widest[:, None]], order.shape[1] // 2, axis=1)
            order = np.take_along_axis(order, half, axis=1)
        order = order.ravel()
        self.order = np.where(order < len(points), order, -1).astype(np.int32)
        self.points = values[order].astype(np.int32)
        real = self.order >= 0
        self.low, self.high, self.count, self.total = [], [], [], []
        for level in range(self.depth + 1):
            nodes = self.points.reshape(1 << level, -1, points.shape[1])
            self.low.append(nodes.min(axis=1))
            self.high.append(nodes.max(axis=1))
            self.count.append(real.reshape(1 << level, -1).sum(axis=1))
            self.total.append((self.points * real[:, None]).reshape(nodes.shape).sum(axis=1, dtype=np.int64))


def assign(tree: PointTree, entries: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the lower number.

    Returns the nodes assigned whole, as (level, nodes, entries), then the other
    leaves and the entry of each of their places.
    """
    book = PointTree(entries, 1)
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    whole = []
    for step in range(max(tree.depth, book.depth) + 1):
        level, book_level = min(step, tree.depth), min(step, book.depth)
        low, high = tree.low[level][node].astype(np.int64), tree.high[level][node].astype(np.int64)
        book_low, book_high = book.low[book_level][group], book.high[book_level][group]
        nearest = (np.maximum(0, np.maximum(low - book_high, book_low - high)) ** 2).sum(axis=1)
        farthest = (np.maximum(high - book_low, book_high - low) ** 2).sum(axis=1)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        many = np.diff(np.append(first, len(node)))
        possible = nearest <= np.repeat(np.minimum.reduceat(farthest, first), many)
        node, group = node[possible], group[possible]
        if book_level == book.depth:
            alone = np.bincount(node, minlength=1 << level)[node] == 1
            whole.append((level, node[alone], book.order[group[alone]]))
            node, group = node[~alone], group[~alone]
        if not len(node):
            return whole, node, np.zeros((0, 0), np.int64)
        if level < tree.depth:
            node, group = np.concatenate([2 * node, 2 * node + 1]), np.tile(group, 2)
        if book_level < book.depth:
            node, group = np.tile(node, 2), np.concatenate([2 * group, 2 * group + 1])
            real = book.count[book_level + 1][group] > 0
            node, group = node[real], group[real]
        if step < max(tree.depth, book.depth):
            order = np.argsort(node, kind="stable")
            node, group = node[order], group[order]
    leaves, row = np.unique(node, return_inverse=True)
    points = tree.points.reshape(1 << tree.depth, -1, entries.shape[1])
    number = book.order[group]
    distance = np.full((len(leaves), len(entries), points.shape[1]), np.iinfo(np.int64).max)
    distance[row, number] = ((points[node] - entries[number][:, None]) ** 2).sum(axis=2)
    return whole, leaves, distance.argmin(axis=1)


def entry_totals(tree: PointTree, entries: np.ndarray) -> np.ndarray:
    """Per entry, the number of its points and their sum."""
    out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
    whole, leaves, nearest = assign(tree, entries)
    for level, nodes, number in whole:
        np.add.at(out, number, np.column_stack([tree.count[level][nodes], tree.total[level][nodes]]))
    if len(leaves):
        real = (tree.order >= 0).reshape(1 << tree.depth, -1)[leaves]
        points = tree.points.reshape(1 << tree.depth, -1, entries.shape[1])[leaves][real]
        np.add.at(out, nearest[real], np.column_stack([np.ones(len(points), np.int64), points]))
    return out


def nearest_entries(tree: PointTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every point in its original order, and the squared distance to it."""
    number = np.zeros(len(tree.order), np.int64)
    whole, leaves, nearest = assign(tree, entries)
    for level, nodes, found in whole:
        number.reshape(1 << level, -1)[nodes] = found[:, None]
    if len(leaves):
        number.reshape(1 << tree.depth, -1)[leaves] = nearest
    real = tree.order >= 0
    distance = ((tree.points - entries[number]) ** 2).sum(axis=1)
    out = np.zeros((2, real.sum()), np.int64)
    out[:, tree.order[real]] = number[real], distance[real]
    return out[0], out[1]


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Components times ``scale``, rounded down.

    Components beyond about 32,768 (for 64 dimensions and the usual scale) are cut
    to that, so that squared distances fit into 64 bits.
    """
    most = math.isqrt(2 ** 62 // max(1, vectors.shape[1])) // 2
    return np.clip(np.floor(vectors * float(scale)), -most, most).astype(np.int64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` holds finite numbers only and is as long as the longest one."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return kept.where(F.size("embedding") == (kept.agg(F.max(F.size("embedding"))).first()[0] or 0))


def plant_trees(vectors: DataFrame, carried: Sequence[str], parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """One row per batch of ``vectors``: a tree for each part position, and the ``carried`` columns as lists."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = whole_numbers(batch["embedding"].flatten().to_numpy().reshape(len(batch), -1), scale)
                if rows.shape[1] % parts:
                    raise ValueError(f"vectors of {rows.shape[1]} numbers can't be cut into {parts} equal parts")
                trees = pickle.dumps([PointTree(part) for part in np.split(rows, parts, axis=1)], 5)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([trees], pa.binary()),
                     *(pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch[name]) for name in carried)],
                    ["trees", *(f"list_{name}" for name in carried)])

    schema = T.StructType([T.StructField("trees", T.BinaryType()), *(
        T.StructField(f"list_{name}", T.ArrayType(vectors.schema[name].dataType)) for name in carried)])
    return vectors.select(F.col("embedding").cast("array<double>"), *carried).mapInArrow(plant, schema).checkpoint()


def fit_codebooks(trees: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` from ``start``; an entry without points stays."""
    books = start
    for _ in range(rounds):
        totals = np.zeros((*books.shape[:2], 1 + books.shape[2]), object)  # Python's numbers, rounded down exactly
        for r in _round_totals(trees, books).collect():  # a few numbers per entry
            totals[np.unravel_index(r.place, totals.shape)] = r.total
        count, total = totals[:, :, :1], totals[:, :, 1:]
        books = np.where(count > 0, total // np.maximum(count, 1), books).astype(np.int64)
    return books


def _round_totals(trees: DataFrame, books: np.ndarray) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
        for batch in batches:
            for stored in batch["trees"]:
                for part, tree in enumerate(pickle.loads(stored.as_py())):
                    totals[part] += entry_totals(tree, books[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    return trees.select("trees").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(
        F.sum("total").alias("total"))


def encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """One row per vector: its carried columns, ``code`` (a byte per part) and ``error``, its squared distance."""
    lists = [f for f in trees.schema if f.name != "trees"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, stored in enumerate(batch["trees"]):
                found = [nearest_entries(tree, books[part]) for part, tree in enumerate(pickle.loads(stored.as_py()))]
                codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f.name][k].values for f in lists), pa.array([row.tobytes() for row in codes], pa.binary()),
                     pa.array(sum(distance for _, distance in found))],
                    [*(f.name.removeprefix("list_") for f in lists), "code", "error"])

    schema = T.StructType([*(T.StructField(f.name.removeprefix("list_"), f.dataType.elementType) for f in lists),
                           T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return trees.mapInArrow(encoded, schema)


def decode(codes: np.ndarray, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Approximate vectors of the rows of ``codes`` (a number per part)."""
    return (books[np.arange(len(books)), codes].reshape(len(codes), -1) + 0.5) / scale


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, label, embedding), and the codebooks fitted on all of them.

    The first ``entries`` (256 at most) vectors by vec_id start the codebooks; a
    smaller table has fewer entries.  Other columns are ignored, whatever their
    names.  Rows take no part if their vector is null, empty, shorter than the
    longest, or holds null or non-finite numbers.  Null ids sort last, repeated
    rows count each, and an empty table gives an empty result.
    """
    kept = usable_vectors(vectors)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    trees = plant_trees(kept, ["vec_id", "label"], parts)
    if not first:
        return encode(trees, np.zeros((parts, 0, 0), np.int64)), np.zeros((parts, 0, 0), np.int64)
    start = whole_numbers(np.array([r.embedding for r in first], float))
    books = fit_codebooks(trees, start.reshape(len(start), parts, -1).transpose(1, 0, 2), rounds)
    return encode(trees, books), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings with their error, the error of all rows of their label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    groups = F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1)))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("of_label"), "label_error", groups.alias("of_group"))
    own_group = F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_GROUPS)).cast("int")
    return coded.withColumn("group", own_group).join(
        totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("group") == F.col("of_group"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
