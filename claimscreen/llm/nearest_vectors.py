"""Nearest vectors by cosine, searched in vantage-point trees.

The vectors are dealt into shards of a few thousand, and every shard gets a tree:
a node picks a vantage vector and halves its vectors by their distance to it.
A search goes down the half that the query lies in first.  By the triangle
inequality the other half holds nothing nearer than the query's distance to the
dividing shell, so it is skipped when the k-th best vector found is at most that
far away.  ``relaxation`` multiplies the distance to the shell: 1 gives exact
search, larger values skip more and miss some neighbours.

Unit vectors are used throughout, where the straight distance and the cosine
order vectors alike.  All queries of a task go through a tree together, so the
distances come out of matrix products.

Queries meet shards in a grid: a task has a few shards and a block of queries,
and the best vectors found in one shard prune the search of the next.  Of equal
vectors only as many as an answer can list are kept, so a vector that fills a
third of the table fills no shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscreen.sources.tables import read_table

SHARD_VECTORS = 4096
SHARDS_PER_TASK = 8
QUERIES_PER_TASK = 32_768
LEAF_VECTORS = 256
# Queries that go through a tree together.
SEARCH_ROWS = 2048
# Finds nearly all neighbours even where vectors have no clusters; there, larger values lose many.
RELAXATION = 4.0


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """Packed vectors of doubles as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def first_of_equals(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows left when each distinct vector keeps its ``most`` smallest distinct ids."""
    group = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    new_group = np.append(True, group[1:] != group[:-1])
    new = new_group | np.append(True, ids[1:] != ids[:-1])
    place = np.cumsum(new)
    rank = place - np.maximum.accumulate(np.where(new_group, place, 0))
    return order[new & (rank < most)]


class VantageTree:
    """Unit vectors in the order of a balanced tree, whose node ``n`` has the children 2n + 1 and 2n + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        self.depth = max(0, math.ceil(math.log2(len(ids) / LEAF_VECTORS)))
        nodes = (1 << self.depth) - 1
        self.vantage = np.zeros((nodes, vectors.shape[1]))
        self.inner, self.outer = np.zeros(nodes), np.zeros(nodes)
        self._split(0, 0, len(ids))

    def _split(self, node: int, low: int, high: int) -> None:
        if node >= len(self.vantage):
            return
        self.vantage[node] = self.unit[low]
        distance = chord(self.unit[low:high] @ self.vantage[node])
        middle = (high - low + 1) // 2
        order = np.argpartition(distance, middle - 1)
        self.inner[node], self.outer[node] = distance[order[middle - 1]], distance[order[middle:]].min()
        for array in (self.ids, self.vectors, self.unit):
            array[low:high] = array[low:high][order]
        self._split(2 * node + 1, low, low + middle)
        self._split(2 * node + 2, low + middle, high)


def chord(cosine: np.ndarray) -> np.ndarray:
    """Straight distance of unit vectors with these cosines."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class Search:
    """The best vectors found so far for a set of queries, improved tree by tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, relaxation: float):
        self.ids, self.vectors, self.k, self.relaxation = ids, vectors, k, relaxation
        self.unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        # Rounding can order equal vectors either way, so more are kept than an answer lists.
        kept = 2 * k
        self.cosine = np.full((len(ids), kept), -np.inf)
        self.found = np.zeros((len(ids), kept), np.int64)
        self.score = np.full((len(ids), kept), -np.inf)

    def visit(self, tree: VantageTree, queries: np.ndarray, node: int = 0, low: int = 0, high: int | None = None) -> None:
        high = len(tree.ids) if high is None else high
        if not len(queries):
            return
        if node >= len(tree.vantage):
            self._compare(tree, queries, low, high)
            return
        middle = low + (high - low + 1) // 2
        inside, outside = (2 * node + 1, low, middle), (2 * node + 2, middle, high)
        distance = chord(self.unit[queries] @ tree.vantage[node])
        within = distance <= (tree.inner[node] + tree.outer[node]) / 2
        self.visit(tree, queries[within], *inside)
        self.visit(tree, queries[~within], *outside)
        gap = np.where(within, tree.outer[node] - distance, distance - tree.inner[node])
        # Distances are rounded, so a half is only skipped when it is farther by more than that.
        reached = gap * self.relaxation <= chord(self.cosine[queries, self.k - 1]) + 1e-7
        self.visit(tree, queries[within & reached], *outside)
        self.visit(tree, queries[~within & reached], *inside)

    def _compare(self, tree: VantageTree, queries: np.ndarray, low: int, high: int) -> None:
        cosine = self.unit[queries] @ tree.unit[low:high].T
        cosine[self.ids[queries][:, None] == tree.ids[low:high]] = -np.inf
        kept = self.cosine.shape[1]
        better = np.flatnonzero((cosine > self.cosine[queries, -1:]).any(axis=1))
        queries, cosine = queries[better], cosine[better]
        near = np.argpartition(-cosine, min(kept, high - low) - 1, axis=1)[:, :kept]
        value = np.take_along_axis(cosine, near, axis=1)
        score = exact_cosine(self.vectors[queries][:, None], tree.vectors[low + near])
        every = [np.concatenate(pair, axis=1) for pair in (
            (self.cosine[queries], value), (self.found[queries], tree.ids[low + near]),
            (self.score[queries], np.where(value == -np.inf, -np.inf, score)))]
        best = np.argsort(-every[0], axis=1, kind="stable")[:, :kept]
        self.cosine[queries], self.found[queries], self.score[queries] = (
            np.take_along_axis(array, best, axis=1) for array in every)

    def answers(self) -> pa.RecordBatch:
        """Up to ``k`` found vectors of every query, ties to the smaller id."""
        order = np.lexsort((self.found, -self.score), axis=1)[:, :self.k]
        score, found = (np.take_along_axis(array, order, axis=1).ravel() for array in (self.score, self.found))
        real = score > -np.inf
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, order.shape[1])[real]), pa.array(found[real]), pa.array(score[real])],
            ["query_id", "vec_id", "score"])


def exact_cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines summed the same way wherever two vectors meet, so that equal vectors tie."""
    return (a * b).sum(axis=-1) / (np.sqrt((a * a).sum(axis=-1)) * np.sqrt((b * b).sum(axis=-1)))


def _usable(table: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that isn't zero."""
    vector = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform(vector, F.abs))  # NaN counts as the largest number
    return table.select(F.col("vec_id").cast("bigint"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & (largest > 0)
        & (largest < float("inf")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, by largest cosine.

    Both tables need vec_id (whole numbers) and embedding (an array of numbers);
    other columns are ignored, whatever their names.  Returns query_id, rank (from
    1), vec_id and score, the cosine of the original vectors in double precision;
    ties go to the smaller vec_id.  A row never finds its own id.

    Rows whose id or vector is null take no part, nor do vectors that are zero,
    hold null or non-finite numbers, or are shorter than the longest of
    ``vectors``.  Repeated rows count once.  An id that repeats with different
    vectors is searched and found by each of them, but listed once per query.
    Empty tables give an empty result.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    asked = queries.count()
    width = size.width or 1
    shards = max(1, math.ceil(size.rows / SHARD_VECTORS))
    columns, blocks = math.ceil(shards / SHARDS_PER_TASK), max(1, math.ceil(asked / QUERIES_PER_TASK))

    def packed(most: int | None):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch["embedding"]
                batch = batch.filter(pa.array(np.asarray(lists.value_lengths()) == width))
                if not len(batch):
                    continue
                ids = batch["vec_id"].to_numpy()
                rows = batch["embedding"].flatten().to_numpy().reshape(-1, width)
                # A power of two changes no cosine and keeps squares finite; adding 0 turns -0 into 0, as equal
                # vectors need equal bytes.
                rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None]) + 0.0
                if most:
                    kept = first_of_equals(ids, rows, most)
                    ids, rows = ids[kept], rows[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([row.tobytes() for row in rows], pa.binary())], ["vec_id", "vector"])
        return pack

    dealt = vectors.mapInArrow(packed(k + 1), "vec_id bigint, vector binary").withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def arrange(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, found = rows["vec_id"].to_numpy(), rows_of(rows["vector"], width)
        kept = first_of_equals(ids, found, k + 1)
        tree = VantageTree(ids[kept], found[kept])
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "ids": [tree.ids.tobytes()],
                         "vectors": [tree.vectors.tobytes()], "vantage": [tree.vantage.tobytes()],
                         "shells": [np.stack([tree.inner, tree.outer]).tobytes()]})

    trees = dealt.groupBy("shard").applyInArrow(
        arrange, "shard int, ids binary, vectors binary, vantage binary, shells binary")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_column = F.explode(F.sequence(F.lit(0), F.lit(max(0, columns - 1))))
    grid_trees = trees.select("*", F.pmod("shard", F.lit(max(1, columns))).alias("column"), every_block.alias("block"))
    grid_queries = queries.mapInArrow(packed(None), "vec_id bigint, vector binary").select(
        "vec_id", "vector", every_column.alias("column"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = [pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())],
                                          ["query_id", "vec_id", "score"])]
        asked = asked.combine_chunks()
        shelves = [unpacked(row, width) for row in found.sort_by("shard").to_pylist()]
        for start in range(0, len(asked) if shelves else 0, SEARCH_ROWS):
            part = asked.slice(start, SEARCH_ROWS)
            state = Search(part["vec_id"].to_numpy(), rows_of(part["vector"], width), k, relaxation)
            for tree in shelves:
                state.visit(tree, np.arange(len(part)))
            out.append(state.answers())
        return pa.Table.from_batches(out)

    partial = grid_trees.groupBy("column", "block").cogroup(grid_queries.groupBy("column", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))


def unpacked(row: dict, width: int) -> VantageTree:
    """A tree from its stored arrays."""
    tree = VantageTree.__new__(VantageTree)
    tree.ids = np.frombuffer(row["ids"], np.int64)
    tree.vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
    tree.unit = tree.vectors / np.linalg.norm(tree.vectors, axis=1)[:, None]
    tree.vantage = np.frombuffer(row["vantage"], np.float64).reshape(-1, width)
    tree.inner, tree.outer = np.frombuffer(row["shells"], np.float64).reshape(2, -1)
    return tree


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, found in a relaxed search."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), relaxation=RELAXATION)
