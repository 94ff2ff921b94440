"""Nearest fraud-class neighbours in the standardised feature space.

Exact search compares a point only with points that can be near enough.  Points
are dealt into cells by a small tree of splits, and every cell knows its bounding
box.  A first search among the points of its own block gives each point a distance
that its ``k`` nearest can't exceed; then it visits the cells whose boxes come at
least that close, and no others.  Within a block a finer tree leads the search to a
few small leaves in the same way.  Crowded cells are split into blocks, and of
equal points only as many as an answer can list are searched, so no task grows
with the data.  Distances are computed in NumPy, a chunk of queries at a time.

Approximate search, for classes so large that far points would visit many
blocks, searches each point in its own block and the nearest other one only.

Ties in distance go to the smaller claim id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscreen.functions.hashing import seeded_hash
from claimscreen.operators.ranking import lowest


def complete_points(vectors: DataFrame) -> DataFrame:
    """Rows whose feature vector has no null entry."""
    return vectors.where(F.forall("features", lambda x: x.isNotNull()))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances along the last axis, always summed in the same order, so that equal ones tie."""
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def _nearest(q_x: np.ndarray, own: np.ndarray, r_x: np.ndarray, k: int, extra: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the numbers of the ``k`` nearest references and their distances, ties to the smaller number.

    ``own`` has each query's own number among the references, or -1.  Missing answers
    have an infinite distance.

    Squared distances come from one matrix product (||q||^2 + ||r||^2 - 2 q.r)
    to shortlist ``k + extra`` candidates; their distances are then computed
    from differences.  The product's rounding error is bounded by a small
    multiple of the norms, so a row whose shortlist could have cut a tie (a
    reference left out within that bound of its k-th) is compared with all.
    """
    take = min(k + extra, len(r_x))
    itself = np.flatnonzero(own >= 0)
    if take < len(r_x):
        q_sq, r_sq = (q_x * q_x).sum(axis=1), (r_x * r_x).sum(axis=1)
        d2 = q_sq[:, None] + r_sq[None, :] - 2.0 * (q_x @ r_x.T)
        d2[itself, own[itself]] = np.inf
        cand = np.sort(np.argpartition(d2, take - 1, axis=1)[:, :take], axis=1)
    else:
        cand = np.tile(np.arange(len(r_x)), (len(q_x), 1))
    dist = distances(q_x[:, None, :], r_x[cand])
    dist[cand == own[:, None]] = np.inf
    order = np.argsort(dist, axis=1, kind="stable")[:, :k]
    best, best_d = np.take_along_axis(cand, order, axis=1), np.take_along_axis(dist, order, axis=1)
    if take < len(r_x):
        np.put_along_axis(d2, cand, np.inf, axis=1)
        margin = 4e-9 * (q_sq + r_sq.max()) + 1e-12
        for i in np.flatnonzero(d2.min(axis=1) <= best_d[:, -1] ** 2 + margin):
            every = distances(q_x[i], r_x)
            every[own[i] if own[i] >= 0 else slice(0, 0)] = np.inf
            best[i] = np.argsort(every, kind="stable")[:k]
            best_d[i] = every[best[i]]
    return best, best_d


class Cells:
    """A tree of splits, each on one feature, that deals points into cells.

    Splits across a gap come first, such as those between the 0 and 1 of a flag:
    points on different sides are at least that far apart.
    """

    def __init__(self, sample: np.ndarray, least: float):
        self.splits: dict[int, tuple[int, float]] = {}
        self._split(0, sample, least, 50)

    def _split(self, node: int, points: np.ndarray, least: float, depth: int) -> None:
        varied = np.flatnonzero(np.ptp(points, axis=0))
        if len(points) <= least or not depth or not len(varied):
            return
        choices = []
        for feature in varied:
            values = np.sort(points[:, feature])
            size = np.searchsorted(values, np.median(values), side="right")
            if size == len(values):  # as in a flag that most points have
                size = np.searchsorted(values, values[-1])
            gap, spread = values[size] - values[size - 1], values[int(0.9 * len(values))] - values[len(values) // 10]
            balance = size * (len(values) - size)
            choices.append((balance * (min(gap, 2.0) ** 2 + 0.02 * min(spread, 4.0) ** 2), feature, float(values[size - 1])))
        _, feature, cut = max(choices)
        self.splits[node] = feature, cut
        low = points[:, feature] <= cut
        self._split(2 * node + 1, points[low], least, depth - 1)
        self._split(2 * node + 2, points[~low], least, depth - 1)

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of every point."""
        cell = np.zeros(len(points), np.int64)
        for node in sorted(self.splits):
            feature, cut = self.splits[node]
            here = np.flatnonzero(cell == node)
            cell[here] = 2 * node + 1 + (points[here, feature] > cut)
        return cell


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(x: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))


def _gaps(low: np.ndarray, high: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Distance of every point of ``x`` from every box; 0 inside."""
    total = np.zeros((len(x), len(low)))
    for feature in np.flatnonzero((x.min(axis=0) < low.max(axis=0)) | (x.max(axis=0) > high.min(axis=0))):
        value = x[:, feature, None]
        total += np.maximum(0, np.maximum(low[:, feature] - value, value - high[:, feature])) ** 2
    return np.sqrt(total)


def _reached(low: np.ndarray, high: np.ndarray, x: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The boxes that come as near to a point of ``x`` as its ``within``, and for which points they do."""
    # Rounding must not hide a box that is exactly as far as the k-th point.
    within = within * (1 + 1e-9) + 1e-12
    apart = np.maximum(0, np.maximum(low - x.max(axis=0), x.min(axis=0) - high))
    boxes = np.flatnonzero(np.sqrt((apart ** 2).sum(axis=1)) <= within.max())
    if not len(boxes):
        return boxes, np.zeros((len(x), 0), bool)
    close = _gaps(low[boxes], high[boxes], x) <= within[:, None]
    return boxes[close.any(axis=0)], close[:, close.any(axis=0)]


class Block:
    """Points dealt into small leaves, of which a search visits only those that can hold a nearer point."""

    def __init__(self, x: np.ndarray, leaf_rows: int = 96, sample_rows: int = 4096):
        step = -(-len(x) // sample_rows)
        self.x, self.cells = x, Cells(x[::step], max(4, leaf_rows // step))
        leaf = np.unique(self.cells.of(x), return_inverse=True)[1]
        self.leaves = np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf))[:-1])
        self.low, self.high = (np.array([side(x[rows], axis=0) for rows in self.leaves]) for side in (np.min, np.max))

    def groups(self, x: np.ndarray, most: int = 128) -> Iterator[np.ndarray]:
        """The rows of ``x`` in groups that lie close together."""
        order = np.argsort(leaf := self.cells.of(x), kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            yield from (rows[start:start + most] for start in range(0, len(rows), most))

    def bound(self, x: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """A distance that the ``k`` nearest points of a group's rows can't exceed."""
        gap = _gaps(self.low, self.high, x.mean(axis=0)[None])[0]
        near, size = [], 0
        for leaf in np.argsort(gap, kind="stable"):
            near.append(self.leaves[leaf])
            size += len(near[-1])
            if size > 4 * k:
                break
        rows = np.sort(np.concatenate(near))
        at = np.searchsorted(rows, own).clip(max=len(rows) - 1)
        found = _nearest(x, np.where(rows[at] == own, at, -1), self.x[rows], k)[1]
        return found[:, -1] if found.shape[1] == k else np.full(len(x), np.inf)

    def search(self, x: np.ndarray, own: np.ndarray, within: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of a group's ``k`` nearest points that are no farther than ``within``."""
        best, best_d = np.zeros((len(x), k), np.int64), np.full((len(x), k), np.inf)
        leaves, close = _reached(self.low, self.high, x, within)
        # Rows that reach about as many leaves go together, so that one far point doesn't widen the search of all.
        by_reach = np.argsort(close.sum(axis=1), kind="stable")
        for part in np.array_split(by_reach, -(-len(x) // 32)):
            needed = close[part].any(axis=0)
            if needed.any():
                rows = np.sort(np.concatenate([self.leaves[leaf] for leaf in leaves[needed]]))
                at = np.searchsorted(rows, own[part]).clip(max=len(rows) - 1)
                found, far = _nearest(x[part], np.where(rows[at] == own[part], at, -1), self.x[rows], k)
                best[part, :found.shape[1]] = rows[found]
                best_d[part, :found.shape[1]] = np.where(far <= within[part, None], far, np.inf)
        return best, best_d


def _found(names: pa.Array, best: np.ndarray, best_d: np.ndarray) -> pa.Array:
    """Neighbours of each row as a list of (distance, neighbor_id)."""
    real = np.isfinite(best_d)
    ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(best_d[real]), names.take(pa.array(best[real]))], ["distance", "neighbor_id"])
    return pa.ListArray.from_arrays(pa.array(ends), pairs)


VISIT = ["claim_id", "features", "within", "block", "found"]
FOUND = "found array<struct<distance: double, neighbor_id: string>>"


def exact_neighbors(points: DataFrame, k: int = 5, block_rows: int = 16_384, asked: DataFrame | None = None,
                    sample_rows: int = 20_000) -> DataFrame:
    """Exact ``k`` nearest other points of every point (claim_id, features), or of those whose claim_id ``asked`` has."""
    return _neighbors(points, k, block_rows, asked, sample_rows)


def _neighbors(points: DataFrame, k: int, block_rows: int, asked: DataFrame | None = None, sample_rows: int = 20_000,
               probes: int | None = None) -> DataFrame:
    """The search behind both forms; with ``probes``, a point visits only so many blocks.

    The splits come from a sample of ``sample_rows`` points; the boxes, and so the
    result, from all points.  A cell holds at least a few points of the sample, which
    bounds the number of boxes that reach the driver.
    """
    m = points.count()
    if m < k + 1:
        raise ValueError(f"need more than {k} points for {k} neighbours, got {m}")
    order = F.shiftleft(seeded_hash(0, "cells", F.col("claim_id")) - F.lit(2 ** 51), 12)  # from 52 to 64 bits
    sample = lowest(points, order, sample_rows).select("features").toArrow()
    cells = Cells(_rows(sample["features"]), max(8, block_rows * len(sample) / m))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("cell", pa.array(cells.of(_rows(pa.chunked_array([batch["features"]])))))

    wanted = points.select("claim_id", "features", F.lit(True).alias("wanted")) if asked is None else points.select(
        "claim_id", "features").join(asked.select("claim_id", F.lit(True).alias("wanted")).distinct(), "claim_id", "left").withColumn(
        "wanted", F.col("wanted").isNotNull())
    equal = Window.partitionBy("hash", "features").orderBy("claim_id")  # numbers sort much faster than arrays
    first = F.array(*[F.nth_value("claim_id", n + 1).over(equal) for n in range(k)])
    # Of equal points only as many as an answer can list are searched; the others have the first of them as neighbours.
    copies = wanted.withColumn("hash", F.xxhash64("features")).withColumn("copy", F.row_number().over(equal)).withColumn(
        "first", F.when(F.col("copy") > k + 1, first))
    placed = copies.where((F.col("copy") <= k + 1) | F.col("wanted")).select("claim_id", "features", "wanted", "first").mapInArrow(
        place, "claim_id string, features array<double>, wanted boolean, first array<string>, cell bigint").checkpoint()
    refs = placed.where(F.col("first").isNull())
    sides = [side(F.col("features")[n]) for side in (F.min, F.max) for n in range(len(sample["features"][0]))]
    found = sorted(refs.groupBy("cell").agg(F.count(F.lit(1)), *sides).collect())  # a row per cell
    low, high = np.split(np.array([row[2:] for row in found], dtype=float), 2, axis=1)
    # A cell has its points in one block, or in several that all have its box.
    parts = np.array([max(1, round(row[1] / block_rows)) for row in found])
    start = np.cumsum(parts) - parts
    blocks = points.sparkSession.createDataFrame(
        [(row[0], int(s), int(n)) for row, s, n in zip(found, start, parts, strict=True)], "cell bigint, start bigint, parts bigint")
    in_blocks = refs.join(F.broadcast(blocks), "cell").select(
        "claim_id", "features", "wanted", (F.col("start") + F.crc32("claim_id") % F.col("parts")).alias("block"))

    def at_home(table: pa.Table) -> pa.Table:
        """The neighbours that each point has in its own block, and the other blocks that can hold nearer ones."""
        table = table.sort_by("claim_id")
        x, names, own = _rows(table["features"]), table["claim_id"].combine_chunks(), table["block"][0].as_py()
        asking, here, out = np.flatnonzero(table["wanted"].to_numpy()), Block(x), []
        for group in here.groups(x[asking]):
            rows = asking[group]
            best, far = here.search(x[rows], rows, here.bound(x[rows], rows, k), k)
            boxes, close = _reached(low, high, x[rows], far[:, -1])
            if probes is not None:
                order = np.where(close, _gaps(low[boxes], high[boxes], x[rows]), np.inf).argsort(axis=1, kind="stable")
                close &= (order.argsort(axis=1) < probes) | np.isinf(far[:, -1:])
            query, box = np.nonzero(close)
            query, box = (np.repeat(n, parts[boxes[box]]) for n in (query, boxes[box]))
            first_of_box = np.flatnonzero(np.diff(query * len(low) + box, prepend=-1))
            block = start[box] + np.arange(len(box)) - np.repeat(first_of_box, np.diff(first_of_box, append=len(box)))
            query, block = query[block != own], block[block != own]
            out.append(pa.table([names.take(pa.array(rows)), pa.nulls(len(rows), pa.list_(pa.float64())), pa.array(far[:, -1]),
                                 pa.array(np.full(len(rows), own)), _found(names, best, far)], VISIT))
            out.append(pa.table([names.take(pa.array(rows[query])), _lists(x[rows[query]]), pa.array(far[query, -1]),
                                 pa.array(block), pa.nulls(len(query), out[-1]["found"].type)], VISIT))
        return pa.concat_tables(out) if out else table.slice(0, 0).select(["claim_id", "features"]).append_column(
            "within", pa.array([], pa.float64())).append_column("block", pa.array([], pa.int64())).append_column(
            "found", _found(names, np.zeros((0, k), np.int64), np.zeros((0, k))))

    def elsewhere(visits: pa.Table, table: pa.Table) -> pa.Table:
        """The neighbours of visiting points in this block, besides those found at home."""
        known = pc.is_valid(visits["found"])
        out, visits = [visits.filter(known).select(["claim_id", "found"])], visits.filter(pc.invert(known))
        if len(visits) and len(table):
            table = table.sort_by("claim_id")
            names, here, x = table["claim_id"].combine_chunks(), Block(_rows(table["features"])), _rows(visits["features"])
            within, asking = visits["within"].to_numpy(), visits["claim_id"].combine_chunks()
            for rows in here.groups(x):
                found = _found(names, *here.search(x[rows], np.full(len(rows), -1), within[rows], k))
                out.append(pa.table([asking.take(pa.array(rows)), found], ["claim_id", "found"]))
        return pa.concat_tables(out)

    visits = in_blocks.groupBy("block").applyInArrow(
        at_home, f"claim_id string, features array<double>, within double, block bigint, {FOUND}")
    nearest = visits.groupBy("block").cogroup(in_blocks.select("claim_id", "features", "block").groupBy("block")).applyInArrow(
        elsewhere, f"claim_id string, {FOUND}").where(F.size("found") > 0)
    of_copies = placed.where(F.col("first").isNotNull()).select(
        "claim_id", F.transform("first", lambda name: F.struct(F.lit(0.0).alias("distance"), name.alias("neighbor_id"))).alias("found"))
    merged = nearest.unionByName(of_copies).groupBy("claim_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    # In the order of the claims, so that models fitted on rows made from the answers don't depend on how blocks were dealt.
    return merged.sortWithinPartitions("claim_id").select("claim_id", F.posexplode("found").alias("rank", "pair")).select(
        "claim_id", (F.col("rank") + 1).cast("int").alias("rank"), "pair.neighbor_id", "pair.distance")


def approx_neighbors(points: DataFrame, k: int = 5, block_rows: int = 16_384, probes: int = 2) -> DataFrame:
    """Approximate ``k`` nearest other points: each point is searched in its own block and the nearest others, ``probes`` in all.

    Reported distances are exact.  A point that finds fewer than ``k`` others in its own block visits every block.
    """
    return _neighbors(points, k, block_rows, probes=probes)
