"""Scoring texts by context-tree weighting over bytes.

A byte is eight binary decisions.  For each decision and every context of up to
five preceding bytes, the model keeps a Krichevsky-Trofimov estimate of the next
bit from counts over the whole training corpus.  Context-tree weighting mixes the
estimates of all depths: a node's weight is its share of the probability that the
node and the subtree below it give to the training data.

No node is ever dropped.  Spark counts the six-byte sequences of all texts and
groups them by the two bytes before the last one, so that a group holds whole
subtrees.  There every sequence, learnt or only to be scored, gets the mixed
chances of its last byte's bits.  The 65,280 nodes above the subtrees are mixed in
afterwards, and the result is a table with one log probability per sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscreen.llm import textbytes

DEPTH = 5
# Context bytes that the sequences of a group share.
GROUPED = 2
# The byte that ends every text; UTF-8 doesn't use it.  A text's first bytes have it as context.
END = 255
# Sequences that a task weighs at a time, on average.
WEIGHED_TOGETHER = 1 << 18
# Positions of text whose sequences a task sorts at a time.
COUNTED_TOGETHER = 4 << 20
SEQUENCE_BITS = 48
SLOT_BITS = 23
_LEARNT = np.uint64(1 << SEQUENCE_BITS)
_ALL = np.uint64((1 << SEQUENCE_BITS) - 1)
CHANCES = [f"bit_{bit}" for bit in range(8)]


def sequences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each byte of runs of texts with its context, as a number: (first text, last, numbers, text starts).

    The lowest eight bits are the byte, the next eight the byte before it, and so
    on.  Every text is lower-cased and followed by its end.
    """
    for first, last, data, offsets in textbytes.pieces(texts):
        size = np.diff(offsets)
        starts = np.concatenate([[0], np.cumsum(size + DEPTH)]) + DEPTH
        padded = np.full(starts[-1], END, np.uint8)
        padded[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1], size)] = textbytes.LOWER[data]
        number = np.zeros(len(padded), np.uint64)
        for back in range(DEPTH + 1):
            number[back:] |= padded[:len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
        scored = np.arange((size + 1).sum()) + np.repeat(starts[:-1] - np.cumsum(size + 1) + size + 1, size + 1)
        yield first, last, number[scored], np.concatenate([[0], np.cumsum(size + 1)])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learnt, held, size = batch["learnt"].to_numpy(zero_copy_only=False).astype(np.uint64), [], 0
        for first, last, numbers, starts in sequences(batch["text"]):
            held.append(numbers | np.repeat(learnt[first:last], np.diff(starts)) * _LEARNT)
            size += len(numbers)
            if size >= COUNTED_TOGETHER or last == len(batch):
                found, n = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found & _ALL).view(np.int64)), pa.array(n), pa.array(np.where(found >= _LEARNT, n, 0))],
                    ["sequence", "n", "learnt"])
                held, size = [], 0


def count_sequences(texts: DataFrame) -> DataFrame:
    """How often each sequence occurs in all texts (n) and in those with ``learnt`` (learnt)."""
    return (texts.select("text", "learnt").mapInArrow(_counted, "sequence bigint, n bigint, learnt bigint")
            .groupBy("sequence").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log gamma for x of 0.5 and more, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7))


def weigh_nodes(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each node with its subtree, and the weight of the node's own estimate.

    ``below`` is the log probability of the subtrees under the node.
    """
    own = log_estimate(zeros, ones)
    whole = np.logaddexp(own, below) - np.log(2)
    return whole, np.exp(own - np.log(2) - whole)


def mix_in(chance: np.ndarray, same: np.ndarray, total: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Mix a node's estimate into the chances from below it, which are NaN where training has no such context.

    ``same`` counts how often the node saw the bit in question, ``total`` all its bits.
    """
    own = (same + 0.5) / (total + 1)
    return np.where(total > 0, np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance), np.nan)


def weigh(numbers: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of the bits of each sequence's last byte, mixed from the longest context up to ``GROUPED`` bytes.

    Also returns the subtrees' log probabilities at that length: per bit, each at the
    first sequence of its node and zero at the others.
    """
    chances, under = np.full((8, len(numbers)), np.nan), np.zeros((8, len(numbers)))
    for depth in range(DEPTH, GROUPED - 1, -1):
        ending = numbers & np.uint64((1 << 8 * (depth + 1)) - 1)
        order = np.argsort(ending, kind="stable")
        ending, count = ending[order], learnt[order].astype(float)
        for bit in range(8):
            node = ending >> np.uint64(8 - bit)
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            size = np.diff(np.append(first, len(node)))
            one = (ending >> np.uint64(7 - bit)) & np.uint64(1) == 1
            ones, total = np.add.reduceat(count * one, first), np.add.reduceat(count, first)
            if depth == DEPTH:
                whole, weight = log_estimate(total - ones, ones), np.ones(len(first))
            else:
                whole, weight = weigh_nodes(total - ones, ones, np.add.reduceat(under[bit][order], first))
            same = np.where(one, np.repeat(ones, size), np.repeat(total - ones, size))
            chances[bit][order] = mix_in(chances[bit][order], same, np.repeat(total, size), np.repeat(weight, size))
            under[bit] = 0
            under[bit][order[first]] = whole
    return chances, under


def top_nodes(numbers: np.ndarray, bit: int) -> np.ndarray:
    """Number of the node with one byte of context that decides a bit of the last byte."""
    byte = numbers & np.uint64(255)
    return ((numbers & np.uint64(0xFF00)) | byte >> np.uint64(8 - bit) | np.uint64(1 << bit)).astype(np.int64)


def _weigh_group(rows: pd.DataFrame) -> pd.DataFrame:
    numbers, learnt = rows["sequence"].to_numpy().view(np.uint64), rows["learnt"].to_numpy()
    chances, under = weigh(numbers, learnt)
    ones, total, below = np.zeros((3, 1 << 16))
    for bit in range(8):
        node, one = top_nodes(numbers, bit), (numbers >> np.uint64(7 - bit)) & np.uint64(1)
        ones += np.bincount(node, learnt * one, 1 << 16)
        total += np.bincount(node, learnt, 1 << 16)
        below += np.bincount(node, under[bit], 1 << 16)
    held = np.flatnonzero(total)
    # As single floats, chances near one are only exact by what they lack.
    chances = np.where(chances > 0.5, chances - 1, chances)
    scored = pd.DataFrame({"sequence": rows["sequence"], "n": rows["n"], **dict(zip(CHANCES, chances, strict=True))})
    tops = pd.DataFrame({"node": held, "ones": ones[held], "total": total[held], "below": below[held]})
    both = pd.concat([scored, tops], ignore_index=True)
    return both.astype({"sequence": "Int64", "n": "Int64", "node": "Int64"})


class TreeTop:
    """Estimates and weights of the nodes with one byte of context or none."""

    def __init__(self, nodes: pd.DataFrame):
        self.ones, self.total, below = np.zeros((2, 1 << 16)), np.zeros((2, 1 << 16)), np.zeros((2, 1 << 16))
        at = nodes["node"].to_numpy(np.int64)
        self.ones[1, at], self.total[1, at], below[1, at] = nodes[["ones", "total", "below"]].to_numpy(float).T
        self.weight = np.zeros((2, 1 << 16))
        whole, self.weight[1] = weigh_nodes(self.total[1] - self.ones[1], self.ones[1], below[1])
        for row, one in ((self.ones, self.ones[1]), (self.total, self.total[1]), (below, whole)):
            row[0] = np.tile(one.reshape(256, 256).sum(axis=0), 256)
        _, self.weight[0] = weigh_nodes(self.total[0] - self.ones[0], self.ones[0], below[0])

    def logs(self, numbers: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10 probability of each sequence's last byte, from its bits' chances below the top."""
        out = np.zeros(len(numbers))
        for bit in range(8):
            node, chance = top_nodes(numbers, bit), chances[bit]
            one = (numbers >> np.uint64(7 - bit)) & np.uint64(1) == 1
            for depth in (1, 0):
                ones, total = self.ones[depth, node], self.total[depth, node]
                chance = mix_in(chance, np.where(one, ones, total - ones), total, self.weight[depth, node])
            out += np.log10(np.where(np.isnan(chance), 0.5, chance))
        return out


def codes(numbers: np.ndarray) -> np.ndarray:
    """Scrambled numbers of sequences, one to one, so that their highest bits spread evenly."""
    mixed = numbers * np.uint64(0x9E3779B97F4B) & _ALL
    return (mixed ^ mixed >> np.uint64(24)) * np.uint64(0xC2B2AE3D27D5) & _ALL


def score_sequences(texts: DataFrame, folder: str) -> DataFrame:
    """Table of all sequences in ``texts``: code, n and the log10 probability of the last byte in its context.

    Learns from the texts with ``learnt``; without any, all bits are even.  A context
    that training never saw predicts like the longest part of it that it did see.
    Steps are written below ``folder``.
    """
    spark = texts.sparkSession
    count_sequences(texts).write.parquet(f"{folder}/sequences")
    counted = spark.read.parquet(f"{folder}/sequences")
    groups = math.ceil((counted.count() + 1) / WEIGHED_TOGETHER)
    context = F.shiftright("sequence", 8).bitwiseAND(F.lit((1 << 8 * GROUPED) - 1))
    (counted.groupBy(F.pmod(F.xxhash64(context), F.lit(groups)).alias("group"))
     .applyInPandas(_weigh_group, "sequence bigint, n bigint, " + "".join(f"{c} float, " for c in CHANCES)
                    + "node bigint, ones double, total double, below double")
     .write.parquet(f"{folder}/weighed"))
    weighed = spark.read.parquet(f"{folder}/weighed")
    top = TreeTop(weighed.where("node is not null").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("ones", "total", "below")]).toPandas())  # at most 65,280 nodes
    shared = spark.sparkContext.broadcast(top)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["sequence"].to_numpy().view(np.uint64)
            chances = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in CHANCES]).astype(float)
            logs = shared.value.logs(numbers, np.where(chances < 0, chances + 1, chances)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes(numbers).view(np.int64)), batch["n"], pa.array(logs)], ["code", "n", "log"])

    (weighed.where("sequence is not null").select("sequence", "n", *CHANCES)
     .mapInArrow(finish, "code bigint, n bigint, log float").write.parquet(f"{folder}/logs"))
    return spark.read.parquet(f"{folder}/logs")


def frequent_sequences(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and log probabilities of the most frequent sequences, rarest first: at most one per slot."""
    level = F.floor(F.log2("n") * 4)
    room, lowest = 1 << SLOT_BITS, 1 << 10
    for row in scored.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # at most 256 levels
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    found = scored.where(level >= lowest).toArrow()
    order = np.argsort(found["n"].to_numpy(), kind="stable")
    return found["code"].to_numpy()[order], found["log"].to_numpy()[order]


class SequenceTable:
    """Log probabilities of frequent sequences; of two for one slot the more frequent is held."""

    def __init__(self, code: np.ndarray, log: np.ndarray):
        rest = SEQUENCE_BITS - SLOT_BITS
        slot = code >> rest
        self.tags, self.logs = np.full(1 << SLOT_BITS, 1 << rest, np.uint32), np.zeros(1 << SLOT_BITS, np.float32)
        self.tags[slot], self.logs[slot] = code & (1 << rest) - 1, log

    def scores(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of texts: (first text, last, sum of the logs held, codes not held, first such code of each text)."""
        rest = np.uint64(SEQUENCE_BITS - SLOT_BITS)
        for first, last, numbers, starts in sequences(texts):
            code = codes(numbers)
            slot = (code >> rest).astype(np.int64)
            held = self.tags[slot] == (code & (np.uint64(1) << rest) - np.uint64(1)).astype(np.uint32)
            total = np.add.reduceat(np.where(held, self.logs[slot], 0).astype(float), starts[:-1])
            missed = np.flatnonzero(~held)
            yield first, last, total, code[missed].view(np.int64), np.searchsorted(missed, starts)
