"""Boosted trees that fit inside one task, for searching over many settings.

A grid search fits hundreds of small models.  Fitted as distributed jobs, each
tree costs several rounds of scheduling; fitted whole in a task, all models
run side by side.  The trees grow by the rules of MLlib's ``GBTClassifier``
(logistic loss, variance gain over 32 bins, features drawn per node, rows
drawn per tree), so the scores describe the model that is refit with it.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Sequence

import numpy as np

BINS = 32


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Cuts between at most ``BINS`` bins of about equally many values, each halfway between two values."""
    distinct, counts = np.unique(values, return_counts=True)
    last = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        share = len(values) * np.arange(1, BINS) / BINS
        last = np.unique(np.minimum(np.searchsorted(np.cumsum(counts), share), len(distinct) - 2))
    return (distinct[last] + distinct[last + 1]) / 2


def binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of every value, one column per feature."""
    columns = [np.searchsorted(e, column) for e, column in zip(edges, features.T, strict=True)]
    return np.array(columns, np.uint8).reshape(len(columns), -1).T  # a feature's bins lie side by side in memory


class Histograms:
    """Sums over the rows of every node by feature and bin.

    Up to eight flags share a column of codes, one bit each, and other features go in pairs, so that all of them cost one pass
    over the rows.
    """

    def __init__(self, bins: np.ndarray):
        flag = bins.max(axis=0, initial=0) <= 1
        self.width, self.alone, flags = bins.shape[1], np.flatnonzero(~flag), np.flatnonzero(flag)
        self.shared = [flags[start:start + 8] for start in range(0, len(flags), 8)]
        packs = [bins[:, some] @ (1 << np.arange(len(some))).astype(np.uint8) for some in self.shared]
        self.codes = np.array([*bins[:, self.alone].T, *packs], np.uint8).reshape(-1, len(bins))

    def sums(self, codes: np.ndarray, node: np.ndarray, nodes: int, values: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each of ``values``, its sums up to each bin, as (node, feature, bin); ``codes`` are those of the rows."""
        out = [np.zeros((nodes, self.width, BINS)) for _ in values]

        def totals(column: np.ndarray, size: int) -> list[np.ndarray]:
            place = node * np.int64(size)
            place += column
            return [np.bincount(place, value, nodes * size).reshape(nodes, size) for value in values]

        for first in range(0, len(self.alone), 2):
            pair = self.alone[first:first + 2]
            column = codes[first] if len(pair) == 1 else codes[first] * np.uint16(BINS) + codes[first + 1]
            for found, into in zip(totals(column, BINS ** len(pair)), out, strict=True):
                found = found.reshape(nodes, -1, BINS)
                into[:, pair[-1]] = found.sum(axis=1).cumsum(axis=1)
                if len(pair) == 2:
                    into[:, pair[0]] = found.sum(axis=2).cumsum(axis=1)
        for features, column in zip(self.shared, codes[len(self.alone):], strict=True):
            size = 1 << len(features)
            unset = (np.arange(size)[:, None] >> np.arange(len(features)) & 1) == 0
            for found, into in zip(totals(column, size), out, strict=True):
                into[:, features] = found.sum(axis=1)[:, None, None]
                into[:, features, 0] = found @ unset
        return out

    def of_children(self, node: np.ndarray, parents: list[np.ndarray], values: Sequence[np.ndarray], drawn: np.ndarray) -> list[np.ndarray]:
        """``sums`` of the ``drawn`` rows one level below ``parents``: only the smaller child of a node is summed, the other has the rest."""
        count = len(parents[0])
        smaller = np.bincount(node, minlength=2 * count).reshape(count, 2).argmin(axis=1)
        rows = np.flatnonzero((np.arange(2 * count) % 2 == smaller.repeat(2))[node] & drawn)
        found = self.sums(self.codes[:, rows], node[rows] >> 1, count, [value[rows] for value in values])
        left = (smaller == 0)[:, None, None]
        return [np.stack([np.where(left, part, whole - part), np.where(left, whole - part, part)], axis=1).reshape(2 * count, *part.shape[1:])
                for part, whole in zip(found, parents, strict=True)]


def below(bins: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node of every row one level down."""
    above = np.zeros(len(node), bool)
    for n, (column, most) in enumerate(zip(feature.tolist(), cut.tolist(), strict=True)):  # plain numbers: the columns keep their small type
        if most < BINS:
            above |= (node == n) & (bins[:, column] > most)
    return 2 * node + above


class Tree:
    """A regression tree over binned features, as one array of splits per level and the values of its leaves.

    It learns from the ``drawn`` rows.  ``least_gain`` becomes the smallest gain of its splits: any lower bound up to it
    gives the same tree.  ``leaf`` has the leaf of every row, drawn or not.
    """

    def __init__(self, bins: np.ndarray, histograms: Histograms, drawn: np.ndarray, target: np.ndarray, weight: np.ndarray,
                 depth: int, share: float, least_gain: float, rng: np.random.Generator):
        rows, width = bins.shape
        chosen = int(np.ceil(share * width))
        self.kind = np.min_scalar_type((1 << depth) - 1)
        node, going, sums = np.zeros(rows, self.kind), np.ones(1, bool), []
        self.levels, self.least_gain = [], np.inf
        values = weight * drawn, weight * drawn * target
        for level in range(depth):
            nodes = 1 << level
            sums = histograms.of_children(node, sums, values, drawn) if level else histograms.sums(histograms.codes, node, 1, values)
            total, moment = sums
            all_weight, all_moment = total[:, :, -1:], moment[:, :, -1:]
            rest = all_weight - total
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = (moment ** 2 / total + (all_moment - moment) ** 2 / rest - all_moment ** 2 / all_weight) / all_weight
            usable = rng.random((nodes, width)).argsort(axis=1) < chosen
            # Sums of weights differ in their last bits, so an empty side shows as nearly nothing.
            gain[~((total > 1e-6) & (rest > 1e-6) & usable[:, :, None])] = -np.inf
            most = gain.reshape(nodes, -1).max(axis=1)
            # Of cuts with the same gain, such as those around an empty bin, the first is taken, whatever the rounding of their sums.
            best = (gain.reshape(nodes, -1) >= (most - 1e-9 * np.abs(most))[:, None]).argmax(axis=1)
            going = going & (most > 1e-12) & (most >= least_gain)
            self.least_gain = min(self.least_gain, most[going].min(initial=np.inf))
            feature, cut = np.where(going, best // BINS, 0), np.where(going, best % BINS, BINS)
            self.levels.append((feature, cut))
            node = below(bins, node, feature, cut)
            going = np.repeat(going, 2)
        total, moment = (np.bincount(node, v, 1 << depth) for v in values)
        self.leaf, self.values = node, np.divide(moment, total, out=np.zeros(1 << depth), where=total > 0)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), self.kind)
        for feature, cut in self.levels:
            node = below(bins, node, feature, cut)
        return self.values[node]


def fit_trees(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, setting: dict, count: int, seed: int) -> list[Tree]:
    """Trees of one model, their leaves already scaled by the learning rate.

    The first trees of a long fit are those of a shorter one, so one fit serves all counts.
    """
    (_, trees), = fit_gammas(bins, label, weight, setting, [setting["gamma"]], count, seed)
    return trees


def fit_gammas(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, setting: dict, gammas: Iterable[float], count: int,
               seed: int) -> list[tuple[list[float], list[Tree]]]:
    """The trees of ``setting`` with each of ``gammas``; those that never decide about a split differently share a model.

    Models that part have their trees up to there in common, which are grown once.
    """
    sign, histograms, rows_there = 2.0 * label - 1, Histograms(bins), max(1, len(bins))
    models, waiting = [], [(sorted(gammas), [], np.zeros(len(bins)), np.random.default_rng(seed))]
    while waiting:
        alike, trees, margin, rng = waiting.pop()
        while len(trees) < count:
            before = copy.deepcopy(rng)
            target = 4 * sign / (1 + np.exp(2 * sign * margin)) if trees else sign
            tree = Tree(bins, histograms, rng.random(len(bins)) < setting["subsample"], target, weight, setting["max_depth"],
                        setting["colsample_bytree"], alike[0] / rows_there, rng)
            stricter = [gamma for gamma in alike[1:] if gamma / rows_there > tree.least_gain]
            if stricter:
                waiting.append((stricter, trees[:], margin.copy(), before))
                alike = alike[:-len(stricter)]
            tree.values *= setting["learning_rate"] if trees else 1.0
            margin += tree.values[tree.leaf]
            del tree.leaf  # a model holds no rows
            trees.append(tree)
        models.append((alike, trees))
    return models


def outcomes(trees: list[Tree], bins: np.ndarray, label: np.ndarray, counts: Iterable[int]) -> dict[int, tuple[int, int, int]]:
    """Frauds found, rows flagged and frauds there are, by each number of trees in ``counts``."""
    margin, found = np.zeros(len(bins)), {}
    for number, tree in enumerate(trees, 1):
        margin += tree.predict(bins)
        if number in counts:
            flagged = margin > 0
            found[number] = (np.count_nonzero(flagged & (label == 1)), np.count_nonzero(flagged), np.count_nonzero(label == 1))
    return found
