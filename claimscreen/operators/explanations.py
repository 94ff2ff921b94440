"""How much each feature raises or lowers a claim's fraud score: exact Shapley values of boosted trees.

A claim reaches a leaf when it meets the splits on the way there.  A tree's
expected value for a known part of the features follows the known splits and
averages over the others by the training rows on either side.  So every leaf adds
a product: a factor of 1 or 0 for each known feature on its path, and a fixed
share for each unknown one.  The Shapley values of such a product depend only on
which of the path's few features the claim meets, so they are tabulated once per
leaf, and explaining a claim takes one lookup per leaf.

The leaves of a model are a small table (at most 32 per tree of depth 5).  They go
to every task, where batches of claims are explained together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from claimscreen.operators.training import filled_features

EXPLANATION_COLUMNS = "claim_id string, feature string, contribution double, rank int, base_value double, probability double"


@dataclass(frozen=True)
class Leaf:
    """A leaf's features with the interval (low, high] that each must lie in, and its Shapley values by pattern.

    Bit ``n`` of a pattern tells whether the claim meets the interval of the leaf's feature ``n``.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    expected: float
    shares: np.ndarray


def shapley_shares(value: float, unknown: list[float]) -> np.ndarray:
    """Shapley values (pattern, feature) of ``value`` times a factor per feature.

    A known feature's factor is 1 if the pattern has its bit, else 0; that of an
    unknown feature is its entry in ``unknown``.
    """
    m = len(unknown)
    met = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    shares = np.zeros((1 << m, m))
    weights = [math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m) for k in range(m)]
    for feature in range(m):
        # Coefficient k sums the products over all choices of k known features among the others.
        products = np.zeros((1 << m, m))
        products[:, 0] = 1
        for other in range(m):
            if other != feature:
                products = unknown[other] * products + met[:, other:other + 1] * np.roll(products, 1, axis=1)
        shares[:, feature] = value * (met[:, feature] - unknown[feature]) * (products @ weights)
    return shares


def tree_leaves(nodes: dict, scale: float) -> list[Leaf]:
    """Leaves of one tree, its values multiplied by ``scale``.

    ``nodes`` maps a node's number to its (prediction, rows, left, right,
    feature, threshold); node 0 is the root, and a leaf has the children -1.
    """
    leaves = []

    def descend(number: int, path: dict[int, tuple[float, float, float]]) -> None:
        prediction, rows, left, right, feature, threshold = nodes[number]
        if left < 0:
            low, high, unknown = zip(*path.values()) if path else ((), (), ())
            value = scale * prediction
            leaves.append(Leaf(np.array(list(path), int), np.array(low), np.array(high), value * math.prod(unknown),
                               shapley_shares(value, list(unknown))))
            return
        low, high, unknown = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((left, (low, min(high, threshold))), (right, (max(low, threshold), high))):
            descend(child, path | {feature: (*bounds, unknown * nodes[child][1] / rows)})

    descend(0, {})
    return leaves


def model_leaves(spark: SparkSession, model: GBTClassificationModel, folder: str) -> list[Leaf]:
    """All leaves of ``model``, on the scale of its log-odds; a copy of the model is saved to ``folder``.

    Only the saved form of a model tells how many training rows reached each node.
    """
    model.write().save(folder)
    trees: dict[int, dict] = {}
    for tree, n in spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect():  # a row per node
        threshold = n.split.leftCategoriesOrThreshold
        trees.setdefault(tree, {})[n.id] = (n.prediction, n.impurityStats[0], n.leftChild, n.rightChild,
                                            n.split.featureIndex, threshold[0] if threshold else None)
    # The classifier's log-odds are twice the weighted sum of its trees.
    return [leaf for tree, weight in enumerate(model.treeWeights) for leaf in tree_leaves(trees[tree], 2 * weight)]


def contributions(leaves: list[Leaf], features: np.ndarray) -> np.ndarray:
    """Shapley values of the rows of ``features``, one column per feature."""
    out = np.zeros(features.shape)
    for leaf in leaves:
        found = features[:, leaf.features]
        met = (found > leaf.low) & (found <= leaf.high)
        out[:, leaf.features] += leaf.shares[met @ (1 << np.arange(len(leaf.features)))]
    return out


def explain_claims(scored: DataFrame, leaves: list[Leaf], names: list[str]) -> DataFrame:
    """One row per claim and feature: its contribution to the log-odds of fraud, largest first.

    ``scored`` has claim_id, features (a value per name, missing ones count as 0)
    and probability.  ``base_value`` is the expected log-odds; with a claim's
    contributions it adds up to the log-odds of its probability.
    """
    base = sum(leaf.expected for leaf in leaves)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = contributions(leaves, np.stack(batch["features"].to_numpy()).astype(float))
                order = np.argsort(-np.abs(values), axis=1, kind="stable")
                yield pd.DataFrame({
                    "claim_id": np.repeat(batch["claim_id"].to_numpy(), len(names)),
                    "feature": np.array(names, object)[order.ravel()],
                    "contribution": np.take_along_axis(values, order, axis=1).ravel(),
                    "rank": np.tile(np.arange(1, len(names) + 1), len(batch)), "base_value": base,
                    "probability": np.repeat(batch["probability"].to_numpy(), len(names))})

    return scored.select("claim_id", filled_features().alias("features"), "probability").mapInPandas(
        explain, EXPLANATION_COLUMNS)
