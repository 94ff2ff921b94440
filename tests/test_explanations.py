"""Shapley values of boosted trees against all subsets of features."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from claimscreen.config import ScreeningConfig
from claimscreen.operators import explanations as X
from claimscreen.operators import training as TR
from claimscreen.plans import modelling as MD
from tests.test_modelling import SMALL_GRID


def expected_value(nodes, row, known, number=0):
    """A tree's value with the features outside ``known`` averaged over the training rows."""
    prediction, rows, left, right, feature, threshold = nodes[number]
    if left < 0:
        return prediction
    if feature in known:
        return expected_value(nodes, row, known, left if row[feature] <= threshold else right)
    return sum(nodes[child][1] / rows * expected_value(nodes, row, known, child) for child in (left, right))


def by_all_subsets(nodes, row):
    n = len(row)
    out = [0.0] * n
    for f in range(n):
        others = [g for g in range(n) if g != f]
        for size in range(n):
            for chosen in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(n - 1 - size) / math.factorial(n)
                out[f] += weight * (expected_value(nodes, row, {*chosen, f}) - expected_value(nodes, row, set(chosen)))
    return out


def test_tree_with_a_repeated_feature():
    # Node: (prediction, rows, left, right, feature, threshold); feature 0 splits twice on one path.
    nodes = {0: (0, 10, 1, 2, 0, 0.0), 1: (0, 4, 3, 4, 1, 5.0), 2: (0, 6, 5, 6, 0, 2.0), 3: (1.0, 1, -1, -1, -1, None),
             4: (-2.0, 3, -1, -1, -1, None), 5: (3.0, 4, -1, -1, -1, None), 6: (0, 2, 7, 8, 2, 1.0),
             7: (5.0, 1, -1, -1, -1, None), 8: (-7.0, 1, -1, -1, -1, None)}
    leaves = X.tree_leaves(nodes, 1.0)
    rows = np.array(list(itertools.product([-1.0, 0.0, 1.0, 2.5], [5.0, 6.0], [1.0, 1.5], [0.0])))
    found = X.contributions(leaves, rows)
    for row, values in zip(rows, found):
        assert np.allclose(values, by_all_subsets(nodes, row)) and values[3] == 0
    assert math.isclose(sum(leaf.expected for leaf in leaves), expected_value(nodes, rows[0], set()))


def test_model_matches_all_subsets(spark, tmp_path):
    # Random points made up for the test.
    r = np.random.default_rng(5)
    x = r.normal(size=(400, 4))
    y = ((x[:, 0] > 0) & (x[:, 1] < 0.5) | (x[:, 2] > 1)).astype(int)
    data = spark.createDataFrame([(f"c{i}", [float(v) for v in a], int(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "claim_id string, features array<double>, label int")
    setting = {"n_estimators": 4, "learning_rate": 0.1, "max_depth": 3, "colsample_bytree": 1.0, "subsample": 0.9, "gamma": 0.0}
    model = TR.fit(TR.to_vectors(data, 2.0), setting)
    leaves = X.model_leaves(spark, model, str(tmp_path / "model"))
    trees = {}
    for tree, n in spark.read.parquet(str(tmp_path / "model" / "data")).collect():
        split = n.split.leftCategoriesOrThreshold
        trees.setdefault(tree, {})[n.id] = (n.prediction, n.impurityStats[0], n.leftChild, n.rightChild,
                                            n.split.featureIndex, split[0] if split else None)
    found = X.contributions(leaves, x[:20])
    for row, values in zip(x[:20], found):
        expected = sum(2 * w * np.array(by_all_subsets(trees[t], row)) for t, w in enumerate(model.treeWeights))
        assert np.allclose(values, expected)


@pytest.fixture(scope="module")
def run(spark, sf001):
    return MD.ScreeningRun(spark, sf001, ScreeningConfig(grid=SMALL_GRID))


def test_contributions_add_up_to_the_probability(run):
    found = run.explanations().toPandas()
    names = run.spec().names
    flagged = run.test_scores().where(f"probability >= {run.threshold().first().threshold!r}").count()
    assert found.claim_id.nunique() == flagged > 0 and len(found) == flagged * len(names)
    assert found.base_value.nunique() == 1
    unused = {r.feature for r in run.importances().where("importance = 0").collect()}
    assert (found[found.feature.isin(unused)].contribution == 0).all()
    for _, claim in found.groupby("claim_id"):
        claim = claim.sort_values("rank")
        total = claim.base_value.iloc[0] + claim.contribution.sum()
        assert abs(1 / (1 + math.exp(-total)) - claim.probability.iloc[0]) < 1e-6
        assert claim["rank"].tolist() == list(range(1, len(names) + 1)) and set(claim.feature) == set(names)
        order = sorted(range(len(names)), key=lambda k: (-abs(claim.contribution.iloc[k]), names.index(claim.feature.iloc[k])))
        assert order == list(range(len(names)))
