"""Score curves over scores that are crowded together."""

from __future__ import annotations

import numpy as np

from claimscreen.operators import metrics as M
from claimscreen.operators.running import with_range


def test_crowded_scores_fill_the_ranges(spark):
    # Made-up scores: nearly all lie below 0.0001, a tenth are tied, and frauds tend to score higher.
    r = np.random.default_rng(4)
    label = (r.random(20_000) < 0.1).astype(int)
    score = np.where(r.random(20_000) < 0.1, 5e-5, (r.random(20_000) + label / 3) * 6e-5)
    score[:5] = 0.9
    scored = spark.createDataFrame([("v", float(p), int(y)) for p, y in zip(score, label)],
                                   "model_version string, probability double, label int").repartition(4)
    order = np.unique(score)
    pos, neg = (np.array(np.histogram(np.searchsorted(order, score[label == y]), np.arange(len(order) + 1))[0], float) for y in (1, 0))
    exact = (pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum())
    assert abs(M.roc_auc(scored).first().roc_auc - exact) < 1e-12
    assert abs(M.roc_auc_binned(scored).first().roc_auc - exact) < 0.005
    sizes = with_range(scored.select("probability").distinct(), "probability").groupBy("_range").count().toPandas()["count"]
    assert len(sizes) > 1000 and sizes.max() < 60
    assert M.roc_auc(scored.limit(0)).count() == 0


def test_ranges_are_in_order(spark):
    values = spark.createDataFrame([(float(v),) for v in [3, 1, 1, 2, 9, -4, 1, 7.5]], "v double")
    found = [(x.v, x.r) for x in with_range(values, "v", "r").orderBy("v").collect()]
    assert all((a[0] < b[0]) == (a[1] < b[1]) for a, b in zip(found, found[1:]))
