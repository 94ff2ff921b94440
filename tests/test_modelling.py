"""Model-side operators: encoding, split, folds, neighbours, SMOTE and training."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscreen.config import ScreeningConfig
from claimscreen.operators import encoding as E
from claimscreen.operators import boosting
from claimscreen.operators import neighbors as N
from claimscreen.operators import sampling as S
from claimscreen.operators import training as TR
from claimscreen.operators.ranking import lowest
from claimscreen.operators.smote import synthetic_count
from claimscreen.plans import modelling as MD

SMALL_GRID = {"n_estimators": [5], "learning_rate": [0.1], "max_depth": [2, 3], "colsample_bytree": [0.9],
              "subsample": [0.9], "gamma": [0.0]}


@pytest.fixture(scope="module")
def run(spark, sf001):
    return MD.ScreeningRun(spark, sf001, ScreeningConfig(grid=SMALL_GRID))


def test_encoding_hand_cases(spark):
    # Rows made up for the test.
    df = spark.createDataFrame([("1", "a", 1.0), ("2", "b", 2.0), ("3", "c", 3.0), ("4", None, None)],
                               "claim_id string, k string, x double").withColumn("is_fraud", F.lit(0))
    spec = E.fit_feature_spec(df, numeric=["x"], categorical=["k"])
    assert spec.names == ["x", "k_b", "k_c"]
    rows = {r.claim_id: r.features for r in E.feature_vectors(df, spec).collect()}
    assert rows["1"][0] == pytest.approx(-1.224745, abs=1e-6) and rows["2"][0] == pytest.approx(0.0)
    assert rows["3"][0] == pytest.approx(1.224745, abs=1e-6) and rows["4"][0] is None
    assert [rows[c][1:] for c in "1234"] == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    const = spark.createDataFrame([("1", "a", 7.0), ("2", "a", 7.0)], "claim_id string, k string, x double")
    spec2 = E.fit_feature_spec(const, numeric=["x"], categorical=["k"])
    assert spec2.names == ["x"]
    assert [r.features for r in E.feature_vectors(const.withColumn("is_fraud", F.lit(0)), spec2).collect()] == [[0.0], [0.0]]


def test_quotas_follow_largest_remainder():
    assert S.test_quotas({0: 47601, 1: 12399}, 0.3) == {0: 14280, 1: 3720}
    q = S.test_quotas({0: 5, 1: 5}, 0.3)
    assert sum(q.values()) == 3 and q[1] == 2


def test_split_exact_disjoint_and_stable(spark, run):
    split = run.split()
    counts = {r.is_fraud: r["count"] for r in run.inputs().groupBy("is_fraud").count().collect()}
    quotas = S.test_quotas(counts, 0.3)
    got = {(r.split, r.is_fraud): r["count"] for r in split.groupBy("split", "is_fraud").count().collect()}
    for c, q in quotas.items():
        assert got[("test", c)] == q and got[("train", c)] == counts[c] - q
    assert split.select("claim_id").distinct().count() == sum(counts.values())
    again = S.stratified_split(run.inputs().select("claim_id", "is_fraud").repartition(3), "is_fraud", 0.3, 42)
    assert again.join(split, ["claim_id", "is_fraud", "split"]).count() == split.count()


def test_training_rows_are_told_without_a_join(run):
    split = {r.claim_id: r.split for r in run.split().collect()}
    for part, rows in (("train", run.train_vectors()), ("test", run.test_vectors())):
        assert sorted(r.claim_id for r in rows.select("claim_id").collect()) == sorted(c for c, s in split.items() if s == part)
        assert "Join" not in rows._jdf.queryExecution().toString()


def test_folds_balanced(run):
    folds = run.folds()
    sizes = {}
    for r in folds.groupBy("is_fraud", "fold").count().collect():
        sizes.setdefault(r.is_fraud, []).append(r["count"])
    for per_class in sizes.values():
        assert len(per_class) == 3 and max(per_class) - min(per_class) <= 1
    test_ids = run.split().where("split = 'test'").select("claim_id")
    assert folds.join(test_ids, "claim_id").count() == 0


def test_matrix_and_vectors_agree(run):
    spec = run.spec()
    vec = run.vectors()
    mat = run.matrix()
    assert mat.count() == vec.count() * len(spec.names)
    stats = mat.where(F.col("position") < len(spec.numeric)).groupBy("position").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    for r in stats:
        assert abs(r.m) < 1e-9 and (abs(r.s - 1) < 1e-9 or r.s == 0)
    one = vec.first()
    back = [r.value for r in mat.where(F.col("claim_id") == one.claim_id).orderBy("position").collect()]
    assert back == list(one.features)


def test_vectors_are_returned_without_a_stored_copy(spark, tmp_path, sf001):
    spark.read.parquet(f"{sf001}/claims.parquet").limit(300).write.parquet(f"{tmp_path}/claims.parquet")
    found = MD.feature_vectors(spark, str(tmp_path))
    assert MD.model_feature_matrix(spark, str(tmp_path)).where("position = 0").count() == found.count() > 0
    run = MD.ScreeningRun(spark, str(tmp_path))
    assert run.ws.committed("feature_vectors") is None
    assert run.vectors().exceptAll(found).count() == 0


def _brute(points):
    ids = [p[0] for p in points]
    x = np.array([p[1] for p in points], dtype=float)
    out = {}
    for i, cid in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], ids[j]) for j in range(len(ids)) if j != i)
        out[cid] = [n for _, n in order[:5]]
    return out


def test_exact_neighbors_match_brute_force(spark, run):
    pts = N.complete_points(run.vectors().where("label = 1")).limit(300)
    pts = spark.createDataFrame(pts.collect(), pts.schema)
    got = N.exact_neighbors(pts, 5, block_rows=64)
    expect = _brute([(r.claim_id, r.features) for r in pts.collect()])
    mine = {}
    for r in got.orderBy("claim_id", "rank").collect():
        mine.setdefault(r.claim_id, []).append(r.neighbor_id)
    assert mine == expect


def test_approx_neighbors_recall(run):
    pts = N.complete_points(run.vectors().where("label = 1"))
    exact = N.exact_neighbors(pts, 5)
    approx = N.approx_neighbors(pts, 5)
    assert approx.groupBy("claim_id").count().where("count <> 5").count() == 0
    assert approx.join(exact, ["claim_id", "neighbor_id"]).count() / exact.count() >= 0.9


def test_smote_rows_between_parents(spark, run):
    out = run.resampled()
    train = run.train_vectors()
    c = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    s = synthetic_count(c.get(0, 0), c.get(1, 0), 0.7)
    assert out.where("synthetic").count() == s
    assert out.where("not synthetic").count() == train.count()
    feats = {r.claim_id: r.features for r in train.collect()}
    for r in out.where("synthetic").limit(200).collect():
        x, z = feats[r.base_id], feats[r.neighbor_id]
        for a, b, v in zip(x, z, r.features):
            assert min(a, b) - 1e-9 <= v <= max(a, b) + 1e-9
    test_ids = {r.claim_id for r in run.test_vectors().select("claim_id").collect()}
    assert not test_ids & {r.row_id for r in out.select("row_id").collect()}
    assert synthetic_count(10, 7, 0.7) == 0 and synthetic_count(33321, 8679, 0.7) == 14645


def test_small_grid_tuning_and_scores(spark, run):
    res = run.tuning()
    assert res.count() == 2 and res.where("is_best").count() == 1
    assert all(0 <= r.mean_cv_f1 <= 1 for r in res.collect())
    scores = run.test_scores()
    assert scores.count() == run.test_vectors().count()
    assert scores.where("probability < 0 or probability > 1").count() == 0
    imp = run.importances().collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    assert len({r.feature for r in imp}) == len(run.spec().names)
    metrics = {r.metric: r.value for r in MD.heldout_metrics(scores).collect()}
    assert all(0 <= v <= 1 for v in metrics.values())
    top = TR.top_features(run.importances(), 20).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_planted_signal_is_learned(spark):
    # Random points made up for the test; the label is the sign of the first feature.
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 3))
    rows = [(f"c{i}", [float(v) for v in x[i]], int(x[i, 0] > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "claim_id string, features array<double>, label int")
    vec = TR.to_vectors(df, 1.0)
    model = TR.fit(vec, {"n_estimators": 10, "learning_rate": 0.1, "max_depth": 3, "colsample_bytree": 1.0,
                         "subsample": 1.0, "gamma": 0.0})
    assert TR.fold_f1(TR.score(model, vec)) > 0.95
    imp = model.featureImportances.toArray()
    assert imp[0] == max(imp)


def test_search_scores_like_the_model_that_is_refit(spark):
    # Random points made up for the test: an uneven class with a noisy border.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=4000) / 2 > 1).astype(int)
    df = spark.createDataFrame([([float(v) for v in a], int(b), i % 2) for i, (a, b) in enumerate(zip(x, y))],
                               "features array<double>, label int, part int").repartition(1).persist()
    fit, held = df.where("part = 0"), df.where("part = 1")
    settings = [{"n_estimators": n, "learning_rate": 0.1, "max_depth": 3, "colsample_bytree": 0.9, "subsample": 0.9,
                 "gamma": 0.0} for n in (5, 20)]
    found = {r.n_estimators: r.mean_cv_f1 for r in TR.grid_search(spark, [(fit, 2.0, held)], settings).collect()}
    for setting in settings:
        model = TR.fit(TR.to_vectors(fit, 2.0), setting)
        scored = TR.score(model, TR.to_vectors(held), keep=())
        assert abs(TR.fold_f1(scored) - found[setting["n_estimators"]]) < 0.03


def test_lowest_rows_of_a_hash_with_copies(spark):
    # Made-up hashes: some below zero, and one that a third of the rows have.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.xxhash64("id")).alias("h"))
    hashes = sorted(r.h for r in rows.collect())
    for limit in (1, 700, 1500, 2999, 5000):
        assert [r.h for r in lowest(rows, F.col("h"), limit).collect()] == hashes[:limit]


def test_search_scores_every_held_out_row(spark):
    """Only the fit is bounded: the F1 is that of all rows to score, by trees fitted here on the same few rows."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 3))
    y = (x[:, 0] + rng.normal(scale=0.7, size=900) > 0.5).astype(int)
    frame = lambda part: spark.createDataFrame(
        [(a.tolist(), int(b)) for a, b in zip(x[part], y[part])], "features array<double>, label int")
    fitted, held = slice(0, 100), slice(100, 900)
    settings = TR.grid_settings({"n_estimators": [2, 6], "learning_rate": [0.3], "max_depth": [3],
                                 "colsample_bytree": [1.0], "subsample": [1.0], "gamma": [0]})
    found = TR.grid_search(spark, [(frame(fitted), 1.0, frame(held))], settings, fit_rows=100).collect()
    edges = [TR.bin_edges(column) for column in x[fitted].T]
    trees = TR.fit_trees(TR.binned(x[fitted], edges), y[fitted], np.ones(100), settings[0], 6, 42)
    for row in found:
        flagged = sum(tree.predict(TR.binned(x[held], edges)) for tree in trees[:row.n_estimators]) > 0
        assert np.isclose(row.mean_cv_f1, 2 * (flagged & (y[held] == 1)).sum() / (flagged.sum() + y[held].sum()))


def test_fold_rows_are_read_without_a_join(run):
    folds = {r.claim_id: r.fold for r in run.folds().collect()}
    held = run.fold_holdout(1)
    assert sorted(r.claim_id for r in held.select("claim_id").collect()) == sorted(c for c, f in folds.items() if f == 1)
    assert "Join" not in held._jdf.queryExecution().toString()


def test_fold_resampled_search_and_out_of_fold_threshold(spark, run):
    res = run.fold_resampled_tuning()
    assert res.count() == 2 and res.where("is_best").count() == 1
    oof = run.out_of_fold_scores()
    train_ids = run.split().where("split = 'train'").select("claim_id")
    assert oof.count() == train_ids.count()
    assert oof.join(run.split().where("split = 'test'").select("claim_id"), "claim_id").count() == 0
    assert oof.where("claim_id like 'synthetic-%'").count() == 0
    model = run.fold_resampled_model()
    assert model.getNumTrees in (5,)
    report = MD.out_of_fold_report(run).collect()
    assert len(report) == 1
    r = report[0]
    assert 0 <= r.threshold <= 1 and all(0 <= v <= 1 for v in (r.precision, r.recall, r.f1))


def test_neighbors_of_tied_copied_and_far_points(spark):
    # Made-up points: a grid full of ties, one point that fills a third of the table, flags and a few far outliers.
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.integers(0, 6, (1500, 3)) / 7, rng.integers(0, 2, (1500, 2)), np.zeros(1500)])
    x[1000:1490] = x[3]
    x[1490:] *= 1e6
    ids = [f"c{i:04d}" for i in rng.permutation(1500)]
    points = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in zip(ids, x)], "claim_id string, features array<double>")
    found = {}
    asked = points.where("claim_id like '%3'")
    for r in N.exact_neighbors(points, 5, block_rows=100, asked=asked).orderBy("claim_id", "rank").collect():
        found.setdefault(r.claim_id, []).append((r.neighbor_id, r.distance))
    assert len(found) == 150
    names = np.array(ids)
    for i in range(1500):
        if ids[i].endswith("3"):
            d = N.distances(x, x[i])
            d[i] = np.inf
            order = np.lexsort((names, d))[:5]
            assert found[ids[i]] == [(names[j], d[j]) for j in order]


def test_neighbor_search_in_a_block_compares_few_pairs(monkeypatch):
    # Made-up points in three features.
    x = np.random.default_rng(4).random((6000, 3))
    compared, nearest = [], N._nearest
    monkeypatch.setattr(N, "_nearest", lambda q, own, r, k: compared.append(len(q) * len(r)) or nearest(q, own, r, k))
    block = N.Block(x)
    for rows in block.groups(x):
        best, far = block.search(x[rows], rows, block.bound(x[rows], rows, 5), 5)
        d = N.distances(x[rows[0]], x)
        d[rows[0]] = np.inf
        assert best[0].tolist() == np.argsort(d, kind="stable")[:5].tolist() and far[0].tolist() == np.sort(d)[:5].tolist()
    assert sum(compared) < len(x) ** 2 / 5


def test_approx_neighbors_over_many_blocks(spark):
    # Made-up points, far more than a block holds.
    x = np.random.default_rng(5).random((3000, 3))
    points = spark.createDataFrame([(f"c{i:04d}", row.tolist()) for i, row in enumerate(x)], "claim_id string, features array<double>")
    found = N.approx_neighbors(points, 5, block_rows=400).toPandas()
    assert (found.groupby("claim_id").size() == 5).all() and found.claim_id.nunique() == 3000
    exact = N.exact_neighbors(points, 5, block_rows=400).toPandas()
    assert len(found.merge(exact, on=["claim_id", "neighbor_id", "distance"])) >= 0.9 * len(exact)


def test_flags_share_a_pass_of_the_tree_histograms():
    rng = np.random.default_rng(6)
    bins = np.column_stack([rng.integers(0, 32, 500), rng.integers(0, 2, (500, 10)), np.zeros(500), rng.integers(0, 5, 500)]).astype(np.uint8)
    node, value = rng.integers(0, 4, 500), rng.random(500)
    histograms = boosting.Histograms(bins)
    assert len(histograms.codes) == 4
    sums, = histograms.sums(histograms.codes, node, 4, (value,))
    for n in range(4):
        for feature in range(13):
            each = np.bincount(bins[node == n, feature], value[node == n], boosting.BINS)
            assert np.allclose(sums[n, feature], each.cumsum())


def test_gammas_share_the_trees_they_agree_on(monkeypatch):
    # Random points made up for the test, with a noisy border, so that late splits gain little.
    rng = np.random.default_rng(8)
    x = rng.normal(size=(2000, 4))
    label = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=2000) / 3 > 0).astype(int)
    bins = boosting.binned(x, [boosting.bin_edges(column) for column in x.T])
    setting = {"learning_rate": 0.3, "max_depth": 4, "colsample_bytree": 0.8, "subsample": 0.8}
    alone = {gamma: boosting.fit_trees(bins, label, np.ones(2000), setting | {"gamma": gamma}, 12, 42) for gamma in (0.0, 0.1, 5.0, 6.0)}
    grown = []
    monkeypatch.setattr(boosting, "Tree", lambda *a, kind=boosting.Tree: grown.append(1) or kind(*a))
    together = boosting.fit_gammas(bins, label, np.ones(2000), setting, alone, 12, 42)
    assert len(grown) < 4 * 12
    assert sorted(gamma for gammas, _ in together for gamma in gammas) == sorted(alone)
    for gammas, trees in together:
        for gamma in gammas:
            assert all(np.array_equal(a.predict(bins), b.predict(bins)) for a, b in zip(trees, alone[gamma], strict=True))


def test_children_of_a_node_are_summed_once():
    rng = np.random.default_rng(9)
    bins, node = rng.integers(0, 32, (600, 5)).astype(np.uint8), rng.integers(0, 4, 600).astype(np.uint8)
    value, drawn, summed = rng.random(600), rng.random(600) < 0.8, []
    histograms = boosting.Histograms(bins)
    sums, whole = histograms.sums, histograms.sums(histograms.codes, node >> 1, 2, (value * drawn,))
    histograms.sums = lambda codes, *rest: summed.append(codes.shape[1]) or sums(codes, *rest)
    found, = histograms.of_children(node, whole, (value * drawn,), drawn)
    assert np.allclose(found, sums(histograms.codes, node, 4, (value * drawn,))[0]) and sum(summed) <= 300
