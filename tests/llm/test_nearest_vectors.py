"""Vantage-point search against brute force, on clustered, repeated and unusable vectors."""

from __future__ import annotations

import math

import numpy as np

from claimscreen.llm import nearest_vectors as nv


def brute_force(rows, k=5):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v
              and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(usable))
    vectors = np.stack([usable[i] for i in ids])
    out = {}
    for query in ids[ids % 50 == 0]:
        scores = nv.exact_cosine(usable[query], vectors)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:k]
        out[int(query)] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def search(spark, rows, **settings):
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id bigint, embedding array<float>, score string")
    out = {}
    for r in nv.nearest_vectors(table, table.where("vec_id % 50 = 0"), **settings).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def invented(count, width=12, seed=5):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(20, width)) * 2
    return [(k, (centres[k % 20] + r.normal(size=width)).astype(np.float32).tolist()) for k in range(count)]


def same(found, expected):
    assert found.keys() == expected.keys()
    for query, answer in expected.items():
        assert [i for i, _ in found[query]] == [i for i, _ in answer]
        assert all(math.isclose(a, b, abs_tol=1e-12) for (_, a), (_, b) in zip(found[query], answer, strict=True))


def test_factor_one_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nv, "SHARD_VECTORS", 900)
    monkeypatch.setattr(nv, "SHARDS_PER_TASK", 2)
    monkeypatch.setattr(nv, "QUERIES_PER_TASK", 30)
    rows = invented(4000)
    hot = rows[7][1]
    rows += [(k, hot) for k in range(5000, 6500)]  # one vector fills a quarter of the table
    rows += [(8000, None), (8050, [0.0] * 12), (8100, [None] + [1.0] * 11), (8150, [float("nan")] * 12),
             (8200, [float("inf")] + [1.0] * 11), (None, hot), (8250, [-x for x in hot])]
    expected = brute_force(rows)
    same(search(spark, rows + rows[:300]), expected)
    relaxed = search(spark, rows, relaxation=nv.RELAXATION)
    hits = sum(len({i for i, _ in relaxed[q]} & {i for i, _ in answer}) for q, answer in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_trees_skip_far_halves():
    rows = invented(3000, width=4)
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    tree = nv.VantageTree(ids, vectors)
    seen = []

    class Counting(nv.Search):
        def _compare(self, tree, queries, low, high):
            seen.append(len(queries) * (high - low))
            super()._compare(tree, queries, low, high)

    Counting(ids[:100], vectors[:100].copy(), 5, 1.0).visit(tree, np.arange(100))
    assert sum(seen) < 0.7 * 100 * len(rows)


def test_few_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0]), (3, [1.0, 1.0]), (4, [1e30, 0.0]), (50, [0.0, -2.0]), (51, [5.0])]
    same(search(spark, rows), brute_force(rows[:4]))
    assert search(spark, rows[:1]) == {} == search(spark, [])
