"""Dual-tree codebooks against plain Lloyd rounds on whole numbers."""

from __future__ import annotations

import math

import numpy as np

from claimscreen.llm import vector_codes as vc


def plain_rounds(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted(((i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v in rows if v and None not in v
                   and np.isfinite(v).all()), key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    books, codes = [], [b""] * len(kept)
    errors = [0] * len(kept)
    for part in range(parts):
        points = [v[part * width:(part + 1) * width] for _, v in kept]
        book = points[:entries]
        for step in range(rounds + 1):
            distance = [[sum((a - b) ** 2 for a, b in zip(p, e)) for e in book] for p in points]
            nearest = [d.index(min(d)) for d in distance]
            if step < rounds:
                for e in range(len(book)):
                    own = [p for p, n in zip(points, nearest) if n == e]
                    if own:
                        book[e] = [sum(column) // len(own) for column in zip(*own)]
        books.append(book)
        codes = [c + bytes([n]) for c, n in zip(codes, nearest)]
        errors = [x + min(d) for x, d in zip(errors, distance)]
    return sorted(zip([i for i, _ in kept], codes, errors), key=str), books


def check(spark, rows, parts=4, entries=16, rounds=3):
    table = spark.createDataFrame([(i, v, k % 3, "clash") for k, (i, v) in enumerate(rows)],
                                  "vec_id bigint, embedding array<float>, label int, code string")
    coded, books = vc.compress_vectors(table.repartition(3), parts, entries, rounds)
    expected, plain_books = plain_rounds(rows, parts, entries, rounds)
    assert books.tolist() == plain_books
    assert sorted(((r.vec_id, bytes(r.code), r.error) for r in coded.collect()), key=str) == expected
    return books


def test_codes_equal_plain_rounds(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(9, 12))
    rows = [(int(k), (centres[k % 9] + 0.1 * r.normal(size=12)).tolist()) for k in r.permutation(700)]
    rows += [(5000 + k, rows[2][1]) for k in range(400)]  # many copies
    rows += [(9000, None), (9001, [None] + [0.0] * 11), (9002, [float("nan")] * 12), (9003, [float("inf")] * 12),
             (9004, [0.0] * 12), (9005, [-0.0] * 12), (None, [0.25] * 12), rows[5], rows[5]]
    books = check(spark, rows)
    assert np.abs(vc.decode(np.array([[1, 2, 3, 0]]), books)).max() < 10


def test_small_and_empty_tables(spark):
    check(spark, [(3, [1.0, 2.0, 3.0, 4.0]), (1, [0.5, 2.0, -3.0, 4.0]), (1, [0.5, 2.0, -3.0, 4.0])])
    empty = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    assert vc.compress_vectors(empty)[0].count() == 0


def test_far_nodes_are_assigned_whole():
    r = np.random.default_rng(2)
    entries = r.integers(-9000, 9000, (16, 3))
    points = (entries[r.integers(0, 16, 5000)] + r.integers(-50, 50, (5000, 3)))
    tree = vc.PointTree(points)
    whole, leaves, _ = vc.assign(tree, entries)
    assert len(leaves) < 0.5 * (1 << tree.depth)
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    number, error = vc.nearest_entries(tree, entries)
    assert (number == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
    assert vc.entry_totals(tree, entries)[:, 0].tolist() == np.bincount(number, minlength=16).tolist()
    extreme = vc.whole_numbers(np.array([[1e300, -1e300] * 32]))
    assert ((extreme * 2) ** 2).sum() > 0


def test_table_job_adds_label_errors(spark, tmp_path):
    rows = [(k, [float(k % 7), float(k % 5)] * 8, None if k % 4 == 0 else k % 4) for k in range(90)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    found = vc.embedding_codes(spark, str(tmp_path)).collect()
    label = {k: label for k, _, label in rows}
    assert sorted(r.vec_id for r in found) == list(range(90))
    for r in found:
        assert r.label_error == sum(x.error for x in found if label[x.vec_id] == label[r.vec_id])
        assert len(r.code) == 16
