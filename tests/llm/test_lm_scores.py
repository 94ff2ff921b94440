"""Language-model scores against the same definitions in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscreen.llm import context_tree, lm_scores


def plain_tree(texts):
    """A function for the log10 probability of a text, from a tree of dictionaries."""
    nodes = defaultdict(lambda: [0, 0])

    def bits(text):
        data = bytes([255] * 5) + re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode() + b"\xff"
        for at in range(5, len(data)):
            for bit in range(8):
                yield data[at - 5:at], (1 << bit) | data[at] >> (8 - bit), data[at] >> (7 - bit) & 1

    for text in texts:
        for context, path, one in bits(text):
            for depth in range(6):
                nodes[context[5 - depth:], path][one] += 1
    below, weight = defaultdict(float), {}
    for (context, path), (zeros, ones) in sorted(nodes.items(), key=lambda x: -len(x[0][0])):
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        whole = own if len(context) == 5 else np.logaddexp(own, below[context, path]) - math.log(2)
        weight[context, path] = 1 if len(context) == 5 else math.exp(own - math.log(2) - whole)
        if context:
            below[context[1:], path] += whole

    def score(text):
        total = 0
        for context, path, one in bits(text):
            chance = None
            for depth in range(5, -1, -1):
                key = context[5 - depth:], path
                if key in nodes:
                    own = (nodes[key][one] + 0.5) / (sum(nodes[key]) + 1)
                    chance = own if chance is None else weight[key] * own + (1 - weight[key]) * chance
            total += math.log10(0.5 if chance is None else chance)
        return total

    return score


@pytest.mark.parametrize("slot_bits,frequent", [(23, 1 << 17), (4, 3)])
def test_scores_equal_plain_python(spark, monkeypatch, slot_bits, frequent):
    # With few slots and words nearly everything goes through the joins.
    monkeypatch.setattr(context_tree, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(context_tree, "WEIGHED_TOGETHER", 500)
    monkeypatch.setattr(lm_scores, "FREQUENT", frequent)
    r = random.Random(3)
    parts = ["the ", "The cat ", "sat", " on\t", "é", "中文 ", "\n", "x", "Q9 ", "😀"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(60)] + [None, "", "zebra " * 3000]
    rows = [(k, t, k % 3 != 1, 0.5) for k, t in enumerate(texts)] + [(5, texts[5], True, 0.5), (None, "the cat", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learns boolean, score double")
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    learnt = [t for _, t, learns, _ in rows if learns]
    counts = Counter(w for t in learnt for w in words(t))
    size, score = counts.total(), plain_tree(learnt)
    expected = sorted(
        (-1 if k is None else k, len(words(t)), sum(w in counts for w in words(t)), size,
         sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in words(t)), score(t))
        for k, t, _, _ in rows)
    found = sorted((-1 if x[0] is None else x[0], *x[1:]) for x in lm_scores.score_texts(docs, F.col("learns")).collect())
    assert [x[:4] for x in found] == [x[:4] for x in expected]
    assert np.allclose([x[4:] for x in found], [x[4:] for x in expected], rtol=1e-5, atol=1e-5)


def test_nothing_learnt_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id bigint, text string")
    found = {x.doc_id: x for x in lm_scores.score_texts(docs, F.lit(False)).collect()}
    assert math.isclose(found[1].score, 24 * math.log10(0.5), rel_tol=1e-6)
    assert (found[2].n_tokens, found[2].n_known, found[2].train_tokens) == (1, 0, 0)
    assert lm_scores.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_next_byte_probabilities_sum_to_one():
    seen = np.array([int.from_bytes(b"the cat"[k:k + 6], "big") for k in range(2)] + [0x616263646566], np.uint64)
    context = int.from_bytes(b"the c", "big") << 8
    numbers = np.unique(np.concatenate([seen, np.arange(context, context + 256, dtype=np.uint64)]))
    chances, _ = context_tree.weigh(numbers, np.isin(numbers, seen) * 7)
    inside = numbers >> np.uint64(8) == context >> 8
    known = np.where(np.isnan(chances), 0.5, chances)[:, inside]
    assert math.isclose(known.prod(axis=0).sum(), 1, rel_tol=1e-9)
