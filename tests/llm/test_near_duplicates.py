"""Near-duplicate classes against all pairs compared one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from claimscreen.llm import near_duplicates as N


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()


def jaccard(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def edited(r, text, edits):
    w = text.split()
    for _ in range(edits):
        w[r.randrange(len(w))] = f"new{r.randrange(10**6)}"
    return " ".join(w)


def invented_texts():
    r = random.Random(3)
    text = lambda n: " ".join(f"w{int(r.expovariate(0.002))}" for _ in range(n))
    texts = [None, "", "?!", "one two", "One, two!", "one two three"]
    texts += [text(r.choice([3, 8, 40, 300])) for _ in range(60)]
    for size, edits in ((2, 1), (5, 2), (60, 3)):
        base = text(150)
        texts += [edited(r, base, r.randrange(edits + 1)) for _ in range(size)]
    return texts + [texts[70]] * 50 + ["again and " * 3000, "again and " * 3100, "again and " * 1000]


def test_classes_match_all_pairs(spark):
    texts = invented_texts()
    bags = [bag(t.replace(",", "").replace("!", "").replace("?", "") if t else t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and jaccard(bags[i], bags[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, copy int")
    got = {r.doc_id: (r.class_id, r.class_size) for r in N.duplicate_classes(docs).collect()}
    assert got == {k: (x, label.count(x)) for k, x in enumerate(label)}
    assert N.duplicate_classes(docs.limit(0)).count() == 0


def test_all_links_in_a_large_group_are_found(spark):
    """Texts from one template, few of which are similar enough to each other."""
    r = random.Random(8)
    template = [f"w{k}" for k in range(130)]
    kept = np.ones((400, len(template) - 4), int)
    texts = []
    for i in range(len(kept)):
        words = list(template)
        for k in r.sample(range(4, len(template) - 4), 2):
            words[k] = f"new{i}x{k}"
            kept[i, k - 4:k + 1] = 0
        texts.append(" ".join(words))
    shared = kept @ kept.T
    linked = shared / (2 * kept.shape[1] - shared) >= 0.8
    np.fill_diagonal(linked, True)
    label = np.arange(len(texts))
    for _ in texts:
        label = np.where(linked, label, len(texts)).min(axis=1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in N.duplicate_classes(docs).collect()}
    assert 1 < len(set(label)) < len(texts)
    assert got == dict(enumerate(label.tolist()))


def test_signatures_estimate_weighted_similarity():
    r = random.Random(5)
    wanted, agreed = [], []
    for _ in range(40):
        a = {r.getrandbits(63): r.choice([1, 1, 2, 3, 9]) for _ in range(120)}
        b = {h: max(1, w + r.choice([-1, 0, 0, 2])) for h, w in a.items() if r.random() < 0.9}
        x, y = Counter(a), Counter(b)
        sig = [N.signatures(1, np.zeros(len(s), int), np.array(list(s), np.uint64), np.array(list(s.values())))
               for s in (a, b)]
        wanted.append(jaccard(x, y))
        agreed.append((sig[0] == sig[1]).mean())
    assert abs(np.mean(wanted) - np.mean(agreed)) < 0.02


def test_copies_have_one_key():
    batch = pa.RecordBatch.from_pydict({"text": ["A b", "a, B", None, "b a"]})
    keys = next(N._word_keys([batch]))["copy"].to_pylist()
    assert keys[0] == keys[1] != keys[3] and keys[2] == N.NO_WORDS
