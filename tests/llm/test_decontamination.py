"""Benchmark passages against a plain comparison of word windows."""

from __future__ import annotations

import random
import re

from claimscreen.llm.decontamination import benchmark_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items, length=10):
    out = {}
    for doc_id, text in documents:
        own, hit, held = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(length, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == w[a:a + n]:
                        hit |= set(range(b, b + n))
                        held |= {str(item_id)} if item_id is not None else set()
        out[doc_id] = (len(own), len(hit), sorted(held))
    return out


def invented_rows():
    r = random.Random(7)
    vocabulary = ["the", "of", "a", "Été", "x1", "rain", "Sun", "cloud", "wind", "ñu"]
    text = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", "", ",", ".\n"]) for _ in range(n))
    items = [(k, text(r.choice([1, 2, 3, 9, 10, 11, 30]))) for k in range(12)]
    items += [(2, items[5][1]), (None, text(12)), (50, None), (51, ""), (52, "?!")]
    documents = [(k, text(r.randrange(0, 60))) for k in range(40)]
    documents += [(100 + k, text(20) + " " + t.upper() + " " + text(5)) for k, (_, t) in enumerate(items) if t]
    documents += [(200, None), (201, ""), (202, text(15_000) + items[6][1])]
    return documents, items


def test_hits_match_a_plain_search(spark):
    documents, items = invented_rows()
    docs = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id bigint, text string, items string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    expected = plain(documents, items)
    for block_bytes in (1 << 20, 700):  # one pass, and several
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"])
                 for r in benchmark_overlaps(docs, bench, block_bytes=block_bytes).collect()}
        assert found == expected


def test_near_passages_need_a_lower_containment(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, passage.replace("ten", "zehn")), (2, "nothing of the kind")],
                                 "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    hits = lambda c: {r.doc_id: r.n_hit for r in benchmark_overlaps(docs, bench, containment=c).collect()}
    assert hits(1.0) == {1: 0, 2: 0}
    assert hits(0.8) == {1: 10, 2: 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in benchmark_overlaps(docs, bench).collect()] == [(1, 2, 0, [], [])]
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0
