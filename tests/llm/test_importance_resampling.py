"""Importance resampling against a plain version that follows the definition word by word."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

from claimscreen.llm.importance_resampling import draw_documents, importance_scores


def plain_features(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(rows, target):
    features = {k: plain_features(text) for k, text in rows}
    corpus = [b for _, found in features.values() for b in found]
    wanted = [b for text in target for b in plain_features(text)[1]]

    def gain(bucket):
        return math.floor(1000 * math.log((wanted.count(bucket) + 1) * (len(corpus) + 10000)
                                          / ((corpus.count(bucket) + 1) * (len(wanted) + 10000))))

    gains = {bucket: gain(bucket) for bucket in set(corpus)}
    out = {}
    for k, (_, found) in features.items():
        weight = math.floor(sum(gains[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((k for k, (words, _) in features.items() if len(words) >= 20), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(eligible[:25 * len(eligible) // 100], 1):
        out[k][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_scores_and_ranks_match_the_definition(spark):
    r = random.Random(3)
    words = "Claim claim CARE Über naïve 12 a-b x_y don't [z] 東京 q\x7fr tab\tnew\nline".split(" ")
    rows = [(k, " ".join(r.choices(words, weights=range(1, len(words) + 1), k=r.randrange(60)))) for k in range(120)]
    rows += [(500, None), (501, ""), (502, "?! \x00"), (503, "Über " * 20_000), (504, rows[3][1]), (505, rows[3][1])]
    target = [" ".join(r.choices(words[:5], k=30)) for _ in range(9)] + [None]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id bigint, text string, score string, bucket int")
    found = draw_documents(importance_scores(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string")))
    got = {x.doc_id: (x.n_features, x.weight, x.score, x.rank) for x in found.collect()}
    assert got == plain_draw(rows, target)


def test_repeated_rows_and_empty_tables(spark):
    row = (1, "word " * 30)
    docs = spark.createDataFrame([row] * 8 + [(None, "word " * 30)], "doc_id bigint, text string")
    nothing = docs.limit(0)
    found = draw_documents(importance_scores(docs, nothing)).collect()
    assert len(found) == 9 and sorted(x.rank for x in found if x.rank) == [1, 2]
    assert draw_documents(importance_scores(nothing, docs)).count() == 0
