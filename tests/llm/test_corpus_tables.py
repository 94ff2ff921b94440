"""Source mixes, web archives and fingerprints on small made-up rows."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest

from claimscreen.llm import fingerprints, mixing, warc


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, stop sources at their limit and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, full = sum(sizes.values()), {}
    while True:
        still = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in still) for s in still}
        over = [s for s in still if share[s] > most * sizes[s]]
        if not over:
            return {**full, **share}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_every_target(spark):
    rows = [(k, s, "w " * n, 7) for k, (s, n) in enumerate(
        [("a", 5), ("a", 0), ("b", 400), ("b", 3), (None, 20), ("é", 90), ("c", 11), ("d", 1)] * 30)]
    docs = spark.createDataFrame(rows + [(999, "a", None, 7)], "doc_id bigint, source string, text string, taken int")
    found = mixing.mix_sources(docs).collect()
    sizes = {s: sum(r.size for r in found if r.source == s) for s in {r.source for r in found}}
    targets = plain_targets(sizes)
    assert len(found) == len(rows) + 1
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - target) < 1e-6 * target + 1e-9 for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect(), ), key=str) == sorted(
        map(tuple, found), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_archives_hold_every_payload(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a/\r\nX: y", long), (3, None, long), (4, "u", long), (6, "u", "short"), (7, "u", "short"),
            (8, "u", None), (9, "u", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        record, payload = found[f"<urn:page:{page_id}>"], (html or "").encode()
        again = page_id in (4, 5)
        assert record.record_type == ("revisit" if again else "response")
        assert record.refers_to == ("<urn:page:3>" if again else None)
        assert bytes(record.payload) == (b"" if again else payload)
        assert record.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert record.payload_length == len(payload)
    revisits = warc.read_archives(spark, str(tmp_path / "warc"), "record_id string, record_type string").where(
        "record_type = 'revisit'")
    assert {r.record_id for r in revisits.collect()} == {"<urn:page:4>", "<urn:page:5>"}


def test_a_cut_archive_is_an_error(tmp_path):
    file = tmp_path / "cut.warc"
    file.write_bytes(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nabc")
    with file.open("rb") as stream, pytest.raises(ValueError, match="ends within"):
        list(warc.records(stream, [], True))


def test_fingerprints_locate_edits(spark):
    lines = [f"paragraph {k} has some words of its own, number {k * k}\n" for k in range(40)]
    text, edited = "".join(lines), "".join([*lines[:17], "something else entirely\n", *lines[18:]])
    one, other, same = fingerprints.fingerprints(pa.array([text, edited, text]))
    assert one == same and one[:32] != other[:32]
    assert fingerprints.changed_paragraphs(one, other) == ([17], [17])
    assert 0.8 < fingerprints.likeness(one, other) < 1 == fingerprints.likeness(one, same)
    docs = spark.createDataFrame([(1, None, text), (2, "", edited)], "doc_id bigint, a string, b string")
    trees = fingerprints.with_fingerprints(docs, {"a": "x", "b": "y"})
    found = fingerprints.with_likeness(trees, {"near": ("x", "y")}).orderBy("doc_id").collect()
    assert found[0].x == found[1].x and found[0].near == 0
