"""Document fingerprints: a hash tree over sections, paragraphs and phrases.

A paragraph is a line; a section is a run of paragraphs that ends at a blank
line, or at a paragraph whose own hash says so.  Below a paragraph lie its phrases,
a few words each, whose borders depend on the words and not on their places, so
an edit changes the phrases it touches and no others.  Every node's hash covers its
children's, so equal roots mean equal texts, and the branches in which two trees
differ locate the edits.

A fingerprint is the tree as text: the root, then ``/`` and the sections, which
hold ``;``-separated paragraphs of phrase hashes.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscreen.llm import textbytes

PHRASE_BITS = 3
SECTION_BITS = 3
LEAF = 8


def _digest(parts: bytes) -> bytes:
    return hashlib.blake2b(parts, digest_size=16).digest()


def fingerprint(lines: list[bytes], phrases: list[str]) -> str:
    """The tree of a text from its paragraphs and the joined phrase hashes of each."""
    sections, section_nodes, nodes, first = [], [], [], 0
    for number, line in enumerate(lines, 1):
        node = _digest(line)
        nodes.append(node)
        if line == b"\n" or node[0] >> (8 - SECTION_BITS) == 0 or number == len(lines):
            section_nodes.append(_digest(b"".join(nodes)))
            sections.append(";".join(phrases[first:number]))
            nodes, first = [], number
    return "/".join([_digest(b"".join(section_nodes)).hex(), *sections])


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints of all texts; null counts as empty."""
    out = []
    for _, _, data, offsets in textbytes.pieces(texts):
        starts, ends, _ = textbytes.spans(data, offsets, textbytes.NOT_SPACE)
        last_word = textbytes.span_hashes(data, starts, ends) >> np.uint64(64 - PHRASE_BITS) == 0
        lines = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
        borders = np.unique(np.concatenate([ends[last_word], lines]))
        hashes = textbytes.span_hashes(data, borders[:-1], borders[1:]) >> np.uint64(64 - 4 * LEAF)
        raw, leaf = data.tobytes(), hashes.astype(">u4").tobytes().hex()
        ends_of, phrase = lines.tolist(), (np.searchsorted(borders, lines) * LEAF).tolist()
        content = [raw[a:b] for a, b in pairwise(ends_of)]
        phrases = [leaf[a:b] for a, b in pairwise(phrase)]
        out += [fingerprint(content[a:b], phrases[a:b]) for a, b in pairwise(np.searchsorted(lines, offsets).tolist())]
    return out


def leaves(tree: str) -> Counter:
    """The phrase hashes of a fingerprint with their counts."""
    body = tree[33:].replace("/", "").replace(";", "")
    return Counter(body[k:k + LEAF] for k in range(0, len(body), LEAF))


def likeness(one: str, other: str) -> float:
    """Shared phrases of two fingerprints, as a share of the longer text's phrases; 1 for equal roots.

    Whole trees with equal roots aren't looked into any further.
    """
    if one[:32] == other[:32]:
        return 1.0
    a, b = leaves(one), leaves(other)
    return (a & b).total() / max(1, a.total(), b.total())


def changed_paragraphs(one: str, other: str) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs of either text that the other lacks, found by descending differing sections."""
    if one[:32] == other[:32]:
        return [], []
    sides = [[s.split(";") for s in tree.split("/")[1:]] for tree in (one, other)]
    shared_sections = Counter(map(tuple, sides[0])) & Counter(map(tuple, sides[1]))
    found = []
    for side, against in (sides, sides[::-1]):
        same, number, lacking = shared_sections.copy(), 0, []
        known = Counter(p for s in against for p in s) - Counter(
            p for s, n in shared_sections.items() for p in s for _ in range(n))
        for section in side:
            if same[tuple(section)] > 0:
                same[tuple(section)] -= 1
            else:
                for k, paragraph in enumerate(section):
                    if known[paragraph] > 0:
                        known[paragraph] -= 1
                    else:
                        lacking.append(number + k)
            number += len(section)
        found.append(lacking)
    return found[0], found[1]


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps each text column to the new column's name.

    The other columns stay; a new name must not be among them.  Null and empty
    texts have the fingerprint of the empty text, and equal texts have equal ones.
    Texts that repeat within a batch of rows are read once.
    """
    kept = [c for c in df.columns if c not in texts]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = pa.concat_arrays([batch[c].cast(pa.large_string()).fill_null("") for c in texts]).dictionary_encode()
            found = pa.array(fingerprints(every.dictionary), pa.string())
            made = [found.take(every.indices.slice(k * len(batch), len(batch))) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *made], [*kept, *texts.values()])

    schema = df.select(*kept, *[F.col(c).cast("string").alias(n) for c, n in texts.items()]).schema
    return df.mapInArrow(build, schema)


def with_likeness(df: DataFrame, pairs: dict[str, Sequence[str]]) -> DataFrame:
    """Add the likeness of pairs of fingerprint columns: ``pairs`` maps each new column to its two columns."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([likeness(a, b) for a, b in zip(batch[x].to_pylist(), batch[y].to_pylist(), strict=True)],
                             pa.float64()) for x, y in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *pairs])

    return df.mapInArrow(compare, df.select("*", *[F.lit(0.0).alias(n) for n in pairs]).schema)
