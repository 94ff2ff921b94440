"""Vectorised work on the UTF-8 bytes of whole Arrow batches of texts.

Texts of a batch lie end to end in one byte array, so words, their hashes and
their positions come out of a few NumPy passes instead of a loop over texts.
``pieces`` keeps memory bounded and the arrays in the processor's cache: it
hands out runs of whole texts of about 128 KB, and a longer text on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 17
_FACTOR = 0x9E3779B97F4A7C15
_UNDO = pow(_FACTOR, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table that marks the byte values inside the given closed spans."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


# After lower-casing: digits, a-z and every byte of a non-ASCII character.
LETTERS_DIGITS = byte_class((48, 57), (97, 122), (128, 255))
# Everything but space and the controls 9 to 13.
NOT_SPACE = ~byte_class((32, 32), (9, 13))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more at the end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    if len(flat) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (first text, text after the last, their bytes, their offsets)."""
    data, offsets = flatten(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of member bytes that stay within a text.

    Returns the runs' starts and ends, and for each text the number of its
    first run (one more at the end).
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = member[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edges[1:]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside[:-1] & (~inside[1:] | edges[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can choose a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_FACTOR, _UNDO)):
            table = np.full(max(n, PIECE_BYTES + 1), factor, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of ``values[start:end]`` for every span, equal wherever the content is."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])
