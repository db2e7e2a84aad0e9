"""Word and n-gram hashes of whole Arrow string batches, without a Python
loop over words.

A word is a run of bytes above the space character, so any ASCII white space
or control character ends it. Its hash is a polynomial over its bytes, read
from one running sum over the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 19
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64, at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _CHUNK + 1), base, dtype=U64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * _CHUNK:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and its row offsets; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    off = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[off[0] : off[-1]], off - off[0]


def row_slices(off: np.ndarray, limit: int = _CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer row is a range of its own."""
    i, n = 0, len(off) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(off, off[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, 64-bit hash and row of every word, in text order."""
    inside = data > 32
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = off[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.repeat(np.arange(len(off) - 1), np.diff(np.searchsorted(start, off)))
    hashes = np.empty(len(start), U64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _CHUNK, "right")))
        a, b = start[i], end[j - 1]
        total = np.zeros(b - a + 1, U64)
        np.cumsum((data[a:b].astype(U64) + U64(1)) * powers(_BASE, b - a)[: b - a], out=total[1:])
        s = start[i:j] - a
        hashes[i:j] = (total[end[i:j] - a] - total[s]) * powers(_INVERSE, b - a)[s]
        i = j
    return start, end, mix(hashes), row


def shingles(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``n`` words, in row order.

    A row of fewer words has one shingle, made of all its words; a row
    without words has none.
    """
    weight = powers(0xD6E8FEB86659FD93, n + 1)
    if not len(hashes):
        return hashes, row
    count = np.bincount(row)
    begin = np.cumsum(count) - count
    size = np.minimum(count[row], n)
    here = np.arange(len(row))
    first = (here + size <= (begin + count)[row])
    at, size = here[first], size[first]
    out = weight[n] * size.astype(U64)
    for k in range(n):
        more = size > k
        if more.all():
            out += hashes[at + k] * weight[k]
        else:
            out[more] += hashes[at[more] + k] * weight[k]
    return mix(out), row[first]
