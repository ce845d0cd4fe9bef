"""Whole columns of text as numpy arrays: words, hashes and n-grams.

Python code that runs inside Spark tasks gets documents in Arrow batches.
The helpers here treat the bytes of many documents as one array, so that
a word or an n-gram costs a few array operations and no Python object.
Hashes are 64 bits wide and depend on nothing but the bytes, so equal
words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

_codes = np.arange(256)
#: Bytes that belong to a word when words are split at ASCII white space.
SPACE_SEPARATED = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Bytes that belong to a word of ASCII digits, ASCII letters and all other scripts.
ALPHANUMERIC = (
    ((_codes >= 0x30) & (_codes <= 0x39))
    | ((_codes >= 0x41) & (_codes <= 0x5A))
    | ((_codes >= 0x61) & (_codes <= 0x7A))
    | (_codes >= 0x80)
)
#: A to Z as a to z, every other byte as it is.
LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _VALUES[LOWER]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and those of its inverse."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for base, name in ((_BASE, "_powers"), (_INVERSE, "_inverse_powers")):
            steps = np.full(size, base)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers[:n], _inverse_powers[:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the n + 1 offsets of its n texts.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):  # no chunk at all
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``most`` bytes; a longer document stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges in a row, and where each range begins among them."""
    sizes = ends - starts
    edges = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - edges, sizes), edges


def byte_sums(raw: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which the hash of any run of bytes follows by one subtraction."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[raw] * powers(len(raw) + 1)[0][:-1], out=sums[1:])
    return sums


def word_hashes(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool) -> tuple[np.ndarray, ...]:
    """Every word of some documents: hashes, first bytes, ends, and bounds by document.

    ``bounds[d]:bounds[d + 1]`` are the words of document ``d``.  Words
    never run from one document into the next.
    """
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = word_bytes[raw]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums, down = byte_sums(raw, lower), powers(len(raw) + 1)[1]
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbouring words, by its first word."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= _BASE
        out += hashes[k : k + count]
    return mix(out)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, n: int) -> list[np.ndarray]:
    """Per document the sorted distinct hashes of its ``n``-word shingles.

    A document of fewer words has its whole word sequence as its only
    shingle, and one without words has none.
    """
    grams, sets = ngram_hashes(hashes, n), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= n:
            own = np.sort(grams[a : b - n + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            sets.append(ngram_hashes(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.empty(0, np.uint64))
    return sets
