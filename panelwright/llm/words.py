"""Words, lines and shingles of Arrow text columns as 64-bit hashes.

Everything here works on whole Arrow batches with NumPy, without a Python loop
over words. A text's words are its runs of characters other than space and
``\\x09``-``\\x0D``, with A-Z lower-cased. Hashes depend on the content alone,
so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes; one longer text forms its own block.
BLOCK_BYTES = 2 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums of them stay random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Separators of bare words: ASCII characters other than letters and digits.
BARE = np.ones(256, dtype=bool)
BARE[48:58] = BARE[65:91] = BARE[97:123] = BARE[128:] = False
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n, kept between calls."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        kept = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            kept.append(np.multiply.accumulate(table))
        _powers[:] = kept
    return _powers


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into blocks: first row, bytes, and row offsets in them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of values; equal values in equal order give equal hashes."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """The hash of each byte span; equal bytes (up to case if folded) give equal hashes."""
    return run_hashes((_FOLDED if fold_case else _EXACT)[data], starts, ends)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (one more entry at the end)."""
    inside = ~separators[data]
    begins, stops = inside.copy(), np.ones(len(data) + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    stops[:-1] = ~inside
    stops[edges] = True
    stops[1:] &= inside
    stops[0] = False
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and each text's offset among them.

    A text with fewer words has its whole word sequence as its only shingle, a
    text without words none.
    """
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    at = np.repeat(first[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    whole = np.repeat(counts >= size, n)
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        own = padded[at + i] * factors[i]
        if not whole.all():
            own[~whole & (np.repeat(counts, n) <= i)] = np.uint64(i)
        out += own
    return mix(out), offsets


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes."""
    for _, data, offsets in text_blocks(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes, own = shingle_hashes(span_hashes(data, starts, ends), first, size)
        for i in range(len(own) - 1):
            yield np.unique(hashes[own[i]:own[i + 1]])


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed integers that Spark has."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def block_shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a block's texts, and the row that each belongs to (in ascending order)."""
    starts, ends, first = word_spans(data, offsets)
    hashes, own = shingle_hashes(span_hashes(data, starts, ends), first, size)
    rows = np.repeat(np.arange(len(own) - 1, dtype=np.uint64), np.diff(own))
    shift = np.uint64(max(1, int(len(own)).bit_length()))
    order = np.argsort(rows << (np.uint64(64) - shift) | hashes >> shift)
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], rows[new].astype(np.int64)
