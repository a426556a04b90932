"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with the letters A-Z lower-cased. Its 64-bit hash is a polynomial over
the UTF-8 bytes, so all words of many texts are hashed at once, without a Python loop over
words. Texts are taken in slices of 128 KB; one longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17  # the arrays made for a slice take up to 400 times its size
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = (9, 10, 11, 12, 13, 32)


def mix(values: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: spreads every input bit over all 64 output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold: bool) -> np.ndarray:
    codes = np.arange(256)
    if fold:
        codes[65:91] += 32
    values = mix(codes.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    values[list(_SPACES)] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (True, False)}
_POWERS = {int(b): np.ones(1, np.uint64) for b in (_BASE, _BASE_INVERSE)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; kept for the next slice."""
    have = _POWERS[int(base)]
    if len(have) < count:
        have = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if count <= SLICE_BYTES + 1:
            _POWERS[int(base)] = have
    return have[:count]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows; a null text has no bytes."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, body[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, their byte positions, and each row's word offsets.

    Without ``fold``, words that differ in the case of A-Z have different hashes.
    """
    values = _VALUES[fold][data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    values *= powers(_BASE, len(data))
    sums = np.add.reduceat(values, starts) * powers(_BASE_INVERSE, len(data))[starts]
    return mix(sums), starts, np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence when it is shorter."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total *= _BASE
        total += words[k:len(words) - width + 1 + k]
    return mix(total)


def shingles_by_row(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row, the hashes of its word shingles in text order (repeats included)."""
    for _, data, offsets in text_slices(texts):
        words, _, bounds = word_hashes(data, offsets)
        every = shingle_hashes(words, size)  # also those across two rows, which no row takes
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield every[a:b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size)


def sets_by_row(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its word shingles."""
    return map(distinct, shingles_by_row(texts, size))
