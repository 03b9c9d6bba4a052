"""Hashes of words and byte strings, computed for many texts at once.

All texts of an Arrow column lie in one byte array.  A polynomial over random
64-bit values of the bytes gives every substring a hash from two entries of a
running sum, whatever its length.  Two different strings share a hash with a
chance of about one in 2**60.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C13
_VALUES = np.random.default_rng(20260109).integers(1, 2**64, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the bounds of each text; null texts are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    texts = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


class Substrings:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every blank-separated word, A-Z as a-z, and the number of words in each text."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data]
    # A word also starts where its text does and ends where its text does.
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    counts = np.diff(np.searchsorted(starts, bounds))
    return Substrings(data).hash(starts, ends), counts


def by_size(batch: pa.RecordBatch, column: str, n_bytes: int = 1 << 20):
    """Slices of a batch whose texts take about ``n_bytes`` each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slice_of = np.cumsum(sizes, dtype=np.int64) // n_bytes
    starts = np.flatnonzero(np.diff(slice_of, prepend=-1)) if len(slice_of) else np.zeros(0, np.int64)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(slice_of)], strict=False):
        yield batch.slice(start, end - start)
