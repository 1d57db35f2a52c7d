"""Texts as arrays: bounded slices of Arrow batches and hashes of their words.

Python workers get the texts of a partition as Arrow batches.  The functions
here cut them into slices of bounded size and hash every word of a slice with
array operations, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once.  A single longer text stays whole.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

#: Byte classes: 0 separates words, 1 and 2 are word characters and signs.
WHITE_SPACE = np.ones(256, np.uint8)
WHITE_SPACE[[32, *range(9, 14)]] = 0
SIGNS = WHITE_SPACE.copy()
SIGNS[[i for i in range(33, 128) if not chr(i).isalnum()]] = 2
LETTERS = np.where(SIGNS == 2, 0, SIGNS).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, min(last, first + 4000) - first)
            first = min(last, first + 4000)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins; null is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave every other byte."""
    return _LOWER[data]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and the accented capitals of western European languages."""
    out = _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    out[accented] += 32
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[name] = have
    return have[:n]


class Hasher:
    """Hashes any stretch of some bytes in one step each, by prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=self.sums[1:])
        self.down = _power("down", _INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each text's range in them.

    A word is a run of bytes of one class other than 0 within one text.
    """
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    if len(data):
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    held = kind[starts] != 0
    starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(starts, offsets)


def sums_by_text(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one row a word) over each text's range of words."""
    out = np.zeros((len(ranges) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(ranges[1:] > ranges[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, ranges[full], axis=0)
    return out
