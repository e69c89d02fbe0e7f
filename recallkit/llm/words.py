"""Hashes of words and word shingles, for whole Arrow text columns at once.

Words are the longest runs of bytes other than space and the control characters
9 to 13; A-Z count as a-z. Everything works on the UTF-8 bytes with numpy, in
small slices, so that memory depends on the longest single text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 * 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_rng = np.random.default_rng(20240607)
#: One random number for each byte; those of A-Z are those of a-z, separators have 0.
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_BYTE[_SEPARATOR] = 0
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, so that any of their bits serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(way: str, step: np.uint64, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        _powers[way] = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n + n // 4, step, np.uint64)])
    return _powers[way]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows in them) for runs of rows with
    about SLICE_BYTES of text together; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its first byte, index of each row's first word, with the total last)."""
    space = _SEPARATOR[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] = ~space[inner]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, rows
    sums = np.add.reduceat(_BYTE[data] * _power("up", _STEP, len(data))[: len(data)], starts)
    return mixed(sums * _power("down", _STEP_INVERSE, len(data))[starts]), starts, rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each shingle of `width` words, index of each row's first shingle).
    A row with fewer words has one shingle, of all its words; one without words has none."""
    count = np.diff(rows)
    sums = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        sums[: len(words) - k] += words[k:] * _PLACE[k]
    last = np.repeat(rows[1:], count)
    keep = np.arange(len(words)) + width <= last
    for r in np.flatnonzero((count > 0) & (count < width)):
        a, b = rows[r], rows[r + 1]
        sums[a] = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    return mixed(sums[keep]), np.r_[0, np.cumsum(keep)][rows]


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every row of a text column."""
    for first, data, offsets in text_slices(column):
        words, _, rows = word_hashes(data, offsets)
        hashes, at = shingle_hashes(words, rows, width)
        for k in range(len(offsets) - 1):
            yield first + k, np.unique(hashes[at[k] : at[k + 1]])
