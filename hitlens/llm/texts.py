"""Vectorised access to the texts of Arrow batches: bytes, words and their hashes.

Texts are worked on in slices of about half a megabyte, so memory follows the slice (or the longest single text), not the batch.
All hashes are 64-bit and wrap around; they depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 512
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_BYTES = np.arange(256, dtype=np.uint64)
SPACES = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + U64(32), _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (a bijection of 64-bit numbers)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_CODES = mix(_BYTES + U64(1)) | U64(1)
LOWER_CODES = BYTE_CODES[LOWER]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text starts (and the last ends); nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), starts


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, starts within them) for runs of rows of at most ``limit`` bytes, or one longer row."""
    for base in range(0, len(column), SLICE_ROWS):
        data, starts = text_bytes(column.slice(base, SLICE_ROWS))
        first, rows = 0, len(starts) - 1
        while first < rows:
            end = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
            yield base + first, base + end, data[starts[first] : starts[end]], starts[first : end + 1] - starts[first]
            first = end


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_tables: list[np.ndarray] = [np.empty(0, np.uint64)] * 2


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse; kept for the next slice."""
    if len(_tables[0]) < count:
        size = max(count, SLICE_BYTES + 1)
        _tables[:] = [_powers(BASE, size), _powers(BASE_INVERSE, size)]
    return _tables[0][:count], _tables[1][:count]


def word_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = LOWER_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (run of bytes other than white space) and the words before each text.

    ``codes`` maps bytes to numbers; the default ignores the case of A-Z.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up, out=total[1:])
    return mix((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, starts)


def rolled(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` codes, along the last axis, by repeated doubling."""
    out, done, step, hashes, power = None, 0, 1, codes, BASE
    while step <= length:
        if length & step:
            if out is None:
                out = hashes
            else:
                size = max(0, codes.shape[-1] - done - step + 1)
                out = out[..., :size] * U64(power) + hashes[..., done : done + size]
            done += step
        if 2 * step <= length:
            hashes = hashes[..., : max(0, hashes.shape[-1] - step)] * U64(power) + hashes[..., step:]
        power = power * power % (1 << 64)
        step *= 2
    return out[..., : max(0, codes.shape[-1] - length + 1)]
