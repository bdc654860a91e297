"""Word and shingle hashes of whole texts, computed on Arrow buffers with NumPy.

Words are maximal runs of bytes other than space and ``\\t\\n\\v\\f\\r``; the
letters A-Z count as a-z. A word's hash is a polynomial over its bytes, taken
from one running sum over the whole buffer, so the cost is a few vector
operations per byte whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
RUN_BYTES = 1 << 17
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, U64), np.ones(1, U64)]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def constants(n: int, salt: int) -> np.ndarray:
    """``n`` fixed odd 64-bit integers."""
    return mix64(np.arange(1, n + 1, dtype=U64) * U64(BASE) + U64(salt)) | U64(1)


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
BYTE_CODES = constants(256, 1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, RUN_BYTES + 1), base, U64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=U64)
    return _powers


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about 128 kilobytes.

    Yields the first row, the byte offsets of the run's rows and the bytes.
    A null counts as an empty text; a longer text is a run of its own.
    """
    column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run, and where each text's words begin in them."""
    n = len(data)
    if not n:
        return np.zeros(0, U64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum(BYTE_CODES[data] * power[:n], out=sums[1:])
    hashes = mix64((sums[end] - sums[start]) * inverse[start] + (end - start).astype(U64))
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    factors = constants(size, 2)
    for _, offsets, data in text_runs(column):
        words, bounds = word_hashes(offsets, data)
        full = len(words) - size + 1
        sums = np.zeros(max(0, full), U64)
        for j in range(size if full > 0 else 0):
            sums += words[j:j + full] * factors[j]
        sums = mix64(sums)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(sums[a:b - size + 1])
            elif b > a:
                yield mix64((words[a:b] * factors[:b - a]).sum(keepdims=True) + U64(b - a))
            else:
                yield np.zeros(0, U64)
