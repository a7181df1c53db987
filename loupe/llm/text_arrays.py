"""Word and shingle hashing over many texts at once.

Texts of an Arrow string column are handled as one byte array with offsets, so
NumPy works on whole blocks instead of single words.  Words are runs of bytes
other than the ASCII white space 0x20 and 0x09-0x0D; A-Z count as a-z.  A null
text counts as an empty one.  Memory is about 60 bytes per byte of a block, and
a block is as long as ``block_bytes`` or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (one to one), so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of letters, digits and everything beyond ASCII.
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[:128] = [chr(code).isalnum() for code in range(128)]

#: A random number for each byte value, and the same with A-Z counted as a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the power 0, 1, 2, ... modulo 2**64, and the inverses."""
    found = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def as_strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of strings with 64-bit offsets and no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows with at most ``block_bytes`` bytes, or one longer row: (first row, end row, bytes, offsets)."""
    column = as_strings(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, which never cross a text's edge, and each text's first run."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def _hash_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of numbers; equal spans have equal hashes wherever they stand."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    power, inverse = _powers(max(BLOCK_BYTES, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, with A-Z counted as a-z."""
    return _hash_codes(FOLDED_CODES[data], starts, ends)


def hash_exact_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes as they are."""
    return _hash_codes(BYTE_CODES[data], starts, ends)


def hash_code_points(points: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` code points, and each text's first; a shorter text is one run."""
    at = np.arange(len(points))
    sizes = np.diff(offsets)
    end = np.repeat(offsets[1:], sizes)
    kept = (at + width <= end) | (at == np.repeat(offsets[:-1], sizes))
    before = np.concatenate([[0], np.cumsum(kept)])
    starts = np.flatnonzero(kept)
    return _hash_codes(mix(points.astype(np.uint64) + np.uint64(1)), starts, np.minimum(starts + width, end[starts])), before[offsets]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the position of each text's first word (one more for the end)."""
    starts, ends, first = runs(~IS_SPACE[data], offsets)
    return hash_spans(data, starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words; a text with fewer words has them all as one run."""
    count = len(hashes)
    if not count:
        return hashes, first
    at = np.arange(count)
    sizes = np.diff(first)
    end = np.repeat(first[1:], sizes)
    total = hashes.copy()
    for step in range(1, width):
        following = np.zeros(count, dtype=np.uint64)
        following[:count - step] = hashes[step:]
        following[at + step >= end] = 0
        total = total * np.uint64(_BASE) + following
    kept = (at + width <= end) | (at == np.repeat(first[:-1], sizes))
    before = np.concatenate([[0], np.cumsum(kept)])
    return mix(total[kept]), before[first]
