"""Winnowing fingerprints of texts.

Every run of ``GRAM`` code points is hashed.  From each window of ``WINDOW``
neighbouring hashes the smallest is selected, the rightmost one on ties, and kept
with its position.  Two texts that share a passage of ``GRAM + WINDOW - 1`` code
points therefore always share a selected hash, at positions that tell where it is.

A fingerprint is a string of 16 hex digits for each selected hash: 8 of the hash, 8
of its position in the text.  Texts are taken as they are, without normalisation.

Odd rows: a null text counts as an empty one, whose fingerprint is empty.  A text
shorter than ``GRAM`` is hashed as one run.  Two empty texts have a likeness of 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loupe.llm.text_arrays import distinct, hash_code_points, text_blocks

GRAM = 8
#: Small, so that short texts have several selected hashes too.
WINDOW = 8
#: Rows handled at a time; fingerprints are longer than their texts.
ROWS = 512


def winnow(points: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of texts held as code points, as hash * 2**32 + position, and where each text's begin."""
    grams, first = hash_code_points(points, offsets, gram)
    if not len(grams):
        return np.empty(0, dtype=np.uint64), first
    count = len(grams)
    at = np.arange(count, dtype=np.uint64)
    # The later of equal hashes is the smaller number, so a plain minimum selects the rightmost.
    keys = (grams >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - at)
    lowest, width = keys, 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest, np.append(lowest[step:], np.full(min(step, count), 2 ** 64 - 1, dtype=np.uint64)))
        width += step
    sizes = np.diff(first)
    begin = np.repeat(first[:-1], sizes)
    short = (sizes > 0) & (sizes < window)
    whole = np.minimum.reduceat(keys, first[:-1][sizes > 0])
    lowest[first[:-1][short]] = whole[short[sizes > 0]]
    at = at.astype(np.int64)
    opens = at == begin
    valid = opens | (at + window <= np.repeat(first[1:], sizes))
    lowest, opens, begin = lowest[valid], opens[valid], begin[valid]
    chosen = opens | (lowest != np.append(lowest[:1], lowest[:-1]))
    picked = lowest[chosen]
    place = np.uint64(0xFFFFFFFF) - (picked & np.uint64(0xFFFFFFFF)) - begin[chosen].astype(np.uint64)
    before = np.concatenate([[0], np.cumsum(np.bincount(np.flatnonzero(valid), chosen, count))]).astype(np.int64)
    return (picked >> np.uint64(32) << np.uint64(32)) | place, before[first]


def _fingerprints(column: pa.Array) -> list[np.ndarray]:
    found = []
    for _, _, data, offsets in text_blocks(column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        # Bytes that continue a code point start with the bits 10.
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        values, first = winnow(points, before[offsets])
        found += [values[first[at]:first[at + 1]] for at in range(len(first) - 1)]
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of the distinct selected hashes of two texts that both have."""
    left, right = distinct(left >> np.uint64(32)), distinct(right >> np.uint64(32))
    if not len(left) and not len(right):
        return 1.0
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both / (len(left) + len(right) - both)


def with_fingerprints(rows: DataFrame, fingerprints: dict[str, str], likenesses: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by what their fingerprints say.

    ``fingerprints`` maps new columns to the text columns they describe, and
    ``likenesses`` maps new columns to two text columns that are compared.
    """
    texts = sorted({*fingerprints.values(), *(name for pair in likenesses.values() for name in pair)})
    kept = [field for field in rows.schema.fields if field.name not in texts]
    added = [*(T.StructField(name, T.StringType()) for name in fingerprints), *(T.StructField(name, T.DoubleType()) for name in likenesses)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(row, ROWS) for whole in batches for row in range(0, len(whole), ROWS)):
            found = {name: _fingerprints(batch[name]) for name in texts}
            prints = [pa.array([values.astype(">u8").tobytes().hex() for values in found[text]], pa.string()) for text in fingerprints.values()]
            near = [pa.array([likeness(*pair) for pair in zip(found[left], found[right], strict=True)], pa.float64())
                    for left, right in likenesses.values()]
            yield pa.RecordBatch.from_arrays([*(batch[field.name] for field in kept), *prints, *near],
                                             names=[field.name for field in [*kept, *added]])

    return rows.mapInArrow(run, T.StructType([*kept, *added]))
