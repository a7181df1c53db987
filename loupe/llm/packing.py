"""Packing documents into training sequences of equal length.

A document is its token ids and one closing id.  Whole sequences are cut off its front,
and the rest is cut into near-equal pieces.  The pieces that fill a few hundred sequences at
a time are shared out by Karmarkar-Karp differencing: partial partitions are merged, the
most uneven first, the fullest window of one with the emptiest of the other.  Windows
come out nearly equal; if the fullest still exceeds the length, there is one window more.

Documents are packed where they are read, without a shuffle.

Odd rows: a null text counts as an empty one, which still has its closing id.  Ids may
be null or repeat; each row is a document.  An empty table gives an empty result.  A very
long text must fit into its task's memory, about 60 times over.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.tokens import read_vocabulary, shared_encoder, vocabulary_file
from loupe.session import read_table

LENGTH = 2048
CLOSING_ID = 1
#: Longest piece of a document's rest, and sequences whose pieces are packed together.
LONGEST_PIECE = 512
GROUP_SEQUENCES = 200


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window for each size, such that the windows' sums are nearly equal."""
    waiting = []
    for item, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, dtype=np.int64)
        sums[-1] = size
        waiting.append((-size if windows > 1 else 0, item, sums))
    heapq.heapify(waiting)
    merges = []
    while len(waiting) > 1:
        _, one, sums = heapq.heappop(waiting)
        _, other, others = heapq.heappop(waiting)
        sums = sums + others[::-1]
        order = sums.argsort(kind="stable")
        sums = sums[order]
        merges.append((one, other, order))
        heapq.heappush(waiting, (int(sums[0] - sums[-1]), len(sizes) + len(merges) - 1, sums))
    # Undo the merges, last one first: where each part's windows have ended up.
    places = {waiting[0][1]: np.arange(windows)}
    for number in range(len(merges) - 1, -1, -1):
        one, other, order = merges[number]
        place = np.empty(windows, dtype=np.int64)
        place[order] = places.pop(len(sizes) + number)
        places[one], places[other] = place, place[::-1]
    return np.array([places[item][-1] for item in range(len(sizes))], dtype=np.int64)


def share_out(sizes: np.ndarray, length: int) -> np.ndarray:
    """A window for each size, with no window over ``length``, in as few near-equal windows as that takes."""
    windows = max(1, -(-int(sizes.sum()) // length))
    while True:
        found = differencing(sizes, windows)
        if np.bincount(found, sizes, windows).max() <= length:
            return found
        windows += 1


def _cut(size: int, length: int, longest: int) -> np.ndarray:
    """Bounds of a document's pieces: whole windows, then near-equal parts of the rest."""
    whole, rest = divmod(size, length)
    parts = -(-rest // longest)
    return np.concatenate([np.arange(whole + 1) * length, whole * length + rest * np.arange(1, parts + 1) // max(1, parts)])


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = LENGTH, closing_id: int = CLOSING_ID) -> DataFrame:
    """One row for each piece of a document (doc_id, text), with its ids as little-endian 32-bit numbers and its place in a sequence."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    longest = max(1, min(LONGEST_PIECE, length - 1))

    def pack(group: list[tuple[int | None, np.ndarray]], first: int) -> tuple[pa.RecordBatch, int]:
        rows = [(doc, ids, start, end) for doc, ids in group for start, end in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(_cut(len(ids), length, longest)), strict=True)]
        sizes = np.array([end - start for _, _, start, end in rows], dtype=np.int64)
        windows, offsets = np.empty(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        whole = sizes == length
        windows[whole] = np.arange(whole.sum())
        if not whole.all():
            windows[~whole] = share_out(sizes[~whole], length) + whole.sum()
        order = np.argsort(windows, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.flatnonzero(np.diff(windows[order], prepend=-1))
        offsets[order] = before - np.repeat(before[opens], np.diff(opens, append=len(order)))
        batch = pa.RecordBatch.from_pydict({
            "doc_id": pa.array([doc for doc, *_ in rows], pa.int64()), "start": pa.array([int(row[2]) for row in rows], pa.int64()),
            "length": sizes, "ids": pa.array([ids[start:end].astype("<u4").tobytes() for _, ids, start, end in rows], pa.binary()),
            "doc_tokens": pa.array([len(row[1]) for row in rows], pa.int64()), "sequence_id": windows + first, "offset": offsets})
        return batch, first + int(windows.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        # Sequences are numbered within the task, above its number, so that no two tasks share one.
        group, held, number = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                group.append((doc, np.append(ids, np.uint32(closing_id))))
                held += len(group[-1][1])
                if held >= GROUP_SEQUENCES * length:
                    packed, number = pack(group, number)
                    group, held = [], 0
                    yield packed
        if group:
            yield pack(group, number)[0]

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The packed pieces of the given documents, ids included."""
    return pack_documents(docs, vocabulary_file())
