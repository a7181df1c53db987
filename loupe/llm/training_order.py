"""Token sequences written in training order.

All documents, in the order of their files and of the rows in them, make one stream of ids,
which is cut into sequences of equal length.  Where a task's part of the stream begins in the
middle of a sequence, the shard puts the pieces together, so that the sequences don't
depend on how Spark splits the files.  A keyed Feistel network permutes the numbers 0 to n - 1: it permutes the next
power of four, and walks on from any result that is not below n.  The permuted number
is a sequence's global slot.  Each shard holds a range of slots as records of equal
size, so that reading can start at any slot: slot s is record s mod ``SHARD_RECORDS``
of shard s div ``SHARD_RECORDS``.

A record is the ids as little-endian 16-bit numbers (32-bit for vocabularies that need
them) and a line feed.

Odd rows: a null text counts as an empty one, which still has its closing id.  Closing
ids fill the last sequence.  An empty table gives an empty result.  A very long text must fit
into its task's memory, about 60 times over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.text_arrays import mix
from loupe.llm.tokens import read_vocabulary, shared_encoder, vocabulary_file
from loupe.session import read_table, scratch_dir

LENGTH = 2048
CLOSING_ID = 1
SHARD_RECORDS = 2048
KEY = 20_011
_FEISTEL_ROUNDS = 6


def permute(numbers: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """Each number's place in a permutation of 0 to ``count`` - 1 that ``key`` determines."""
    half = np.uint64(max(1, (int(count - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    found = numbers.astype(np.uint64)
    walking = np.arange(len(found))
    while len(walking):
        left, right = found[walking] >> half, found[walking] & low
        for turn in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64(key * 64 + turn + 1)) & low)
        found[walking] = left << half | right
        walking = walking[found[walking] >= count]
    return found.astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], vocabulary: dict, closing_id: int) -> Iterator[tuple[tuple[str, int], bool, np.ndarray]]:
    """Every document's ids, with the file and row at which its run of neighbouring rows begins, and whether it is the run's first."""
    encoder, run, following = shared_encoder(vocabulary), None, None
    for batch in batches:
        for file, row, ids in zip(batch["file"].to_pylist(), batch["row"].to_pylist(), encoder.encode(batch["text"]), strict=True):
            first = (file, row) != following
            run, following = (file, row) if first else run, (file, row + 1)
            yield run, first, np.append(ids, np.uint32(closing_id))


def _pieces(blocks: list[np.ndarray], start: int, length: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """The ids from place ``start`` of the stream cut at sequence ends: numbers of the sequences, place in them, and one row of ids each."""
    ids = np.concatenate(blocks)
    head = min(-start % length, len(ids))
    whole = (len(ids) - head) // length
    for at, end in ((0, head), (head, head + whole * length), (head + whole * length, len(ids))):
        if end > at:
            rows = ids[at:end].reshape(max(1, (end - at) // length), -1)
            yield (start + at) // length + np.arange(len(rows)), (start + at) % length, rows


def order_sequences(docs: DataFrame, vocabulary_path: str, length: int = LENGTH, closing_id: int = CLOSING_ID, key: int = KEY) -> DataFrame:
    """The ids of all sequences of ``docs`` (text), a DataFrame read from Parquet files, with their global slots: slot, start, ids.

    A sequence comes as one row, or as several that begin at ``start`` in it.  A first pass only
    counts the ids of each task, which gives every task its place in the stream.
    """
    found = read_vocabulary(vocabulary_path)
    kind = "<u2" if max([*found["ranks"].values(), *found["special"].values()]) < 1 << 16 else "<u4"
    vocabulary = docs.sparkSession.sparkContext.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for run, _, ids in _runs(batches, vocabulary.value, closing_id):
            totals[run] = totals.get(run, 0) + len(ids)
        yield pa.RecordBatch.from_pydict({"file": pa.array([file for file, _ in totals], pa.string()), "row": pa.array([row for _, row in totals], pa.int64()),
                                          "ids": pa.array(totals.values(), pa.int64())})

    texts = docs.select("text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    counts = sorted(map(tuple, texts.mapInArrow(count, "file string, row long, ids long").collect()))  # a row for each task and file
    ends = np.cumsum([0, *(ids for *_, ids in counts)]).tolist()
    places = docs.sparkSession.sparkContext.broadcast({(file, row): start for (file, row, _), start in zip(counts, ends)})
    total = -(-ends[-1] // length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed(blocks: list[np.ndarray], start: int) -> Iterator[pa.RecordBatch]:
            if blocks and start + sum(map(len, blocks)) == ends[-1]:
                blocks = [*blocks, np.full(-ends[-1] % length, closing_id, dtype=np.uint32)]
            for numbers, at, rows in _pieces(blocks, start, length) if blocks else ():
                yield pa.RecordBatch.from_pydict({"slot": permute(numbers, total, key), "start": pa.array(np.full(len(rows), at), pa.int32()),
                                                  "ids": pa.array([row.tobytes() for row in rows.astype(kind)], pa.binary())})

        blocks, start, held = [], 0, 0
        for run, first, ids in _runs(batches, vocabulary.value, closing_id):
            if first:
                yield from placed(blocks, start)
                blocks, start, held = [], places.value[run], 0
            blocks.append(ids)
            held += len(ids)
            if held >= 256 * length:
                # Up to the last sequence end; what follows it waits.
                joined = np.concatenate(blocks)
                cut = held - (start + held) % length
                yield from placed([joined[:cut]], start)
                blocks, start, held = [joined[cut:]], start + cut, held - cut
        yield from placed(blocks, start)

    return texts.mapInArrow(place, "slot long, start int, ids binary")


def write_shards(sequences: DataFrame, path: str, shard_records: int = SHARD_RECORDS) -> None:
    """Write sequences (slot, start, ids) in the order of their slots, one file in each folder ``shard=<number>``."""
    shard = F.floor(F.col("slot") / shard_records).alias("shard")
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", F.col("ids").cast("string").alias("ids")))), lambda piece: piece["ids"]), "")
    # The text writer puts out a string's bytes as they are, and ends each record with a line feed.
    sequences.select(shard, "slot", "start", "ids").repartition("shard").groupBy("shard", "slot").agg(whole.alias("record")) \
        .sortWithinPartitions("shard", "slot").select("shard", "record").write.partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str, record_bytes: int, first_slot: int = 0, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """The sequences from ``first_slot`` on: slot, shard, record (its number in the shard) and ids."""
    stride = record_bytes + 1
    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # no sequences, no shards
        files = files.withColumn("shard", F.lit(0))
    files = files.where(F.col("shard") >= first_slot // shard_records)
    return files.select("shard", "content", F.explode(F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)).alias("record")) \
        .select((F.col("shard") * shard_records + F.col("record")).alias("slot"), "shard", "record",
                F.substring("content", F.col("record") * stride + 1, F.lit(record_bytes)).alias("ids")) \
        .where(F.col("slot") >= first_slot)


def ordered_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as shards in training order, and returns what the shards hold."""
    path = scratch_dir(spark, "training-order")
    write_shards(order_sequences(read_table(spark, data_dir, "documents"), vocabulary_file()), path)
    return read_shards(spark, path, 2 * LENGTH)
