"""Texts that share most of their word shingles: an exact Jaccard join.

A text's set holds the hashes of its distinct runs of a few words.  Texts with the
same set are one from the start.  The rest goes in three steps:

1. Keys.  Each set gets keys made of the smallest of its hashes under several
   permutations.  Sets at the wanted similarity share a key but for a chance below
   ``MISS``, and sets that share one are put into a common group.
2. Tiles.  Within a group, sets of similar size meet in a tile: one size band and
   the next.  Tiles are cut into blocks that fit a task, and all blocks of a tile meet.
   A bitmap of each set, in which every hash flips one bit, bounds the overlap of two
   sets from above; pairs that could reach the similarity are then counted exactly,
   on sorted arrays.  Sets already linked through others aren't compared again, so a
   group of n copies takes about n comparisons.
3. The links' connected components are the result.

Odd rows: a null text counts as an empty one.  A text without words has an empty set
and is linked with nothing.  Ids may be null or repeat: each row is a document, and a
component is named by its smallest id.  ``without_near_copies`` keeps rows without an id,
and all rows that share the kept id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.components import connected_components
from loupe.llm.hot_keys import join_groups
from loupe.llm.text_arrays import distinct, mix, shingles, text_blocks, words
from loupe.session import checkpoint, read_table

#: Chance that two sets just at the wanted similarity share no key.
MISS = 1e-9
HASHES_PER_KEY = 5
BITS = 1024
#: Hashes in a block of a tile; a task holds two blocks.
BLOCK_HASHES = 2_000_000


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_blocks(column):
        hashes, first = shingles(*words(data, offsets), width)
        for at in range(len(first) - 1):
            yield distinct(hashes[first[at]:first[at + 1]])


def _keys(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` keys for each of the sets, none of which is empty."""
    hashes = np.concatenate(sets)
    first = np.concatenate([[0], np.cumsum([len(found) for found in sets])])[:-1]
    factors = mix(np.arange(1, count * HASHES_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((len(sets), count), dtype=np.uint64)
    for key in range(count):
        total = np.full(len(sets), key, dtype=np.uint64)
        for factor in factors[key * HASHES_PER_KEY:(key + 1) * HASHES_PER_KEY]:
            total = mix(total ^ np.minimum.reduceat(hashes * factor, first))
        keys[:, key] = total
    return keys


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each row's set: n_shingles, set_id (equal for equal sets, null for an empty one) and its keys."""
    count = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** HASHES_PER_KEY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, waiting, held = [], [], [], [], 0
            for found in _sets(batch["text"], width):
                sizes.append(len(found))
                ids.append(int(mix(found).sum(dtype=np.uint64).astype(np.int64)) if len(found) else None)
                if len(found):
                    waiting.append(found)
                    held += len(found)
                if held > 1 << 16:
                    keys.append(_keys(waiting, count))
                    waiting, held = [], 0
            if waiting:
                keys.append(_keys(waiting, count))
            filled = np.array([size > 0 for size in sizes], dtype=bool)
            ends = np.concatenate([[0], np.cumsum(filled * count)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint64), *(part.ravel() for part in keys)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "keys"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>")


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets which are linked, directly or through others."""
    order = np.argsort([len(found) for found in sets], kind="stable")
    sizes = np.array([len(sets[at]) for at in order], dtype=np.int64)
    bitmaps = np.stack([np.packbits(np.bincount((sets[at] & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1) for at in order]) \
        .view(np.uint64)
    free = np.arange(len(order))
    links = []
    while len(free):
        reached, free = [int(free[0])], free[1:]
        while reached and len(free):
            at = reached.pop()
            low, high = np.searchsorted(sizes[free], [-(-sizes[at] * percent // 100), sizes[at] * 100 // percent + 1])
            near = free[low:high]
            both = sizes[near] + sizes[at]
            differing = np.bitwise_count(bitmaps[near] ^ bitmaps[at]).sum(axis=1, dtype=np.int64)
            found = []
            for other in near[(both - differing) * (100 + percent) >= 2 * percent * both]:
                left, right = sets[order[at]], sets[order[other]]
                places = np.minimum(np.searchsorted(left, right), len(left) - 1)
                shared = int(np.count_nonzero(left[places] == right))
                if 100 * shared >= percent * (len(left) + len(right) - shared):
                    found.append(int(other))
            if found:
                links += [(int(order[at]), int(order[other])) for other in found]
                reached += found
                free = free[~np.isin(free, found)]
    return links


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): text_hash, n_shingles and component_id."""
    rows = checkpoint(describe_sets(docs, width, percent))
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.min("doc_id").alias("smallest_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"),
        F.count(F.lit(1)).alias("group_rows"))

    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("first_id"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    groups = connected_components(keyed.join(shared, "key").select(F.col("set_id").alias("a"), F.col("first_id").alias("b")))

    band = F.floor(F.log("n_shingles") / -math.log(percent / 100) + 1e-9)
    members = sets.select("row.*", "set_id", "n_shingles").join(groups.withColumnRenamed("node", "set_id"), "set_id") \
        .withColumn("band", F.explode(F.array(band, band + 1)))
    tiles = members.groupBy("component", "band").agg(F.ceil(F.sum("n_shingles") / BLOCK_HASHES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("sets")) \
        .where("sets > 1")
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    placed = members.join(tiles, ["component", "band"]).withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "text_hash", "set_id", "component", "band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))

    def run(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        links = np.array(link_sets(list(_sets(tile["text"], width)), percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    texts = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
    links = placed.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))) \
        .select("set_id", "text", "component", "band", "left", "right") \
        .groupBy("component", "band", "left", "right").applyInArrow(run, "a long, b long")
    parts = connected_components(links).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "smallest_id", "group_rows").join(parts, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("smallest_id").alias("component_id"))
    names = named.join(smallest, "component").select("set_id", "component_id", "group_rows")
    return join_groups(rows.drop("keys"), names, ["set_id"], "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), width=3, percent=90).drop("text_hash")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles: the one with the smallest id."""
    dropped = near_copies(docs).where("component_id <> doc_id").select("doc_id", "text_hash").distinct()
    return docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash")) \
        .join(dropped, ["doc_id", "text_hash"], "left_anti").select("document.*")
