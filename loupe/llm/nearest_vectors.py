"""Nearest vectors by cosine, found by counting collisions.

All vectors are scaled to length one, so that the largest cosine is the smallest distance, and
projected on a number of random directions.  For each direction the projections are kept as a sorted
array.  A query opens a window around its own projection in every array; a vector inside
the window collides with the query there.  Vectors that collide in half of the directions are
verified: their cosine is computed from the original components.

Windows start narrow and widen, and each time only what is new in them is counted.  How likely a vector
collides depends only on its distance and the window's width, so a width has a distance
within which a vector is verified with a chance of ``recall`` or more.  A query ends once
its last wanted neighbour lies within that distance.  There is no limit on the number of
verified vectors: where all are about equally far, the windows grow until enough of them are seen.

Vectors and queries are dealt into blocks by their ids.  Each block of queries meets
each block of vectors in a task of its own with its own sorted arrays, and the best of all blocks
are merged.  Both kinds of blocks have bounded sizes, so a task's memory doesn't grow with the table.

Odd rows: vectors that are null, without components, all zero, or hold null, NaN or infinite
components take no part, nor do rows without id.  Vectors are compared with those of their own
length.  Rows that share an id with the query aren't its neighbours; of several rows with one id
the first in the order of components counts.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.llm.vectors import as_matrix, is_finite
from loupe.session import read_table

DIRECTIONS = 64
#: A vector that collides in so many directions is verified.
COLLISIONS = DIRECTIONS // 2
#: Half the width of a query's first window; vectors have length one.
FIRST_REACH = 0.05
#: Smallest and largest number of rows in a block.
BLOCK_ROWS = (4096, 131_072)


@lru_cache
def reach_for(recall: float) -> float:
    """Half a window's width, as a multiple of the distance at which a vector is verified with a chance of ``recall``."""
    def verified(chance: float) -> float:
        return sum(math.comb(DIRECTIONS, hits) * chance ** hits * (1 - chance) ** (DIRECTIONS - hits) for hits in range(COLLISIONS, DIRECTIONS + 1))

    low, high = 0.0, 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if verified(middle) < recall else (low, middle)
    return NormalDist().inv_cdf((1 + high) / 2)


def _unscaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with each one's exponent taken out, which is exact and keeps squares in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


class CollisionIndex:
    """Sorted projections of a block of vectors, none of which is zero; ``ids`` ascend.

    The sorted arrays of all directions are one array, in which each direction's values are lifted
    above those of the one before.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, _unscaled(vectors)
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.units = self.vectors / self.norms[:, None]
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], DIRECTIONS))
        projections = (self.units @ self.directions).T
        order = np.argsort(projections, axis=1)
        self.lifts = (1 + 2 * np.abs(projections).max()) * np.arange(DIRECTIONS)
        self.projections = (np.take_along_axis(projections, order, axis=1) + self.lifts[:, None]).ravel()
        self.first = np.arange(DIRECTIONS) * len(ids)
        self.rows = order.astype(np.int32).ravel()

    def _window(self, centre: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """For each direction, the places of the projections at most ``reach`` away from the centre."""
        low = np.searchsorted(self.projections, centre + self.lifts - reach)
        high = np.searchsorted(self.projections, centre + self.lifts + reach, side="right")
        return np.clip(low, self.first, self.first + len(self.ids)), np.clip(high, self.first, self.first + len(self.ids))

    def _colliding(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each vector occurs between the given places of the sorted arrays."""
        sizes = ends - starts
        skipped = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(starts - skipped, sizes)
        return np.bincount(self.rows[places], minlength=len(self.ids))

    def search(self, query_id: int, query: np.ndarray, count: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``count`` nearest vectors found, nearest first."""
        query = _unscaled(query[None])[0]
        norm = np.sqrt((query ** 2).sum())
        unit = query / norm
        centre = unit @ self.directions
        low, high = self._window(centre, 0)
        hits = self._colliding(low, high)
        waiting = self.ids != query_id
        found, cosines = np.empty(0, dtype=np.int64), np.empty(0)
        reach = FIRST_REACH
        while waiting.any():
            wider_low, wider_high = self._window(centre, reach)
            hits += self._colliding(np.concatenate([wider_low, high]), np.concatenate([low, wider_high]))
            low, high = wider_low, wider_high
            rows = np.flatnonzero((hits >= COLLISIONS) & waiting)
            waiting[rows] = False
            if len(rows) > count:  # a quick product leaves out those that can't be among the nearest
                quick = self.units[rows] @ unit
                rows = rows[quick >= np.partition(quick, -count)[-count] - 1e-9]
            found = np.concatenate([found, rows])
            cosines = np.concatenate([cosines, (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)])
            best = np.lexsort((found, -cosines))[:count]
            found, cosines = found[best], cosines[best]
            wanted = reach_for(recall) * math.sqrt(max(0.0, 2 - 2 * cosines[-1])) if len(found) == count else math.inf
            if wanted <= reach:
                break
            reach = min(2 * reach, wanted)
        return self.ids[found], cosines


def _of_each_id(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of repeated ids the first vector by its components."""
    ids, vectors = block["vec_id"].to_numpy(), as_matrix(block["embedding"], np.float64)
    order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], vectors[order]


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5, recall: float = 0.95) -> DataFrame:
    """The ``count`` vectors of ``vectors`` (vec_id, embedding) with the largest cosine to each row that ``is_query`` marks.

    Columns: query_id, rank (from 1, equal cosines by the smaller vec_id), vec_id and score.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)) \
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    rows = min(max(total // 64, BLOCK_ROWS[0]), BLOCK_ROWS[1])
    blocks, query_blocks = 1 + total // rows, 1 + asking // rows

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, asks: bool) -> DataFrame:
        return rows.select("vec_id", "embedding", F.lit(asks).alias("asks"), F.size("embedding").alias("length"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    def run(pair: pa.Table) -> pa.Table:
        asks = pair["asks"]
        queries, base = pair.filter(asks), pair.filter(pc.invert(asks))
        found = []
        if len(queries) and len(base):
            index = CollisionIndex(*_of_each_id(base))
            for query_id, query in zip(*_of_each_id(queries)):
                ids, cosines = index.search(query_id, query, count, recall)
                found.append((np.full(len(ids), query_id), ids, cosines))
        columns = [np.concatenate(column) for column in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    near = dealt(usable, "block", blocks, "query_block", query_blocks, False) \
        .unionByName(dealt(usable.where("asks"), "query_block", query_blocks, "block", blocks, True)) \
        .groupBy("length", "block", "query_block").applyInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
