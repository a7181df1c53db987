"""Vectors grouped around centroids, with exact integer distances.

Centroids are refined in rounds: vectors go to the nearest centroid, and centroids
move to the mean of their vectors.  Most distances are never computed.  The vectors'
principal axes are found first, and each vector is stored with its coordinates on the
leading axes and the length of what is left.  For a vector and a centroid, the squared
distance on those axes plus the squared difference of those lengths is never more than
their true squared distance.  Only centroids whose bound does not exceed the best distance so
far are measured, in integers.  The axes thus decide how much work is saved, never the result.

Odd rows: only vectors with ``length`` components take part, none null, NaN, infinite or too large
for exact sums (2**21 at the usual scale).  With fewer vectors than centroids, each vector starts one.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.vectors import as_matrix, is_finite, scaled_cells
from loupe.session import checkpoint, read_table

#: Coordinates kept of each rotated vector.
LEADING_AXES = 16
#: Components up to this size keep a squared distance of 64 components in a long.
LARGEST_CELL = 2 ** 27


def _axes(cells: DataFrame, length: int, leading: int) -> np.ndarray:
    """The leading principal axes of all vectors; tasks send one row of sums for each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((length + 1, length + 1))
        for batch in batches:
            if len(batch):
                rows = np.pad(as_matrix(batch["cells"], np.float64), ((0, 0), (0, 1)), constant_values=1)
                sums += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1)), pa.array(list(sums), pa.list_(pa.float64()))], names=["row", "sums"])

    totals = cells.select("cells").mapInArrow(run, "row long, sums array<double>") \
        .groupBy("row").agg(F.array(*(F.sum(F.col("sums")[at]) for at in range(length + 1)))).orderBy("row").collect()
    sums = np.array([row[1] for row in totals])
    mean = sums[-1, :-1] / sums[-1, -1]
    _, axes = np.linalg.eigh(sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean))
    return axes[:, ::-1][:, :leading]


def rotated(cells: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates on the axes, and the length of what they leave."""
    leading = cells @ axes
    return leading, np.linalg.norm(cells - leading @ axes.T, axis=1)


def nearest_centroids(cells: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equally near ones the first, and its squared distance."""
    centre_leading, centre_rest = rotated(centroids.astype(np.float64), axes)
    bounds = np.stack([((leading - centre) ** 2).sum(axis=1) + (rest - left) ** 2 for centre, left in zip(centre_leading, centre_rest)], axis=1)
    # rounding must never lift a bound above the true distance
    sizes = (leading ** 2).sum(axis=1) + rest ** 2
    bounds -= 1e-9 * (1 + sizes[:, None] + (centre_leading ** 2).sum(axis=1) + centre_rest ** 2)
    nearest = bounds.argmin(axis=1)
    distance = ((cells - centroids[nearest]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (nearest != number))
        measured = ((cells[rows] - centroid) ** 2).sum(axis=1)
        better = (measured < distance[rows]) | ((measured == distance[rows]) & (number < nearest[rows]))
        nearest[rows[better]], distance[rows[better]] = number, measured[better]
    return nearest, distance


def vector_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row for each usable vector of ``vectors`` (vec_id, embedding).

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (its sums over the cluster
    and over all vectors) and centroid_sha256 (of the centroid's components as decimals joined by
    commas).  The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``.
    """
    cells = vectors.where(is_finite("embedding") & (F.size("embedding") == length)) \
        .select("vec_id", scaled_cells("embedding", scale, LARGEST_CELL).alias("cells")).where("cells IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = cells.orderBy(order, "cells").select("cells").limit(clusters).toArrow()["cells"]
    schema = "vec_id long, cluster int, distance long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = as_matrix(first, np.int64)
    axes = _axes(cells, length, min(LEADING_AXES, length))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leading, rest = rotated(as_matrix(batch["cells"], np.float64), axes)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cells"], pa.array(list(leading), pa.list_(pa.float64())), pa.array(rest)],
                                                 names=["vec_id", "cells", "leading", "rest"])

    stored = checkpoint(cells.mapInArrow(store, "vec_id long, cells array<int>, leading array<double>, rest double"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = as_matrix(batch["cells"], np.int64)
        return cells, *nearest_centroids(cells, as_matrix(batch["leading"], np.float64), batch["rest"].to_numpy(), centroids, axes)

    def refined(centroids: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
            for batch in batches:
                if len(batch):
                    cells, nearest, _ = assigned(batch, centroids)
                    counts += np.bincount(nearest, minlength=len(centroids))
                    np.add.at(sums, nearest, cells)
            filled = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))],
                                             names=["cluster", "count", "sums"])

        totals = stored.mapInArrow(run, "cluster long, count long, sums array<long>") \
            .groupBy("cluster").agg(F.sum("count"), F.array(*(F.sum(F.col("sums")[at]) for at in range(length))))
        moved = centroids.copy()
        for cluster, count, sums in totals.collect():  # one row for each centroid
            moved[cluster] = [total // count for total in sums]
        return moved

    for _ in range(rounds):
        centroids = refined(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, nearest, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    placed = checkpoint(stored.mapInArrow(place, schema))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    facts = vectors.sparkSession.createDataFrame(
        [(cluster, total, sum(inertia.values()), digests[cluster]) for cluster, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings around sixteen centroids."""
    return vector_clusters(read_table(spark, data_dir, "embeddings"))
