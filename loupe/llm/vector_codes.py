"""Vectors compressed to one small code for each of their parts.

Every vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook of its position.  Codebooks are refined in rounds: parts
go to their nearest entries, and entries move to the mean of their parts.  All of it
is done in integers, so results don't depend on how the rows are split over tasks.

The nearest entry is found by Orchard's search.  Each entry has a list of all entries
by their distance from it.  A part starts at one entry and goes through that entry's list; when
an entry in it is nearer, the search jumps to the list of that one.  Entries seen before are
marked and not measured again.  Beyond twice the part's distance from the current entry
no nearer one can follow, and the search ends.

Odd rows: vectors that are null or hold null, NaN or infinite components are left out.
Codebooks have the length that most vectors have (of equally frequent ones the largest), filled up with
zeros to whole parts.  Vectors of another length, or with components too large for exact
sums, keep their row, with null for code and error.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.vectors import as_matrix, is_finite, scaled_cells
from loupe.session import checkpoint, read_table


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, of equally near ones the first, and its squared distance."""
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    nearest = np.zeros(len(parts), dtype=np.int64)
    distance = ((parts - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(parts), len(entries)), dtype=bool)
    seen[:, 0] = True
    place = np.zeros(len(parts), dtype=np.int64)
    searching = np.arange(len(parts))
    while len(searching):
        current = nearest[searching]
        following = lists[current, place[searching]]
        within = between[current, following] <= 4 * distance[searching]
        searching, following = searching[within], following[within]
        place[searching] += 1
        new = ~seen[searching, following]
        rows, found = searching[new], following[new]
        seen[rows, found] = True
        measured = ((parts[rows] - entries[found]) ** 2).sum(axis=1)
        better = (measured < distance[rows]) | ((measured == distance[rows]) & (found < nearest[rows]))
        rows = rows[better]
        nearest[rows], distance[rows], place[rows] = found[better], measured[better], 0
        searching = searching[place[searching] < len(entries)]
    return nearest, distance


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors' parts by position: parts x vectors x components."""
    cells = as_matrix(column, np.int64)
    cells = np.pad(cells, ((0, 0), (0, -cells.shape[1] % parts)))
    return cells.reshape(len(cells), parts, -1).transpose(1, 0, 2)


def _refined(cells: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round; tasks send one row of sums for each entry."""
    parts, entries, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for batch in batches:
            for part, rows in enumerate(_cut(batch["cells"], parts) if len(batch) else ()):
                nearest, _ = nearest_entries(rows, codebooks[part])
                counts[part] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[part], nearest, rows)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "count", "sums"])

    totals = cells.select("cells").mapInArrow(run, "part long, entry long, count long, sums array<long>") \
        .groupBy("part", "entry").agg(F.sum("count"), F.array(*(F.sum(F.col("sums")[at]) for at in range(length))))
    refined = codebooks.copy()
    for part, entry, count, sums in totals.collect():  # one row for each entry
        refined[part, entry] = [total // count for total in sums]
    return refined


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """One row for each finite vector of ``vectors`` (vec_id, embedding, label).

    Columns: vec_id, code (the entries' numbers, two hex digits for each part), error (squared
    distance from the entries), label_error (its sum over the rows with that label) and
    codebooks_sha256 (of all components of the codebooks, in order, as decimals joined by commas).
    """
    finite = vectors.where(is_finite("embedding")).select("vec_id", "label", "embedding")
    usual = finite.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    cells = F.when(F.size("embedding") == length, scaled_cells("embedding", scale, math.sqrt(2 ** 62 / (length + parts))))
    stored = checkpoint(finite.select("vec_id", "label", cells.alias("cells")))
    whole = stored.where("cells IS NOT NULL")

    first = whole.orderBy(F.asc_nulls_last("vec_id"), "cells").select("cells").limit(entries).toArrow()["cells"]
    codebooks = _cut(first, parts) if len(first) and length else np.zeros((parts, 1, 1), dtype=np.int64)
    for _ in range(rounds if length else 0):
        codebooks = _refined(whole, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = np.asarray(batch["cells"].is_valid())
            codes, errors = np.full(len(batch), None, dtype=object), np.zeros(len(batch), dtype=np.int64)
            if length and filled.any():
                found = [nearest_entries(rows, codebooks[part]) for part, rows in enumerate(_cut(batch["cells"].drop_null(), parts))]
                codes[filled] = [bytes(row.tolist()).hex() for row in np.stack([nearest for nearest, _ in found], axis=1)]
                errors[filled] = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(errors, mask=~filled)],
                                             names=["vec_id", "label", "code", "error"])

    label_type = stored.schema["label"].dataType.simpleString()
    coded = checkpoint(stored.mapInArrow(run, f"vec_id long, label {label_type}, code string, error long"))
    totals = checkpoint(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left") \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as eight codes of sixteen entries each."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))
