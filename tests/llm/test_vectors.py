"""Operators over vectors against plain Python and brute force, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loupe.llm.clusters import vector_clusters
from loupe.llm.nearest_vectors import nearest_vectors
from loupe.llm.vector_codes import nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"
#: Vectors that are no vectors, made up for the test.
UNUSABLE = [None, [float("nan")] + [0.5] * 63, [float("inf")] * 64, [None] + [0.1] * 63]


def made_up(seed, count, width=64, spread=0.4):
    """Vectors around a few centres, some of them copies or scaled copies of others, with null labels."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    found = centres[rng.integers(0, 6, count)] + spread * rng.normal(size=(count, width))
    found[count // 2:count // 2 + count // 8] = found[0]
    found[3] = 2 * found[4]
    return [(at * 5, row.astype(np.float32).tolist(), None if at % 7 == 0 else at % 3) for at, row in enumerate(found)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' AS cells", "'mine' AS cluster", "'mine' AS score", "'mine' AS block").repartition(3)


def floors(vector, scale):
    return [math.floor(scale * x) for x in vector]


def nearest(cells, entries):
    return min((sum((a - b) ** 2 for a, b in zip(cells, entry)), number) for number, entry in enumerate(entries))


def refined(entries, rows):
    groups = [[row for row in rows if nearest(row, entries)[1] == number] for number in range(len(entries))]
    return [[sum(column) // len(group) for column in zip(*group)] if group else entry for group, entry in zip(groups, entries)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("count", [9, 150])
def test_codes_match_plain_rounds(spark, count):
    rows = made_up(1, count)
    cut = {vec_id: [floors(vector, 4096)[at:at + 8] for at in range(0, 64, 8)] for vec_id, vector, _ in rows}
    books = [[cut[vec_id][part] for vec_id in sorted(cut)[:16]] for part in range(8)]
    for _ in range(6):
        books = [refined(book, [parts[part] for parts in cut.values()]) for part, book in enumerate(books)]
    found = {vec_id: [nearest(part, book) for part, book in zip(parts, books)] for vec_id, parts in cut.items()}
    errors = {vec_id: sum(distance for distance, _ in codes) for vec_id, codes in found.items()}
    of_label = {label: sum(errors[row[0]] for row in rows if row[2] == label) for label in {row[2] for row in rows}}
    expected = [(vec_id, "".join(f"{code:02x}" for _, code in found[vec_id]), errors[vec_id], of_label[label],
                 digest(x for book in books for entry in book for x in entry)) for vec_id, _, label in rows]
    unusable = [(-1 - at, vector, 1) for at, vector in enumerate(UNUSABLE)]
    assert sorted(map(tuple, vector_codes(frame(spark, rows + unusable)).collect())) == expected


def test_nearest_entries_with_ties_and_equal_entries():
    rng = np.random.default_rng(5)
    parts, entries = rng.integers(-3, 4, (2000, 3)), rng.integers(-3, 4, (16, 3))
    entries[9] = entries[2]
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    found, distance = nearest_entries(parts, entries)
    assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_vectors_of_another_length_or_size_keep_their_row(spark):
    rows = made_up(2, 40, width=10) + [(1000, [1.0, 2.0], 1), (1001, [1e30] * 10, 1), (1002, [], None)]
    found = {row["vec_id"]: row for row in vector_codes(frame(spark, rows)).collect()}
    assert len(found) == 43 and all(len(found[row[0]]["code"]) == 16 for row in rows[:40])
    assert all(found[vec_id]["code"] is None and found[vec_id]["error"] is None for vec_id in (1000, 1001, 1002))


@pytest.mark.parametrize("count", [9, 300])
def test_clusters_match_plain_rounds(spark, count):
    rows = made_up(3, count)
    cells = {vec_id: floors(vector, 64) for vec_id, vector, _ in rows}
    centroids = [cells[vec_id] for vec_id in sorted(cells, key=lambda vec_id: hashlib.sha256(f"1:{vec_id}".encode()).hexdigest())[:16]]
    for _ in range(3):
        centroids = refined(centroids, list(cells.values()))
    placed = {vec_id: nearest(row, centroids) for vec_id, row in cells.items()}
    expected = [(vec_id, cluster, distance, sum(d for d, c in placed.values() if c == cluster), sum(d for d, _ in placed.values()), digest(centroids[cluster]))
                for vec_id, (distance, cluster) in placed.items()]
    unusable = [(-1 - at, vector, 1) for at, vector in enumerate([*UNUSABLE, [1.0] * 63, []])]
    assert sorted(map(tuple, vector_clusters(frame(spark, rows + unusable)).collect())) == expected


def by_brute_force(rows, count):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], dtype=np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for at in np.flatnonzero(ids % 50 == 0):
        cosines = units @ units[at]
        order = [other for other in np.lexsort((ids, -cosines.round(12))) if other != at][:count]
        found[int(ids[at])] = [(int(ids[other]), float(cosines[other])) for other in order]
    return found


@pytest.mark.parametrize("spread", [0.4, 50])
def test_nearest_vectors_against_all(spark, spread, monkeypatch):
    monkeypatch.setattr("loupe.llm.nearest_vectors.BLOCK_ROWS", (500, 500))
    rows = made_up(4, 2000, spread=spread)
    unusable = [(-50 * (1 + at), vector, 1) for at, vector in enumerate([*UNUSABLE, [0.0] * 64, []])]
    found = {}
    for query_id, rank, vec_id, score in nearest_vectors(frame(spark, rows + unusable), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(query_id, []).append((vec_id, score))
        assert rank == len(found[query_id])
    expected = by_brute_force(rows, 5)
    assert found.keys() == expected.keys()
    same = [len({vec_id for vec_id, _ in found[query]} & {vec_id for vec_id, _ in near}) / 5 for query, near in expected.items()]
    assert np.mean(same) >= 0.93
    scores = {(query, vec_id): score for query, near in expected.items() for vec_id, score in near}
    assert all(abs(scores.get((query, vec_id), score) - score) < 1e-12 for query, near in found.items() for vec_id, score in near)
    assert found[0] == sorted(found[0], key=lambda pair: (-pair[1], pair[0]))


def test_few_vectors_are_all_found(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [-3.0, 0.0], 1), (2, [0.0, 1e30], 1), (50, [1.0, 0.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    found = nearest_vectors(frame(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_tables_give_empty_results(spark):
    for rows in ([], [(1, None, 2)]):
        vectors = frame(spark, rows)
        assert vector_codes(vectors).count() == vector_clusters(vectors).count() == nearest_vectors(vectors, F.lit(True)).count() == 0
