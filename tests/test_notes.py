"""Risk learned from free-text notes, on notes made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from loupe.plans import notes

SCHEMA = "applicant_id long, delinquent int, officer_note string"


def _risk(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(str(folder / "applicants.parquet"))
    return {r["applicant_id"]: (r["outcome"], r["probability"]) for r in notes.officer_note_risk(spark, str(folder)).collect()}


def test_one_telling_word_ranks_the_notes(spark, tmp_path):
    draw = random.Random(3)
    rows = []
    for n in range(1200):
        words = [f"w{draw.randint(0, 3000)}" for _ in range(draw.choice([3, 10, 400]))]
        rows.append((n, int(n % 10 == 0), " ".join(words + ["Überfällig"] * (n % 10 == 0))))
    rows += [(5000, None, "w1 ÜBERFÄLLIG"), (5001, None, "w1 w2"), (5002, 7, "w1\n\tüberfällig "), (5003, 1, " ✓ -"), (5004, 0, None)]
    got = _risk(spark, tmp_path, rows)
    assert len(got) == 1203 and got[5000] == got[5002] and got[5000][0] is None
    assert got[5000][1] > 0.5 > got[5001][1]
    bad, good = ([p for outcome, p in got.values() if outcome == wanted] for wanted in (1, 0))
    assert sum(b > g for b in bad for g in good) >= 0.95 * len(bad) * len(good)


def test_one_outcome_teaches_nothing(spark, tmp_path):
    assert _risk(spark, tmp_path, [(1, 1, "late"), (2, 1, "again"), (3, None, "late")]) == {1: (1, None), 2: (1, None), 3: (None, None)}
    assert _risk(spark, tmp_path, []) == {}


def test_every_note_with_a_word_is_judged(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = notes.officer_note_risk(spark, folder).collect()
        book = spark.read.parquet(f"{folder}/applicants.parquet").where(F.col("officer_note").rlike(r"[\p{L}\p{Nd}]"))
        assert sorted(r["applicant_id"] for r in rows) == sorted(r["applicant_id"] for r in book.collect())
        assert all(r["probability"] == pytest.approx(0.5, abs=0.5) for r in rows if r["probability"] is not None)
