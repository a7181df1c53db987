"""Laws and brute-force checks of the jobs that train models on the tables."""

import math

import pytest

from loupe.functions.costs import normaliser
from loupe.plans import  training
from loupe.session import read_table


def _auc(pairs):
    """Chance that a random positive lies above a random negative, by comparing all pairs."""
    pos, neg = ([v for v, label in pairs if label == wanted] for wanted in (1, 0))
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None


def test_trained_forest_scores_all_applicants(spark, sf001):
    rows = training.forest_train_and_score(spark, sf001).collect()
    scale = normaliser("standard", len(rows), 256)
    assert len(rows) == read_table(spark, sf001, "applicants").count()
    assert all(0 < r["score"] <= 1 and r["score"] == pytest.approx(2 ** (-r["mean_path"] / scale)) for r in rows)


def test_settings_sweep_keeps_the_best_forest(spark, sf0001, monkeypatch):
    monkeypatch.setattr(training, "SWEEP_TREES", (2, 10))
    monkeypatch.setattr(training, "SWEEP_SAMPLES", (64,))
    rows = training.forest_settings_sweep(spark, sf0001).collect()
    assert [(r["mode"], r["num_trees"], r["max_height"]) for r in rows] == [
        ("compat", 2, 5), ("compat", 10, 5), ("standard", 2, 6), ("standard", 10, 6)]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["auc"] == max(r["auc"] for r in rows)


def test_later_applicants_change_no_earlier_quarter(spark, sf0001, tmp_path):
    apps = read_table(spark, sf0001, "applicants")
    apps.where("applied_at < '2022-07-01'").write.parquet(str(tmp_path / "applicants.parquet"))
    some = training.forest_walk_forward(spark, str(tmp_path), num_trees=10).orderBy("quarter").collect()
    every = training.forest_walk_forward(spark, sf0001, num_trees=10).orderBy("quarter").collect()
    assert some == every[:len(some)] and len(every) > len(some) > 1
    assert sum(r["applicants"] for r in every) == apps.count()
