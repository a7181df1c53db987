"""Worked examples with known answers: draws, leaf costs, a hand-made forest, AUC, CSV, sequences."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.functions.costs import leaf_adjustment, leaf_adjustment_scalar, normaliser
from loupe.operators import scoring as SC


COMPAT = {0: 1, 1: 1, 2: 0, 3: 1, 4: 2, 5: 2, 8: 4, 256: 11, 1000: 13}
STANDARD = {0: 0, 1: 0, 2: 1, 3: 1.207392, 4: 1.851656, 5: 2.327020, 8: 3.296252, 256: 10.244771,
            1000: 12.969941}


@pytest.mark.parametrize("mode,table", [("compat", COMPAT), ("standard", STANDARD)])
def test_leaf_adjustment_tables(spark, mode, table):
    for n, want in table.items():
        assert leaf_adjustment_scalar(n, mode) == pytest.approx(want, abs=1e-6)
    df = spark.createDataFrame([(n,) for n in table], "n long")
    got = {r["n"]: r["a"] for r in df.select("n", leaf_adjustment(F.col("n"), mode).alias("a")).collect()}
    for n, want in table.items():
        assert got[n] == pytest.approx(want, abs=1e-6)


NODES = [  # tree_id, node_id, parent_id, depth, size, feature, threshold
    (0, 1, None, 0, 8, 0, 5.0), (0, 2, 1, 1, 7, 1, 1.0), (0, 3, 1, 1, 1, None, None),
    (0, 4, 2, 2, 2, None, None), (0, 5, 2, 2, 5, None, None),
    (1, 1, None, 0, 8, 1, 3.0), (1, 2, 1, 1, 8, None, None), (1, 3, 1, 1, 0, None, None),
]
ROWS = [(1, [9.0, 0.0]), (2, [1.0, 0.5]), (3, [1.0, 2.0]), (4, [5.0, 3.0])]
EXPECTED = {  # id: (compat mean, compat score, standard mean, standard score)
    1: (3.5, 0.829762, 2.648126, 0.573007), 2: (3.5, 0.829762, 3.648126, 0.464339),
    3: (4.5, 0.786679, 4.311636, 0.403869), 4: (2.0, 0.898851, 1.0, 0.810355),
}


def _hand_made(spark, mode):
    nodes = spark.createDataFrame(
        [(7, t, n, p, d, s, f, thr, None if f is None else -10.0, None if f is None else 10.0)
         for t, n, p, d, s, f, thr in NODES],
        "model_id int, tree_id int, node_id long, parent_id long, depth int, size long, feature int, "
        "threshold double, lo double, hi double")
    models = spark.createDataFrame(
        [(7, mode, 1, 2, 8, 3, 1000, ["a", "b"])],
        "model_id int, mode string, seed long, num_trees int, sample_size int, max_height int, n_train long, "
        "feature_names array<string>")
    rows = spark.createDataFrame([(i, x[0], x[1]) for i, x in ROWS], "id long, a double, b double")
    return models, nodes, rows


@pytest.mark.parametrize("mode", ["compat", "standard"])
def test_hand_made_forest_scores(spark, mode):
    models, nodes, rows = _hand_made(spark, mode)
    col = 0 if mode == "compat" else 2
    forests = SC.load_forests(models, nodes)
    walked = {r["id"]: r for r in SC.score(rows, forests, ["id"]).collect()}
    grouped = {r["id"]: r for r in SC.score(rows, SC.load_forests(models, nodes, group_nodes=15), ["id"]).collect()}
    for i, want in EXPECTED.items():
        for got in (walked[i], grouped[i]):
            assert got["mean_path"] == pytest.approx(want[col], abs=1e-6)
            assert got["score"] == pytest.approx(want[col + 1], abs=1e-6)


def test_hand_made_forest_leaves(spark):
    models, nodes, rows = _hand_made(spark, "compat")
    forests = SC.load_forests(models, nodes)
    leaves = {(r["id"], r["tree_id"]): r["leaf_id"] for r in SC.path_lengths(rows, forests, ["id"]).collect()}
    assert [leaves[(i, 0)] for i in (1, 2, 3, 4)] == [3, 4, 5, 3]
    assert [leaves[(i, 1)] for i in (1, 2, 3, 4)] == [2, 2, 2, 3]


def test_trace_visits_root_first_and_ends_at_leaf(spark):
    models, nodes, rows = _hand_made(spark, "standard")
    forests = SC.load_forests(models, nodes)
    steps = SC.trace(rows.where("id = 3"), forests, ["id"]).where("tree_id = 0").orderBy("step").collect()
    assert [s["node_id"] for s in steps] == [1, 2, 5]
    assert [s["went"] for s in steps] == ["left", "right", None]
    assert steps[-1]["adjustment"] == pytest.approx(2.327020, abs=1e-6)
    assert steps[0]["feature_name"] == "a" and steps[0]["value"] == 1.0


def test_non_finite_features_score_null(spark):
    models, nodes, _ = _hand_made(spark, "standard")
    rows = spark.createDataFrame([(1, float("nan"), 1.0), (2, float("inf"), 1.0), (3, None, 1.0)],
                                 "id long, a double, b double")
    got = {r["id"]: r["score"] for r in SC.score(rows, SC.load_forests(models, nodes), ["id"]).collect()}
    assert got[1] is None and got[2] is None and got[3] is not None


def test_normaliser_by_mode():
    assert normaliser("compat", 1000, 8) == 13
    assert normaliser("standard", 1000, 8) == pytest.approx(3.296252, abs=1e-6)


# Made-up intake file for the test: unnamed first column, padding, NA and a repeated header.
STAND_IN = [",label,f0,f1", "1,1, 0.5 ,NA", "2,0,0.25,10", ",label,f0,f1", "3,0,0.75,30", "4,1,NA,40"]


def _lines(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, l, None) for i, l in enumerate(lines)],
                                 "file_name string, line_no long, line string, received_at timestamp")
