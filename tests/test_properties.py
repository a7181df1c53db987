"""Brute-force and round-trip checks on small rows built here, odd rows included."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from loupe.functions.cells import split_cells
from loupe.operators import scoring as SC
from loupe.operators import sequences as Q
from loupe.operators.model_tables import model_check


def test_csv_round_trip_matches_python_writer(spark):
    rng = random.Random(7)
    alphabet = ['a', 'b', '1', '.', ',', '"', ' ', 'x', '-', 'é']
    rows = []
    for _ in range(300):
        cells = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))).strip() for _ in range(rng.randint(1, 6))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(cells)
        rows.append((buf.getvalue(), cells))
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = {r["line"]: r["c"] for r in df.select("line", split_cells(F.col("line")).alias("c")).collect()}
    for line, cells in rows:
        expect = cells if cells != [""] else [""]
        assert got[line] == expect, line


def _python_positions(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r[1], r[2]))):
            out[(k, r[1], r[2])] = (i + 1, len(rs))
    return out


@pytest.fixture(scope="module")
def skewed_rows():
    """One hot key holding most rows, a few small keys and a single-row key."""
    rng = random.Random(3)
    rows = [(0, t, i, rng.choice([0, 0, 0, 5, 40, None]), rng.uniform(0.99, 1.02), rng.uniform(-5, 5))
            for i, t in enumerate(rng.sample(range(100000), 3000))]
    for k in range(1, 6):
        rows += [(k, t, 10000 * k + i, rng.choice([0, 1, None]), 1.01, 1.0) for i, t in enumerate(range(k * 3))]
    rows.append((9, 1, 99999, 0, 1.0, 2.0))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "k long, t long, id long, late int, r double, c double").repartition(7)


def test_positions_split_hot_key(spark, skewed_rows):
    got = Q.with_positions(_df(spark, skewed_rows), ["k"], ["t", "id"], num_partitions=6).collect()
    want = _python_positions(skewed_rows)
    assert len(got) == len(skewed_rows)
    for r in got:
        assert (r["position"], r["length"]) == want[(r["k"], r["t"], r["id"])]
    segs = Q.segment(_df(spark, skewed_rows), ["k"], ["t", "id"], num_partitions=6)
    assert segs.where("k = 0").select("_seg").distinct().count() > 1


def test_running_count_and_first(spark, skewed_rows):
    flag = F.col("late").isNull() | (F.col("late") != 0)
    got = Q.running_count(_df(spark, skewed_rows), ["k"], ["t", "id"], flag, "seen", num_partitions=5,
                          first="first").collect()
    by_key = {}
    for r in skewed_rows:
        by_key.setdefault(r[0], []).append(r)
    want = {}
    for k, rs in by_key.items():
        seen, first = 0, None
        for i, r in enumerate(sorted(rs, key=lambda r: (r[1], r[2]))):
            if r[3] is None or r[3] != 0:
                seen += 1
                first = first or i + 1
            want[r[2]] = seen
        for r in rs:
            want[("first", k)] = first
    for r in got:
        assert r["seen"] == want[r["id"]]
        assert r["first"] == want[("first", r["k"])]


def test_affine_folds_match_sequential_loop(spark, skewed_rows):
    got = {r["k"]: r for r in Q.affine_folds(_df(spark, skewed_rows), ["k"], ["t", "id"], F.col("r"), F.col("c"),
                                            num_partitions=6).collect()}
    by_key = {}
    for r in skewed_rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        seq = sorted(rs, key=lambda r: (r[1], r[2]))
        left = 0.0
        for r in seq:
            left = left * r[4] + r[5]
        right = 0.0
        for r in reversed(seq):
            right = right * r[4] + r[5]
        assert got[k]["fold_left"] == pytest.approx(left, rel=1e-9, abs=1e-9)
        assert got[k]["fold_right"] == pytest.approx(right, rel=1e-9, abs=1e-9)


def _fold(steps):
    balance = 0.0
    for factor, addend in steps:
        balance = balance * factor + addend
    return balance


@pytest.mark.parametrize("steps", [
    [(1.01, (-1) ** i * (i % 97)) for i in range(100_000)],               # overflows and stays infinite
    [(1e200, c) for c in (5.0, -3.0, 2.0, -1.0)],
    [(1.01 if i < 40_000 else 0.98, 5.0 - i % 9) for i in range(80_000)],  # overflows from one end, shrinks again
    [(1.3 if i % 9000 < 3000 else 0.7, 1.0) for i in range(50_000)],      # large in between, never infinite from the left
    [(-1.5, 2.0)] * 30_000 + [(0.0, 1.0)] * 3 + [(-0.5, 2.0)] * 20_000,    # infinity times zero is no number
])
def test_folds_of_a_long_sequence_match_a_loop_from_both_ends(spark, steps):
    rows = [(1, at, 0, None, factor, float(addend)) for at, (factor, addend) in enumerate(steps)]
    rows += [(key, 0, 0, None, 2.0, 3.0) for key in (None, 0, 2, 3)]
    folds = {r["k"]: (r["fold_left"], r["fold_right"])
             for r in Q.affine_folds(_df(spark, rows), ["k"], ["t"], F.col("r"), F.col("c"), num_partitions=8).collect()}
    assert folds.pop(1) == pytest.approx((_fold(steps), _fold(steps[::-1])), rel=1e-9, nan_ok=True)
    assert folds == dict.fromkeys((None, 0, 2, 3), (3.0, 3.0))


def test_order_check_shuffles_the_rows_once(spark):
    rows = [(at % 3 if at % 4 else 9, at, at, None, 1.0, 0.0) for at in range(4000)]
    checked = Q.adjacent_violations(_df(spark, rows), ["k"], ["t"], "id", lambda a, b: a < b, num_partitions=7)
    assert {r["k"]: (r["violations"], r["rows"]) for r in checked.collect()} == {0: (0, 1000), 1: (0, 1000), 2: (0, 1000), 9: (0, 1000)}
    plan = checked._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    exchanges = plan.split("== Initial Plan ==")[-1].count("Exchange rangepartitioning")
    below = plan.split("== Initial Plan ==")[-1].split("MapInArrow")[-1]
    assert exchanges == 1 and below.count("Exchange") == 1


def test_positions_with_null_keys_and_one_shuffle_of_the_rows(spark):
    """A null key is a key like any other, and only the small edge table joins the written rows."""
    rows = [(None if i % 3 else i % 7, i, i, None, 1.0, 0.0) for i in range(3000)]
    df = Q.with_positions(_df(spark, rows), ["k"], ["t"], num_partitions=7)
    want = {}
    for r in rows:
        want.setdefault(r[0], []).append(r[2])
    got = {r["id"]: (r["position"], r["length"]) for r in df.collect()}
    assert got == {i: (n, len(ids)) for ids in want.values() for n, i in enumerate(ids, 1)}
    assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_fold_example(spark):
    """b <- x - 2b from 0 over [1..5]: 9 from the left, 57 from the right."""
    rows = [(1, i, i, None, -2.0, float(i)) for i in range(1, 6)]
    row = Q.affine_folds(_df(spark, rows), ["k"], ["t"], F.col("r"), F.col("c")).first()
    assert (row["fold_left"], row["fold_right"]) == (9.0, 57.0)


@pytest.mark.parametrize("values,ordered", [([1, 2, 3, 4, 5], True), ([1, 2, 3], True), ([13, 2, 3], False),
                                            ([13, 2, 53], False), ([7], True), ([2, 2], False),
                                            ([1, None, 3], False)])
def test_order_check_examples(spark, values, ordered):
    rows = [(1, i, i, v, 1.0, 0.0) for i, v in enumerate(values)]
    got = Q.adjacent_violations(_df(spark, rows), ["k"], ["t"], "late", lambda a, b: a < b).first()
    assert (got["violations"] == 0) == ordered


def test_order_check_across_segments(spark):
    rows = [(1, i, i, i, 1.0, 0.0) for i in range(500)]
    assert Q.adjacent_violations(_df(spark, rows), ["k"], ["t"], "late", lambda a, b: a < b,
                                 num_partitions=8).first()["violations"] == 0
    rows[250] = (1, 250, 250, 100, 1.0, 0.0)
    assert Q.adjacent_violations(_df(spark, rows), ["k"], ["t"], "late", lambda a, b: a < b,
                                 num_partitions=8).first()["violations"] == 1


def test_tie_average_rank(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.0, 3.0, 3.0, 3.0]], "v double")
    got = sorted((r["v"], r["rk"]) for r in Q.tie_average_rank(df, [], "v", "rk").collect())
    assert got == [(1.0, 1.0), (2.0, 2.5), (2.0, 2.5), (3.0, 5.0), (3.0, 5.0), (3.0, 5.0)]


@pytest.fixture(scope="module")
def planted(spark):
    """2,000 ordinary rows plus 20 planted outliers far out on every feature (made up for the test)."""
    rng = random.Random(11)
    rows = [(i, rng.gauss(0, 1), rng.gauss(5, 2), rng.uniform(0, 1), 0) for i in range(2000)]
    rows += [(2000 + i, 12 + rng.random(), 40 + rng.random(), 9 + rng.random(), 1) for i in range(20)]
    rows.append((5000, None, 1.0, 0.5, 0))                # NULL becomes -1.0
    rows.append((5001, float("nan"), 1.0, 0.5, 0))        # dropped from training
    return spark.createDataFrame(rows, "id long, a double, b double, c double, outlier int")


def _laws(model, nodes_rows):
    by = {(r["tree_id"], r["node_id"]): r for r in nodes_rows}
    for (t, n), r in by.items():
        if r["feature"] is not None:
            left, right = by[(t, 2 * n)], by[(t, 2 * n + 1)]
            assert left["size"] + right["size"] == r["size"]
            assert r["lo"] <= r["threshold"] <= r["hi"]
            assert r["depth"] < model.max_height and r["size"] > 1
        else:
            assert r["depth"] == model.max_height or r["size"] <= 1
        assert r["depth"] <= model.max_height


def test_chunked_walk_gives_same_scores(spark, sf001):
    from loupe.operators import walk_kernels as K
    from loupe.session import read_table
    models, nodes = read_table(spark, sf001, "forest_models"), read_table(spark, sf001, "forest_nodes")
    apps = read_table(spark, sf001, "applicants")
    forests = SC.load_forests(models, nodes)
    whole = {(r["applicant_id"], r["model_id"]): r["score"] for r in SC.score(apps, forests, ["applicant_id"]).collect()}
    saved = K.MAX_BLOCK
    K.MAX_BLOCK = 37
    try:
        chunked = {(r["applicant_id"], r["model_id"]): r["score"]
                   for r in SC.score(apps, forests, ["applicant_id"]).collect()}
    finally:
        K.MAX_BLOCK = saved
    assert chunked == whole


@pytest.fixture()
def saved(spark, sf001):
    from loupe.session import read_table
    return read_table(spark, sf001, "forest_models"), read_table(spark, sf001, "forest_nodes")


def _with_odd_rows(spark, folder):
    """Applicants, one of them twice and one without a finite feature."""
    from loupe.session import read_table
    apps = read_table(spark, folder, "applicants").orderBy("applicant_id").limit(60)
    nan = apps.limit(1).withColumn("util_ratio", F.lit(float("nan"))).withColumn("applicant_id", F.lit(-1).cast("long"))
    return apps.unionByName(nan).unionByName(apps.limit(1))


def test_groups_of_trees_give_the_same_results(spark, sf001, saved):
    rows = _with_odd_rows(spark, sf001)
    one, several = SC.load_forests(*saved, [1, 2]), SC.load_forests(*saved, [1, 2], group_nodes=200)
    assert len(one.groups) == 1 and len(several.groups) > 1
    for walk in (SC.score, SC.path_lengths, SC.trace):
        whole, parts = ([tuple(r) for r in walk(rows, forests, ["applicant_id"]).collect()] for forests in (one, several))
        key = str if walk is not SC.score else (lambda r: (r[0], r[1]))
        assert len(whole) == len(parts)
        for a, b in zip(sorted(whole, key=key), sorted(parts, key=key)):
            assert a == pytest.approx(b, abs=1e-12, nan_ok=True)


@pytest.mark.parametrize("group_nodes", [200, SC.GROUP_NODES])
def test_faulty_model_is_refused_at_any_group_size(saved, group_nodes):
    models, nodes = saved
    broken = nodes.where("NOT (model_id = 2 AND tree_id = 1 AND node_id = 2)")
    with pytest.raises(SC.FaultyModelError):
        SC.load_forests(models, broken, [2], group_nodes=group_nodes)
    SC.load_forests(models, broken, [1], group_nodes=group_nodes)


@pytest.mark.parametrize("change", [
    "IF(node_id = 3, 1, parent_id) AS parent_id", "IF(node_id = 1, 5, parent_id) AS parent_id", "IF(node_id = 2, 7, parent_id) AS parent_id",
    "IF(node_id = 2, depth + 1, depth) AS depth", "IF(node_id = 1, size + 1, size) AS size", "IF(node_id = 1, 99, feature) AS feature",
    "IF(node_id = 1, -1, feature) AS feature", "IF(node_id = 1, hi + 1, threshold) AS threshold", "IF(node_id = 1, NULL, lo) AS lo",
    "IF(node_id = 1, NULL, size) AS size", "IF(tree_id = 0, 1000, tree_id) AS tree_id", "IF(tree_id = 0, 1, tree_id) AS tree_id"])
def test_scoring_refuses_what_the_model_check_reports(saved, change):
    models, nodes = saved
    name = change.split()[-1]
    changed = nodes.selectExpr(*(change if column == name else column for column in nodes.columns))
    sound = model_check(models, changed).where("model_id = 2").first()["ok"]
    if sound:
        SC.load_forests(models, changed, [2])
    else:
        with pytest.raises(SC.FaultyModelError):
            SC.load_forests(models, changed, [2])


def test_deep_trees_are_scored_in_one_pass(spark):
    """One far value after another is split off, so that trees are as deep as their limit and hold few nodes."""
    depth, trees = 40, 100
    nodes = []
    for tree in range(trees):
        for level in range(depth):
            node = 2 ** (level + 1) - 1  # always to the right
            nodes += [(1, tree, node, node // 2 or None, level, 256 - level, 0, level + 0.5, 0.0, 300.0),
                      (1, tree, 2 * node, node, level + 1, 1, None, None, None, None)]
        node = 2 ** (depth + 1) - 1
        nodes.append((1, tree, node, node // 2, depth, 256 - depth, None, None, None, None))
    nodes = spark.createDataFrame(nodes, "model_id int, tree_id int, node_id long, parent_id long, depth int, size long, feature int, threshold double, lo double, hi double")
    models = spark.createDataFrame([(1, "standard", 1, trees, 256, depth, 256, ["x"])],
                                   "model_id int, mode string, seed long, num_trees int, sample_size int, max_height int, n_train long, feature_names array<string>")
    forests = SC.load_forests(models, nodes)
    assert len(forests.groups) == 1 and sum(len(m["node_id"]) for m in forests.groups[0].value) == nodes.count()
    rows = spark.range(0, 60).selectExpr("id", "CAST(id AS double) AS x")
    found = SC.path_lengths(rows, forests, ["id"]).groupBy("id").agg(F.min("moves").alias("least"), F.max("moves").alias("most"), F.max("leaf_id").alias("leaf")).collect()
    assert {r["id"]: (r["least"], r["most"], r["leaf"]) for r in found} == {
        x: (x + 1, x + 1, 2 ** (x + 2) - 2) if x < depth else (depth, depth, 2 ** (depth + 1) - 1) for x in range(60)}


def test_rows_scored_by_their_own_model_only(spark, sf001, saved):
    rows = _with_odd_rows(spark, sf001).withColumn("mine", F.pmod("applicant_id", F.lit(3)).cast("int"))
    forests = SC.load_forests(*saved, [1, 2])
    own = sorted(map(str, SC.score(rows, forests, ["applicant_id", "mine"], model_column="mine").collect()))
    every = SC.score(rows, forests, ["applicant_id", "mine"]).where("mine = model_id").collect()
    assert own == sorted(map(str, every)) and own
