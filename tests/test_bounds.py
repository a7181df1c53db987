"""Jobs whose answers are approximate, random or trained: checked against exact values and laws."""

import math

import pytest
from pyspark.sql import functions as F

from loupe.plans import applicants as A
from loupe.plans import training as TR
from loupe.session import read_table
from tests.oracle import assert_same


def test_quantiles_within_rank_bound(spark, sf001):
    got = A.approx_feature_quantiles(spark, sf001).collect()
    apps = read_table(spark, sf001, "applicants")
    for r in got:
        values = sorted(v for (v,) in apps.select(F.col(r["feature"]).cast("double")).collect()
                        if v is not None and not math.isnan(v))
        assert r["n"] == len(values)
        target, slack = math.ceil(r["q"] * len(values)), math.ceil(0.01 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sample_and_split_sizes(spark, sf001):
    n = read_table(spark, sf001, "applicants").count()
    kept = A.bernoulli_sample(spark, sf001).count()
    assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    parts = A.train_test_split(spark, sf001)
    labelled = read_table(spark, sf001, "applicants").where("delinquent IS NOT NULL").count()
    test = parts.where("part = 'test'").count()
    assert parts.count() == labelled
    assert abs(test - 0.2 * labelled) <= 4 * math.sqrt(0.16 * labelled)
    assert A.bernoulli_sample(spark, sf001, rate=1.0).count() == n
    assert A.bernoulli_sample(spark, sf001, rate=0.0).count() == 0


def test_anomaly_report_laws(spark, sf001):
    rows = TR.anomaly_report(spark, sf001).collect()
    assert len(rows) == 100
    assert all(0 < r["score"] <= 1 for r in rows)
    again = {(r["file_name"], r["line_no"]): r["score"] for r in TR.anomaly_report(spark, sf001).collect()}
    assert again == {(r["file_name"], r["line_no"]): r["score"] for r in rows}


def test_forest_fit_laws(spark, sf0001):
    nodes = TR.forest_fit(spark, sf0001, num_trees=12).collect()
    by = {(r["tree_id"], r["node_id"]): r for r in nodes}
    roots = [r for r in nodes if r["node_id"] == 1]
    assert len(roots) == 12 and all(r["size"] == 250 for r in roots)
    for (t, n), r in by.items():
        if r["feature"] is not None:
            assert by[(t, 2 * n)]["size"] + by[(t, 2 * n + 1)]["size"] == r["size"]
            assert r["lo"] <= r["threshold"] <= r["hi"]
        else:
            assert r["depth"] == 8 or r["size"] <= 1


def test_account_scores(spark, sf001):
    df = TR.account_anomaly_scores(spark, sf001, num_trees=20)
    assert_same(df.drop("score"), sf001, TR.ACCOUNT_FEATURES_SQL, key_cols=["account_id"])
    rows = df.collect()
    assert all(0 < r["score"] <= 1 for r in rows)
    by_feats = {}
    for r in rows:
        by_feats.setdefault((r["records"], r["late_share"], r["max_days_late"], r["paid_ratio"]), set()).add(r["score"])
    assert all(len(v) == 1 for v in by_feats.values())
