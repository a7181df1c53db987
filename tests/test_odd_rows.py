"""Jobs without a fixed answer, run on the small tables with nulls, repeated rows and repeated keys."""

import math

import pytest
from pyspark.sql import functions as F

from loupe.operators.scoring import FaultyModelError
from loupe.plans import applicants as A
from loupe.plans import repayments as R
from loupe.plans import training as TR
from loupe.session import read_table
from tests.oracle import assert_same


def test_quantiles_on_odd_rows(spark, odd):
    rows = A.approx_feature_quantiles(spark, odd).collect()
    assert len(rows) == len(A.FEATURES) * len(A.QUANTILES)
    for r in rows:
        assert (r["n"] == 0) == (r["value"] is None)


def test_distinct_accounts_on_odd_rows(spark, odd):
    got = R.approx_distinct_accounts(spark, odd).collect()
    assert sum(r["records"] for r in got) == read_table(spark, odd, "repayments").count()


def test_forest_fit_on_odd_rows(spark, odd):
    nodes = TR.forest_fit(spark, odd, num_trees=5).collect()
    roots = [r for r in nodes if r["node_id"] == 1]
    apps = read_table(spark, odd, "applicants")
    finite = apps.select(*[F.col(c).cast("double").alias(c) for c in A.FEATURES]).where(
        " AND ".join(f"(NOT isnan(coalesce({c}, -1.0)) AND abs(coalesce({c}, -1.0)) != double('inf'))"
                     for c in A.FEATURES)).count()
    assert len(roots) == 5 and all(r["size"] == min(256, finite) for r in roots)


def test_anomaly_report_on_odd_rows(spark, odd):
    rows = TR.anomaly_report(spark, odd).collect()
    assert 0 < len(rows) <= 100
    assert all(0 < r["score"] <= 1 for r in rows)
    keys = [(r["file_name"], r["line_no"]) for r in rows]
    assert len(set(keys)) == len(keys)


def test_account_scores_on_odd_rows(spark, odd):
    df = TR.account_anomaly_scores(spark, odd, num_trees=10)
    assert_same(df.drop("score"), odd, TR.ACCOUNT_FEATURES_SQL, key_cols=["account_id"])
    assert all(0 < r["score"] <= 1 for r in df.select("score").collect())
