"""Worked hierarchy and missing-value examples on small tables built here."""

import random

import pytest
from pyspark.sql import functions as F

from loupe.operators import cleaning as CL

BRANCH_SCHEMA = ("unit_id long, parent_id long, network_id int, unit_name string, unit_level string, "
                 "opened_at timestamp, limit_amount long")


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Network 0: node 1 -> 2, 3; 2 -> 4, 5; 5 -> 10, 11; leaves 3 (2), 4 (1), 10 (10), 11 (-1).
    Network 1: a lone unit.  Network 2: a unit whose parent is not listed (a root) with one child,
    plus two units on a cycle that no root reaches (made-up rows for the test)."""
    rows = [(1, None, 0, None), (2, 1, 0, None), (3, 1, 0, 2), (4, 2, 0, 1), (5, 2, 0, None),
            (10, 5, 0, 10), (11, 5, 0, -1),
            (20, None, 1, 7),
            (30, 999, 2, None), (31, 30, 2, 5), (40, 41, 2, 3), (41, 40, 2, 4)]
    folder = tmp_path_factory.mktemp("branches")
    spark.createDataFrame([(u, p, n, f"unit {u}", "branch", None, v) for u, p, n, v in rows], BRANCH_SCHEMA) \
        .write.parquet(str(folder / "branches.parquet"))
    return str(folder)


def test_missing_value_operators(spark):
    df = spark.createDataFrame([(2.0, 3.0), (-4.0, None), (None, 3.0), (None, None)], "a double, b double")
    out = df.select(CL.fill_missing(F.col("a"), -1.0).alias("n1"), CL.fallback(F.col("a"), F.col("b")).alias("n2"),
                    CL.null_invalid(F.col("a"), lambda c: c > 0).alias("n3"),
                    CL.derive_if_present(lambda x, y: x + y, F.col("a"), F.col("b")).alias("n4")).collect()
    assert [tuple(r) for r in out] == [(2.0, 2.0, 2.0, 5.0), (-4.0, -4.0, None, None), (-1.0, 3.0, None, None),
                                       (-1.0, None, None, None)]
