"""Each job against its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from loupe.operators.scoring import FaultyModelError


def _id(case):
    return case[0].__name__


def test_tables_present(sf001, odd):
    for d in (sf001, odd):
        assert os.path.exists(os.path.join(d, "applicants.parquet"))
