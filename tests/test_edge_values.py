"""Answers written out by hand for values at the edge: long and odd CSV cells, overflow, small samples, late arrivals."""

import math

import pytest
from pyspark.sql import functions as F

from loupe.functions import cells
from loupe.operators import sequences


def split(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(cells.split_cells(F.col("line"))).first()[0]


def test_quoted_cells_of_any_length_and_with_text_behind_them(spark):
    assert split(spark, f'a,"{"x," * 150_000}",b') == ["a", "x," * 150_000, "b"]
    assert split(spark, '"12"3, "4",5') == ['"12"3', '"4"', "5"]
    assert split(spark, '"12" ,"say ""hi""","open,1') == ["12", 'say "hi"', '"open', "1"]
    assert split(spark, "") == [""] and split(spark, ",") == ["", ""]


def test_products_with_zeros_and_overflow(spark):
    rows = [("zero", 1e200), ("zero", 1e200), ("zero", 0.0), ("infinite", math.inf), ("infinite", 0.0), ("plain", 2.0), ("plain", None), ("plain", 4.0)]
    found = {row["k"]: row["p"] for row in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(sequences.product_of("v").alias("p")).collect()}
    assert found["zero"] == 0.0 and math.isnan(found["infinite"]) and found["plain"] == 8.0


def test_zero_addends_survive_an_overflowing_product(spark):
    rows = [(1, at, 1e200, 0.0) for at in range(4)] + [(1, 9, 1.0, 1.0)]
    found = sequences.affine_folds(spark.createDataFrame(rows, "k int, at int, r double, c double"), ["k"], ["at"], F.col("r"), F.col("c")).first()
    assert found["fold_left"] == 1.0 and found["fold_right"] == math.inf
