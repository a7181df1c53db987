"""Missing-value cleaning, configured per column.

Each operator is a column expression, so several of them compose into a
single projection that runs inside one whole-stage-codegen stage: no shuffle,
no Python.  NULL marks a missing value; NaN is a present value.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.functions.cells import trim_space


def fill_missing(c: Column, default) -> Column:
    """The value, or ``default`` where it is NULL."""
    return F.coalesce(c, F.lit(default))


def fallback(*cols: Column) -> Column:
    """The first non-NULL of the columns; NULL when all are missing."""
    return F.coalesce(*cols)


def null_invalid(c: Column, rule: Callable[[Column], Column]) -> Column:
    """Blank out values that fail ``rule``; the row stays.  A NULL rule result blanks too."""
    return F.when(F.coalesce(rule(c), F.lit(False)), c)


def derive_if_present(f: Callable[..., Column], *cols: Column) -> Column:
    """``f(*cols)`` only where every input is present, else NULL."""
    present = F.lit(True)
    for c in cols:
        present = present & c.isNotNull()
    return F.when(present, f(*cols))


def to_feature(c: Column, missing_value: float = -1.0) -> Column:
    """A feature value as double, NULL replaced by the missing-value sentinel."""
    return F.coalesce(c.cast("double"), F.lit(missing_value))


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != float("inf"))


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL, NaN and blank counts for every column, in one pass over the table.

    All counts are computed by a single global aggregation (partial counts per
    task, one tiny merge), then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    kinds = {}
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        type_name = field.dataType.typeName()
        kinds[field.name] = type_name
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if type_name in ("double", "float"):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        if type_name == "string":
            aggs.append(F.count(F.when(F.length(trim_space(c)) == 0, 1)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    totals = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.col("_rows").cast("bigint").alias("rows"),
                        F.col(f"n{i}").cast("bigint").alias("nulls"),
                        F.col(f"x{i}").cast("bigint").alias("nans"),
                        F.col(f"b{i}").cast("bigint").alias("blanks"))
               for i, f in enumerate(df.schema.fields)]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def feature_ranges(df: DataFrame, features: list[str]) -> DataFrame:
    """Present count, minimum and maximum of each feature as doubles (NULL and NaN skipped)."""
    aggs = []
    for i, name in enumerate(features):
        v = F.col(name).cast("double")
        present = F.when(v.isNotNull() & ~F.isnan(v), v)
        aggs += [F.count(present).alias(f"p{i}"), F.min(present).alias(f"lo{i}"), F.max(present).alias(f"hi{i}")]
    totals = df.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("feature"), F.col(f"p{i}").cast("bigint").alias("present"),
                        F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
               for i, name in enumerate(features)]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_quantiles(df: DataFrame, features: list[str], qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per feature from mergeable sketches in one aggregation.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so the
    cost does not depend on how values are spread over keys.  The rank error is
    at most n / ``accuracy``.
    """
    aggs = []
    for i, name in enumerate(features):
        v = F.col(name).cast("double")
        present = F.when(v.isNotNull() & ~F.isnan(v), v)
        aggs += [F.count(present).alias(f"n{i}"),
                 F.percentile_approx(present, qs, accuracy).alias(f"q{i}")]
    totals = df.agg(*aggs)
    entries = []
    for i, name in enumerate(features):
        for j, q in enumerate(qs):
            entries.append(F.struct(F.lit(name).alias("feature"), F.lit(float(q)).alias("q"),
                                    F.col(f"n{i}").cast("bigint").alias("n"),
                                    F.get(F.col(f"q{i}"), j).cast("double").alias("value")))
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
