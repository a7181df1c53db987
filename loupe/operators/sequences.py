"""Ordered rows per key, computed without putting a whole key in one task.

A key's rows (for example one account's repayments) form a sequence in a
caller-given order.  A plain ``Window.partitionBy(key)`` sends every row of a
key to one task, so one pooled account holding a third of the table would run
on a single core.  Instead the table is range-partitioned on
``(key, order...)``: a hot key spans many contiguous partitions ("segments").
Each segment numbers and folds its rows locally; a small per-(segment, key)
table then carries counts and partial results across segment boundaries with
windows over at most one row per segment.  Results equal the plain window
versions exactly (up to floating-point association for folds).

Functions here return DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.operators import run_kernels
from loupe.session import checkpoint

# Ship the batch kernels by value so workers need NumPy and PyArrow only.
cloudpickle.register_pickle_by_value(run_kernels)

SEG = "_seg"
EDGE = "_edge"
MID = "_mid"
LPOS = "_lpos"


def _sort_cols(order: Sequence) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _sorted_ranges(df: DataFrame, keys: list[str], order: Sequence, num_partitions: int | None) -> DataFrame:
    sort = [F.col(k) for k in keys] + _sort_cols(order)
    ranged = df.repartitionByRange(num_partitions, *sort) if num_partitions else df.repartitionByRange(*sort)
    return ranged.sortWithinPartitions(*sort)


def segment(df: DataFrame, keys: list[str], order: Sequence, num_partitions: int | None = None) -> DataFrame:
    """Range-partition on (keys, order), sort each partition and freeze the layout.

    Adds ``_seg`` (the range partition; segments follow key/order order) and
    ``_mid``, which increases along the sort order within a segment.  The
    result is checkpointed to the shared checkpoint folder: range bounds come
    from sampling, so the layout must be fixed once before it is used by more
    than one branch of a plan, and the checkpoint also survives lost executors.
    """
    tagged = (_sorted_ranges(df, keys, order, num_partitions)
              .withColumn(SEG, F.spark_partition_id())
              .withColumn(MID, F.monotonically_increasing_id()))
    return checkpoint(tagged)


def _local_window(keys: list[str]):
    return Window.partitionBy(SEG, *keys).orderBy(MID)


def _prior(keys: list[str]):
    return Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)


def _numbered(df: DataFrame, keys: list[str], order: Sequence, num_partitions: int | None,
              flag: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows numbered within their segment, what earlier segments hold of the keys that cross segment edges).

    The rows are shuffled once and written once.  Only a segment's first and
    last key can go on in another segment, so the second table has at most two
    rows per segment and is safe to broadcast.
    """
    added = [T.StructField(SEG, T.IntegerType()), T.StructField(EDGE, T.IntegerType())]
    added += [T.StructField(c, T.LongType()) for c in [LPOS, "_len"] + (["_lflag", "_lfirst"] if flag else [])]
    kernel = run_kernels.number_runs
    rows = checkpoint(_sorted_ranges(df, keys, order, num_partitions).mapInArrow(
        lambda batches: kernel(batches, keys, flag), T.StructType(df.schema.fields + added)))
    hit = F.col(flag) == 1 if flag else F.lit(False)
    ends = (rows.where(F.col(EDGE) != run_kernels.INNER).groupBy(SEG, EDGE, *keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(hit, 1)).alias("_nf"),
                 F.min(F.when(hit, F.col(LPOS))).alias("_f")))
    ends = (ends.withColumn("_before", F.coalesce(F.sum("_n").over(_prior(keys)), F.lit(0)))
            .withColumn("_fbefore", F.coalesce(F.sum("_nf").over(_prior(keys)), F.lit(0))))
    whole = Window.partitionBy(*keys)
    return rows, ends.select(SEG, EDGE, "_before", "_fbefore", F.sum("_n").over(whole).alias("_total"),
                             F.min(F.col("_before") + F.col("_f")).over(whole).alias("_kfirst"))


def with_positions(df: DataFrame, keys: list[str], order: Sequence, num_partitions: int | None = None,
                   position: str = "position", length: str = "length") -> DataFrame:
    """Add the 1-based ``position`` of each row within its key and the key's ``length``."""
    rows, ends = _numbered(df, keys, order, num_partitions)
    return rows.join(F.broadcast(ends), [SEG, EDGE], "left").select(
        *df.columns, (F.coalesce("_before", F.lit(0)) + F.col(LPOS)).alias(position),
        F.coalesce("_total", "_len").alias(length))


def running_count(df: DataFrame, keys: list[str], order: Sequence, flag: Column, name: str,
                  num_partitions: int | None = None, position: str = "position",
                  length: str = "length", first: str | None = None) -> DataFrame:
    """Positions plus ``name`` = number of rows up to and including this one where ``flag`` holds.

    With ``first`` set, also the position of the key's first flagged row (NULL when none).
    A NULL flag counts as false.
    """
    flagged = df.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("int"))
    rows, ends = _numbered(flagged, keys, order, num_partitions, "_flag")
    first_flagged = F.when(F.col(EDGE) == run_kernels.INNER, F.col("_lfirst")).otherwise(F.col("_kfirst"))
    return rows.join(F.broadcast(ends), [SEG, EDGE], "left").select(
        *df.columns, (F.coalesce("_before", F.lit(0)) + F.col(LPOS)).alias(position),
        F.coalesce("_total", "_len").alias(length),
        (F.coalesce("_fbefore", F.lit(0)) + F.col("_lflag")).alias(name),
        *([first_flagged.alias(first)] if first else []))


def adjacent_violations(df: DataFrame, keys: list[str], order: Sequence, value: str,
                        ok_pair, num_partitions: int | None = None) -> DataFrame:
    """Per key: number of adjacent pairs (previous, next) in order for which ``ok_pair`` fails.

    ``ok_pair(prev, cur)`` returns a boolean column; NULL counts as a failure.
    The rows are shuffled once; each is compared with the one before it in the sorted
    partition.  Only one row for each key and segment goes on from there, with the
    first and last value, which are compared across segment boundaries.
    """
    kernel = run_kernels.previous_values
    value_type = df.schema[value].dataType
    added = [T.StructField(SEG, T.IntegerType()), T.StructField("_at", T.LongType()),
             T.StructField("_prev", value_type), T.StructField("_pair", T.BooleanType())]
    narrow = _sorted_ranges(df, keys, order, num_partitions).select(*keys, value)
    rows = narrow.mapInArrow(lambda batches: kernel(batches, keys, value), T.StructType(narrow.schema.fields + added))
    bad = F.col("_pair") & ~F.coalesce(ok_pair(F.col("_prev"), F.col(value)), F.lit(False))
    segs = rows.groupBy(*keys, SEG).agg(
        F.count_if(bad).alias("_inner"), F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(value), F.col("_at")).alias("_first"), F.max_by(F.col(value), F.col("_at")).alias("_last"))
    seq = Window.partitionBy(*keys).orderBy(SEG)
    segs = segs.withColumn("_prev_last", F.lag("_last").over(seq)).withColumn("_has_prev", F.lag("_n").over(seq))
    boundary = F.col("_has_prev").isNotNull() & ~F.coalesce(ok_pair(F.col("_prev_last"), F.col("_first")), F.lit(False))
    return segs.groupBy(*keys).agg((F.sum("_inner") + F.count_if(boundary)).alias("violations"), F.sum("_n").alias("rows"))


def product_of(name: str) -> Column:
    """Aggregate: product of a column, 0 with a zero factor even where the others overflow, unless one is infinite or NaN."""
    value = F.col(name)
    plain = F.bool_and(F.isnan(value) == F.lit(False)) & F.bool_and(F.abs(value) < float("inf"))
    return F.when(F.bool_or(value == 0) & plain, F.lit(0.0)).otherwise(F.product(name))


def affine_folds(df: DataFrame, keys: list[str], order: Sequence, factor: Column, addend: Column,
                 num_partitions: int | None = None) -> DataFrame:
    """Per key, the recurrence ``b <- b * factor + addend`` from b = 0, run both ways.

    ``fold_left`` applies the steps from the first row to the last, ``fold_right``
    from the last row to the first, in double arithmetic with its overflow to infinity.

    Keys that lie inside a segment are done in the sorted pass.  For a key that crosses
    segments, each segment first tells what its steps do together, which gives the balance
    that enters the next one; then every segment runs its steps again from there.  A
    segment also says what it makes of an infinite balance, because a balance that overflows
    stays infinite even where later factors would shrink it.
    """
    steps = df.select("*", F.coalesce(factor.cast("double"), F.lit(1.0)).alias("_factor"),
                      F.coalesce(addend.cast("double"), F.lit(0.0)).alias("_addend"))
    steps = _sorted_ranges(steps, keys, order, num_partitions).select(*keys, "_factor", "_addend")
    of_keys = [steps.schema[k] for k in keys]
    fields = [T.StructField(SEG, T.IntegerType()), T.StructField(EDGE, T.IntegerType()), T.StructField("_left", T.DoubleType()),
              T.StructField("_right", T.DoubleType()), T.StructField("_together", T.ArrayType(T.StringType()))]
    fold, entering, replay = run_kernels.fold_runs, run_kernels.entering_balances, run_kernels.replay_runs
    folded = checkpoint(steps.mapInArrow(lambda batches: fold(batches, keys), T.StructType(of_keys + fields)))

    inside = F.col(EDGE) == run_kernels.INNER
    # at most two rows for each segment
    ends = folded.where(~inside & F.col("_together").isNotNull()).groupBy(*keys) \
        .applyInArrow(entering, f"{SEG} int, {EDGE} int, _enter_left double, _enter_right double")
    results = T.StructType([*of_keys, fields[0], *(T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("_lefts", "_rights"))])
    crossing = folded.where(~inside & F.col("_together").isNull()).drop("_together") \
        .join(F.broadcast(ends), [SEG, EDGE]).mapInArrow(lambda batches: replay(batches, keys), results)

    def through(segments: Column, ways: str) -> Column:
        return F.aggregate(segments, F.lit(0.0), lambda b, at: F.when(F.isnan(b), b).when(b == math.inf, at[ways][1])
                           .when(b == -math.inf, at[ways][2]).otherwise(at[ways][0]))

    segments = F.array_sort(F.collect_list(F.struct(SEG, "_lefts", "_rights")))
    return folded.where(inside).select(*keys, F.col("_left").alias("fold_left"), F.col("_right").alias("fold_right")) \
        .unionByName(crossing.groupBy(*keys).agg(segments.alias("_segments")).select(
            *keys, through(F.col("_segments"), "_lefts").alias("fold_left"),
            through(F.reverse("_segments"), "_rights").alias("fold_right")))


def running_sum(df: DataFrame, keys: list[str], order: Sequence, value: str, name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the key's rows up to and including this one (NULL as 0)."""
    seg = segment(df.withColumn("_v", F.coalesce(F.col(value), F.lit(0))), keys, order, num_partitions)
    local = _local_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn("_lsum", F.sum("_v").over(local))
    segs = seg.groupBy(SEG, *keys).agg(F.sum("_v").alias("_segsum"))
    segs = segs.withColumn("_prev", F.coalesce(F.sum("_segsum").over(_prior(keys)), F.lit(0)))
    out = seg.join(segs.drop("_segsum"), [SEG, *keys])
    return out.withColumn(name, F.col("_prev") + F.col("_lsum")).drop(SEG, MID, "_v", "_lsum", "_prev")


def carry_forward(df: DataFrame, keys: list[str], order: Sequence, columns: list[str],
                  num_partitions: int | None = None) -> DataFrame:
    """Give each of ``columns`` its latest value that isn't NULL, from this row or an earlier one of the key.

    A segment needs earlier values only for its first key, which leaves at most two rows
    for each segment to broadcast.
    """
    seg = segment(df, keys, order, num_partitions)
    ends = seg.groupBy(SEG, *keys).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(MID))).alias(c) for c in columns]) \
        .withColumn("_segments", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where("_segments > 1") \
        .select(SEG, *keys, *[F.last(c, ignorenulls=True).over(_prior(keys)).alias(f"_earlier_{c}") for c in columns])
    local = _local_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    latest = {c: F.coalesce(F.last(c, ignorenulls=True).over(local), f"_earlier_{c}") for c in columns}
    return seg.join(F.broadcast(ends), [SEG, *keys], "left").withColumns(latest).select(*df.columns)


def tie_average_rank(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Ascending rank of ``value`` within keys, ties sharing their average rank.

    Distinct values are counted first (map-side combine), ranked with a
    segmented running sum, and joined back on the value; adaptive execution
    broadcasts the value table when small and splits hot values otherwise.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_sum(counts, keys, [value], "_cnt", "_upto")
    ranked = ranked.select(*keys, value, (F.col("_upto") - F.col("_cnt") + (F.col("_cnt") + 1) / 2.0).alias(name))
    return df.join(ranked, [*keys, value])
