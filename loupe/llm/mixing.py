"""Mixing the sources of a corpus to target weights.

Every source is cut into blocks by a hash of its rows, so that the order of
blocks is a random permutation.  Whole passes over the blocks, then a run of
blocks, then rows of one last block add up to the source's target, to within half
a document.  The blocks that each source owes (its quota) are divided among the
output shards by a splitting tree: each node halves its shards and draws from the
multivariate hypergeometric distribution how many blocks of each source go left.
Shards thus draw disjoint runs of permuted blocks, and are shuffled by themselves.

The driver handles one row for each source and shard, never documents.

Odd rows: a null text has size 0; rows of size 0 follow their block.  A null source
is a source, the last one.  Rows that repeat are drawn alike.  A source without any
words has a target of 0, and its rows are not drawn.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.session import checkpoint, read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCKS_PER_SOURCE = 512
SHARDS = 64
SEED = 17


def target_sizes(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 most_repeats: float = MOST_REPEATS) -> list[float]:
    """Split ``share`` of all sizes by the repeating weights; what exceeds a source's limit goes to the others by weight."""
    open_sources = set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    left = share * sum(sizes)
    while open_sources:
        total = sum(weights[at % len(weights)] for at in open_sources)
        targets = [left * weights[at % len(weights)] / total if at in open_sources else target for at, target in enumerate(targets)]
        over = {at for at in open_sources if targets[at] > most_repeats * sizes[at]}
        if not over:
            break
        for at in over:
            targets[at] = float(most_repeats * sizes[at])
            left -= targets[at]
        open_sources -= over
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets; column sums are the quotas, row sums differ by one at most."""
    found = np.zeros((shards, len(quotas)), dtype=np.int64)
    waiting = [(0, shards, np.asarray(quotas, dtype=np.int64))]
    while waiting:
        first, end, counts = waiting.pop()
        if end - first == 1:
            found[first] = counts
            continue
        middle = (first + end) // 2
        # Shard i holds the slots from total * i // shards on, which fixes the size of either half.
        total = int(sum(quotas))
        size = total * middle // shards - total * first // shards
        left = np.random.default_rng([seed, first, end]).multivariate_hypergeometric(counts, size, method="marginals")
        waiting += [(first, middle, left), (middle, end, counts - left)]
    return found


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from rows made on the driver, as part of the plan."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.explode(parsed).alias("row")).select("row.*")


def place_of(seed: int) -> Column:
    """A row's place in its source's random order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def draw_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, source): its place in the permutation and ``shards``, those that draw it."""
    spark = docs.sparkSession
    rows = checkpoint(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long").alias("size"),
        place_of(seed).alias("place"))).withColumn("block", F.pmod("place", F.lit(BLOCKS_PER_SOURCE)))
    blocks = checkpoint(rows.groupBy("source", "block").agg(F.sum("size").alias("words")))

    totals = sorted(((row["source"], row["words"]) for row in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()),
                    key=lambda row: (row[0] is None, row[0] or ""))
    targets = target_sizes([words for _, words in totals])
    passes = [int(target // words) if words else 0 for (_, words), target in zip(totals, targets, strict=True)]
    by_source = _table(spark, [
        {"number": at, "source": source, "source_size": words, "target": target, "passes": full, "rest": target - full * words}
        for at, ((source, words), target, full) in enumerate(zip(totals, targets, passes, strict=True))],
        "number int, source string, source_size long, target double, passes int, rest double")

    # A block counts for the last pass if that pass starts it before the target is reached.
    order = Window.partitionBy("number").orderBy("block")
    placed = blocks.join(F.broadcast(by_source), blocks["source"].eqNullSafe(by_source["source"])).drop("source") \
        .withColumn("before", F.sum("words").over(order) - F.col("words")) \
        .withColumn("at", F.row_number().over(order) - 1) \
        .withColumn("blocks", F.count(F.lit(1)).over(Window.partitionBy("number"))) \
        .withColumn("draws", F.col("passes") + (F.col("before") < F.col("rest")).cast("int"))
    quotas = {row["number"]: row["draws"] for row in placed.groupBy("number").agg(F.sum("draws").alias("draws")).collect()}
    split = split_quotas([quotas[at] for at in range(len(totals))], shards, seed) if totals else np.zeros((0, 0), dtype=np.int64)
    ends = np.cumsum(split, axis=0)
    slots = _table(spark, [
        {"number": source, "shard": shard, "first": int(ends[shard, source] - split[shard, source]), "last": int(ends[shard, source]) - 1}
        for shard, source in zip(*(axis.tolist() for axis in np.nonzero(split)), strict=True)],
        "number int, shard int, first long, last long") \
        .select("number", "shard", F.explode(F.sequence("first", "last")).alias("slot"))
    drawn = placed.where("draws > 0") \
        .select("number", "block", F.posexplode(F.sequence(F.lit(1), "draws")).alias("pass", "_"), "at", "blocks") \
        .select("number", "block", "pass", (F.col("pass") * F.col("blocks") + F.col("at")).alias("slot")) \
        .join(slots, ["number", "slot"]) \
        .groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("drawn"))

    # The block in which the last pass reaches the target gives only the rows up to there.
    last = placed.where("before < rest AND before + words > rest").select("number", "block", (F.col("rest") - F.col("before")).alias("left"))
    numbered = rows.join(F.broadcast(by_source), rows["source"].eqNullSafe(by_source["source"])).drop(by_source["source"])
    reached = F.sum("size").over(Window.partitionBy("number").orderBy("place")) - F.col("size") / 2
    cut = numbered.select("number", "block", "place", "size").join(F.broadcast(last), ["number", "block"]) \
        .withColumn("reached", reached).groupBy("number", "block") \
        .agg(F.coalesce(F.max(F.when(F.col("reached") <= F.col("left"), F.col("place"))), F.lit(-2 ** 63)).alias("cut"))
    plan = drawn.join(cut, ["number", "block"], "left")
    given = F.filter("drawn", lambda draw: (draw["pass"] < F.col("passes")) | F.col("cut").isNull() | (F.col("place") <= F.col("cut")))
    return numbered.join(plan, ["number", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "place",
        F.coalesce(F.transform(given, lambda draw: draw["shard"]), F.array().cast("array<int>")).alias("shards"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that the mix takes from it, and the shards that they go to."""
    drawn = draw_documents(read_table(spark, data_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: documents as often as they are drawn, shard by shard, each shard in random order."""
    # Rows that repeat id, text and source have the same place and are drawn alike.
    source = [F.coalesce("source", F.lit("")).alias("source_name"), F.isnull("source").alias("no_source")]
    drawn = draw_documents(docs).where(F.size("shards") > 0).groupBy("place", *source).agg(F.first("shards").alias("shards"))
    return docs.select(F.struct("*").alias("document"), place_of(SEED).alias("place"), *source) \
        .join(drawn, ["place", "source_name", "no_source"]) \
        .select("document", "place", F.posexplode("shards").alias("turn", "shard")) \
        .repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "turn", "shard")).select("document.*")
