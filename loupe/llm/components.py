"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.session import checkpoint

#: Links that one task handles; few links need few tasks, and shuffles between them.
LINKS_PER_TASK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node that it is connected with: node, component.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked with its smallest one, then its smaller neighbours are.  The number of
    rounds grows with the logarithm of the longest path, and no node's links are
    ever gathered in one place.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs, state = checkpoint(pairs.distinct()), None
    while True:
        found = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        tasks = 1 + found[0] // LINKS_PER_TASK
        pairs = pairs.coalesce(tasks)
        both = pairs.unionAll(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("root")).select(F.col("high").alias("low"), F.least("high", "root").alias("root")).coalesce(tasks)
        large = pairs.join(smallest, "low").select("high", F.col("root").alias("low")).coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("high").agg(F.min("low").alias("root")).coalesce(tasks)
        small = large.join(lowest, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        pairs = checkpoint(small.unionAll(lowest.select("high", F.col("root").alias("low"))).coalesce(tasks).distinct().coalesce(tasks))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .unionAll(pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
