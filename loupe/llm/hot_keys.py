"""Joins of rows with facts about their keys, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.session import checkpoint

#: A key is hot when it holds more than this part of all rows, so there are fewer hot keys than this.
HOT_PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row for each key and says in ``group_rows`` how many rows hold it.

    Groups of hot keys are broadcast, fewer than ``HOT_PARTS`` of them, so the rows of a hot key stay
    where they are.  All other rows meet their group by key.  ``how`` is inner or left; a
    NULL key has no group.  ``rows`` is read several times and should be a stored table.
    """
    groups = checkpoint(groups)
    limit = rows.count() // HOT_PARTS
    hot = F.broadcast(groups.where(F.col("group_rows") > limit))
    known = F.lit(True)
    for key in keys:
        known &= F.col(key).isNotNull()
    parts = rows.join(hot, keys).unionByName(
        rows.where(known).join(hot.select(*keys), keys, "left_anti").join(groups.where(F.col("group_rows") <= limit), keys, how))
    return parts if how == "inner" else parts.unionByName(rows.where(~known), allowMissingColumns=True)
