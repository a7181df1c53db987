"""Scoring rows with isolation-forest models.

Models must keep the rules of :func:`loupe.operators.model_tables.model_check`; a faulty one
is refused.  The nodes of a valid model become arrays with one place for each node, which
are broadcast, and each task walks its Arrow batches through all trees with NumPy
(``mapInArrow``): one pass over the data and no shuffle.

A forest of any size is scored this way.  Its trees are split into groups of at most
about ``GROUP_NODES`` nodes, so neither the driver nor a task holds more than one group.
With several groups, every group gives the path lengths of its own trees, and these are
brought together by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.functions.costs import leaf_adjustment_np, normaliser
from loupe.operators import walk_kernels
from loupe.session import checkpoint

# Ship the batch kernels by value so workers need NumPy and PyArrow only.
cloudpickle.register_pickle_by_value(walk_kernels)

#: Nodes that are collected and broadcast together.
GROUP_NODES = 2_000_000


class FaultyModelError(ValueError):
    """Raised when asked to score with a model that fails validation."""


@dataclass
class ForestSet:
    """Saved models: their settings, and their trees as broadcast groups of arrays."""

    models: list[dict]
    groups: list[Broadcast]

    @property
    def feature_columns(self) -> list[str]:
        return list(dict.fromkeys(c for m in self.models for c in m["feature_names"]))

    def model(self, model_id: int) -> dict:
        for m in self.models:
            if m["model_id"] == model_id:
                return m
        raise KeyError(model_id)


def load_forests(models: DataFrame, nodes: DataFrame, model_ids=None, group_nodes: int = GROUP_NODES) -> ForestSet:
    """Validate saved models (all when ``model_ids`` is None) and broadcast their trees group by group."""
    if model_ids is not None:
        wanted = [int(i) for i in model_ids]
        models = models.where(F.col("model_id").isin(wanted))
        nodes = nodes.where(F.col("model_id").isin(wanted))
    settings = [_settings(m) for m in models.orderBy("model_id").select(
        "model_id", "mode", "num_trees", "sample_size", "max_height", "n_train", "feature_names").collect()]
    missing = set(wanted if model_ids is not None else []) - {m["model_id"] for m in settings}
    if missing:
        raise KeyError(f"no saved model with id {sorted(missing)}")
    count = max(1, math.ceil(nodes.count() / group_nodes))
    none, unknown = F.lit(-1), F.lit(float("nan"))
    picked = nodes.select("model_id", "tree_id", "node_id", F.coalesce("parent_id", F.lit(0)).alias("parent_id"), F.coalesce("depth", none).alias("depth"),
                          F.coalesce("size", none).alias("size"), F.col("feature").isNotNull().alias("branch"), F.coalesce("feature", none).alias("feature"),
                          *(F.coalesce(name, unknown).alias(name) for name in ("threshold", "lo", "hi")))
    groups, found = [], {m["model_id"]: 0 for m in settings}
    for group in range(count):
        table = (picked.where(F.pmod("tree_id", F.lit(count)) == group) if count > 1 else picked).toArrow()
        columns = {name: table[name].to_numpy() for name in table.column_names}
        trees = []
        for m in settings:
            mine = columns["model_id"] == m["model_id"]
            if mine.any():
                trees.append(m | compact_trees(m, {name: values[mine] for name, values in columns.items()}))
                found[m["model_id"]] += len(trees[-1]["tree_ids"])
        groups.append(nodes.sparkSession.sparkContext.broadcast(trees))
    short = [m["model_id"] for m in settings if found[m["model_id"]] != m["num_trees"]]
    if short:
        raise FaultyModelError(f"models {short} don't have all their trees; refusing to score with them")
    return ForestSet(settings, groups)


def _settings(m) -> dict:
    return {
        "model_id": int(m["model_id"]), "mode": m["mode"], "num_trees": int(m["num_trees"]),
        "max_height": int(m["max_height"]),
        "feature_names": list(m["feature_names"]), "columns": [f"_f_{c}" for c in m["feature_names"]],
        "normaliser": normaliser(m["mode"], int(m["n_train"]), int(m["sample_size"])),
    }


def compact_trees(m: dict, nodes: dict[str, np.ndarray]) -> dict:
    """The nodes that exist, tree by tree in the order of their ids, each branch with the place of its left child.

    The right child stands next to the left one.  -1 as feature marks leaves.  Nodes that break a rule of
    :func:`loupe.operators.model_tables.model_check` raise a :class:`FaultyModelError`.
    """
    tree_ids, tree = np.unique(nodes["tree_id"], return_inverse=True)
    ids, rank = np.unique(nodes["node_id"], return_inverse=True)
    order = np.argsort(tree * len(ids) + rank)
    nodes = {name: values[order] for name, values in nodes.items()}
    tree, node, branch, size, depth = tree[order], nodes["node_id"], nodes["branch"], nodes["size"], nodes["depth"]
    places = tree * len(ids) + rank[order]

    def place_of(node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given nodes of the same trees stand, and whether they exist."""
        wanted = np.minimum(np.searchsorted(ids, node_ids), len(ids) - 1)
        place = np.minimum(np.searchsorted(places, tree * len(ids) + wanted), len(places) - 1)
        return place, (node[place] == node_ids) & (tree[place] == tree)

    parent, linked = place_of(node // 2)
    left, has_left = place_of(2 * node)
    right, has_right = place_of(2 * node + 1)
    root = node == 1
    sound = np.where(root, (nodes["parent_id"] == 0) & (depth == 0), linked & (nodes["parent_id"] == node // 2) & (depth == depth[parent] + 1))
    whole = has_left & has_right & (size[left] + size[right] == size) & (nodes["feature"] >= 0) & (nodes["feature"] < len(m["feature_names"])) \
        & (nodes["threshold"] >= nodes["lo"]) & (nodes["threshold"] <= nodes["hi"])
    sound &= (depth <= m["max_height"]) & (~branch | whole)
    sound[1:] &= places[1:] != places[:-1]
    if not sound.all() or root.sum() != len(tree_ids):
        raise FaultyModelError(f"model {m['model_id']} fails validation; refusing to score with it")
    return {"tree_ids": tree_ids.astype(np.int64), "roots": np.flatnonzero(root), "node_id": node, "left": left,
            "feature": nodes["feature"].astype(np.int64), "threshold": nodes["threshold"], "size": size,
            "adjustment": leaf_adjustment_np(size, m["mode"]), "max_steps": int(depth.max()) + 1}


def _inputs(df: DataFrame, forests: ForestSet, keep: list[str], model_column: str | None = None) -> DataFrame:
    """Keep columns plus every model feature as double, NULL as -1.0."""
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_f_{c}") for c in forests.feature_columns]
    own = [F.col(model_column).cast("int").alias(walk_kernels.OWN_MODEL)] if model_column else []
    return df.select(*[F.col(k) for k in keep], *feats, *own)


def _walk(inputs: DataFrame, forests: ForestSet, kernel, keep: list[str], columns: str) -> DataFrame:
    """The kernel's rows from every group of trees: keep columns, then ``columns``."""
    schema = T.StructType([inputs.schema[k] for k in keep] + T.StructType.fromDDL(columns).fields)

    def one(group: Broadcast) -> DataFrame:
        return inputs.mapInArrow(lambda batches: kernel(batches, group.value, keep), schema)

    return reduce(DataFrame.unionAll, [one(group) for group in forests.groups])


def score(df: DataFrame, forests: ForestSet, keep: list[str], model_column: str | None = None) -> DataFrame:
    """One row per input row and model: keep columns, model_id, mean_path, score.

    Rows with a NaN or infinite model feature get NULL mean_path and score.  With
    ``model_column``, a row is scored by the model whose id it holds there, and by no other.
    """
    inputs = _inputs(df, forests, keep, model_column)
    if len(forests.groups) == 1:
        return _walk(inputs, forests, walk_kernels.score_batches, keep, "model_id int, mean_path double, score double")
    # The row numbers must not change between the groups' passes.
    rows = checkpoint(inputs.withColumn("_row", F.monotonically_increasing_id()))
    paths = _walk(rows, forests, walk_kernels.path_list_batches, ["_row", *keep], "model_id int, paths array<double>")
    whole = paths.groupBy("_row", "model_id").agg(*[F.first(k).alias(k) for k in keep],
                                                  F.array_sort(F.flatten(F.collect_list("paths"))).alias("_paths"))
    mean = F.aggregate("_paths", F.lit(0.0), lambda total, path: total + path) / F.size("_paths")
    scale = F.element_at(F.create_map(*[F.lit(v) for m in forests.models for v in (m["model_id"], m["normaliser"])]),
                         F.col("model_id"))
    return whole.withColumn("_mean", mean).withColumn("mean_path", F.when(~F.isnan("_mean"), F.col("_mean"))).select(
        *keep, "model_id", "mean_path",
        F.when(F.col("mean_path").isNull() | (scale > 0), F.pow(F.lit(2.0), -F.col("mean_path") / F.nullif(scale, F.lit(0.0))))
        .otherwise(F.lit(float("nan"))).alias("score"))


def path_lengths(df: DataFrame, forests: ForestSet, keep: list[str]) -> DataFrame:
    """One row per input row and tree: leaf_id, moves and path (rows with non-finite features left out)."""
    return _walk(_inputs(df, forests, keep), forests, walk_kernels.path_batches, keep,
                 "model_id int, tree_id int, leaf_id long, moves int, path double")


def trace(df: DataFrame, forests: ForestSet, keep: list[str]) -> DataFrame:
    """Every node each row visits in every tree, root first (for explaining scores)."""
    return _walk(_inputs(df, forests, keep), forests, walk_kernels.trace_batches, keep,
                 "model_id int, tree_id int, step int, node_id long, size long, feature_name string, "
                 "threshold double, value double, went string, adjustment double")
