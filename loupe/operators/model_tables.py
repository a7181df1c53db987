"""Reports and checks over saved isolation-forest models.

A saved model is one row of ``forest_models`` (mode, seed, sizes, feature
names) plus its rows in ``forest_nodes``: root 1, children of node i at 2i and
2i+1, both children of every branch stored.  Node tables are small next to
the data they score, but every report here is still an ordinary join and
aggregation so that it works for any number of models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.functions.costs import leaf_adjustment

NODE_KEYS = ["model_id", "tree_id", "node_id"]


def _model_modes(models: DataFrame) -> DataFrame:
    return models.select("model_id", "mode", "max_height", "feature_names", "num_trees")


def leaf_costs(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every leaf with its adjustment c(size) by the model's mode and its full path depth + c."""
    leaves = nodes.where(F.col("feature").isNull()).join(_model_modes(models), "model_id")
    adj = leaf_adjustment(F.col("size"), F.col("mode"))
    return leaves.select("model_id", "tree_id", "node_id", "depth", "size", adj.alias("adjustment"),
                         (F.col("depth") + adj).alias("path"))


def child_sizes(nodes: DataFrame) -> DataFrame:
    """Per parent position (node_id div 2): presence and size of the left and right child."""
    is_left = (F.col("node_id") % 2) == 0
    return (nodes.where(F.col("node_id") > 1)
            .groupBy("model_id", "tree_id", (F.col("node_id") / 2).cast("bigint").alias("node_id"))
            .agg(F.max(F.when(is_left, 1).otherwise(0)).alias("has_left"),
                 F.max(F.when(~is_left, 1).otherwise(0)).alias("has_right"),
                 F.sum(F.when(is_left, F.col("size"))).alias("left_size"),
                 F.sum(F.when(~is_left, F.col("size"))).alias("right_size")))


def _feature_name(feature_col="feature", names_col="feature_names"):
    idx = F.col(feature_col)
    return F.when((idx >= 0) & (idx < F.size(names_col)), F.element_at(F.col(names_col), (idx + 1).cast("int")))


def split_report(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every branch with its feature name, range, threshold and child sizes."""
    branches = nodes.where(F.col("feature").isNotNull())
    out = (branches.join(_model_modes(models).select("model_id", "feature_names"), "model_id", "left")
           .join(child_sizes(nodes), NODE_KEYS, "left"))
    return out.select("model_id", "tree_id", "node_id", "depth", "size",
                      _feature_name().alias("feature_name"), "lo", "hi", "threshold",
                      F.coalesce("left_size", F.lit(0)).cast("bigint").alias("left_size"),
                      F.coalesce("right_size", F.lit(0)).cast("bigint").alias("right_size"))


def tree_summary(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shape of every tree: node, branch, leaf and empty-leaf counts, depth, mean training path."""
    n = nodes.join(_model_modes(models).select("model_id", "mode"), "model_id", "left")
    leaf = F.col("feature").isNull()
    weighted = F.when(leaf, F.col("size") * (F.col("depth") + leaf_adjustment(F.col("size"), F.col("mode"))))
    rows = F.sum(F.when(leaf, F.col("size")))
    return (n.groupBy("model_id", "tree_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("nodes"),
                 F.count(F.when(~leaf, 1)).cast("bigint").alias("branches"),
                 F.count(F.when(leaf, 1)).cast("bigint").alias("leaves"),
                 F.count(F.when(leaf & (F.col("size") == 0), 1)).cast("bigint").alias("empty_leaves"),
                 F.max("depth").alias("max_depth"),
                 F.when(rows > 0, F.sum(weighted) / rows).alias("mean_leaf_path")))


def model_check(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Validate links, sizes, depths and thresholds; ``ok`` when no node is faulty and all trees exist."""
    meta = _model_modes(models)
    parents = nodes.select("model_id", "tree_id", F.col("node_id").alias("parent_id"),
                           F.col("depth").alias("parent_depth"), F.lit(True).alias("parent_found"))
    n = (nodes.join(meta.select("model_id", "max_height", "feature_names"), "model_id", "left")
         .join(parents, ["model_id", "tree_id", "parent_id"], "left")
         .join(child_sizes(nodes), NODE_KEYS, "left"))
    root = F.col("node_id") == 1
    branch = F.col("feature").isNotNull()
    bad_link = (~root & (F.col("parent_id").isNull()
                         | (F.col("parent_id") != (F.col("node_id") / 2).cast("bigint"))
                         | F.col("parent_found").isNull()))
    bad_root = root & (F.col("parent_id").isNotNull() | (F.col("depth") != 0))
    bad_depth = (~root & F.col("parent_found").isNotNull() & (F.col("depth") != F.col("parent_depth") + 1))
    too_deep = F.col("depth") > F.col("max_height")
    missing_child = branch & ~(F.coalesce(F.col("has_left"), F.lit(0)) == 1) | \
        branch & ~(F.coalesce(F.col("has_right"), F.lit(0)) == 1)
    bad_threshold = branch & ~F.coalesce((F.col("threshold") >= F.col("lo")) & (F.col("threshold") <= F.col("hi")),
                                         F.lit(False))
    bad_feature = branch & ~((F.col("feature") >= 0) & (F.col("feature") < F.size("feature_names")))
    bad_sizes = branch & (F.col("has_left") == 1) & (F.col("has_right") == 1) & \
        (F.col("left_size") + F.col("right_size") != F.col("size"))
    faulty = (bad_link | bad_root | bad_depth | F.coalesce(too_deep, F.lit(False)) | missing_child
              | bad_threshold | F.coalesce(bad_feature, F.lit(True)) & branch | bad_sizes)
    per_model = (n.groupBy("model_id")
                 .agg(F.countDistinct("tree_id").alias("trees_found"),
                      F.count(F.lit(1)).alias("nodes"),
                      F.count(F.when(F.coalesce(faulty, F.lit(True)), 1)).alias("faulty_nodes")))
    return (meta.join(per_model, "model_id", "left")
            .select("model_id",
                    F.coalesce("trees_found", F.lit(0)).cast("bigint").alias("trees_found"),
                    F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
                    F.coalesce("faulty_nodes", F.lit(0)).cast("bigint").alias("faulty_nodes"),
                    ((F.coalesce("faulty_nodes", F.lit(0)) == 0)
                     & (F.coalesce("trees_found", F.lit(0)) == F.col("num_trees"))).alias("ok")))


def feature_usage(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """How often, how early and on how many rows each model splits on each of its features."""
    branches = nodes.where(F.col("feature").isNotNull())
    used = (branches.groupBy("model_id", "feature")
            .agg(F.count(F.lit(1)).alias("splits"), F.sum("size").alias("rows_split"),
                 F.min("depth").alias("min_depth")))
    totals = branches.groupBy("model_id").agg(F.count(F.lit(1)).alias("all_splits"))
    names = models.select("model_id", F.posexplode("feature_names").alias("feature", "feature_name"))
    out = (names.join(used, ["model_id", "feature"], "left").join(totals, "model_id", "left"))
    splits = F.coalesce("splits", F.lit(0)).cast("bigint")
    return out.select("model_id", "feature_name", splits.alias("splits"),
                      F.coalesce("rows_split", F.lit(0)).cast("bigint").alias("rows_split"),
                      F.col("min_depth"),
                      F.when(F.col("all_splits") > 0, splits / F.col("all_splits")).alias("share"))
