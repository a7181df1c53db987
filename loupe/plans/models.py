"""Reports over the saved isolation-forest models (``forest_models`` and ``forest_nodes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loupe.operators import model_tables as M
from loupe.session import read_table


def saved_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forest_models"), read_table(spark, data_dir, "forest_nodes")


def forest_leaf_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf adjustment and full path length of every leaf of every saved model."""
    return M.leaf_costs(*saved_models(spark, data_dir))


#: c(n) by mode in DuckDB, as a macro body over ``n`` and ``mode``.
ADJ_SQL = ("CASE WHEN {mode} = 'compat' THEN (CASE WHEN {n} <= 1 THEN 1.0 "
           "ELSE floor(2 * (ln({n} - 1) + 0.5772156649) - 1) END) "
           "ELSE (CASE WHEN {n} <= 1 THEN 0.0 WHEN {n} = 2 THEN 1.0 "
           "ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2.0 * ({n} - 1) / {n} END) END")

LEAF_COSTS_SQL = f"""
SELECT n.model_id, n.tree_id, n.node_id, n.depth, n.size,
       {ADJ_SQL.format(n='n.size', mode='m.mode')} AS adjustment,
       n.depth + {ADJ_SQL.format(n='n.size', mode='m.mode')} AS path
FROM forest_nodes n JOIN forest_models m USING (model_id) WHERE n.feature IS NULL
"""


def forest_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split of every saved model with feature name, range, threshold and child sizes."""
    return M.split_report(*saved_models(spark, data_dir))


SPLIT_REPORT_SQL = """
SELECT n.model_id, n.tree_id, n.node_id, n.depth, n.size,
       CASE WHEN n.feature >= 0 AND n.feature < len(m.feature_names) THEN m.feature_names[n.feature + 1] END
         AS feature_name,
       n.lo, n.hi, n.threshold, coalesce(l.size, 0) AS left_size, coalesce(r.size, 0) AS right_size
FROM forest_nodes n
LEFT JOIN forest_models m USING (model_id)
LEFT JOIN forest_nodes l ON l.model_id = n.model_id AND l.tree_id = n.tree_id AND l.node_id = 2 * n.node_id
LEFT JOIN forest_nodes r ON r.model_id = n.model_id AND r.tree_id = n.tree_id AND r.node_id = 2 * n.node_id + 1
WHERE n.feature IS NOT NULL
"""


def forest_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each tree of each saved model."""
    return M.tree_summary(*saved_models(spark, data_dir))


TREE_SUMMARY_SQL = f"""
SELECT n.model_id, n.tree_id, count(*) AS nodes,
       count(*) FILTER (WHERE feature IS NOT NULL) AS branches,
       count(*) FILTER (WHERE feature IS NULL) AS leaves,
       count(*) FILTER (WHERE feature IS NULL AND size = 0) AS empty_leaves,
       max(depth) AS max_depth,
       CASE WHEN sum(size) FILTER (WHERE feature IS NULL) > 0 THEN
         sum(size * (depth + {ADJ_SQL.format(n='size', mode='m.mode')})) FILTER (WHERE feature IS NULL)
         / sum(size) FILTER (WHERE feature IS NULL) END AS mean_leaf_path
FROM forest_nodes n LEFT JOIN forest_models m USING (model_id)
GROUP BY n.model_id, n.tree_id
"""


def forest_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every saved model; scoring refuses models whose ``ok`` is false."""
    return M.model_check(*saved_models(spark, data_dir))


MODEL_CHECK_SQL = """
WITH j AS (
  SELECT n.*, m.max_height, m.feature_names, p.depth AS parent_depth, p.node_id IS NOT NULL AS parent_found,
         l.size AS left_size, r.size AS right_size, l.node_id IS NOT NULL AS has_left, r.node_id IS NOT NULL AS has_right
  FROM forest_nodes n
  LEFT JOIN forest_models m USING (model_id)
  LEFT JOIN forest_nodes p ON p.model_id = n.model_id AND p.tree_id = n.tree_id AND p.node_id = n.parent_id
  LEFT JOIN forest_nodes l ON l.model_id = n.model_id AND l.tree_id = n.tree_id AND l.node_id = 2 * n.node_id
  LEFT JOIN forest_nodes r ON r.model_id = n.model_id AND r.tree_id = n.tree_id AND r.node_id = 2 * n.node_id + 1
), f AS (
  SELECT model_id, tree_id, (
      (node_id <> 1 AND (parent_id IS NULL OR parent_id <> node_id // 2 OR NOT parent_found))
   OR (node_id = 1 AND (parent_id IS NOT NULL OR depth <> 0))
   OR (node_id <> 1 AND parent_found AND depth <> parent_depth + 1)
   OR coalesce(depth > max_height, false)
   OR (feature IS NOT NULL AND (NOT has_left OR NOT has_right
        OR NOT coalesce(threshold >= lo AND threshold <= hi, false)
        OR NOT coalesce(feature >= 0 AND feature < len(feature_names), false)
        OR (has_left AND has_right AND left_size + right_size <> size)))) AS faulty
  FROM j
), agg AS (
  SELECT model_id, count(DISTINCT tree_id) AS trees_found, count(*) AS nodes,
         count(*) FILTER (WHERE faulty) AS faulty_nodes FROM f GROUP BY model_id
)
SELECT m.model_id, coalesce(a.trees_found, 0) AS trees_found, coalesce(a.nodes, 0) AS nodes,
       coalesce(a.faulty_nodes, 0) AS faulty_nodes,
       coalesce(a.faulty_nodes, 0) = 0 AND coalesce(a.trees_found, 0) = m.num_trees AS ok
FROM forest_models m LEFT JOIN agg a USING (model_id)
"""


def forest_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts, rows split, earliest depth and share per model feature."""
    return M.feature_usage(*saved_models(spark, data_dir))


FEATURE_USAGE_SQL = """
WITH names AS (
  SELECT model_id, unnest(feature_names) AS feature_name,
         generate_subscripts(feature_names, 1) - 1 AS feature FROM forest_models
), used AS (
  SELECT model_id, feature, count(*) AS splits, sum(size) AS rows_split, min(depth) AS min_depth
  FROM forest_nodes WHERE feature IS NOT NULL GROUP BY ALL
), tot AS (
  SELECT model_id, count(*) AS all_splits FROM forest_nodes WHERE feature IS NOT NULL GROUP BY ALL
)
SELECT n.model_id, n.feature_name, coalesce(u.splits, 0) AS splits, CAST(coalesce(u.rows_split, 0) AS BIGINT) AS rows_split,
       u.min_depth, CASE WHEN t.all_splits > 0 THEN coalesce(u.splits, 0) / t.all_splits END AS share
FROM names n LEFT JOIN used u USING (model_id, feature) LEFT JOIN tot t USING (model_id)
"""
