"""Vectorised tree walks over Arrow batches (run inside Python workers).

A forest is held as arrays with one place for each node that exists: ``feature`` (-1 on
leaves), ``threshold``, ``left`` (the left child's place; the right one is next to it) and
``adjustment`` (by leaf size).  One walk moves every row of a batch through every tree
at once, one level per step, so the cost is O(levels) NumPy operations per batch rather
than per row.

This module only needs NumPy and PyArrow, so it is shipped to workers by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def feature_matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """(rows, features) float64 matrix of the named batch columns."""
    if not columns:
        return np.zeros((batch.num_rows, 0))
    return np.column_stack([np.asarray(batch.column(c).to_numpy(zero_copy_only=False), dtype=np.float64)
                            for c in columns])


def walk(x: np.ndarray, m: dict, record: bool = False):
    """Route every row through every tree of ``m``.

    Returns ``(leaf, moves)`` of shape (trees, rows), with the leaf's place in the node arrays, and
    when ``record`` is set the place visited at each step, shape (steps + 1, trees, rows).
    """
    n, d = x.shape
    place = np.repeat(m["roots"][:, None], n, axis=1)
    moves = np.zeros(place.shape, dtype=np.int32)
    row_base = (np.arange(n, dtype=np.int64) * max(d, 1))[None, :]
    x_flat = x.ravel() if d else np.zeros(n)
    visited = [place] if record else None
    for _ in range(m["max_steps"]):
        f = np.take(m["feature"], place)
        active = f >= 0
        if not active.any():
            break
        right = ~(np.take(x_flat, row_base + np.maximum(f, 0)) < np.take(m["threshold"], place))
        place = np.where(active, np.take(m["left"], place) + right, place)
        moves += active
        if record:
            visited.append(place)
    return place, moves, (np.stack(visited) if record else None)


#: Most array cells (trees x rows, or trees x rows x steps) handled at once, whatever the forest's size.
MAX_BLOCK = 100_000

#: Batch column with the id of the only model that scores a row.
OWN_MODEL = "_own_model"


def row_chunks(batch: pa.RecordBatch, cells: int):
    """Slices of ``batch`` that stay within ``MAX_BLOCK`` at ``cells`` array cells a row."""
    step = max(1, MAX_BLOCK // max(cells, 1))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def canonical_mean(path: np.ndarray) -> np.ndarray:
    """Mean over trees (axis 0) summed in ascending order of the values.

    The sum depends only on the multiset of per-tree path lengths, not on the
    order of the trees, so rows that are mathematically tied stay exactly tied.
    """
    return np.add.reduce(np.sort(path, axis=0), axis=0) / path.shape[0]


def finite_rows(x: np.ndarray) -> np.ndarray:
    return np.isfinite(x).all(axis=1) if x.shape[1] else np.ones(x.shape[0], dtype=bool)


def blocks(batches, models: list[dict], steps: bool = False):
    """(model, rows) pairs: every non-empty batch for every model that scores it, cut by ``row_chunks``."""
    for whole in batches:
        for m in models:
            mine = whole
            if OWN_MODEL in whole.schema.names:
                mine = whole.filter(pc.equal(whole[OWN_MODEL], m["model_id"]))
            for batch in row_chunks(mine, len(m["tree_ids"]) * (m["max_steps"] + 1 if steps else 1)):
                if batch.num_rows:
                    yield m, batch


def score_batches(batches, models: list[dict], keep: list[str]):
    """mapInArrow body: one output row per input row and model (keep columns, model_id, mean_path, score)."""
    for m, batch in blocks(batches, models):
        n = batch.num_rows
        x = feature_matrix(batch, m["columns"])
        leaf, moves, _ = walk(x, m)
        path = moves + m["adjustment"][leaf]
        mean_path = canonical_mean(path)
        score = np.power(2.0, -mean_path / m["normaliser"]) if m["normaliser"] > 0 else np.full(n, np.nan)
        ok = finite_rows(x)
        cols = [batch.column(k) for k in keep]
        cols += [pa.array(np.full(n, m["model_id"], dtype=np.int32)),
                 pa.array(mean_path, mask=~ok), pa.array(score, mask=~ok)]
        yield pa.RecordBatch.from_arrays(cols, names=keep + ["model_id", "mean_path", "score"])


def path_list_batches(batches, models: list[dict], keep: list[str]):
    """mapInArrow body: one row per input row and model with the path lengths of these trees (NaN for non-finite features)."""
    for m, batch in blocks(batches, models):
        x = feature_matrix(batch, m["columns"])
        leaf, moves, _ = walk(x, m)
        trees, n = leaf.shape
        path = moves + m["adjustment"][leaf]
        path[:, ~finite_rows(x)] = np.nan
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * trees), pa.array(path.T.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(k) for k in keep] + [pa.array(np.full(n, m["model_id"], dtype=np.int32)), lists],
            names=keep + ["model_id", "paths"])


def path_batches(batches, models: list[dict], keep: list[str]):
    """mapInArrow body: one row per input row and tree (leaf reached, branch moves, path length).

    Rows with a NaN or infinite feature are left out.
    """
    for m, batch in blocks(batches, models):
        x = feature_matrix(batch, m["columns"])
        ok = finite_rows(x)
        if not ok.any():
            continue
        idx = np.nonzero(ok)[0]
        leaf, moves, _ = walk(x[idx], m)
        trees = leaf.shape[0]
        path = moves + m["adjustment"][leaf]
        take = pa.array(np.tile(idx, trees))
        cols = [batch.column(k).take(take) for k in keep]
        cols += [pa.array(np.full(trees * len(idx), m["model_id"], dtype=np.int32)),
                 pa.array(np.repeat(m["tree_ids"], len(idx)).astype(np.int32)),
                 pa.array(m["node_id"][leaf.reshape(-1)]), pa.array(moves.reshape(-1).astype(np.int32)),
                 pa.array(path.reshape(-1).astype(np.float64))]
        yield pa.RecordBatch.from_arrays(cols, names=keep + ["model_id", "tree_id", "leaf_id", "moves", "path"])


def trace_batches(batches, models: list[dict], keep: list[str]):
    """mapInArrow body: every node visited by every row in every tree, root first."""
    for m, batch in blocks(batches, models, steps=True):
        x = feature_matrix(batch, m["columns"])
        _, moves, visited = walk(x, m, record=True)
        steps, trees, n = visited.shape
        s_ix, t_ix, r_ix = np.meshgrid(np.arange(steps), np.arange(trees), np.arange(n), indexing="ij")
        live = s_ix <= moves[None, :, :]
        s, t, r = s_ix[live], t_ix[live], r_ix[live]
        node = visited[s, t, r]
        feat = m["feature"][node]
        is_branch = feat >= 0
        names = np.array(list(m["feature_names"]) + [None], dtype=object)
        fname = names[np.where(is_branch, np.clip(feat, 0, len(m["feature_names"]) - 1), len(names) - 1)]
        value = np.where(is_branch, x[r, np.clip(feat, 0, max(x.shape[1], 1) - 1)] if x.shape[1] else 0.0, np.nan)
        thr = m["threshold"][node]
        nxt_step = np.minimum(s + 1, steps - 1)
        went_right = visited[nxt_step, t, r] == m["left"][node] + 1
        went = np.where(is_branch, np.where(went_right, "right", "left"), None).astype(object)
        adj = m["adjustment"][node]
        cols = [batch.column(k).take(pa.array(r)) for k in keep]
        cols += [pa.array(np.full(len(s), m["model_id"], dtype=np.int32)),
                 pa.array(m["tree_ids"][t].astype(np.int32)), pa.array(s.astype(np.int32)),
                 pa.array(m["node_id"][node]), pa.array(m["size"][node]),
                 pa.array(fname, type=pa.string()),
                 pa.array(thr, mask=~is_branch), pa.array(value, mask=~is_branch),
                 pa.array(went, type=pa.string()), pa.array(adj, mask=is_branch)]
        yield pa.RecordBatch.from_arrays(cols, names=keep + ["model_id", "tree_id", "step", "node_id", "size",
                                                           "feature_name", "threshold", "value", "went",
                                                           "adjustment"])
