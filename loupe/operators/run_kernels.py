"""Numbering, comparing and folding the rows of each key in a sorted partition, one Arrow batch at a time."""

from __future__ import annotations

import math
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

#: Which end of its partition a key's rows touch; only these keys can go on in another partition.
INNER, FIRST, LAST = 0, 1, 2


def _starts(rows, keys: list[str], last: list | None) -> np.ndarray:
    """Offsets of rows whose key differs from the row before (``last`` holds the key before row 0)."""
    new = np.zeros(rows.num_rows, dtype=bool)
    for i, key in enumerate(keys):
        column = rows.column(key)
        missing = column.is_null().to_numpy(zero_copy_only=False)
        changed = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False).to_numpy(zero_copy_only=False)
        new[1:] |= changed | (missing[1:] != missing[:-1])
        new[0] |= last is not None and last[i] != column[0].as_py()
    return np.flatnonzero(new)


def _numbered(rows, starts: np.ndarray, edge: int, flag: str | None, seen: int = 0, hits: int = 0):
    """The rows with their segment, edge, position and run length; with ``flag``, flagged so far and first flagged."""
    n = rows.num_rows
    lengths = np.diff(np.append(starts, n))
    run = np.repeat(np.arange(len(starts)), lengths)
    position = np.arange(n) - starts[run] + 1 + seen
    extra = {"_seg": pa.array(np.full(n, TaskContext.get().partitionId(), dtype=np.int32)),
             "_edge": pa.array(np.full(n, edge, dtype=np.int32)),
             "_lpos": pa.array(position), "_len": pa.array(lengths[run])}
    if flag:
        flags = rows.column(flag).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.cumsum(flags)
        extra["_lflag"] = pa.array(total - (total - flags)[starts][run] + hits)
        never = np.iinfo(np.int64).max
        first = np.minimum.reduceat(np.where(flags == 1, position, never), starts)[run]
        extra["_lfirst"] = pa.array(first, mask=first == never)
    return pa.RecordBatch.from_arrays(rows.columns + list(extra.values()), names=rows.schema.names + list(extra))


def _cut(batches, keys: list[str]):
    """Cut a partition sorted by key into (rows, starts of its keys, edge).

    The partition's first key is passed on as it comes.  Any other key is held
    until its last row is read, so memory is bounded by one range partition.
    """
    zero = np.zeros(1, dtype=np.int64)
    last, in_first, held = None, True, []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts = _starts(batch, keys, last)
        last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
        if in_first:
            end = int(starts[0]) if len(starts) else batch.num_rows
            if end:
                yield batch.slice(0, end), zero, FIRST
            if not len(starts):
                continue
            in_first, batch, starts = False, batch.slice(end), starts[1:]
        held.append(batch)
        if len(starts):
            rows = pa.concat_batches(held)
            starts = np.append(zero, _starts(rows, keys, None))
            yield rows.slice(0, int(starts[-1])), starts[:-1], INNER
            held = [rows.slice(int(starts[-1]))]
    if held:
        yield pa.concat_batches(held), zero, LAST


def number_runs(batches, keys: list[str], flag: str | None = None):
    """Number each key's rows within one partition sorted by key."""
    seen, hits = 0, 0
    for rows, starts, edge in _cut(batches, keys):
        if edge == FIRST:
            yield _numbered(rows, starts, edge, flag, seen, hits)
            seen += rows.num_rows
            hits += int(pc.sum(rows.column(flag)).as_py()) if flag else 0
        else:
            yield _numbered(rows, starts, edge, flag)


def previous_values(batches, keys: list[str], value: str):
    """Add the value of the row before in a partition sorted by key, and whether that row has the same key."""
    last, before, seen = None, None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        same = np.ones(n, dtype=bool)
        same[_starts(batch, keys, last)] = False
        same[0] &= last is not None
        values = batch.column(value)
        shifted = pa.concat_arrays([pa.array([before], values.type), values.slice(0, n - 1)])
        last, before = [batch.column(k)[n - 1].as_py() for k in keys], values[n - 1].as_py()
        extra = {"_seg": pa.array(np.full(n, TaskContext.get().partitionId(), dtype=np.int32)),
                 "_at": pa.array(np.arange(seen, seen + n)), "_prev": shifted, "_pair": pa.array(same)}
        seen += n
        yield pa.RecordBatch.from_arrays(batch.columns + list(extra.values()), names=batch.schema.names + list(extra))


def _run(balance: float, factors: list[float], addends: list[float]) -> float:
    for factor, addend in zip(factors, addends):
        balance = balance * factor + addend
    return balance


#: Numbers that never overflow, for balances whose steps are spread over partitions.
WIDE = Context(prec=25, Emax=MAX_EMAX, Emin=MIN_EMIN, traps=[])


def _steps(rows) -> tuple[list[float], list[float]]:
    return rows.column("_factor").to_pylist(), rows.column("_addend").to_pylist()


def fold_runs(batches, keys: list[str]):
    """Run ``balance * factor + addend`` over each key's rows, both ways.

    A key that lies inside the partition gives one row with its two results.  The partition's
    first and last key may go on elsewhere: their steps are passed on, followed by one row with
    what they do together to a balance: the slope, and what is added from either end.
    """
    def made(rows, edge: int, left, right, together=None):
        n = rows.num_rows
        return pa.RecordBatch.from_arrays(
            [*(rows.column(k) for k in keys), pa.array(np.full(n, TaskContext.get().partitionId(), dtype=np.int32)),
             pa.array(np.full(n, edge, dtype=np.int32)), pa.array(left, pa.float64()), pa.array(right, pa.float64()),
             pa.array([together] * n, pa.list_(pa.string()))],
            names=[*keys, "_seg", "_edge", "_left", "_right", "_together"])

    first, row = (Decimal(1), Decimal(0), Decimal(0)), None
    for rows, starts, edge in _cut(batches, keys):
        factors, addends = _steps(rows)
        if row is not None and edge != FIRST:
            yield made(row, FIRST, [None], [None], list(map(str, first)))
            row = None
        if edge == INNER:
            ends = [*starts[1:].tolist(), rows.num_rows]
            spans = [slice(start, end) for start, end in zip(starts.tolist(), ends)]
            yield made(rows.take(pa.array(starts)), edge, [_run(0.0, factors[span], addends[span]) for span in spans],
                       [_run(0.0, factors[span][::-1], addends[span][::-1]) for span in spans])
            continue
        yield made(rows, edge, factors, addends)
        slope, left, right = first if edge == FIRST else (Decimal(1), Decimal(0), Decimal(0))
        for factor, addend in zip(map(WIDE.create_decimal_from_float, factors), map(WIDE.create_decimal_from_float, addends)):
            left, right, slope = WIDE.fma(left, factor, addend), WIDE.fma(slope, addend, right), WIDE.multiply(slope, factor)
        if edge == FIRST:
            first, row = (slope, left, right), rows.slice(0, 1)
        else:
            yield made(rows.slice(0, 1), edge, [None], [None], list(map(str, (slope, left, right))))
    if row is not None:
        yield made(row, FIRST, [None], [None], list(map(str, first)))


def entering_balances(parts: pa.Table) -> pa.Table:
    """For the partitions that one key lies in, the balances that enter each from either end."""
    parts = parts.sort_by("_seg")
    maps = [[Decimal(number) for number in together] for together in parts["_together"].to_pylist()]
    entering = {"_enter_left": [], "_enter_right": []}
    for name, way, offset in (("_enter_left", maps, 1), ("_enter_right", maps[::-1], 2)):
        balance = Decimal(0)
        for together in way:
            entering[name].append(float(balance))
            balance = WIDE.fma(balance, together[0], together[offset])
    return pa.table({"_seg": parts["_seg"], "_edge": parts["_edge"], "_enter_left": entering["_enter_left"],
                     "_enter_right": entering["_enter_right"][::-1]})


def replay_runs(batches, keys: list[str]):
    """Run the steps passed on by ``fold_runs`` again from the balance that enters their partition.

    Each key gives one row: for either end what comes out for that balance, for infinity and for minus infinity.
    """
    held = {}
    for batch in batches:
        for edge in (FIRST, LAST):
            rows = batch.filter(pc.equal(batch.column("_edge"), edge))
            if rows.num_rows:
                held.setdefault(edge, []).append(rows)
    for pieces in held.values():
        key = pieces[0].slice(0, 1)
        factors, addends = ([x for piece in pieces for x in piece.column(name).to_pylist()] for name in ("_left", "_right"))
        left = [_run(balance, factors, addends) for balance in (key["_enter_left"][0].as_py(), math.inf, -math.inf)]
        factors.reverse()
        addends.reverse()
        right = [_run(balance, factors, addends) for balance in (key["_enter_right"][0].as_py(), math.inf, -math.inf)]
        yield pa.RecordBatch.from_arrays([*(key.column(k) for k in keys), key.column("_seg"), pa.array([left]), pa.array([right])],
                                         names=[*keys, "_seg", "_lefts", "_rights"])
