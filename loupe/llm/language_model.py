"""Scores of texts under a language model that sees both sides of every character.

The model is a small network: the four characters before and the four after a
position are embedded and summed into a hidden layer, which predicts the character in
between.  It does so in two steps: first a group of characters, then one within the group.
Groups hold about as many characters as there are groups, so the cost of a position grows
with the square root of the alphabet.  A text's score is the sum of the log-probabilities
of all its characters, each one masked in turn (its pseudo-log-likelihood).

The corpus takes part as a whole.  The alphabet holds every character of its texts,
however rare; characters that only scored texts have count as one more.  In each
round of training every partition starts from the common network, trains on an equal
share of the positions of all its texts, other ones each time, and the partitions'
networks are averaged by the number of positions they saw.  After the last round every
position has been trained on once.

Odd rows: a null or empty text has no characters, a sum of 0 and no mean.  Every row
gives one row, whether its id is null, repeated or neither.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.text_arrays import text_blocks
from loupe.session import read_table

HIDDEN = 32
SIDE = 4
ROUNDS = 4
#: Each round trains on one run of characters in so many; with as many rounds, every run has its turn.
STRIDE = ROUNDS
#: Neighbouring characters that are trained on together.
RUN = 64
#: Runs in a step of training, at first and at most, and characters in a step of scoring.
FEWEST_RUNS, MOST_RUNS, SCORE_STEP = 8, 128, 32768
#: Rows of the hidden layer that are looked up at once.
ROWS_AT_ONCE = 4096
_OTHER = 1


def _group_width(symbols: int) -> int:
    return math.isqrt(symbols - 1) + 1


def _shapes(symbols: int) -> list[tuple[int, ...]]:
    """Of the embeddings by place, the hidden layer's offset, and output and bias of characters and of groups."""
    groups = -(-symbols // _group_width(symbols))
    return [(2 * SIDE, symbols, HIDDEN), (HIDDEN,), (symbols, HIDDEN), (symbols,), (groups, HIDDEN), (groups,)]


@lru_cache(maxsize=4)
def _places(symbols: int) -> list[tuple[int, int, tuple[int, ...]]]:
    """Start, end and shape of every part of the network."""
    shapes = _shapes(symbols)
    ends = itertools.accumulate(map(math.prod, shapes), initial=0)
    return [(start, end, shape) for (start, end), shape in zip(itertools.pairwise(ends), shapes, strict=True)]


def _unpack(flat: np.ndarray, symbols: int, first: int = 0) -> list[np.ndarray]:
    """The network's parts from ``first`` on, where ``flat`` begins."""
    places = _places(symbols)[first:]
    begin = places[0][0]
    return [flat[start - begin:end - begin].reshape(shape) for start, end, shape in places]


def initial_network(alphabet: np.ndarray, seed: int = 5) -> np.ndarray:
    size = sum(math.prod(shape) for shape in _shapes(len(alphabet) + _OTHER + 1))
    return (np.random.default_rng(seed).standard_normal(size) * 0.1).astype(np.float32)


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)


def _numbering(alphabet: np.ndarray) -> np.ndarray:
    """The symbol of every code point."""
    found = np.full(0x110000, _OTHER, dtype=np.int32)
    found[alphabet] = np.arange(len(alphabet)) + _OTHER + 1
    return found


def _symbols(data: np.ndarray, offsets: np.ndarray, numbering: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as symbols with ``SIDE`` zeros around each, and each text's first character."""
    points = _code_points(data)
    # Every character has one byte that doesn't continue another.
    bounds = offsets - np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), offsets)
    numbers = numbering[points]
    symbols = np.zeros(len(points) + SIDE * len(offsets), dtype=np.int32)
    for text, (start, end) in enumerate(itertools.pairwise(bounds.tolist()), 1):
        symbols[start + SIDE * text:end + SIDE * text] = numbers[start:end]
    return symbols, bounds


_AROUND = [*range(-SIDE, 0), *range(1, SIDE + 1)]


def _slope(logits: np.ndarray, chosen: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What each column's loss gains with its logits, times the column's share; in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= share / logits.sum(axis=0)
    logits.reshape(-1)[chosen.astype(np.intp) * len(share) + np.arange(len(share))] -= share
    return logits


def _by_group(wanted: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
    """An order of the positions by the group of their character, the groups in that order, and each one's positions and characters."""
    width = _group_width(symbols)
    groups = (wanted // width).astype(np.int16)
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    spans = [(slice(start, end), slice(groups[start] * width, (groups[start] + 1) * width)) for start, end in zip(starts, [*starts[1:], len(order)])]
    return order, groups, spans


def _hidden(embedded: np.ndarray, offset: np.ndarray, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hidden layer at some positions of ``symbols``, ``ROWS_AT_ONCE`` of them at once."""
    hidden = np.empty((len(at), HIDDEN), dtype=np.float32)
    found = np.empty((min(len(at), ROWS_AT_ONCE), HIDDEN), dtype=np.float32)
    for first in range(0, len(at), ROWS_AT_ONCE):
        rows, places = hidden[first:first + ROWS_AT_ONCE], at[first:first + ROWS_AT_ONCE]
        embedded[0].take(symbols[places - SIDE], axis=0, out=rows, mode="clip")
        rows += offset
        for side, step in enumerate(_AROUND[1:], 1):
            rows += embedded[side].take(symbols[places + step], axis=0, out=found[:len(rows)], mode="clip")
        np.maximum(rows, 0, out=rows)
    return hidden


def _sums_by_symbol(symbols: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different symbols of some runs, and for each place around a position the sum of ``back`` where they stand there.

    ``back`` has a row for each symbol and ``SIDE`` more at both ends, with zeros outside the runs' own positions.
    """
    order = np.argsort(symbols.astype(np.uint16) if symbols.max() < 1 << 16 else symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    # The neighbours of a symbol are the rows beside its own, so one look-up finds them for all places.  They are copied as one item.
    width = (2 * SIDE + 1) * HIDDEN
    beside = np.ndarray(len(symbols), f"V{width * back.itemsize}", back, strides=back.strides[:1])
    if len(first) * 16 < len(order):
        ones = np.ones(ROWS_AT_ONCE // 4, dtype=np.float32)
        sums = np.zeros((len(first), width), dtype=np.float32)
        for total, (start, end) in zip(sums, itertools.pairwise([*first.tolist(), len(order)])):
            for at in range(start, end, len(ones)):
                rows = beside[order[at:min(at + len(ones), end)]].view(np.float32).reshape(-1, width)
                total += ones[:len(rows)] @ rows
    else:
        sums = np.add.reduceat(beside[order].view(np.float32).reshape(-1, width), first)
    # A position that has the symbol on its left stands on the symbol's right.
    return ordered[first], sums.reshape(len(first), 2 * SIDE + 1, HIDDEN)[:, [SIDE - step for step in _AROUND]].transpose(1, 0, 2)


def _move(values: np.ndarray, change: np.ndarray, mean: np.ndarray, square: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values after a step against the mean change, in proportion to its usual size, and both memories."""
    mean = mean + np.float32(0.1) * (change - mean)
    square = square + np.float32(0.02) * (change * change - square)
    return values - np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-6)), mean, square


def _train(flat: np.ndarray, alphabet_size: int, runs: np.ndarray, rate: float, memory: list[np.ndarray]) -> None:
    """One step on the characters of ``runs``, rows of symbols with ``SIDE`` more at both ends; changes the network in place."""
    embedded, offset, output, bias, group_output, group_bias = _unpack(flat, alphabet_size)
    inner = runs.shape[1] - 2 * SIDE
    wanted = runs[:, SIDE:-SIDE].ravel()
    order, groups, spans = _by_group(wanted, alphabet_size)
    wanted = wanted[order]
    symbols, at = runs.ravel(), order + (order // inner * 2 + 1) * SIDE
    active = _hidden(embedded, offset, symbols, at)
    # Places between texts are no characters.
    share = (wanted > 0).astype(np.float32)
    share /= share.sum()
    places = embedded.size
    change = np.zeros(len(flat) - places, dtype=np.float32)
    to_offset, to_output, to_bias, to_group_output, to_group_bias = _unpack(change, alphabet_size, 1)
    logits = group_output @ active.T
    logits += group_bias[:, None]
    slope = _slope(logits, groups, share)
    back = slope.T @ group_output
    to_group_output[:], to_group_bias[:] = slope @ active, slope.sum(axis=1)
    for rows, members in spans:
        logits = output[members] @ active[rows].T
        logits += bias[members, None]
        slope = _slope(logits, wanted[rows] - members.start, share[rows])
        back[rows] += slope.T @ output[members]
        to_output[members], to_bias[members] = slope @ active[rows], slope.sum(axis=1)
    back *= active > 0
    to_offset[:] = np.ones(len(back), dtype=np.float32) @ back
    placed = np.zeros((runs.size + 2 * SIDE, HIDDEN), dtype=np.float32)
    placed[at + SIDE] = back
    found, sums = _sums_by_symbol(symbols, placed)
    # Only embeddings of symbols that occur here are moved, whatever the size of the alphabet.
    mean, square = (_unpack(part, alphabet_size)[0] for part in memory)
    embedded[:, found], mean[:, found], square[:, found] = _move(embedded[:, found], sums, mean[:, found], square[:, found], rate)
    flat[places:], memory[0][places:], memory[1][places:] = _move(flat[places:], change, memory[0][places:], memory[1][places:], rate)


def find_alphabet(docs: DataFrame) -> np.ndarray:
    """The code points of all texts, the most frequent first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, _ in text_blocks(batch["text"], 1 << 22):
                counts = np.bincount(_code_points(data))
                points = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"point": points, "count": counts[points]})

    points = docs.select("text").mapInArrow(run, "point long, count long").groupBy("point").agg(F.sum("count").alias("count"))
    return np.array([row["point"] for row in sorted(points.collect(), key=lambda row: (-row["count"], row["point"]))], dtype=np.uint32)


def fit(docs: DataFrame, rounds: int = ROUNDS, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """The alphabet and the network, trained on all texts."""
    alphabet = find_alphabet(docs)
    network = initial_network(alphabet)
    for turn in range(rounds):
        network = _train_round(docs, alphabet, network, turn, stride, 0.01 / (1 + turn))
    return alphabet, network


def chosen_runs(symbols: np.ndarray, turn: int, stride: int) -> np.ndarray:
    """The runs that a round trains on, in random order, each with ``SIDE`` symbols more at both ends."""
    count = -(-(len(symbols) - 2 * SIDE) // RUN)
    padded = np.pad(symbols, (0, count * RUN + 2 * SIDE - len(symbols)))
    runs = np.lib.stride_tricks.sliding_window_view(padded, RUN + 2 * SIDE)[::RUN][turn * stride // ROUNDS % stride::stride]
    return runs[np.random.default_rng([turn, len(symbols)]).permutation(len(runs))]


def _train_round(docs: DataFrame, alphabet: np.ndarray, network: np.ndarray, turn: int, stride: int, rate: float) -> np.ndarray:
    shared = docs.sparkSession.sparkContext.broadcast((alphabet, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, start = shared.value
        numbering, size = _numbering(alphabet), len(alphabet) + _OTHER + 1
        flat, seen, memory = start.copy(), 0, [np.zeros_like(start), np.full_like(start, 1e-8)]
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"], 1 << 20):
                runs = chosen_runs(_symbols(data, offsets, numbering)[0], turn, stride)
                runs = runs[runs[:, SIDE:-SIDE].any(axis=1)]
                first = 0
                while first < len(runs):
                    # Steps grow, so that few texts still give many of them.
                    count = min(MOST_RUNS, max(FEWEST_RUNS, seen // RUN // 64))
                    _train(flat, size, runs[first:first + count], rate, memory)
                    seen += np.count_nonzero(runs[first:first + count, SIDE:-SIDE])
                    first += count
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "network": pa.array([flat], pa.list_(pa.float32()))})

    parts = docs.select("text").mapInArrow(run, "seen long, network array<float>")
    averaged = parts.select("seen", F.posexplode("network").alias("at", "value")) \
        .groupBy("at").agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value")).orderBy("at").toArrow()
    return averaged["value"].to_numpy().astype(np.float32) if len(averaged) else network


def _log_chance(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-probability of each column's chosen row."""
    logits -= logits.max(axis=0)
    found = logits[chosen, np.arange(len(chosen))]
    return found - np.log(np.exp(logits, out=logits).sum(axis=0))


class Scorer:
    """Log-probabilities of characters under a trained network."""

    def __init__(self, alphabet: np.ndarray, network: np.ndarray):
        self.numbering = _numbering(alphabet)
        self.embedded, self.offset, self.output, self.bias, self.group_output, self.group_bias = _unpack(network, len(alphabet) + _OTHER + 1)

    def sums(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of characters of each text, and the sum of their log-probabilities."""
        symbols, bounds = _symbols(data, offsets, self.numbering)
        found = np.zeros(len(symbols) + 1)
        for first in range(SIDE, len(symbols) - SIDE, SCORE_STEP):
            end = min(first + SCORE_STEP, len(symbols) - SIDE)
            wanted = symbols[first:end]
            order, groups, spans = _by_group(wanted, len(self.bias))
            active = _hidden(self.embedded, self.offset, symbols, order + first)
            chosen = _log_chance(self.group_output @ active.T + self.group_bias[:, None], groups)
            wanted = wanted[order]
            for rows, members in spans:
                chosen[rows] += _log_chance(self.output[members] @ active[rows].T + self.bias[members, None], wanted[rows] - members.start)
            # Places between texts are no characters.
            found[first + 1 + order] = chosen * (wanted > 0)
        total = np.cumsum(found)
        ends = total[bounds + SIDE * np.arange(1, len(bounds) + 1)]
        return np.diff(bounds), np.diff(ends)


def score(docs: DataFrame, alphabet: np.ndarray, network: np.ndarray) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): n_chars, log_likelihood, and mean_log_likelihood by character."""
    shared = docs.sparkSession.sparkContext.broadcast((alphabet, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            found = [scorer.sums(data, offsets) for _, _, data, offsets in text_blocks(batch["text"])]
            sizes, sums = (np.concatenate([np.empty(0, kind), *(part[at] for part in found)]) for at, kind in enumerate((np.int64, np.float64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(sums)], names=["doc_id", "n_chars", "log_likelihood"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_chars long, log_likelihood double") \
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_chars"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a model of all of them."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, *fit(docs))
