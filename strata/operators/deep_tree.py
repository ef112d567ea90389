"""Importances of a classification tree that grows until its leaves are pure.

The top of the tree is grown level by level from counts that all tasks gather. A branch whose
rows fit in one task is then grown there to its end, so that a deep tree needs few passes over
the data and its many nodes never meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.grouped import spread_groups

#: Rows of a branch that one task grows to its end.
BRANCH_ROWS = 50_000
#: Rows that travel to Python together, as one value.
BLOCK_ROWS = 100_000


@dataclass
class Level:
    """The nodes of one depth. The i-th node that splits has the children 2i and 2i + 1 of the next level."""

    split: np.ndarray
    feature: np.ndarray
    cut: np.ndarray  # the largest code that goes left
    gain: np.ndarray  # decrease of impurity times rows
    prediction: np.ndarray
    leaf: np.ndarray

    def step(self, codes: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Number in the next level of rows whose nodes split."""
        left = 2 * (np.cumsum(self.split) - 1)
        return left[node] + (codes[np.arange(len(node)), self.feature[node]] > self.cut[node])


def count_codes(codes: np.ndarray, labels: np.ndarray, node: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Rows by node, feature, code and label; ``shape`` gives the number of each."""
    nodes, features, values, classes = shape
    cells = [np.bincount((node * values + codes[:, f]) * classes + labels, minlength=nodes * values * classes)
             for f in range(features)]
    return np.stack(cells).reshape(features, nodes, values, classes).swapaxes(0, 1)


def _gini(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    impurity = np.ones(rows.shape)
    for label in range(counts.shape[-1]):
        share = counts[..., label] / rows
        impurity -= share * share
    return impurity


def best_splits(counts: np.ndarray) -> Level:
    """The split of each node that most reduces its Gini impurity, the first of equals."""
    left = np.cumsum(counts, axis=2)[:, :, :-1]
    total = counts[:, 0].sum(axis=1)
    right = total[:, None, None] - left
    n_left, n_right, n = left.sum(axis=-1), right.sum(axis=-1), total.sum(axis=-1)
    each = n[:, None, None]
    with np.errstate(invalid="ignore", divide="ignore"):
        gain = _gini(total, n)[:, None, None] - n_left / each * _gini(left, n_left) - n_right / each * _gini(right, n_right)
    gain = np.where((n_left > 0) & (n_right > 0), gain, -1.0).reshape(len(n), -1)
    best = gain.argmax(axis=1)
    feature, cut = np.divmod(best, left.shape[2])
    gain = gain[np.arange(len(n)), best]
    return Level(gain > 0, feature, cut, gain * n, total.argmax(axis=1), gain <= 0)


def summed_gains(levels: list[Level], features: int) -> tuple[bool, int, np.ndarray]:
    """Whether the tree is one leaf, its prediction, and each feature's summed gains.

    A split whose two sides are leaves of the same prediction is undone and counts nothing.
    """
    gains, leaf, prediction = np.zeros(features), None, None
    for level in reversed(levels):
        at, below, told = np.flatnonzero(level.split), leaf, prediction
        leaf, prediction = level.leaf.copy(), level.prediction.copy()
        if len(at):
            undone = below[::2] & below[1::2] & (told[::2] == told[1::2])
            leaf[at], prediction[at[undone]] = undone, told[::2][undone]
            kept = at[~undone]
            gains += np.bincount(level.feature[kept], level.gain[kept], features)
    return bool(leaf[0]), int(prediction[0]), gains


def _branch_level(codes: np.ndarray, labels: np.ndarray, node: np.ndarray, shape: tuple[int, ...]) -> Level:
    """The splits of all nodes; those whose rows share one label are leaves and need no search."""
    nodes, features, values, classes = shape
    total = np.bincount(node * classes + labels, minlength=nodes * classes).reshape(nodes, classes)
    mixed = np.count_nonzero(total, axis=1) > 1
    level = Level(np.zeros(nodes, bool), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.zeros(nodes),
                  total.argmax(axis=1), np.ones(nodes, bool))
    if mixed.any():
        rows, number = mixed[node], np.cumsum(mixed) - 1
        searched = (int(mixed.sum()), features, values, classes)
        found = best_splits(count_codes(codes[rows], labels[rows], number[node[rows]], searched))
        level.split[mixed], level.feature[mixed], level.cut[mixed] = found.split, found.feature, found.cut
        level.gain[mixed], level.leaf[mixed] = found.gain, found.leaf
    return level


def grow_branch(codes: np.ndarray, labels: np.ndarray, values: int, classes: int, depth: int) -> tuple[bool, int, np.ndarray]:
    """Grow a tree of at most ``depth`` levels of splits; returns its ``summed_gains``."""
    levels, node, nodes, features = [], np.zeros(len(labels), np.int64), 1, codes.shape[1]
    while True:
        level = _branch_level(codes, labels, node, (nodes, features, values, classes))
        if len(levels) == depth:
            level.split[:], level.leaf[:] = False, True
        levels.append(level)
        if not level.split.any():
            return summed_gains(levels, features)
        going = level.split[node]
        codes, labels, node = codes[going], labels[going], node[going]
        node, nodes = level.step(codes, node), 2 * int(level.split.sum())


def _packed(rows: DataFrame, kind: np.dtype) -> DataFrame:
    """``rows`` of small numbers as blocks of bytes: every pass over them then costs little outside Python."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns], axis=1).astype(kind))
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield _block_batch(held)
                held = []
        if held:
            yield _block_batch(held)

    return rows.mapInArrow(pack, "block binary")


def _block_batch(held: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).tobytes()], pa.binary())], ["block"])


def _unpacked(batches: Iterator[pa.RecordBatch], features: int, kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and labels of each block."""
    for batch in batches:
        for block in batch.column("block"):
            rows = np.frombuffer(block.as_buffer(), kind).reshape(-1, features + 1)
            yield rows[:, :-1], rows[:, -1]


def _top_levels(blocks: DataFrame, kind: np.dtype, features: int, values: int, classes: int, depth: int) -> list[Level]:
    """Levels with splits of every node that has more than ``BRANCH_ROWS`` rows."""
    levels: list[Level] = []
    nodes = 1
    while nodes:
        shape = (nodes, features, values, classes)

        def count(batches: Iterator[pa.RecordBatch], levels=tuple(levels), shape=shape) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.int64)
            for codes, labels in _unpacked(batches, features, kind):
                node = np.zeros(len(labels), np.int64)
                for level in levels:
                    going = level.split[node]
                    codes, labels, node = codes[going], labels[going], node[going]
                    node = level.step(codes, node)
                total += count_codes(codes, labels, node, shape)
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

        counts = np.zeros(shape, np.int64)
        found = blocks.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts.flat[found["cell"].to_numpy()] = found["n"].to_numpy()
        level = best_splits(counts)
        level.split &= (counts[:, 0].sum(axis=(1, 2)) > BRANCH_ROWS) & (len(levels) < depth)
        levels.append(level)
        nodes = 2 * int(level.split.sum())
    return levels


def tree_gains(rows: DataFrame, features: int, values: int, classes: int, depth: int) -> np.ndarray:
    """Summed gains of each feature in the tree of ``rows``: a code below ``values`` for each feature, then the label."""
    kind = np.min_scalar_type(max(values, classes))
    blocks = _packed(rows, kind).cache()
    levels = _top_levels(blocks, kind, features, values, classes, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, labels in _unpacked(batches, features, kind):
            branch, at, node = np.empty(len(codes), np.int64), np.arange(len(codes)), np.zeros(len(codes), np.int64)
            for number, level in enumerate(levels):
                going = level.split[node]
                branch[at[~going]] = np.where(level.leaf[node[~going]], -1, (number << 32) + node[~going])
                at, node = at[going], node[going]
                node = level.step(codes[at], node)
            order = np.argsort(branch, kind="stable")
            order = order[np.searchsorted(branch[order], 0):]
            numbers, starts = np.unique(branch[order], return_index=True)
            parts = np.split(np.column_stack([codes, labels])[order], starts[1:]) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array([part.tobytes() for part in parts], pa.binary())], ["branch", "block"])

    def grow(branch: pa.Table) -> pa.Table:
        number = branch.column("branch")[0].as_py()
        parts = zip(*_unpacked(branch.to_batches(), features, kind), strict=True)
        codes, labels = map(np.concatenate, parts)
        leaf, prediction, gains = grow_branch(codes, labels, values, classes, depth - (number >> 32))
        return pa.table({"branch": [number], "leaf": [leaf], "prediction": [prediction], "gains": [gains.tolist()]})

    placed = spread_groups(blocks.mapInArrow(place, "branch long, block binary"), ["branch"])
    total = np.zeros(features)
    grown = placed.groupBy("branch").applyInArrow(grow, "branch long, leaf boolean, prediction long, gains array<double>")
    for number, leaf, prediction, gains in grown.collect():
        level, node = levels[number >> 32], number & 0xFFFFFFFF
        level.leaf[node], level.prediction[node] = leaf, prediction
        total += gains
    blocks.unpersist()
    return total + summed_gains(levels, features)[2]


def feature_cuts(df: DataFrame, features: Sequence[str], max_bins: int) -> list[list]:
    """Values that part each feature in order: all but the largest if there are few, else quantiles."""
    distinct = df.agg(*(F.approx_count_distinct(f) for f in features)).first()
    parts = [i / max_bins for i in range(1, max_bins)]
    found = df.agg(*(F.collect_set(f) if n <= 2 * max_bins else F.percentile_approx(f, parts)
                     for f, n in zip(features, distinct, strict=True))).first()
    return [sorted(set(v))[:-1] if n <= 2 * max_bins else sorted(set(v)) for v, n in zip(found, distinct, strict=True)]


def feature_codes(df: DataFrame, features: Sequence[str], max_bins: int) -> tuple[DataFrame, int]:
    """``df`` with each feature as the number of its ``feature_cuts`` below it, and how many numbers there are."""
    cuts = feature_cuts(df, features, max_bins)
    codes = {f: sum(((F.col(f) > c).cast("int") for c in cut), F.lit(0)) for f, cut in zip(features, cuts, strict=True)}
    return df.withColumns(codes), max(map(len, cuts)) + 1
