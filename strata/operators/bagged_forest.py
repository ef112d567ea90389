"""What MLlib's forests do not tell: their nodes as a table, and out-of-bag predictions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.deep_tree import feature_cuts

NODES = (
    "tree int, node int, depth int, feature string, threshold double, left int, right int, "
    "rows long, value double, impurity double"
)
SPLITS = "tree int, pick array<long>, cut array<long>, value array<double>, left array<double>, right array<double>"
#: Quantiles that part the values of a feature with many.
MAX_BINS = 32


def forest_nodes(spark: SparkSession, model_path: str, features: Sequence[str]) -> DataFrame:
    """Every node of a saved forest, with the columns of ``NODES``.

    Nodes count from 0, the root; ``left`` takes the rows whose feature is at most ``threshold``.
    ``rows`` are the sampled rows that reached the node in training, repeats counted.
    """
    saved = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    inner, (count, total, squares) = F.col("leftChild") >= 0, (F.col("impurityStats")[i] for i in range(3))
    names = F.array(*map(F.lit, features))
    nodes = saved.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        F.when(inner, F.get(names, F.col("split.featureIndex"))).alias("feature"),
        F.when(inner, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(inner, F.col("leftChild")).alias("left"),
        F.when(inner, F.col("rightChild")).alias("right"),
        count.cast("long").alias("rows"),
        (total / count).alias("value"),
        F.greatest(F.lit(0.0), squares / count - (total / count) ** 2).alias("impurity"),
    )
    return nodes.groupBy("tree").applyInPandas(_with_depth, NODES)


def _with_depth(tree: pd.DataFrame) -> pd.DataFrame:
    depths = {0: 0}
    tree = tree.sort_values("node")  # parents come before their children
    for node in tree.dropna(subset="left").itertuples():
        depths[node.left] = depths[node.right] = depths[node.node] + 1
    return tree.assign(depth=tree["node"].map(depths))


@dataclass
class Trees:
    """Shallow trees as full heaps, (trees, nodes): node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray  # the largest code that goes left
    value: np.ndarray

    def reached(self, tree: int, codes: np.ndarray, depth: int) -> np.ndarray:
        """Node of each row after at most ``depth`` splits."""
        features, cuts = self.feature[tree], self.cut[tree]
        node, start, flat = np.zeros(len(codes), np.int64), np.arange(len(codes)) * codes.shape[1], codes.ravel()
        for _ in range(depth):
            feature = features[node]
            node = np.where(feature < 0, node, 2 * node + 1 + (flat.take(start + np.maximum(feature, 0)) > cuts[node]))
        return node


def times_drawn(hashes: np.ndarray) -> np.ndarray:
    """How often a row is in a bootstrap sample: Poisson with mean 1, from a hash of the row and the sample."""
    chances = np.cumsum([exp(-1) / factorial(k) for k in range(16)])
    return np.searchsorted(chances, (hashes & ((1 << 53) - 1)) / float(1 << 53), side="right").astype(np.uint8)


def _best_splits(sums: np.ndarray, min_rows: int) -> dict[str, np.ndarray]:
    """The split of each node that most reduces its squared error, from sums by node, drawn feature and code.

    ``sums`` holds the sampled rows and the total of their targets. A pick of -1 is a leaf.
    """
    left = sums.cumsum(axis=-1)
    whole, left = left[..., -1:], left[..., :-1]
    right = whole - left
    with np.errstate(invalid="ignore", divide="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
        means = [(side[1] / side[0]).reshape(len(gain), -1) for side in (left, right)]
        value = whole[1, :, 0, 0] / whole[0, :, 0, 0]
    gain = np.where((left[0] >= min_rows) & (right[0] >= min_rows), gain, 0.0).reshape(len(gain), -1)
    best, node = gain.argmax(axis=1), np.arange(len(gain))
    pick, cut = np.divmod(best, left.shape[-1])
    return {"pick": np.where(gain[node, best] > 0, pick, -1), "cut": cut, "value": value,
            "left": means[0][node, best], "right": means[1][node, best]}


def _grow(blocks: DataFrame, unpack: Callable, shape: tuple[int, int, int], bags: int, seed: int, depth: int,
          max_features: int, min_rows: int) -> Trees:
    """Grow all trees together, one pass over ``blocks`` a level; ``shape`` gives the trees, features and codes."""
    trees, features, values = shape
    size = 2 ** (depth + 1) - 1
    grown = Trees(np.full((trees, size), -1), np.zeros((trees, size), np.int64), np.zeros((trees, size)))
    rng = np.random.default_rng(seed)
    for level in range(depth):
        first, nodes = 2**level - 1, 2**level
        # place 0 is for rows whose leaf lies higher up
        drawn = rng.random((trees, nodes + 1, features)).argsort(axis=2)[:, :, :max_features]
        cells = (nodes + 1) * max_features * values

        def count(batches: Iterator[pa.RecordBatch], level=level, first=first, drawn=drawn, cells=cells) -> Iterator[pa.RecordBatch]:
            sums, each = np.zeros((trees, 2, cells)), np.arange(max_features) * values
            for codes, target, times in unpack(batches):
                for bag in range(min(bags, trees)):
                    rows = np.flatnonzero(times[:, bag])
                    own, weight = codes[rows], times[rows, bag].astype(np.float64)
                    weights = [np.repeat(w, max_features) for w in (weight, weight * target[rows])]
                    start, flat = np.arange(len(own))[:, None] * features, own.ravel()
                    for tree in range(bag, trees, bags):
                        place = np.maximum(grown.reached(tree, own, level) - first + 1, 0)
                        cell = flat.take(start + drawn[tree][place]) + ((place * max_features * values)[:, None] + each)
                        for total, w in zip(sums[tree], weights, strict=True):
                            total += np.bincount(cell.ravel(), w, cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(trees), pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())], ["tree", "sums"])

        def choose(parts: pa.Table) -> pa.Table:
            sums = sum(np.frombuffer(part.as_buffer()) for part in parts["sums"])
            found = _best_splits(sums.reshape(2, -1, max_features, values)[:, 1:], min_rows)
            return pa.table({"tree": parts["tree"][:1], **{name: [v.tolist()] for name, v in found.items()}})

        splits = blocks.mapInArrow(count, "tree int, sums binary").groupBy("tree").applyInArrow(choose, SPLITS)
        for tree, pick, cut, value, left, right in splits.collect():
            at = np.flatnonzero(np.array(pick) >= 0)
            node = first + at
            if level == 0:
                grown.value[tree, 0] = value[0]
            grown.feature[tree, node] = drawn[tree, at + 1, np.array(pick)[at]]
            grown.cut[tree, node] = np.array(cut)[at]
            grown.value[tree, 2 * node + 1], grown.value[tree, 2 * node + 2] = np.array(left)[at], np.array(right)[at]
        if not (grown.feature[:, first:] >= 0).any():
            break
    return grown


def out_of_bag(train: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], trees: int, bags: int,
               seed: int, depth: int, max_features: int, min_rows: int) -> DataFrame:
    """Add ``predicted``: the mean over the trees whose bootstrap sample left the row out.

    ``keys`` tell the rows of ``train`` apart. The trees share ``bags`` bootstrap samples in turn
    and draw ``max_features`` features of their own at each split; a leaf has at least ``min_rows``
    sampled rows. The prediction is null for a row in every sample.
    ``train`` is read several times, so pass a stored table.
    """
    cuts = [np.array(cut, np.float64) for cut in feature_cuts(train, features, MAX_BINS)]
    shape = (trees, len(features), max(2, *(len(cut) + 1 for cut in cuts)))
    hashed = train.withColumn("_draws", F.array(*(F.xxhash64(*keys, F.lit(bag), F.lit(seed)) for bag in range(bags))))

    def coded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the features, and how often each sample holds each row."""
        codes = [np.searchsorted(cut, batch[f].to_numpy()) for f, cut in zip(features, cuts, strict=True)]
        return np.stack(codes, axis=1).astype(np.uint8), times_drawn(batch["_draws"].flatten().to_numpy().reshape(-1, bags))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [*coded(batch), batch[label].to_numpy().astype(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["codes", "times", "target"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for codes, times, target in zip(*batch.columns, strict=True):
                yield (np.frombuffer(codes.as_buffer(), np.uint8).reshape(-1, len(features)), np.frombuffer(target.as_buffer()),
                       np.frombuffer(times.as_buffer(), np.uint8).reshape(-1, bags))

    columns, tasks = train.columns, 2 * train.sparkSession.sparkContext.defaultParallelism
    blocks = hashed.mapInArrow(pack, "codes binary, times binary, target binary").repartition(tasks).cache()
    grown = _grow(blocks, unpack, shape, bags, seed, depth, min(max_features, len(features)), min_rows)
    blocks.unpersist()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, times = coded(batch)
            total, told = np.zeros(len(codes)), np.zeros(len(codes))
            for bag in range(min(bags, trees)):
                rows = np.flatnonzero(times[:, bag] == 0)
                own = codes[rows]
                for tree in range(bag, trees, bags):
                    total[rows] += grown.value[tree][grown.reached(tree, own, depth)]
                    told[rows] += 1
            mean = pa.array(np.divide(total, told, out=np.zeros(len(total)), where=told > 0), mask=told == 0)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), mean], [*columns, "predicted"])

    return hashed.mapInArrow(predict, train.withColumn("predicted", F.lit(None).cast("double")).schema)
