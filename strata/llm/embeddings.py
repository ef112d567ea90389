"""Near-duplicate vectors by dual traversal of cover trees, exact at the threshold.

A cover tree nests balls whose radius halves from level to level. Two trees are walked
together: a pair of balls farther apart than their radii and the wanted distance is dropped
with everything in it, the rest is opened until single vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged
from strata.llm.components import connected_components

#: Distinct vectors in one tree; larger labels are compared tree by tree.
TREE_VECTORS = 4096
LEAF = 32
ROUNDING = 1e-9


@dataclass
class Ball:
    """Members of ``vectors`` within ``radius`` of the first member, and the smaller balls that cover them."""

    members: np.ndarray
    radius: float
    parts: list[Ball] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def build_tree(vectors: np.ndarray, members: np.ndarray | None = None, reach: float = 2.0) -> Ball:
    """Cover tree over unit vectors; ``reach`` is the radius allowed at this level."""
    members = np.arange(len(vectors)) if members is None else members
    gap = vectors[members] - vectors[members[0]]
    ball = Ball(members, float(np.sqrt((gap**2).sum(axis=1).max())))
    if len(members) <= LEAF or ball.radius == 0:
        return ball
    while reach / 2 >= ball.radius:
        reach /= 2
    left = members
    while len(left):
        # from differences, like the radius: a dot product takes almost equal vectors for equal
        near = np.sqrt(((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1)) <= reach / 2
        ball.parts.append(build_tree(vectors, left[near], reach / 2))
        left = left[~near]
    ball.centres = vectors[[part.members[0] for part in ball.parts]]
    ball.radii = np.array([part.radius for part in ball.parts])
    return ball


def _opened(ball: Ball, vectors: np.ndarray) -> tuple[list[Ball], np.ndarray, np.ndarray]:
    if ball.parts:
        return ball.parts, ball.centres, ball.radii
    return [ball], vectors[ball.members[:1]], np.array([ball.radius])


def close_pairs(
    one: Ball, ones: np.ndarray, two: Ball, twos: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays of all pairs, one vector from each tree, with cosine >= ``threshold``."""
    wanted = np.sqrt(2 - 2 * threshold) + ROUNDING
    open_pairs = [(one, two)]
    while open_pairs:
        a, b = open_pairs.pop()
        if not a.parts and not b.parts:
            x, y = np.nonzero(ones[a.members] @ twos[b.members].T >= threshold)
            if len(x):
                yield a.members[x], b.members[y]
            continue
        (parts_a, centres_a, radii_a), (parts_b, centres_b, radii_b) = _opened(a, ones), _opened(b, twos)
        for at in range(0, len(parts_a), 512):
            rows = slice(at, at + 512)
            apart = np.sqrt(np.maximum(0, 2 - 2 * (centres_a[rows] @ centres_b.T)))
            for i, j in zip(*np.nonzero(apart <= radii_a[rows, None] + radii_b[None, :] + wanted), strict=True):
                open_pairs.append((parts_a[at + i], parts_b[j]))


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each linked pair; ``roots`` names every node's smallest known member."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        if (low == high).all():
            return
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _compare_trees(threshold: float):
    """Count the links of every vector between two trees, or within one, and connect linked vectors to one of their group."""

    def run(table: pa.Table) -> pa.Table:
        width = table.column("width")[0].as_py()
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        trees = []
        for own in sorted({one, two}):
            rows = table.filter(pa.compute.equal(table.column("own"), own))
            units = np.array(rows.column("unit").combine_chunks().values).reshape(-1, width)
            trees.append((rows.column("node").to_numpy(), rows.column("copies").to_numpy(), units))
        nodes, copies = (np.concatenate([tree[i] for tree in trees]) for i in (0, 1))
        links, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        first, last = trees[0][2], trees[-1][2]
        if len(first) and len(last):
            ball = build_tree(first)
            other = ball if one == two else build_tree(last)
            for x, y in close_pairs(ball, first, other, last, threshold):
                y = y + len(nodes) - len(last)
                np.add.at(links, x, copies[y])
                if one != two:  # within one tree every pair comes up from both ends
                    np.add.at(links, y, copies[x])
                _join_roots(roots, x, y)
        told = np.flatnonzero((links > 0) | (one == two))
        return pa.table({"a": nodes[told], "b": nodes[roots[told]], "links": links[told]})

    return run


def _divided(values: str, divisor: str) -> Column:
    """Each value over ``divisor``, which is computed once a row: inside a lambda it would be once a value."""
    return F.zip_with(values, F.array_repeat(divisor, F.size(values)), lambda x, d: x / d + 0.0)


def embedding_groups(vectors: DataFrame, threshold: float = 0.98, tree_vectors: int = TREE_VECTORS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold`` and group them.

    ``vectors`` has vec_id, embedding array and label. Returns (vec_id, n_links, component_id),
    one row per input row: the number of other vectors linked directly, and the smallest vec_id
    reachable by links. Vectors that are null, empty or zero, or hold null or non-finite
    values, and those without a label, link with nothing; so do vectors of unequal length.

    Equal vectors are compared once, as one node with a count. A label's nodes scatter into
    trees of bounded size, and every two trees of a label meet once, in one task. Other columns are
    ignored; an empty table gives an empty result.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", values.alias("v"))
    # exists() is null with null elements, so only complete vectors pass
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # scaling by the largest value keeps the squares of extreme vectors in range
    top = F.array_max(F.transform("v", F.abs))
    usable = rows.where(F.col("label").isNotNull() & finite & (F.size("v") > 0)).withColumn("top", top).where("top > 0")
    scaled = usable.withColumn("v", _divided("v", "top"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    units = scaled.withColumn("norm", norm).select("vec_id", "label", _divided("v", "norm").alias("unit"))
    nodes = staged(
        units.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    sizes = nodes.groupBy("label", F.size("unit").alias("width")).agg(
        F.ceil(F.count(F.lit(1)) / tree_vectors).cast("int").alias("trees")
    )
    placed = nodes.withColumn("width", F.size("unit")).join(sizes, ["label", "width"])
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("trees")).cast("int"))
    met = (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
        .select("label", "width", "one", "two", "own", "node", "copies", "unit")
        # by all four keys: the join above may have left a whole label in one task
        .repartition("label", "width", "one", "two")
        .groupBy("label", "width", "one", "two")
        .applyInArrow(_compare_trees(threshold), "a long, b long, links long")
    )
    found = staged(met)
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    owners = counts.join(groups, "node", "left").select("node", "links", F.coalesce("component", "node").alias("component"))
    classes = nodes.join(owners, "node").select("label", "unit", "links", "component")
    linked = units.join(classes, ["label", "unit"]).select("vec_id", (F.col("links") - 1).alias("links"), "component")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
