"""Whiten embeddings: project them on their principal components and scale those to variance one.

Two passes over the vectors give their exact sums and the scatter about the mean. The driver
only sees these, and turns the covariance into components: a Cholesky factor with pivoting,
whose columns are then rotated until they are orthogonal. That keeps small variances accurate
beside large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged

#: Grid on which entries are counted, and what is added to each.
STEPS_PER_UNIT = 1024
SHIFT = 100_000
#: Grid values are held within this bound, an entry of two million, so that sums fit 64 bits.
BOUND = 1 << 31

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def grid_rows(batch: pa.RecordBatch, width: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and grid values of the complete vectors of ``width`` entries in (vec_id, embedding)."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), width))  # null lengths go too
    entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    entries = entries.reshape(batch.num_rows, width)
    whole = np.isfinite(entries).all(axis=1)
    grid = np.clip(np.floor(entries[whole] * STEPS_PER_UNIT) + SHIFT, -BOUND, BOUND)
    return batch.column(0).filter(pa.array(whole)), grid.astype(np.int64)


def grid_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of complete vectors and the sum of each dimension's grid values, both exact.

    If lengths differ, only the most frequent one counts, the longer of equally frequent ones.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for width in pc.unique(pc.list_value_length(batch.column(1)).drop_null()).to_pylist():
                _, grid = grid_rows(batch, width)
                if width and len(grid):
                    totals[width] = totals.get(width, 0) + np.append(len(grid), grid.sum(axis=0))
        columns = [pa.array(list(totals), pa.int32()), pa.array([list(t) for t in totals.values()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["width", "sums"])

    cells = vectors.mapInArrow(add, "width int, sums array<long>").select("width", F.posexplode("sums").alias("at", "x"))
    summed = cells.groupBy("width", "at").agg(F.sum("x").alias("x"))
    most = summed.where("at = 0").orderBy(F.desc("x"), F.desc("width")).select("width").first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    n, *sums = (r.x for r in summed.where(F.col("width") == most.width).orderBy("at").collect())
    return n, np.array(sums, np.int64)


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the grid values, which are centred before they are multiplied."""
    width = len(sums)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (grid_rows(batch, width)[1] * n - sums) / n
            total += centred.T @ centred
        rows = pa.array(list(total), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), rows], ["i", "row"])

    cells = vectors.mapInArrow(scatter, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    found = cells.groupBy("i", "j").agg(F.sum("x").alias("x")).orderBy("i", "j").select("x").toPandas()
    return found["x"].to_numpy().reshape(width, width) / n


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor L with ``L @ L.T`` equal to a positive semidefinite matrix, one column per unit of rank.

    Each step eliminates the row with the largest variance left; with the rows in that order
    the factor is lower triangular.
    """
    size = len(matrix)
    order, left, factor = np.arange(size), np.diag(matrix).copy(), np.zeros((size, size))
    smallest = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        at = k + int(np.argmax(left[order[k:]]))
        if left[order[at]] <= smallest:
            return factor[:, :k]
        order[[k, at]] = order[[at, k]]
        row, rest = order[k], order[k + 1 :]
        factor[row, k] = np.sqrt(left[row])
        factor[rest, k] = (matrix[rest, row] - factor[rest, :k] @ factor[row, :k]) / factor[row, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``factor @ factor.T`` stays the same.

    A round rotates disjoint pairs at once; after ``columns - 1`` rounds every pair has met.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    size = len(columns)
    if not size:
        return factor
    tolerance = np.finfo(float).eps * len(factor)
    seats, turned = np.arange(size), True
    for _ in range(60):
        turned = False
        for _ in range(size - 1):
            one, two = seats[: size // 2], seats[: size // 2 - 1 : -1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            skew = np.abs(ab) > tolerance * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                one, two, a, b, ab = one[skew], two[skew], a[skew], b[skew], ab[skew]
                half = (bb[skew] - aa[skew]) / (2 * ab)
                tangent = np.where(half >= 0, 1, -1) / (np.abs(half) + np.hypot(1, half))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[one], columns[two] = cosine * a - sine * b, sine * a + cosine * b
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            return columns.T
    raise ArithmeticError("column rotations did not converge")


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors as columns, at most ``count`` and the rank."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    norms = np.sqrt((columns**2).sum(axis=0))
    best = np.argsort(-norms, kind="stable")[:count]
    best = best[norms[best] > 0]
    return norms[best] ** 2, columns[:, best] / norms[best]


def _projector(n: int, sums: np.ndarray, scaled: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grid = grid_rows(batch, len(sums))
            apart = grid * n - sums
            # 64-bit sums wrap around, so they are exact wherever the result itself fits
            squares = (apart * apart).sum(axis=1)
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            whitened = pa.array(list(apart / n @ scaled), pa.list_(pa.float64()))
            columns = [ids, pa.array(squares, mask=~fits), whitened]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return run


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's whitened value on each of the first ``components`` principal components.

    ``vectors`` has vec_id and embedding. An entry c counts as ``floor(1024 c) + 100000``. Returns
    (vec_id, component from 1, n, deviation, whitened, explained, identity_error): the number of
    vectors, the squared distance from the mean times ``n`` squared (exact; null beyond 64 bits),
    the value, the component's share of all variance, and how far the covariance measured on the
    whitened values is from the identity at most.

    Vectors that are null or empty or hold null or non-finite entries are left out; if lengths
    differ, so are all but those of the most frequent length. Repeated rows count each. Fewer
    components come out where the vectors span fewer dimensions: equal vectors and an empty
    table give an empty result. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    n, sums = grid_sums(rows)
    matrix = covariance(rows, n, sums) if n else np.zeros((0, 0))
    variances, directions = principal_components(matrix, components)
    count = len(variances)
    if not count:
        return rows.sparkSession.createDataFrame([], RESULT)
    run = _projector(n, sums, directions / np.sqrt(variances))
    whitened = staged(rows.mapInArrow(run, "vec_id long, deviation long, whitened array<double>"))
    value = [F.col("whitened")[i] for i in range(count)]
    errors = [F.abs(F.covar_pop(value[i], value[j]) - float(i == j)) for i in range(count) for j in range(i + 1)]
    error = max(whitened.agg(*errors).first())
    share = F.array(*map(F.lit, (variances / np.trace(matrix)).tolist()))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
