"""Distributed descriptive statistics: correlations, covariances, quantiles, null counts.

Pairwise moments are accumulated per task as small matrices (the same map-side
combine MLlib uses for Gramians) and summed with one tiny shuffle, so the cost grows
with rows times columns squared but the shuffle does not grow with the data. Exact
quantiles collapse equal values, then rank range-partitioned slices of the distinct
values, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numeric import round_half_even
from strata.session import staged

#: Relative accuracy of the percentiles that bracket a quantile, as Spark counts it.
PERCENTILE_ACCURACY = 10_000
#: Distance of a bracket's ends from its quantile; many times the error of the percentiles.
BRACKET = 0.002
#: Distinct values that one task ranks at most; wider brackets are narrowed first.
RANKED = 1_000_000
#: Cells into which a bracket is cut to narrow it.
CELLS = 4096


def _moment_schema(group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        group_fields
        + [
            T.StructField("col_a", T.StringType()),
            T.StructField("col_b", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("sa", T.DoubleType()),
            T.StructField("sb", T.DoubleType()),
            T.StructField("saa", T.DoubleType()),
            T.StructField("sbb", T.DoubleType()),
            T.StructField("sab", T.DoubleType()),
            T.StructField("min_a", T.DoubleType()),
            T.StructField("max_a", T.DoubleType()),
            T.StructField("min_b", T.DoubleType()),
            T.StructField("max_b", T.DoubleType()),
        ]
    )


def _block_moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Pairwise-complete moments of one block of rows (NaN marks a missing value)."""
    m = ~np.isnan(x)
    mf = m.astype(np.float64)
    x0 = np.where(m, x, 0.0)
    big = np.finfo(np.float64).max
    lo = np.where(m, x, big)
    hi = np.where(m, x, -big)
    p = x.shape[1]
    # min/max of column a over rows where b is also present: (p, p) via a per-pair pass
    min_a = np.empty((p, p))
    max_a = np.empty((p, p))
    for b in range(p):
        rows = m[:, b]
        if rows.any():
            min_a[:, b] = lo[rows].min(axis=0)
            max_a[:, b] = hi[rows].max(axis=0)
        else:
            min_a[:, b] = big
            max_a[:, b] = -big
    return {
        "n": mf.T @ mf,
        "sa": x0.T @ mf,
        "saa": (x0 * x0).T @ mf,
        "sab": x0.T @ x0,
        "min_a": min_a,
        "max_a": max_a,
    }


def pairwise_moments(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Sums needed for pairwise-complete correlation and covariance, per group and pair.

    One row per (group, col_a, col_b), both orders and the diagonal: n (rows where
    both are non-null), sums, sums of squares, the cross-product sum, and each side's
    min and max over those rows (to detect a column that is constant on them).
    """
    cols = list(cols)
    group_cols = list(group_cols)
    src = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    group_fields = [src.schema[g] for g in group_cols]
    schema = _moment_schema(group_fields)
    p = len(cols)
    ia, ib = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
    ia, ib = ia.ravel(), ib.ravel()

    def accumulate(batches):
        acc: dict[tuple, dict[str, np.ndarray]] = {}
        for pdf in batches:
            groups = pdf.groupby(group_cols, dropna=False, sort=False) if group_cols else [((), pdf)]
            for key, part in groups:
                key = key if isinstance(key, tuple) else (key,)
                mom = _block_moments(part[cols].to_numpy(dtype=np.float64, na_value=np.nan))
                if key not in acc:
                    acc[key] = mom
                else:
                    cur = acc[key]
                    for name in ("n", "sa", "saa", "sab"):
                        cur[name] = cur[name] + mom[name]
                    cur["min_a"] = np.minimum(cur["min_a"], mom["min_a"])
                    cur["max_a"] = np.maximum(cur["max_a"], mom["max_a"])
        for key, mom in acc.items():
            out = {g: [k] * (p * p) for g, k in zip(group_cols, key)}
            out.update({
                "col_a": [cols[i] for i in ia],
                "col_b": [cols[j] for j in ib],
                "n": mom["n"][ia, ib].astype(np.int64),
                "sa": mom["sa"][ia, ib],
                "sb": mom["sa"][ib, ia],
                "saa": mom["saa"][ia, ib],
                "sbb": mom["saa"][ib, ia],
                "sab": mom["sab"][ia, ib],
                "min_a": mom["min_a"][ia, ib],
                "max_a": mom["max_a"][ia, ib],
                "min_b": mom["min_a"][ib, ia],
                "max_b": mom["max_a"][ib, ia],
            })
            yield pd.DataFrame(out)

    partial = src.mapInPandas(accumulate, schema)
    keys = group_cols + ["col_a", "col_b"]
    return partial.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *[F.sum(c).alias(c) for c in ("sa", "sb", "saa", "sbb", "sab")],
        F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"),
    )


def correlation_long(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (),
                     digits: int | None = None) -> DataFrame:
    """Pearson correlation per group and ordered pair over pairwise-complete rows.

    A pair is absent when fewer than two rows have both values or either side is
    constant on them. Optionally rounded half-to-even to ``digits``.
    """
    mom = pairwise_moments(df, cols, group_cols)
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    corr = cov / F.sqrt(va * vb)
    corr = F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))
    keep = (F.col("n") >= 2) & (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    diag = F.col("col_a") == F.col("col_b")
    value = F.when(diag, F.lit(1.0)).otherwise(corr)
    if digits is not None:
        value = round_half_even(value, digits)
    return mom.where(keep).select(*group_cols, "col_a", "col_b", value.alias("correlation"))


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, column means, sample covariance) of complete numeric columns, on the driver.

    Only the p x p moment table reaches the driver.
    """
    cols = list(cols)
    rows = pairwise_moments(df, cols).select("col_a", "col_b", "n", "sa", "sab").collect()
    idx = {c: i for i, c in enumerate(cols)}
    p = len(cols)
    sab = np.zeros((p, p))
    sa = np.zeros(p)
    n = 0
    for r in rows:
        i, j = idx[r["col_a"]], idx[r["col_b"]]
        sab[i, j] = r["sab"]
        if i == j:
            sa[i] = r["sa"]
            n = int(r["n"])
    mean = sa / n
    cov = (sab - n * np.outer(mean, mean)) / (n - 1)
    return n, mean, cov


def _narrowed(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the cells of each bracket that hold the wanted positions; count what lies below them."""
    ends = counts.where("_v is not null").groupBy(*keys).agg((F.min("_v") / 2).alias("_low"), (F.max("_v") / 2).alias("_high"))
    share = F.try_divide(F.col("_v") / 2 - F.col("_low"), F.col("_high") - F.col("_low"))
    placed = counts.join(ends, keys).withColumn(
        "_cell", F.when(F.col("_v").isNull(), -1).otherwise(F.floor(F.coalesce(share, F.lit(0.0)) * CELLS))
    )
    sizes = placed.groupBy(*keys, "_cell").agg(F.sum("_c").alias("_size"))
    upto = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0))
    held = sizes.withColumn("_upto", upto).where(
        (F.col("_upto") > F.floor("_pos")) & (F.col("_upto") - F.col("_size") <= F.ceil("_pos"))
    )
    wanted = held.groupBy(*keys).agg(F.min("_cell").alias("_from"), F.max("_cell").alias("_to"))
    kept = placed.join(wanted, keys).where(F.col("_cell") <= F.col("_to"))
    value = F.when(F.col("_cell") >= F.col("_from"), F.col("_v")).alias("_v")
    return kept.groupBy(*keys, value).agg(F.sum("_c").alias("_c"))


def exact_quantiles(long: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], ranked: int = RANKED) -> DataFrame:
    """Quantiles with linear interpolation at position ``p (n - 1)`` per group.

    Exact and distributed: approximate percentiles bracket every quantile, values below a
    bracket are only counted, and the distinct values inside it are ranked. A bracket holds
    a small, fixed share of a large group and the whole of a small one; while it has more than
    ``ranked`` distinct values, counting them in cells narrows it. Null values are ignored.
    Returns one row per group with ``n`` and ``q{i}``.
    """
    g = list(group_cols)
    value = F.col(value_col)
    rows = long.where(value.isNotNull()).select(*g, value.alias("_v"))
    edges = [min(1.0, max(0.0, p + side * BRACKET)) for p in probs for side in (-1, 1)]
    bounds = staged(rows.groupBy(*g).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", edges, PERCENTILE_ACCURACY).alias("_edges")
    ))
    whole = F.col("n") < PERCENTILE_ACCURACY
    brackets = F.array(*[
        F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("n") - 1)).alias("_pos"),
                 F.col("_edges")[2 * i].alias("_low"), F.col("_edges")[2 * i + 1].alias("_high"))
        for i, p in enumerate(probs)
    ])
    placed = rows.join(bounds, g).select(*g, "n", "_v", whole.alias("_whole"), F.inline(brackets))
    # a null value stands for everything below the bracket
    inside = F.when(F.col("_whole") | (F.col("_v") >= F.col("_low")), F.col("_v"))
    counts = (
        placed.where(F.col("_whole") | (F.col("_v") <= F.col("_high")))
        .groupBy(*g, "n", "_i", "_pos", inside.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    most = bounds.agg(F.max(F.when(whole, F.col("n")).otherwise(F.col("n") * 4 * BRACKET))).first()[0] or 0
    while most > ranked:
        counts = staged(counts)
        most = counts.groupBy(*g, "_i").agg(F.count("_v").alias("_distinct")).agg(F.max("_distinct")).first()[0]
        if most > ranked:
            counts = _narrowed(counts, [*g, "n", "_i", "_pos"])
    upto = Window.partitionBy(*g, "_i").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum("_c").over(upto))
    at = {end: F.min(F.when(F.col("_upto") > place("_pos"), F.col("_v"))) for end, place in
          (("_lo", F.floor), ("_hi", F.ceil))}
    found = ranked.groupBy(*g, "n", "_i", "_pos").agg(*[v.alias(k) for k, v in at.items()])
    exact = F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))
    return found.groupBy(*g, "n").agg(*[F.max(F.when(F.col("_i") == i, exact)).alias(f"q{i}") for i in range(len(probs))])


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each numeric column."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
    ])))
    moments = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75]).select(
        "column", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(moments, "column", "left").join(quart, "column", "left")
    return out.select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Number of nulls in every column and the total row count, one row per column."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls"), F.col("_rows").alias("rows"))
        for c in df.columns
    ])))
