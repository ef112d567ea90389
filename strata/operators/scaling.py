"""Feature scaling fitted as aggregates and applied as column expressions.

The fitted statistics are a handful of numbers per column (or per column and group),
so applying them is a projection; no scaler state is shipped per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.schemas import DIFFICULTY_ITEMS


def item_matrix(students: DataFrame, items: Sequence[str] = DIFFICULTY_ITEMS) -> DataFrame:
    """idstud and the difficulty items as doubles, missing answers counted as 0."""
    return students.select("idstud", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in items])


def standard_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """(mean, population sd) of each column from one aggregate; only 2p numbers are collected."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                   stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """``(x - mean) / sd`` with statistics fitted on ``fit_on`` (default: ``df``).

    A column with zero spread is only centred.
    """
    stats = stats or standard_stats(fit_on if fit_on is not None else df, cols)
    out = {}
    for c in cols:
        mean, sd = stats[c]
        mean = 0.0 if mean is None else float(mean)
        sd = 1.0 if not sd else float(sd)
        out[c] = (F.col(c) - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def robust_scale_by_group(table: DataFrame, features: Sequence[str], train_cond: Column,
                          keys: Sequence[str]) -> DataFrame:
    """Per-group robust scaling: ``(value - median) / IQR`` fitted on the group's train rows.

    Quartiles are exact (linear interpolation at ``p (n - 1)``) over the rows where
    ``train_cond`` holds and are computed with windows partitioned by ``keys``; when the
    input already comes from windows over the same keys (the feature tables do), Spark
    reuses that partitioning and scaling adds no shuffle. Each group is one series, so
    a window partition stays small. IQR 0 becomes 1. Groups without train rows are
    dropped; every row of a kept group, train or test, is scaled.
    """
    w = Window.partitionBy(*keys)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = {f"_q_{f}": F.percentile(F.when(train_cond, F.col(f)), probs).over(w) for f in features}
    df = table.withColumns(q).withColumn("_ntrain", F.count(F.when(train_cond, F.lit(1))).over(w))
    df = df.where(F.col("_ntrain") > 0)
    scaled = {}
    for f in features:
        qq = F.col(f"_q_{f}")
        iqr = qq[2] - qq[0]
        scaled[f] = (F.col(f) - qq[1]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return df.withColumns(scaled).drop(*q.keys(), "_ntrain")
