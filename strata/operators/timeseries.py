"""Window features over many annual (or monthly) series at once.

Every function takes the series keys and an order column that is unique within the
keys. Frames count rows, not periods: a missing year makes the previous row two years
earlier. All features of one call share one window specification, so Spark sorts each
series once and evaluates every window function in the same pass.

Each series is a bounded group (one row per period), so partitioning the windows by
the series key spreads the work over all tasks without skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_even, safe_log


def series_window(keys: Sequence[str], order: str) -> Window:
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return spec.orderBy(order)


def carried_growth(df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str],
                   suffix: str = "_growth") -> DataFrame:
    """Period-over-period growth with the last known value carried over nulls.

    ``f`` is the last non-null value at or before the row; growth is
    ``f / f_prev - 1`` with ``f_prev`` the same on the previous present row. Null on
    the first row and when ``f_prev`` is null or zero. Series 100, 110, null, 121, 0, 5
    gives null, 0.1, 0, 0.1, -1, null.
    """
    w = series_window(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = {f"_f_{c}": F.last(F.col(c), ignorenulls=True).over(running) for c in cols}
    out = df.withColumns(filled)
    growth = {
        f"{c}{suffix}": F.try_divide(F.col(f"_f_{c}"), F.lag(f"_f_{c}", 1).over(w)) - F.lit(1.0)
        for c in cols
    }
    return out.withColumns(growth).drop(*filled.keys())


def lags(df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str],
         offsets: Sequence[int] = (1, 2)) -> DataFrame:
    """``{col}_lag{k}``: the value ``k`` present rows earlier, null where none exists."""
    w = series_window(keys, order)
    return df.withColumns({f"{c}_lag{k}": F.lag(c, k).over(w) for c in cols for k in offsets})


def rolling_stats(df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str],
                  size: int = 3, min_periods: int = 2, include_current: bool = True,
                  digits: int | None = None) -> DataFrame:
    """Rolling mean and sample deviation of the last ``size`` rows, and trend deviation.

    With ``include_current`` the frame is this row and the ``size - 1`` before it;
    otherwise it is the ``size`` rows before it, so the row's own value never enters
    its statistics. Both statistics are null when fewer than ``min_periods`` values in
    the frame are non-null. ``trend_dev`` is the value minus the (optionally rounded)
    rolling mean. Adds ``{col}_rmean3``, ``{col}_rstd3`` and ``{col}_trend_dev``.
    """
    w = series_window(keys, order)
    frame = w.rowsBetween(-(size - 1), 0) if include_current else w.rowsBetween(-size, -1)
    out = {}
    for c in cols:
        enough = F.count(F.col(c)).over(frame) >= F.lit(min_periods)
        mean = F.when(enough, F.avg(F.col(c)).over(frame))
        std = F.when(enough, F.stddev_samp(F.col(c)).over(frame))
        if digits is not None:
            mean, std = round_half_even(mean, digits), round_half_even(std, digits)
        out[f"{c}_rmean3"] = mean
        out[f"{c}_rstd3"] = std
    df = df.withColumns(out)
    return df.withColumns({f"{c}_trend_dev": F.col(c) - F.col(f"{c}_rmean3") for c in cols})


def forward_log_growth(value: Column, order: str, keys: Sequence[str]) -> Column:
    """``ln(next present value) - ln(value)``; null on the last row or non-positive values."""
    w = series_window(keys, order)
    return safe_log(F.lead(value, 1).over(w)) - safe_log(value)


def backward_log_growth(value: Column, order: str, keys: Sequence[str]) -> Column:
    """``ln(value) - ln(previous present value)``; null on the first row or non-positive values."""
    w = series_window(keys, order)
    return safe_log(value) - safe_log(F.lag(value, 1).over(w))


def running_sum(value: Column, order: str, keys: Sequence[str]) -> Column:
    """Sum of ``value`` over this and every earlier row of the series."""
    return F.sum(value).over(series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def positions(order: str, keys: Sequence[str]) -> Column:
    """0-based row position within each series."""
    return F.row_number().over(series_window(keys, order)) - F.lit(1)


def expanding_folds(df: DataFrame, order: str, keys: Sequence[str], n_splits: int = 5) -> DataFrame:
    """Expanding-window time-series folds within each series.

    With ``n`` rows and ``m = n // (n_splits + 1)``, fold ``i`` tests the ``m`` rows
    starting at position ``n - (n_splits - i) * m`` and trains on every earlier row;
    later rows are unused by that fold. Series with fewer than ``n_splits + 1`` rows
    get no folds. Returns the input columns plus ``fold`` and ``role`` ('train' or
    'test'), one row per (row, fold) that uses it.
    """
    w_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    base = df.withColumns({"_pos": positions(order, keys), "_n": F.count(F.lit(1)).over(w_all)})
    base = base.where(F.col("_n") >= n_splits + 1).withColumn("_m", F.floor(F.col("_n") / (n_splits + 1)))
    folds = base.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    test_start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_m")
    test_end = test_start + F.col("_m")
    role = (
        F.when(F.col("_pos") < test_start, F.lit("train"))
        .when(F.col("_pos") < test_end, F.lit("test"))
    )
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).drop("_pos", "_n", "_m")
