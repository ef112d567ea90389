"""Features of tables that are one unbroken series: the order book and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.long_series import KEYS, ORDER, cut_into_blocks
from strata.operators.timeseries import carried_growth, forward_log_growth, lags, rolling_stats, running_sum, series_window
from strata.sources.tables import read_table

ORDER_SERIES_GROWTH_SQL = """
WITH filled AS (
  SELECT o_orderkey, o_orderdate, o_totalprice AS x, last_value(o_totalprice IGNORE NULLS) OVER w AS f
  FROM orders WHERE o_orderdate IS NOT NULL WINDOW w AS (ORDER BY o_orderdate, o_orderkey)
), grown AS (
  SELECT *, f / nullif(lag(f) OVER w, 0) - 1 AS growth, lead(x) OVER w AS next_x
  FROM filled WINDOW w AS (ORDER BY o_orderdate, o_orderkey)
), rolled AS (
  SELECT *, lag(growth) OVER w AS lag1, lag(growth, 2) OVER w AS lag2,
    CASE WHEN count(growth) OVER f3 >= 2 THEN avg(growth) OVER f3 END AS rmean3,
    CASE WHEN count(growth) OVER f3 >= 2 THEN stddev_samp(growth) OVER f3 END AS rstd3
  FROM grown WINDOW w AS (ORDER BY o_orderdate, o_orderkey),
    f3 AS (ORDER BY o_orderdate, o_orderkey ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT o_orderkey, growth, lag1, lag2, rmean3, rstd3, growth - rmean3 AS trend_dev,
  CASE WHEN x > 0 AND next_x > 0 THEN ln(next_x) - ln(x) END AS next_log_growth
FROM rolled
"""

PURCHASE_TOTALS_SQL = """
WITH moments AS (
  SELECT ts, sum(value) FILTER (event_type = 'purchase') AS value
  FROM (SELECT DISTINCT * FROM events) WHERE ts IS NOT NULL GROUP BY ts
), known AS (
  SELECT ts, value, coalesce(sum(value) OVER w, 0) AS total, last_value(value IGNORE NULLS) OVER w AS last_value
  FROM moments WINDOW w AS (ORDER BY ts)
)
SELECT *, last_value / nullif(lag(last_value) OVER (ORDER BY ts), 0) - 1 AS growth FROM known
"""


def order_growth_features(orders: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Growth, its lags, lagged three-row trend and next log growth of the price, order after order.

    All orders form one series by date, then key; orders without a date are left out. A missing
    price keeps the last known one for growth, but not for the next log growth.
    """
    dated = orders.where(F.col("o_orderdate").isNotNull()).select("o_orderdate", "o_orderkey", F.col("o_totalprice").alias("x"))
    # the oldest growth in a frame is three rows back and compares with one row more
    df = cut_into_blocks(dated, ["o_orderdate", "o_orderkey"], before=4, after=1, carried=["x"], block_rows=block_rows)
    df = carried_growth(df, ["x_known"], ORDER, KEYS).withColumnRenamed("x_known_growth", "growth")
    df = rolling_stats(lags(df, ["growth"], ORDER, KEYS), ["growth"], ORDER, KEYS, include_current=False)
    df = df.withColumn("next_log_growth", forward_log_growth(F.col("x"), ORDER, KEYS)).where("own")
    return df.select(
        "o_orderkey",
        "growth",
        F.col("growth_lag1").alias("lag1"),
        F.col("growth_lag2").alias("lag2"),
        F.col("growth_rmean3").alias("rmean3"),
        F.col("growth_rstd3").alias("rstd3"),
        F.col("growth_trend_dev").alias("trend_dev"),
        "next_log_growth",
    )


def purchase_totals(events: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Purchases at every moment of the event log, their running total and the last known value.

    Repeated events count once; events without a time are left out. A moment without a purchase
    has no value, keeps the total and the last value, and shows no growth.
    """
    bought = F.sum(F.when(F.col("event_type") == "purchase", F.col("value")))
    moments = events.where(F.col("ts").isNotNull()).distinct().groupBy("ts").agg(bought.alias("value"))
    df = cut_into_blocks(moments, ["ts"], before=1, after=0, carried=["value"], summed=["value"], block_rows=block_rows)
    running = series_window(KEYS, ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({
        "total": F.col("value_before") + F.coalesce(running_sum(F.col("value"), ORDER, KEYS), F.lit(0.0)),
        "last_value": F.last("value_known", ignorenulls=True).over(running),
    })
    previous = F.lag("last_value").over(series_window(KEYS, ORDER))
    df = df.withColumn("growth", F.try_divide("last_value", previous) - 1)
    return df.where("own").select("ts", "value", "total", "last_value", "growth")


def order_series_growth_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth features and the next-step growth of the whole order book."""
    return order_growth_features(read_table(spark, base_dir, "orders"))


def purchase_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running purchase revenue and last purchase value of the whole event log."""
    return purchase_totals(read_table(spark, base_dir, "events"))
