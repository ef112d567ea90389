"""Monthly revenue growth of customer market segments.

The same growth, lagged-trend and forward-log-growth features as the annual regional
series, applied to order revenue summed per (market segment, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.timeseries import forward_log_growth, rolling_stats, series_window
from strata.sources.tables import read_table

KEYS = ["c_mktsegment"]
ORDER = "t"


def segment_month_revenue(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Revenue per (c_mktsegment, t) with ``t = year * 12 + month - 1``.

    Orders meet their customer first and are summed once, by segment and month, with partial
    sums before the shuffle. Adaptive execution picks the join by the measured size of the
    customer side.
    """
    sales = orders.where(F.col("o_orderdate").isNotNull()).select(
        F.col("o_custkey").alias("c_custkey"),
        (F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1).alias("t"),
        "o_totalprice",
    )
    segments = customer.where(F.col("c_mktsegment").isNotNull()).select("c_custkey", "c_mktsegment")
    return sales.join(segments, "c_custkey").groupBy("c_mktsegment", "t").agg(
        F.sum("o_totalprice").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def segment_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth, lagged three-period trend and next-period log growth per segment and month.

    Previous and next are adjacent present months (missing months are not filled).
    """
    rev = segment_month_revenue(read_table(spark, base_dir, "orders"), read_table(spark, base_dir, "customer"))
    w = series_window(KEYS, ORDER)
    df = rev.withColumn("growth", F.try_divide(F.col("revenue"), F.lag("revenue", 1).over(w)) - F.lit(1.0))
    df = rolling_stats(df, ["growth"], ORDER, KEYS, include_current=False)
    df = df.withColumn("next_log_growth", forward_log_growth(F.col("revenue"), ORDER, KEYS))
    return df.select(
        "c_mktsegment",
        F.col("t").cast("int").alias("t"),
        "revenue",
        "growth",
        F.col("growth_rmean3").alias("rmean3"),
        F.col("growth_rstd3").alias("rstd3"),
        F.col("growth_trend_dev").alias("trend_dev"),
        "next_log_growth",
    )
