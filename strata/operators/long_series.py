"""Window features over one very long series, without putting it into one task.

The rows are numbered in order and cut into blocks of equal length. Every block also gets
copies of the rows around it that its windows look at, and the state that all earlier rows leave
behind: the last known value and the sum so far. Ordinary windows partitioned by block then give
what a window over the whole series would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import staged

#: Fewest rows of a block, and the most blocks; a very long series gets longer blocks instead.
BLOCK_ROWS = 1 << 16
BLOCKS = 100_000

KEYS = ["block"]
ORDER = "position"


def number_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, counted from 0 in ``order``, whose columns must tell all rows apart.

    The sorted rows are written to the shared checkpoint folder, so their numbers stay; only
    the number of rows of each sorted part reaches the driver.
    """
    in_order = staged(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = in_order.groupBy(part.alias("part")).count().toPandas().sort_values("part")
    sizes["before"] = sizes["count"].cumsum() - sizes["count"]
    starts = df.sparkSession.createDataFrame(sizes[["part", "before"]].astype("int64"), "part long, before long")
    within = F.col("_id").bitwiseAND((1 << 33) - 1)
    numbered = in_order.join(F.broadcast(starts), part == F.col("part"))
    return numbered.withColumn(ORDER, F.col("before") + within).drop("_id", "part", "before")


def cut_into_blocks(df: DataFrame, order: Sequence[str], before: int, after: int, carried: Sequence[str] = (),
                    summed: Sequence[str] = (), block_rows: int | None = None) -> DataFrame:
    """``df`` as one series in ``order``, cut so that windows over ``KEYS`` and ``ORDER`` equal whole ones.

    Adds ``block``, ``position`` and ``own``, which is false on copied rows: drop those after the
    last window. A block starts ``before`` rows early and ends ``after`` rows late. For every
    column ``c`` of ``carried``, ``c_known`` is ``c`` with the last earlier value put into a null
    first row of the block; for every one of ``summed``, ``c_before`` is the sum of all rows
    before the block's first. An empty table gives an empty result.
    """
    rows = number_rows(df, order)
    if block_rows is None:
        count = rows.count()
        block_rows = max(BLOCK_ROWS, -(-count // BLOCKS))

    def block(shift: int) -> Column:
        return F.floor((F.col(ORDER) + shift) / block_rows)

    wanted_by = F.explode(F.sequence(F.greatest(F.lit(0), block(-after)), block(before)))
    cut = rows.select("*", wanted_by.alias("block")).withColumn("own", F.col("block") == block(0))
    if not carried and not summed:
        return cut

    last = {c: F.max(F.when(F.col(c).isNotNull(), F.struct(ORDER, F.col(c).alias("x")))) for c in carried}
    left = rows.groupBy(block(before).alias("block")).agg(
        *(x["x"].cast("double").alias(f"{c}_start") for c, x in last.items()),
        *(F.sum(c).cast("double").alias(f"{c}_before") for c in summed),
    )
    states = left.toPandas().sort_values("block").reset_index(drop=True)
    for c in carried:
        states[f"{c}_start"] = states[f"{c}_start"].ffill().shift()
    for c in summed:
        states[f"{c}_before"] = states[f"{c}_before"].fillna(0).cumsum().shift(fill_value=0)
    names = list(states.columns[1:])
    starts = df.sparkSession.createDataFrame(states, ", ".join(["block long", *(f"{c} double" for c in names)]))
    first = F.col(ORDER) == F.greatest(F.lit(0), F.col("block") * block_rows - before)
    known = {f"{c}_known": F.coalesce(c, F.when(first & ~F.isnan(f"{c}_start"), F.col(f"{c}_start"))) for c in carried}
    # the first blocks have no state where they start before the series does
    sums = {f"{c}_before": F.coalesce(f"{c}_before", F.lit(0.0)) for c in summed}
    return cut.join(F.broadcast(starts), "block", "left").withColumns(known | sums).drop(*(f"{c}_start" for c in carried))
