"""Features of one long series against whole-table SQL and a plain loop."""

from __future__ import annotations

import math
import random

import pytest

from strata.plans import whole_series as ws
from strata.sources.tables import read_table
from tests.oracle import check

CASES = [
    (ws.order_growth_features, "orders", ws.ORDER_SERIES_GROWTH_SQL, ["o_orderkey"]),
    (ws.purchase_totals, "events", ws.PURCHASE_TOTALS_SQL, ["ts"]),
]


@pytest.mark.parametrize("build,table,sql,keys", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder,block_rows", [("sf0.01", None), ("odd", None), ("odd", 1000)])
def test_equals_windows_over_the_whole_table(spark, data_root, build, table, sql, keys, folder, block_rows):
    base = f"{data_root}/{folder}"
    check(build(read_table(spark, base, table), block_rows), base, sql, keys)


def loop_totals(values):
    """(total, last value, growth) row after row."""
    total, last, out = 0.0, None, []
    for at, value in enumerate(values):
        before = last
        total += value or 0
        last = last if value is None else value
        out.append((total, last, last / before - 1 if at and before and last is not None else None))
    return out


@pytest.mark.parametrize("block_rows", [1, 2, 7, 100])
def test_state_crosses_the_edges_of_blocks(spark, block_rows):
    rng = random.Random(block_rows)
    # made up for the test: long stretches without a purchase, and one purchase of nothing
    values = [float(rng.randint(1, 9)) if rng.random() < 0.2 else None for _ in range(60)]
    values[:4], values[30:45], values[50] = [None] * 4, [None] * 15, 0.0
    rows = [(i, "purchase", v) for i, v in enumerate(values)]
    events = spark.createDataFrame(rows, "ts int, event_type string, value double").repartition(4)
    found = ws.purchase_totals(events, block_rows).orderBy("ts").collect()
    assert [(r.total, r.last_value, r.growth) for r in found] == loop_totals(values)


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_frames_reach_over_short_blocks(spark, block_rows):
    prices = [100.0, 110.0, None, 121.0, 0.0, 5.0, 10.0, None, None, 20.0]
    rows = [(1, i, p) for i, p in enumerate(prices)]
    orders = spark.createDataFrame(rows, "o_orderdate int, o_orderkey int, o_totalprice double")
    found = ws.order_growth_features(orders, block_rows).orderBy("o_orderkey").collect()
    growth = [None, 0.1, 0.0, 0.1, -1.0, None, 1.0, 0.0, 0.0, 1.0]
    assert [r.growth for r in found] == pytest.approx(growth)
    assert [r.lag2 for r in found] == pytest.approx([None, None, *growth[:-2]])
    assert found[3].rmean3 == pytest.approx(0.05) and found[1].rmean3 is None
    assert found[0].next_log_growth == pytest.approx(math.log(1.1)) and found[1].next_log_growth is None


def test_no_rows(spark):
    assert ws.purchase_totals(spark.createDataFrame([], "ts int, event_type string, value double")).count() == 0


def test_no_window_takes_the_whole_table(spark, sf001, capsys):
    ws.order_series_growth_features(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "SinglePartition" not in plan
