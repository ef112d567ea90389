"""Column functions and small operators on hand-made rows, odd ones included."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numeric import parse_number, round_half_even, sex_code, threshold_flag
from strata.operators.columns import drop_columns
from strata.operators.stats import exact_quantiles
from strata.operators.timeseries import carried_growth, running_sum
from strata.sources.delimited import dedupe_headers, layout_differences, read_delimited_table, read_mixed_layouts


def test_parse_number(spark):
    df = spark.createDataFrame([(" 1,200.5 ",), (None,), ("(D)",), ("",), ("-3",), ("\t7\n",)], "s string")
    got = [r[0] for r in df.select(parse_number(F.col("s"))).collect()]
    assert got == [1200.5, None, None, None, -3.0, 7.0]
    with pytest.raises(PySparkException):
        df.select(parse_number(F.col("s"), strict=True)).collect()


def test_round_half_even_and_flags(spark):
    df = spark.createDataFrame([(0.125, None), (0.375, -0.1), (2.5, 0.0)], "x double, g double")
    rows = df.select(round_half_even(F.col("x"), 2).alias("r"), threshold_flag(F.col("g")).alias("f")).collect()
    assert [r.r for r in rows] == [0.12, 0.38, 2.5]
    assert [r.f for r in rows] == [0, 1, 0]


def test_sex_code(spark):
    raw = ["M", "F", "m", " F", "female", "0", " 1 ", "U", "", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    assert [r[0] for r in df.select(sex_code(F.col("s"))).collect()] == [0.0, 1.0, None, None, None, 0.0, 1.0,
                                                                          None, None, None]


def test_carried_growth_example(spark):
    vals = [100.0, 110.0, None, 121.0, 0.0, 5.0, 7.0, 9.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, t int, v double")
    out = carried_growth(df, ["v"], "t", ["k"]).orderBy("t").collect()
    got = [None if r.v_growth is None else round(r.v_growth, 3) for r in out]
    assert got == [None, 0.1, 0.0, 0.1, -1.0, None, 0.4, 0.286]
    total = df.select(running_sum(F.col("v"), "t", ["k"]).alias("s")).orderBy("s").collect()
    assert total[-1].s == pytest.approx(352.0)


def test_drop_columns_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(KeyError):
        drop_columns(df, ["c"])


def test_repeated_headers(spark):
    assert dedupe_headers(["Year", "a", "b", "a"]) == ["Year", "a", "b", "a.1"]
    assert dedupe_headers(["a", "a", "a.1"]) == ["a", "a.2", "a.1"]
    folder = tempfile.mkdtemp(prefix="headers-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Year,a,b,a\n2014,1,"x, y",3\n2015,,z,4\n')
    df = read_delimited_table(spark, path)
    assert df.columns == ["Year", "a", "b", "a.1"]
    rows = df.orderBy("Year").collect()
    assert rows[0]["b"] == "x, y" and rows[1]["a"] is None and rows[1]["a.1"] == 4


def test_exact_quantiles_match_numpy_across_slices(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.normal(size=500), 2)  # many ties after rounding
    b = rng.exponential(size=37)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("a", None), ("c", None), ("d", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for key, vals in (("a", a), ("b", b), ("d", np.array([5.0]))):
        r = out[key]
        assert r.n == len(vals)
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert r[f"q{i}"] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    assert "c" not in out


def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark):
    values = np.concatenate([np.random.default_rng(3).normal(size=30_000), np.full(9_000, 0.25)])
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 1.0), ("b", 4.0)], "g string, v double")
    want = np.quantile(values, [0.25, 0.5, 0.75])
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
            assert np.allclose([got["a"].q0, got["a"].q1, got["a"].q2], want, rtol=1e-12)
            assert (got["b"].q0, got["b"].q1, got["b"].q2) == (1.75, 2.5, 3.25)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    texts = ["a,b,c\n1, x ,\n2,\"p,q\",z\n", "c,x,a,c\nlast,no,3,copy\n", "b\nonly\n", "a,b,c\n"]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    schema = T.StructType.fromDDL("a int, b string, c string")
    rows = read_mixed_layouts(spark, str(tmp_path), schema).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(
        map(str, [(1, " x ", None), (2, "p,q", "z"), (3, None, "last"), (None, "only", None)])
    )
    found = {r.file[-5]: (r.missing, r.unknown) for r in layout_differences(spark, str(tmp_path), schema).collect()}
    assert found == {"0": ([], []), "1": (["b"], ["x", "c.1"]), "2": (["a", "c"], []), "3": ([], [])}


@pytest.mark.parametrize("ranked", [5, 300])
def test_brackets_are_narrowed_until_few_values_are_ranked(spark, ranked):
    rng = np.random.default_rng(ranked)
    # made up for the test: far outliers, many ties, values packed around the quantiles
    groups = {
        "spread": np.append(rng.normal(size=3000), [1e300, -1e300, 1e-300]),
        "tied": rng.integers(0, 9, 2000).astype(float),
        "packed": 1 + rng.normal(size=2500) * 1e-12,
        "few": np.array([3.0, 4.0]),
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    table = spark.createDataFrame(rows, "g string, x double").repartition(3)
    found = {r.g: r for r in exact_quantiles(table, ["g"], "x", [0.25, 0.5, 0.99], ranked=ranked).collect()}
    for k, values in groups.items():
        assert [found[k].n, found[k].q0, found[k].q1, found[k].q2] == pytest.approx([len(values), *np.percentile(values, [25, 50, 99])], rel=1e-15)
