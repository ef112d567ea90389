"""Every batch command writes what it lists, and the reports follow from the fits they describe."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from strata import cli
from strata.plans import econ_queries


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    """Run a command on the smallest tables: name -> its outputs as pandas tables."""
    done = {}

    def job(name: str) -> dict[str, pd.DataFrame]:
        if name not in done:
            out = cli.main([name, f"{data_root}/sf0.001", str(tmp_path_factory.mktemp(name))])
            text = {k for k in out if k.endswith("_csv")}
            read = {k: spark.read.csv(v, header=True) if k in text else spark.read.parquet(v) for k, v in out.items() if k != "model"}
            done[name] = {k: df.toPandas() for k, df in read.items()}
        return done[name]

    return job


NOT_ALWAYS_FILLED = {"quarantine", "selected_items"}


@pytest.mark.parametrize("name", [
    "econ-ingest", "student-ingest", "lasso-study", "forest-study", "growth-outlook", "consumption-study",
    "height-study", "survey-study", "country-transfer", "growth-screening", "recession-warning",
])
def test_every_listed_output_has_rows(run, name):
    tables = run(name)
    assert tables and all(len(t) for k, t in tables.items() if k not in NOT_ALWAYS_FILLED)


def test_first_trees_split_their_rows(run):
    for name in ("forest-study", "consumption-study"):
        nodes = run(name)["first_tree"].set_index(["area_code", "node"])
        inner = nodes.dropna(subset="left_child")
        children = [nodes.loc[list(zip(inner.index.get_level_values(0), inner[c].astype(int)))] for c in ("left_child", "right_child")]
        assert (sum(c["rows"].to_numpy() for c in children) == inner["rows"]).all()
        assert all((c["depth"].to_numpy() == inner["depth"] + 1).all() for c in children)


def test_consumption_forest_has_the_year_among_32_inputs(run):
    importances = run("consumption-study")["importances"]
    assert (importances.groupby("area_code")["feature"].nunique() == 32).all() and "Year" in set(importances["feature"])
    assert np.allclose(importances.groupby("area_code")["importance"].sum(), 1)


def test_growth_lags_are_earlier_rows(spark, data_root):
    lags = econ_queries.growth_lags(spark, f"{data_root}/sf0.001").toPandas()
    growth = econ_queries.yoy_growth_rates(spark, f"{data_root}/sf0.001").toPandas()
    wages = growth[growth["measure"] == "wages_and_salaries"].sort_values(["area_code", "Year"])
    wages = wages.assign(lag1=wages.groupby("area_code")["growth"].shift(1), lag2=wages.groupby("area_code")["growth"].shift(2))
    found = lags[lags["feature"] == "wages_and_salaries_growth"].merge(wages, on=["area_code", "Year"], suffixes=("", "_want"))
    assert len(found) == len(wages)
    np.testing.assert_allclose(found[["lag1", "lag2"]], found[["lag1_want", "lag2_want"]])
