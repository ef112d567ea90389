"""The pooled forest and the pooled Lasso against their laws, walked nodes and direct fits."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest

from strata.operators.bagged_forest import out_of_bag
from strata.plans import pooled_forest as pf
from strata.plans import pooled_lasso as pl
from strata.plans.econ_features import TARGET


@pytest.fixture(scope="module")
def job(spark, data_root, tmp_path_factory):
    out = pf.run_pooled_forest(spark, f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("forest")))
    table = pf.gdp_forest_table(spark, f"{data_root}/sf0.001").toPandas()
    return out, {k: spark.read.parquet(v).toPandas() for k, v in out.items() if k != "model"}, table


def test_nodes_obey_their_laws(job):
    nodes = job[1]["nodes"].set_index(["tree", "node"]).sort_index()
    assert set(nodes.index.get_level_values(0)) == set(range(300)) and nodes["depth"].max() <= 5
    inner = nodes.dropna(subset="left")
    leaves = nodes[nodes["left"].isna()]
    assert leaves[["feature", "threshold", "right"]].isna().all(axis=None) and leaves["rows"].min() >= 5
    left, right = (nodes.loc[list(zip(inner.index.get_level_values(0), inner[side].astype(int)))] for side in ("left", "right"))
    assert (left["rows"].to_numpy() + right["rows"].to_numpy() == inner["rows"]).all()
    total = left["value"].to_numpy() * left["rows"].to_numpy() + right["value"].to_numpy() * right["rows"].to_numpy()
    np.testing.assert_allclose(total / inner["rows"], inner["value"], atol=1e-12)
    assert (left["depth"].to_numpy() == inner["depth"] + 1).all()
    assert len(set(left.index) | set(right.index)) == len(nodes) - 300 == 2 * len(inner)


def test_walking_the_nodes_gives_the_forecasts(job):
    _, tables, features = job
    trees = {t: part.set_index("node").to_dict("index") for t, part in tables["nodes"].groupby("tree")}
    rows = features.set_index(["area_code", "Year"]).to_dict("index")
    for r in tables["forecasts"].head(40).itertuples():
        reached = []
        for tree in trees.values():
            node = tree[0]
            while node["feature"]:
                side = "left" if rows[r.area_code, r.Year][node["feature"]] <= node["threshold"] else "right"
                node = tree[int(node[side])]
            reached.append(node["value"])
        assert np.mean(reached) == pytest.approx(r.predicted, abs=1e-12)


def test_out_of_bag_scores_add_up(job):
    _, tables, features = job
    scores = tables["out_of_bag"]
    whole, areas = scores[scores["area_code"].isna()].iloc[0], scores.dropna(subset="area_code")
    assert areas["scored"].sum() == whole["scored"] == (features["split"] == "train").sum()
    squares = (areas["oob_rmse"] ** 2 * areas["scored"]).sum()
    assert np.sqrt(squares / whole["scored"]) == pytest.approx(whole["oob_rmse"])
    assert (scores["oob_r2"].dropna() <= 1).all()


def test_only_a_real_signal_scores_out_of_bag(spark):
    rng = np.random.default_rng(2)
    frame = pd.DataFrame(rng.normal(size=(400, 6)), columns=list("abcdef"))
    frame = frame.assign(area_code=[f"a{i % 8}" for i in range(400)], Year=np.arange(400) // 8, split="train")
    for target, low, high in ((rng.normal(size=400), -1, 0.05), (frame["c"] * 2, 0.6, 1)):
        table = spark.createDataFrame(frame.assign(**{TARGET: target}))
        scores = pf.out_of_bag_scores(table, list("abcdef"), trees=60, bags=12).toPandas()
        assert low < scores[scores["area_code"].isna()]["oob_r2"].item() < high


def test_samples_share_their_passes_over_the_rows(spark, tmp_path):
    """However many samples and trees, few passes read the rows; each tree finds the planted step."""
    rows = [(i, float(i % 4), float(i % 7), float(i % 4 > 1)) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, a double, b double, y double").coalesce(1)

    def noted(batches):
        tempfile.mkstemp(dir=tmp_path)
        yield from batches

    found = out_of_bag(table.mapInArrow(noted, table.schema), ["a", "b"], "y", ["id"], trees=40, bags=20, seed=1,
                       depth=2, max_features=2, min_rows=5).toPandas()
    assert len(found) == 400 and np.allclose(found["predicted"], found["y"])
    assert len(list(tmp_path.iterdir())) <= 4


def soft(x, alpha):
    return np.sign(x) * max(abs(x) - alpha, 0)


def descend(x, y, alpha):
    """A direct Lasso fit by coordinate descent: (intercept, slopes)."""
    n, centre = len(y), x.mean(axis=0)
    x, level = x - centre, y.mean()
    slopes, left, norms = np.zeros(x.shape[1]), y - level, (x**2).sum(axis=0) / n
    for _ in range(3000):
        before = slopes.copy()
        for j in range(x.shape[1]):
            if norms[j]:
                new = soft(x[:, j] @ left / n + norms[j] * slopes[j], alpha) / norms[j]
                left += x[:, j] * (slopes[j] - new)
                slopes[j] = new
        if np.abs(slopes - before).max() < 1e-12:
            break
    return level - centre @ slopes, slopes


def test_search_equals_direct_fits(spark):
    rng = np.random.default_rng(6)
    years = np.repeat(np.arange(2000, 2017), 12)
    x = rng.normal(size=(len(years), len(pl.FEATURES))) * rng.uniform(1, 50, len(pl.FEATURES)) + 7
    x[:, 4] = 3  # a constant feature
    y = 0.05 * (x[:, 0] - x[:, 1]) / x[:, 0].std() + rng.normal(size=len(years)) * 0.1
    frame = pd.DataFrame(x, columns=pl.FEATURES).assign(Year=years, area_code="a", **{TARGET: y})
    table = spark.createDataFrame(frame)
    alphas = np.logspace(-3, 0, 12)
    model = pl.fit_pooled_lasso(table, alphas=alphas)

    train = years <= 2014
    q = np.percentile(x[train], [25, 50, 75], axis=0)
    scaled = (x - q[1]) / np.where(q[2] > q[0], q[2] - q[0], 1)
    order = np.unique(years[train])
    m = len(order) // 6

    def error(fit_on, test_on, alpha):
        level, slopes = descend(scaled[fit_on], y[fit_on], alpha)
        return ((y[test_on] - level - scaled[test_on] @ slopes) ** 2).mean()

    folds = [(len(order) - (5 - i) * m, len(order) - (4 - i) * m) for i in range(5)]
    parts = [(train & (years < order[a]), train & np.isin(years, order[a:b])) for a, b in folds]
    cv = [np.mean([error(*part, alpha) for part in parts]) for alpha in alphas]
    np.testing.assert_allclose(model.search["cv_mse"], cv, rtol=1e-7)
    np.testing.assert_allclose(model.search["test_mse"], [error(train, ~train, a) for a in alphas], rtol=1e-7)
    assert model.chosen == int(np.argmin(cv))
    tested = table.where("Year > 2014").select(model.predict().alias("p"), TARGET).toPandas()
    assert ((tested["p"] - tested[TARGET]) ** 2).mean() == pytest.approx(model.search["test_mse"][model.chosen])
    assert pl.fit_pooled_lasso(table.where("Year < 2005")) is None


def test_lasso_job_writes_everything(spark, data_root, tmp_path):
    out = pl.run_pooled_lasso(spark, f"{data_root}/sf0.001", str(tmp_path))
    found = {k: spark.read.parquet(v).toPandas() for k, v in out.items()}
    assert len(found["search"]) == 80 and found["search"]["chosen"].sum() == 1
    assert "intercept" in set(found["coefficients"]["feature"]) and len(found["coefficients"]) == 46
    chosen = found["search"][found["search"]["chosen"]].iloc[0]
    assert found["metrics_overall"]["rmse"].item() ** 2 == pytest.approx(chosen["test_mse"])
    assert set(found["metrics_by_area"]["area_code"]) == set(found["forecasts"]["area_code"])
