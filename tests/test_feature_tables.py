"""The model-ready feature tables, on series small enough to work out by hand."""

from __future__ import annotations

import numpy as np

from strata.plans import econ_queries as q
from strata.plans.econ_features import feature_names, feature_table
from strata.sources.schemas import ECON_MEASURES


MEASURES_AT_REST = dict.fromkeys(ECON_MEASURES, 10.0) | {
    "personal_income": 200.0,
    "wages_and_salaries": 100.0,
    "transfer_receipts": 50.0,
    "personal_current_taxes": 20.0,
    "personal_consumption": 80.0,
    "saving_rate_pct": 5.0,
}
#: Grows by a tenth twice, falls by a tenth, rests, then grows by a tenth again.
UP_AND_DOWN = [100.0, 110.0, 121.0, 108.9, 108.9, 119.79]


def _one_area(spark, **moving):
    """A made-up area whose measures rest, but for those given as one value per year from 2000."""
    rows = [
        ("00001", 2000 + i, *(float(moving[m][i]) if m in moving else MEASURES_AT_REST[m] for m in ECON_MEASURES))
        for i in range(len(UP_AND_DOWN))
    ]
    return spark.createDataFrame(rows, "area_code string, Year int, " + ", ".join(f"{m} double" for m in ECON_MEASURES))


def test_forest_features_of_a_worked_series(spark):
    table = feature_table(_one_area(spark, gdp=UP_AND_DOWN), "forest").toPandas().set_index("Year").sort_index()
    assert len(feature_names("forest")) == 32
    assert list(table.index) == [2000, 2001, 2002, 2003, 2004]  # the last year has no target
    worked = {
        "gdp_growth": [0, 0.1, 0.1, -0.1, 0],  # a missing feature is 0
        "gdp_growth_rmean3": [0, 0, 0, 0.1, 0.1 / 3],  # of the three years before, two at least
        "gdp_growth_rstd3": [0, 0, 0, 0, 0.2 / 3**0.5],
        "gdp_growth_trend_dev": [0, 0, 0, -0.2, -0.1 / 3],
        "is_recession": [0, 0, 0, 1, 0],
        "is_recession_lag1": [0, 0, 0, 0, 1],
        "pce_share": [80 / v for v in UP_AND_DOWN[:5]],
        "savings_rate": [0.05] * 5,
        "savings_rate_lag2": [0, 0, 0.05, 0.05, 0.05],
        "wage_ratio": [0.5] * 5,
        "transfer_dependency": [0.25] * 5,
        "tax_ratio": [0.1] * 5,
        "wages_and_salaries_growth": [0] * 5,
        "prediction_target": np.log([1.1, 1.1, 0.9, 1, 1.1]),
    }
    for name, values in worked.items():
        assert np.allclose(table[name].astype(float), values, atol=1e-12), name


def test_consumption_features_of_a_worked_series(spark):
    table = feature_table(_one_area(spark, personal_consumption=UP_AND_DOWN), "consumption").toPandas()
    # 2000-2002 lack a lag, 2005 a target; 2004 loses its next row with 2005
    assert list(table["Year"]) == [2003]
    row = table.iloc[0]
    worked = {
        "personal_consumption_growth": -0.1,
        "personal_consumption_growth_rmean3": 0.033,
        "personal_consumption_growth_rstd3": 0.115,
        "personal_consumption_growth_trend_dev": -0.133,
        "personal_consumption_growth_lag1": 0.1,
        "personal_consumption_growth_lag2": 0.1,
        "savings_rate": -0.089,
        "pce_share": 10.89,
        "prediction_target": 0,
    }
    for name, value in worked.items():
        assert abs(row[name] - value) < 1e-9, name


def test_table_widths(spark, sf001):
    assert len(q.lasso_features(spark, sf001).columns) == 2 + 45 + 1
    cons = q.consumption_features(spark, sf001)
    assert len(cons.columns) == 2 + 31 + 1
    assert cons.where("prediction_target IS NULL").count() == 0


def test_robust_scaling_matches_numpy(spark, sf001):
    names = feature_names("forest")
    table = q.forest_features(spark, sf001).toPandas()
    scaled = q.robust_feature_scaling(spark, sf001).toPandas()
    for area in sorted(table["area_code"].unique())[:5]:
        rows = table[table.area_code == area]
        train = rows[rows.Year <= 2014]
        got = scaled[scaled.area_code == area].pivot(index="Year", columns="feature", values="scaled")
        for f in names[:12] + names[-4:]:
            q25, q50, q75 = np.quantile(train[f].astype(float), [0.25, 0.5, 0.75])
            iqr = q75 - q25 if q75 - q25 != 0 else 1.0
            want = (rows.set_index("Year")[f].astype(float) - q50) / iqr
            assert np.allclose(got[f].sort_index(), want.sort_index(), rtol=1e-9, atol=1e-12), (area, f)


def test_approximate_quartiles_respect_the_rank_bound(spark, sf001):
    approx = q.approx_robust_feature_scaling(spark, sf001).toPandas().set_index("feature")
    train = q.forest_features(spark, sf001).where("Year <= 2014").toPandas()
    n = len(train)
    for f in feature_names("forest"):
        values = np.sort(train[f].astype(float).to_numpy())
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = approx.loc[f, col]
            assert v in set(values)
            below = np.searchsorted(values, v, side="left")
            upto = np.searchsorted(values, v, side="right")
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n, (f, col)
        assert approx.loc[f, "q25"] <= approx.loc[f, "q50"] <= approx.loc[f, "q75"]
