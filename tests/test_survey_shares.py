"""Weighted answer shares and the scores of students without a planning answer."""

from __future__ import annotations

import math

import numpy as np

from strata.plans import survey_models
from strata.plans.survey_shares import survey_weighted_shares, weighted_shares
from strata.plans.survey_sql import SURVEY_WEIGHTED_SHARES_SQL
from tests import oracle

SCHEMA = "country_code string, idschool long, question string, answer int, weight double"


def test_shares_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        oracle.check(survey_weighted_shares(spark, tables), tables, SURVEY_WEIGHTED_SHARES_SQL,
                     ["country_code", "question", "answer"])


def test_small_samples(spark):
    rows = [("A", 1, "q", 1, 3.0), ("A", 2, "q", 2, 1.0), ("B", 3, "q", 1, 2.0), ("C", 4, "q", 1, 0.0)]
    got = {(r.country_code, r.answer): r for r in weighted_shares(spark.createDataFrame(rows, SCHEMA)).collect()}
    # two schools: z is 3 * (1 - 3/4) / 4 and -1 * (3/4) / 4
    assert got["A", 1].share == 0.75
    assert math.isclose(got["A", 1].std_error, math.sqrt(2 * 2 * (0.75 / 4) ** 2))
    assert got["B", 1].share == 1.0 and got["B", 1].std_error is None
    assert got["C", 1].share is None and got["C", 1].std_error is None and got["C", 1].students == 1
    assert weighted_shares(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_answers_are_scored(spark, odd):
    scores = survey_models.missing_plan_capacity_scores(spark, odd).toPandas()
    latest = survey_models.survey.load_latest_students(
        spark, odd, ["IS18C_plan_capacity", *survey_models.LOGISTIC_ITEMS]).toPandas()
    blank = latest[latest["IS18C_plan_capacity"].isna()]
    known = latest.dropna(subset=["IS18C_plan_capacity"])
    wide = scores.pivot(index="idstud", columns="label", values="probability").loc[blank["idstud"]]
    assert len(wide) == scores["idstud"].nunique()
    assert list(wide.columns) == sorted(known["IS18C_plan_capacity"].unique())
    assert np.allclose(wide.sum(axis=1), 1)
    best = scores[scores["predicted"]].set_index("idstud")["label"].loc[wide.index]
    assert (best.to_numpy() == wide.columns[wide.to_numpy().argmax(axis=1)]).all()

    # Log odds are linear in the answers; the weighted fit has its optimum where gradients vanish.
    X = blank[survey_models.LOGISTIC_ITEMS].fillna(0).to_numpy(float)
    odds = np.log(wide.to_numpy())
    odds -= odds.mean(axis=1, keepdims=True)
    model, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(X)), X]), odds, rcond=None)
    Z = np.column_stack([np.ones(len(known)), known[survey_models.LOGISTIC_ITEMS].fillna(0).to_numpy(float)])
    p = np.exp(Z @ model)
    p /= p.sum(axis=1, keepdims=True)
    hit = known["IS18C_plan_capacity"].to_numpy()[:, None] == wide.columns.to_numpy()[None, :]
    weight = len(known) / (hit.shape[1] * hit.sum(axis=0))[hit.argmax(axis=1)]
    gradient = Z.T @ (weight[:, None] * (p - hit))
    gradient[1:] += model[1:]
    assert np.abs(gradient).max() / len(known) < 1e-5
