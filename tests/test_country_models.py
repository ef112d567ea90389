"""The models of all countries against single MLlib fits and a plain scoring of students."""

from __future__ import annotations

import numpy as np
import pytest

from strata.operators.classify import fit_balanced_logistic
from strata.operators.grouped_logistic import count_answers, fit_groups
from strata.plans import country_transfer as ct
from strata.plans import survey_study as st
from strata.plans.survey_models import LOGISTIC_ITEMS


def test_models_equal_single_fits(spark, sf001):
    data = st.prepared_students(spark, sf001).select("country_code", "label", *LOGISTIC_ITEMS).cache()
    counts = count_answers(data, ["country_code", "label"], LOGISTIC_ITEMS)
    models = {r.country_code: r.model for r in fit_groups(counts, "country_code", "label", LOGISTIC_ITEMS).collect()}
    for code in sorted(models)[:3]:
        one = fit_balanced_logistic(data.where(f"country_code = '{code}'"), LOGISTIC_ITEMS, "label")
        assert [m.label for m in models[code]] == one.classes
        np.testing.assert_allclose([m.intercept for m in models[code]], one.intercepts, atol=1e-6)
        np.testing.assert_allclose([m.slopes for m in models[code]], one.coefficients, atol=1e-6)
    data.unpersist()


def test_transfers_equal_scoring_every_student(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    out = ct.run_country_transfer(spark, base, str(tmp_path))
    coefficients = spark.read.parquet(out["coefficients"]).toPandas()
    found = spark.read.parquet(out["transfer"]).toPandas().set_index(["model_country", "test_country"])
    students = ct.country_answers(spark, base).toPandas()
    students = students.loc[students.index.repeat(students["rows"])]
    codes = sorted(students["country_code"].unique())
    assert len(found) == len(codes) ** 2 and set(coefficients["country_code"]) == set(codes)
    for code, model in coefficients.sort_values("label").groupby("country_code"):
        scores = students[LOGISTIC_ITEMS].to_numpy() @ model[LOGISTIC_ITEMS].to_numpy().T + model["intercept"].to_numpy()
        right = model["label"].to_numpy()[scores.argmax(axis=1)] == students["label"]
        for test in codes:
            here = students["country_code"] == test
            row = found.loc[code, test]
            assert (row["students"], row["accuracy"]) == (here.sum(), pytest.approx(right[here].mean()))
            assert row["balanced_accuracy"] == pytest.approx(right[here].groupby(students["label"][here]).mean().mean())


def test_a_country_with_one_label_predicts_it(spark):
    rows = [("A", 2, 1, 2, 3, 5), ("B", 1, 1, 1, 1, 4), ("B", 3, 4, 4, 4, 4)]
    answers = spark.createDataFrame(rows, "country_code string, label int, IS17A int, IS17C int, IS17E int, rows long")
    models = fit_groups(answers, "country_code", "label", LOGISTIC_ITEMS)
    found = {(r.model_country, r.test_country): r.accuracy for r in ct.transfer_scores(answers, models).collect()}
    assert found == {("A", "A"): 1, ("A", "B"): 0, ("B", "B"): 1, ("B", "A"): 0}
    assert ct.transfer_scores(answers.limit(0), models.limit(0)).count() == 0
