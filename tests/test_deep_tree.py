"""The deep classification tree against MLlib's, and its branches against one whole tree."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from strata.operators import deep_tree
from strata.operators.classify import tree_importances
from strata.plans import survey_models
from strata.sources.schemas import DIFFICULTY_ITEMS

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def answers(spark):
    """Made-up answers: the label follows the first two features, with noise."""
    rng = np.random.default_rng(8)
    x = rng.integers(0, 4, size=(3000, 4))
    label = np.where(rng.random(3000) < 0.3, rng.integers(0, 3, 3000), (x[:, 0] + x[:, 1]) // 3)
    rows = [(*map(float, values), int(k)) for values, k in zip(x, label, strict=True)]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, label int").cache()


def test_importances_equal_those_of_mllib(answers):
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(answers)
    tree = DecisionTreeClassifier(featuresCol="x", labelCol="label", maxDepth=30).fit(vectors)
    got = dict(tree_importances(answers, FEATURES, "label"))
    assert [got[f] for f in FEATURES] == pytest.approx(tree.featureImportances.toArray().tolist())


@pytest.mark.parametrize("depth", [2, 5, 30])
def test_branches_add_up_to_the_whole_tree(answers, monkeypatch, depth):
    """However early the branches are handed to tasks, the importances are those of one tree."""
    whole = dict(tree_importances(answers, FEATURES, "label", max_depth=depth))
    monkeypatch.setattr(deep_tree, "BRANCH_ROWS", 100)
    assert dict(tree_importances(answers, FEATURES, "label", max_depth=depth)) == pytest.approx(whole)


def test_item_importances_compute_the_submissions_once(spark, monkeypatch, tmp_path):
    """Every level of the tree passes over the answers; finding the latest submissions again each time would be slow."""
    rng = np.random.default_rng(4)
    names = ["idstud", survey_models.survey.LABEL, *DIFFICULTY_ITEMS]
    answers = rng.integers(1, 4, size=(500, len(names)))  # made-up answers
    answers[:, 0] = np.arange(500)
    students = spark.createDataFrame(answers.tolist(), ", ".join(f"{n} int" for n in names)).coalesce(1)

    def noted(batches):
        tempfile.mkstemp(dir=tmp_path)
        yield from batches

    monkeypatch.setattr(survey_models.survey, "load_latest_students", lambda *_: students.mapInArrow(noted, students.schema))
    monkeypatch.setattr(deep_tree, "BRANCH_ROWS", 50)
    monkeypatch.setattr(deep_tree, "BLOCK_ROWS", 40)
    assert sum(share for _, share in survey_models.item_importances(spark, "")) == pytest.approx(1)
    assert len(list(tmp_path.iterdir())) == 1
