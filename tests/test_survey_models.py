"""Item components, Hotelling T2 and the balanced logistic model against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from strata.functions.distributions import chi2_quantile
from strata.plans import survey_models as m
from strata.sources.schemas import DIFFICULTY_ITEMS


@pytest.fixture(scope="module")
def items(spark, sf001):
    return m._items(spark, sf001).toPandas().set_index("idstud")


def _numpy_pca(x: np.ndarray):
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    return z, vals, vecs


def test_components_match_numpy(spark, sf001, items):
    z, vals, vecs = _numpy_pca(items[DIFFICULTY_ITEMS].to_numpy())
    ratio = vals / vals.sum()
    k = int(np.nonzero(np.cumsum(ratio) > 0.85)[0][0]) + 1
    ev = m.pca_explained_variance(spark, sf001).toPandas().sort_values("component")
    assert np.allclose(ev["ratio"], ratio, atol=1e-10)
    assert ev["kept"].sum() == k
    load = m.pca_component_loadings(spark, sf001).toPandas()
    for c in range(1, k + 1):
        got = load[load.component == c].set_index("item").loc[DIFFICULTY_ITEMS, "loading"].to_numpy()
        assert np.allclose(got, vecs[:, c - 1], atol=1e-7)
    scores = m.difficulty_item_pca_scores(spark, sf001).toPandas()
    wide = scores.pivot(index="idstud", columns="component", values="score").loc[items.index]
    assert np.allclose(wide.to_numpy(), z @ vecs[:, :k], atol=1e-7)
    t2 = m.hotelling_outliers(spark, sf001).toPandas().set_index("idstud").loc[items.index]
    expect = ((z @ vecs[:, :k]) ** 2 / vals[:k]).sum(axis=1)
    assert np.allclose(t2["t2"], expect, rtol=1e-7)
    assert (t2["outlier"] == (expect > chi2_quantile(0.95, k))).all()


def test_logistic_is_optimal(spark, sf001):
    data = m._logistic_data(spark, sf001).toPandas()
    coef = m.plan_capacity_logistic(spark, sf001).toPandas()
    classes = sorted(data["label"].unique())
    counts = data["label"].value_counts()
    w = (len(data) / (len(classes) * counts)).loc[data["label"]].to_numpy()
    X = data[m.LOGISTIC_ITEMS].to_numpy(float)
    W = np.array([[coef[(coef.label == c) & (coef.term == t)]["coefficient"].iloc[0] for t in m.LOGISTIC_ITEMS]
                  for c in classes])
    b = np.array([coef[(coef.label == c) & (coef.term == "intercept")]["coefficient"].iloc[0] for c in classes])
    assert abs(b.sum()) < 1e-9
    logits = X @ W.T + b
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    y = (data["label"].to_numpy()[:, None] == np.array(classes)[None, :]).astype(float)
    resid = (p - y) * w[:, None]
    grad_w = W + resid.T @ X
    grad_b = resid.sum(axis=0)
    assert np.abs(grad_w).max() / len(data) < 1e-5
    assert np.abs(grad_b).max() / len(data) < 1e-5


def test_report_matches_pandas(spark, sf001):
    from strata.operators.classify import fit_balanced_logistic, predict_classes

    data = m._logistic_data(spark, sf001)
    fit = fit_balanced_logistic(data, m.LOGISTIC_ITEMS, "label")
    pred = predict_classes(fit, data).select("label", "predicted").toPandas()
    report = m.plan_capacity_report(spark, sf001).toPandas().set_index("label")
    for c in sorted(set(pred["label"]) | set(pred["predicted"])):
        tp = ((pred.label == c) & (pred.predicted == c)).sum()
        prec = tp / max((pred.predicted == c).sum(), 1)
        rec = tp / max((pred.label == c).sum(), 1)
        assert report.loc[str(c), "precision"] == pytest.approx(prec)
        assert report.loc[str(c), "recall"] == pytest.approx(rec)
        assert report.loc[str(c), "support"] == (pred.label == c).sum()
    assert report.loc["accuracy", "f1"] == pytest.approx((pred.label == pred.predicted).mean())
    assert pd.isna(report.loc["accuracy", "precision"])


def test_tree_importances_laws(spark, sf001):
    imp = m.item_tree_importances(spark, sf001).toPandas()
    assert len(imp) == 15
    assert (imp["importance"] >= 0).all()
    assert imp["importance"].sum() == pytest.approx(1.0) or imp["importance"].sum() == 0
    sel = m.important_item_selection(spark, sf001).toPandas()
    assert (sel["importance"] > 0.08).all() and len(sel) <= 12
