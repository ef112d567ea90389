"""Laws of the per-country classification report."""

from __future__ import annotations

import numpy as np

from strata.plans import survey_study as st


def test_country_reports_obey_their_laws(spark, sf001):
    data = st.prepared_students(spark, sf001)
    report = st.survey_classification_by_country(spark, sf001).toPandas()
    test_sizes = data.where("split = 'test'").groupBy("country_code").count().toPandas().set_index("country_code")
    for code, g in report.groupby("country_code"):
        per_class = g[~g["label"].isin(["accuracy", "macro avg", "weighted avg"])]
        n = test_sizes.loc[code, "count"]
        assert per_class["support"].sum() == n
        assert (g.set_index("label").loc[["accuracy", "macro avg", "weighted avg"], "support"] == n).all()
        vals = g[["precision", "recall", "f1"]].to_numpy(dtype=float)
        vals = vals[~np.isnan(vals)]
        assert ((vals >= 0) & (vals <= 1)).all()


def test_country_accuracy_matches_report(spark, sf001):
    acc = st.survey_country_accuracy(spark, sf001).toPandas()
    report = st.survey_classification_by_country(spark, sf001).toPandas()
    test_acc = acc[acc["split"] == "test"].set_index("country_code")["accuracy"]
    rep_acc = report[report["label"] == "accuracy"].set_index("country_code")["f1"]
    assert np.allclose(test_acc.sort_index(), rep_acc.sort_index())


def test_country_components_match_numpy(spark, sf001):
    from strata.sources.schemas import DIFFICULTY_ITEMS

    got = st.survey_country_components(spark, sf001).toPandas()
    data = st.prepared_students(spark, sf001).select("country_code", *DIFFICULTY_ITEMS).toPandas()
    for code, g in data.groupby("country_code"):
        x = g[DIFFICULTY_ITEMS].to_numpy(float)
        sd = x.std(axis=0)
        z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
        vals = np.sort(np.clip(np.linalg.eigvalsh(np.cov(z, rowvar=False)), 0, None))[::-1]
        mine = got[got.country_code == code].sort_values("component")
        assert np.allclose(mine["ratio"], vals / vals.sum(), atol=1e-9)
        k = int(np.nonzero(np.cumsum(vals / vals.sum()) > 0.85)[0][0]) + 1
        assert mine["kept"].sum() == k
