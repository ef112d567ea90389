"""National growth sources, growth charts, school support and recession warnings."""

from __future__ import annotations

import numpy as np
import pytest

from strata.plans import growth_charts, national_accounts, recession_warning, school_support
from tests import oracle

ACCOUNTS = "area_code string, Year int, gdp double, personal_consumption double, private_investment double, government_spending double"
CHILDREN = "subject_id long, Height_feet double, Age_months double, sex double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_sources_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = national_accounts.national_growth_sources(spark, base)
    oracle.check(found, base, national_accounts.NATIONAL_GROWTH_SOURCES_SQL, ["Year", "component"])


def test_only_areas_with_both_years_count(spark):
    rows = [
        ("A", 2000, 100.0, 60.0, 20.0, 10.0), ("A", 2001, 110.0, 65.0, 20.0, 10.0),
        ("B", 2001, 500.0, 1.0, 1.0, 1.0),  # enters
        ("C", 1999, 70.0, 1.0, 1.0, 1.0), ("C", 2001, 90.0, 1.0, 1.0, 1.0),  # has a gap
        ("D", 2000, 50.0, 1.0, None, 1.0), ("D", 2001, 90.0, 1.0, 1.0, 1.0),  # lacks a measure
        ("E", 2004, 0.0, 0.0, 0.0, 0.0), ("E", 2005, 9.0, 1.0, 1.0, 1.0),  # starts from nothing
    ]
    found = national_accounts.growth_sources(spark.createDataFrame(rows, ACCOUNTS)).collect()
    got = {(r.Year, r.component): (r.areas, r.contribution, r.gdp_growth) for r in found}
    assert len(got) == 8
    assert got[2001, "consumption"] == (1, 0.05, pytest.approx(0.1))
    assert got[2001, "net_exports"][1] == 0.05 and got[2001, "investment"][1] == 0
    assert got[2005, "government"] == (1, None, None)
    assert national_accounts.growth_sources(spark.createDataFrame([], ACCOUNTS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_screening_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = growth_charts.child_growth_screening(spark, base)
    oracle.check(found, base, growth_charts.CHILD_GROWTH_SCREENING_SQL, ["subject_id"])


def test_screening_finds_the_ends(spark):
    rows = [(i, 2.0 + i / 100, 12.0 + i / 200, 1.0) for i in range(101)]
    rows += [(200, 9.0, 12.5, 0.0), (201, 2.0, None, 1.0), (202, None, 12.0, 1.0), (203, 2.0, 12.0, None), (204, 2.0, 12.0, 2.0)]
    heights = spark.createDataFrame(rows, CHILDREN)
    children = growth_charts.charted(heights)
    status = {r.subject_id: r.status for r in growth_charts.screen(children, growth_charts.growth_chart(children)).collect()}
    assert {i for i, s in status.items() if s == "short"} == {0, 1, 2}
    assert {i for i, s in status.items() if s == "tall"} == {98, 99, 100}
    assert status[200] == "normal" and len(status) == 102
    reasons = growth_charts.with_reason(heights).groupBy("left_out").count().collect()
    assert {r.left_out: r["count"] for r in reasons} == {None: 102, "sex": 2, "height": 1, "age": 1}


def test_school_gaps_equal_direct_regressions(spark, odd, sf001):
    for base in (odd, sf001):
        found = school_support.school_support_ranking(spark, base).toPandas().set_index("idschool")
        tables = {n: oracle.duck(base, f"SELECT DISTINCT * FROM {n}") for n in ("students", "schools")}
        latest = tables["students"].sort_values("submitted_at").drop_duplicates("idstud", keep="last")
        latest["difficulty"] = latest[school_support.DIFFICULTY_ITEMS].astype(float).mean(axis=1)
        rows = latest.merge(tables["schools"][["idschool", "country_code"]].drop_duplicates(), on="idschool")
        rows = rows.dropna(subset=["difficulty", *school_support.BACKGROUND])
        for _, part in rows.groupby("country_code"):
            design = np.column_stack([np.ones(len(part)), part[school_support.BACKGROUND].to_numpy(float)])
            fitted = design @ np.linalg.lstsq(design, part["difficulty"].to_numpy(), rcond=None)[0]
            gaps = (part["difficulty"] - fitted).groupby(part["idschool"].astype("int64"))
            got = found.loc[gaps.mean().index]
            np.testing.assert_allclose(got["gap"], gaps.mean(), atol=1e-9)
            np.testing.assert_allclose(got["std_error"], gaps.std() / np.sqrt(gaps.size()), atol=1e-9)
            assert (got["students"] == gaps.size()).all()
            ranks = [1 + int((gaps.mean() > g + 1e-9).sum()) for g in gaps.mean()]
            assert got["rank"].tolist() == ranks
        assert len(found) == rows["idschool"].nunique()


def test_constant_and_dependent_background(spark):
    schema = "country_code string, idschool long, difficulty double, ASDAGE double, SEX_female double, IS34_lang double, prnt_ed_M double"
    rows = [("A", i % 3, 1.0 + i % 4, 10.0 + i, 1.0, 2.0 * i, 3.0) for i in range(12)] + [("B", 9, 2.0, 10.0, 0.0, 1.0, 1.0)]
    got = {r.idschool: r for r in school_support.rank_schools(spark.createDataFrame(rows, schema)).collect()}
    age, hard = np.arange(12.0), 1.0 + np.arange(12) % 4
    line = np.polyval(np.polyfit(age, hard, 1), age)
    assert got[1].expected == pytest.approx(line[1::3].mean(), abs=1e-9)
    assert (got[9].gap, got[9].std_error, got[9].rank) == (0.0, None, 1)


def test_warning_model_is_optimal(spark, sf001):
    table = recession_warning.load_warning_table(spark, sf001)
    model, scaled = recession_warning.fit_warning(table)
    rows = table.toPandas()
    train = rows[(rows["Year"] <= 2014) & rows["recession"].notna()]
    x = train[recession_warning.FEATURES].to_numpy()
    low, middle, high = np.percentile(x, [25, 50, 75], axis=0)
    size = np.where(high > low, high - low, 1.0)
    x, y = (x - middle) / size, train["recession"].to_numpy(float)
    weight = len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
    design = np.column_stack([np.ones(len(x)), x])
    best, keep = np.zeros(design.shape[1]), np.r_[0.0, np.ones(x.shape[1])]
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ best))
        curve = (design * (weight * chance * (1 - chance))[:, None]).T @ design + np.diag(keep)
        best -= np.linalg.solve(curve, design.T @ (weight * (chance - y)) + keep * best)
    risks = recession_warning.score_risks(table, model, scaled).toPandas()
    later = rows[rows["Year"] > 2014]
    wanted = 1 / (1 + np.exp(-np.column_stack([np.ones(len(later)), (later[recession_warning.FEATURES].to_numpy() - middle) / size]) @ best))
    both = risks.merge(later[["area_code", "Year"]].assign(wanted=wanted), on=["area_code", "Year"])
    assert len(both) == len(risks) == len(later)
    np.testing.assert_allclose(both["risk"], both["wanted"], atol=1e-6)
    assert risks["recession"].isna().any()


def test_no_warning_without_both_outcomes(spark):
    schema = "area_code string, Year int, recession int, " + ", ".join(f"{f} double" for f in recession_warning.FEATURES)
    table = spark.createDataFrame([("A", y, 0, *[1.0] * len(recession_warning.FEATURES)) for y in (2013, 2014, 2015)], schema)
    assert recession_warning.score_risks(table, *recession_warning.fit_warning(table)).count() == 0
