"""Questionnaire reports against independent DuckDB SQL, on normal and dirty tables."""

from __future__ import annotations

import pytest

from strata.plans import survey_queries as q
from strata.plans import survey_sql as sql
from tests.oracle import check

CASES = [
    (q.common_school_keys, sql.COMMON_SCHOOL_KEYS_SQL, ["idschool"]),
    (q.school_teacher_means, sql.SCHOOL_TEACHER_MEANS_SQL, ["idschool"]),
    (q.student_school_enrichment, sql.STUDENT_SCHOOL_ENRICHMENT_SQL, ["idstud"]),
    (q.complete_school_records, sql.COMPLETE_SCHOOL_RECORDS_SQL, ["idschool"]),
    (q.plan_capacity_class_weights, sql.PLAN_CAPACITY_CLASS_WEIGHTS_SQL, ["label"]),
    (q.difficulty_item_correlations, sql.DIFFICULTY_ITEM_CORRELATIONS_SQL, ["col_a", "col_b"]),
    (q.survey_correlation_matrix, sql.SURVEY_CORRELATION_MATRIX_SQL, ["country_code", "col_a", "col_b"]),
    (q.survey_column_summary, sql.SURVEY_COLUMN_SUMMARY_SQL, ["column"]),
    (q.survey_null_counts, sql.SURVEY_NULL_COUNTS_SQL, ["column"]),
    (q.survey_validation_report, sql.SURVEY_VALIDATION_REPORT_SQL, ["source", "issue"]),
]


@pytest.mark.parametrize("fn,ref,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, fn, ref, keys, folder):
    base = f"{data_root}/{folder}"
    tol = {"rtol": 1e-7, "atol": 1e-9} if "correlation" in fn.__name__ else {}
    check(fn(spark, base), base, ref, keys, **tol)


def test_split_is_reproducible_and_balanced(spark, data_root):
    base = f"{data_root}/sf0.1"
    a = q.student_train_test_split(spark, base, seed=7).toPandas().set_index("idstud")["split"]
    b = q.student_train_test_split(spark, base, seed=7).toPandas().set_index("idstud")["split"]
    c = q.student_train_test_split(spark, base, seed=8).toPandas().set_index("idstud")["split"]
    assert a.sort_index().equals(b.sort_index())
    assert (a.sort_index() != c.sort_index()).any()
    assert abs((a == "test").mean() - 0.25) < 0.01


def test_standardised_items_have_unit_spread(spark, sf001):
    pdf = q.item_standard_scaling(spark, sf001).toPandas()
    for c in pdf.columns.drop("idstud"):
        assert abs(pdf[c].mean()) < 1e-9
        assert abs(pdf[c].std(ddof=0) - 1) < 1e-9


def test_csv_roundtrip_preserves_values(spark, odd):
    from strata.sources.tables import read_table

    back = q.survey_csv_roundtrip(spark, odd).toPandas().sort_values("idschool").reset_index(drop=True)
    orig = read_table(spark, odd, "schools").toPandas().sort_values("idschool").reset_index(drop=True)
    assert len(back) == len(orig)
    for c in orig.columns:
        if c == "head_comment":
            a = back[c].fillna("").tolist()
            b = orig[c].fillna("").tolist()
        else:
            a = back[c].astype(object).where(back[c].notna(), None).tolist()
            b = orig[c].astype(object).where(orig[c].notna(), None).tolist()
        assert a == b, c


def test_text_export_keeps_every_character(spark, tmp_path):
    # made-up comments with the characters that delimited text finds hard
    comments = [" lead", "trail ", "\ttab\t", "line\nbreak\n", 'a "quote"', "back\\slash", "a,b", "   ", None]
    table = spark.createDataFrame(list(enumerate(comments)), "id int, comment string")
    q.write_delimited(table, str(tmp_path / "out"))
    back = q.read_delimited(spark, str(tmp_path / "out"), table.schema)
    assert [r.comment for r in back.orderBy("id").collect()] == comments
