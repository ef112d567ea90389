"""Explicit schemas of the raw tables.

Every job reads its input with one of these schemas instead of inferring types, so a
malformed file fails at read time rather than producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 published measure columns of the regional accounts, in published order.
ECON_MEASURES = [
    "personal_income",
    "compensation_of_employees",
    "wages_and_salaries",
    "wage_supplements",
    "proprietors_income",
    "rental_income",
    "personal_interest_income",
    "personal_dividend_income",
    "transfer_receipts",
    "social_benefits",
    "social_security",
    "medicare",
    "medicaid",
    "unemployment_insurance",
    "personal_current_taxes",
    "disposable_personal_income",
    "personal_consumption",
    "durable_goods",
    "nondurable_goods",
    "services",
    "personal_saving",
    "saving_rate_pct",
    "gdp",
    "personal_consumption_repeat",
    "private_investment",
    "fixed_investment",
    "government_spending",
]

ECON_SERIES = T.StructType(
    [
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("vintage", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.StringType()) for m in ECON_MEASURES]
)

# The 15 difficulty items of the student questionnaire.
DIFFICULTY_ITEMS = [
    "IS14A", "IS14C", "IS14K", "IS17A", "IS17C", "IS17E",
    "IS25A", "IS25B", "IS25C", "IS25D", "IS25E", "IS25F", "IS25G", "IS25H", "IS25J",
]

# Background answers coded as small whole numbers, stored as doubles.
BACKGROUND_ANSWERS = [
    "SEX_female", "IS34_lang", "prnt_ed_M", "IS17G_miss_meals",
    "IS01_prop_sch_time", "IS09_comm_modes", "IS21_teach_sup", "IS18E_adult_help",
]

STUDENTS = T.StructType(
    [
        T.StructField("idstud", T.LongType()),
        T.StructField("idschool", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("TOTWGTS", T.DoubleType()),
        T.StructField("ASDAGE", T.DoubleType()),
        T.StructField("IS18C_plan_capacity", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in BACKGROUND_ANSWERS]
    + [T.StructField(c, T.IntegerType()) for c in DIFFICULTY_ITEMS]
)

TEACHERS = T.StructType(
    [
        T.StructField("idteach", T.LongType()),
        T.StructField("idschool", T.LongType()),
        T.StructField("IT05F_indiv", T.DoubleType()),
        T.StructField("IT06D_indep", T.DoubleType()),
    ]
)

# The six coded answers of the school-head questionnaire.
SCHOOL_CODES = [
    "IP13D_prnt_sup", "IP21_remote_prep", "IP34_locale_size",
    "IP34A_public", "IP1G35C_prop_disadvan", "IP03_tech",
]

SCHOOLS = T.StructType(
    [
        T.StructField("idschool", T.LongType()),
        T.StructField("country_code", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in SCHOOL_CODES]
    + [T.StructField("head_comment", T.StringType())]
)

HEIGHTS = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("measured_at", T.TimestampNTZType()),
        T.StructField("Height_feet", T.DoubleType()),
        T.StructField("Age_months", T.DoubleType()),
        T.StructField("Biological_sex", T.StringType()),
        T.StructField("Height_birth_feet", T.DoubleType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampNTZType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]
)

SCHEMAS = {
    "econ_series": ECON_SERIES,
    "students": STUDENTS,
    "teachers": TEACHERS,
    "schools": SCHOOLS,
    "heights": HEIGHTS,
    "orders": ORDERS,
    "customer": CUSTOMER,
}
