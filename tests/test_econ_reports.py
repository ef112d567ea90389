"""Regional-accounts reports against independent DuckDB SQL, on normal and dirty tables."""

from __future__ import annotations

import pytest

from strata.plans import econ_queries as q
from strata.plans import econ_sql as sql
from strata.plans import segment_growth
from tests.oracle import check

CASES = [
    (q.recession_flags, sql.RECESSION_FLAGS_SQL, ["area_code", "Year"]),
    (q.next_year_log_gdp_growth, sql.NEXT_YEAR_LOG_GDP_GROWTH_SQL, ["area_code", "Year"]),
    (q.yoy_growth_rates, sql.YOY_GROWTH_RATES_SQL, ["area_code", "Year", "measure"]),
    (q.rolling_growth_stats, sql.ROLLING_GROWTH_STATS_SQL, ["area_code", "Year", "measure"]),
    (q.lagged_rolling_growth_stats, sql.LAGGED_ROLLING_GROWTH_STATS_SQL, ["area_code", "Year", "measure"]),
    (q.income_ratios, sql.INCOME_RATIOS_SQL, ["area_code", "Year"]),
    (q.year_gap_report, sql.YEAR_GAP_REPORT_SQL, ["area_code"]),
    (q.econ_revision_report, sql.ECON_REVISION_REPORT_SQL, ["area_code", "Year"]),
    (q.naive_forecast_residuals, sql.NAIVE_FORECAST_RESIDUALS_SQL, ["area_code", "Year"]),
    (q.naive_forecast_metrics, sql.NAIVE_FORECAST_METRICS_SQL, ["area_code"]),
    (q.recession_episodes, sql.RECESSION_EPISODES_SQL, ["area_code", "start_year"]),
    (q.fastest_growing_areas, sql.FASTEST_GROWING_AREAS_SQL, ["Year", "rank"]),
    (q.measure_parse_report, sql.MEASURE_PARSE_REPORT_SQL, ["measure", "token"]),
    (segment_growth.segment_month_growth, sql.SEGMENT_MONTH_GROWTH_SQL, ["c_mktsegment", "t"]),
]


@pytest.mark.parametrize("fn,ref,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, fn, ref, keys, folder):
    base = f"{data_root}/{folder}"
    check(fn(spark, base), base, ref, keys)
