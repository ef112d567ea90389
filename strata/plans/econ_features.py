"""Model-ready feature tables built from the clean regional series.

Three presets share one code path and differ in the details listed in ``PRESETS``:

* ``forest``: 32 features for the GDP random forest; next-year log GDP growth target.
* ``lasso``: the forest features plus two more lagged growths and nine raw levels
  (45 features) for the Lasso model; same target.
* ``consumption``: 31 features rounded to 3 digits, rolling frames that include the
  current year, next-year consumption growth as target, and incomplete rows dropped.

Every feature is a window expression over ``Window.partitionBy("area_code")
.orderBy("Year")``; all of them reuse one sort of each area's series.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import ratio, relative_gap, round_half_even, threshold_flag
from strata.operators.timeseries import (
    carried_growth,
    forward_log_growth,
    lags,
    rolling_stats,
    series_window,
)
from strata.sources.schemas import ECON_MEASURES

KEYS = ["area_code"]
ORDER = "Year"
TARGET = "prediction_target"

# Measures whose year-over-year growth becomes a feature.
GROWTH_MEASURES = [
    "personal_income",
    "personal_consumption",
    "wages_and_salaries",
    "compensation_of_employees",
    "gdp",
    "disposable_personal_income",
]
# Growths that get rolling statistics.
ROLLING_MEASURES = ["wages_and_salaries", "personal_consumption", "gdp"]
# Raw levels that the Lasso preset keeps as features.
LEVELS = GROWTH_MEASURES + ["personal_saving", "transfer_receipts", "personal_current_taxes"]
RATIOS = ["savings_rate", "wage_ratio", "transfer_dependency", "pce_share", "tax_ratio"]


def growth_name(measure: str) -> str:
    return f"{measure}_growth"


@dataclass(frozen=True)
class Preset:
    name: str
    lagged: tuple[str, ...]
    rolling_includes_current: bool
    digits: int | None
    keep_levels: bool
    lagged_flag: bool
    target: str  # "log_gdp" or "consumption"


_FOREST_LAGGED = (
    growth_name("wages_and_salaries"),
    growth_name("disposable_personal_income"),
    growth_name("personal_consumption"),
    "savings_rate",
    "transfer_dependency",
)

PRESETS = {
    "forest": Preset("forest", _FOREST_LAGGED, False, None, False, True, "log_gdp"),
    "lasso": Preset(
        "lasso",
        _FOREST_LAGGED + (growth_name("compensation_of_employees"), growth_name("personal_income")),
        False, None, True, True, "log_gdp",
    ),
    "consumption": Preset("consumption", _FOREST_LAGGED, True, 3, False, False, "consumption"),
}


def feature_names(preset: str) -> list[str]:
    """Ordered feature columns of a preset (the target and keys excluded)."""
    p = PRESETS[preset]
    names = [growth_name(m) for m in GROWTH_MEASURES] + RATIOS
    for m in ROLLING_MEASURES:
        g = growth_name(m)
        names += [f"{g}_rmean3", f"{g}_rstd3", f"{g}_trend_dev"]
    names += [f"{c}_lag{k}" for c in p.lagged for k in (1, 2)]
    names.append("is_recession")
    if p.lagged_flag:
        names.append("is_recession_lag1")
    if p.keep_levels:
        names += LEVELS
    return names


def measures_needed(preset: str) -> list[str]:
    """Raw measures a preset reads (the consumption preset checks every remaining one)."""
    if PRESETS[preset].target == "consumption":
        return list(ECON_MEASURES)
    return LEVELS + ["saving_rate_pct"]


def ratio_columns(consumption_savings: bool) -> dict:
    """Savings and income composition ratios; zero or null divisors give null."""
    if consumption_savings:
        savings = relative_gap(F.col("wages_and_salaries"), F.col("personal_consumption"))
    else:
        savings = F.col("saving_rate_pct") / F.lit(100.0)
    return {
        "savings_rate": savings,
        "wage_ratio": ratio(F.col("wages_and_salaries"), F.col("personal_income")),
        "transfer_dependency": ratio(F.col("transfer_receipts"), F.col("personal_income")),
        "pce_share": ratio(F.col("personal_consumption"), F.col("gdp")),
        "tax_ratio": ratio(F.col("personal_current_taxes"), F.col("personal_income")),
    }


def raw_features(series: DataFrame, preset: str) -> DataFrame:
    """Every feature of the preset plus the target, before missing values are handled."""
    p = PRESETS[preset]
    w = series_window(KEYS, ORDER)
    df = carried_growth(series, GROWTH_MEASURES, ORDER, KEYS)
    ratios = ratio_columns(p.target == "consumption")
    if p.digits is not None:
        df = df.withColumns({growth_name(m): round_half_even(F.col(growth_name(m)), p.digits)
                             for m in GROWTH_MEASURES})
        ratios = {k: round_half_even(v, p.digits) for k, v in ratios.items()}
    df = df.withColumns(ratios)
    df = rolling_stats(df, [growth_name(m) for m in ROLLING_MEASURES], ORDER, KEYS,
                       include_current=p.rolling_includes_current, digits=p.digits)
    df = lags(df, list(p.lagged), ORDER, KEYS)
    df = df.withColumn("is_recession", threshold_flag(F.col(growth_name("gdp"))))
    if p.lagged_flag:
        df = df.withColumn("is_recession_lag1", F.lag("is_recession", 1, 0).over(w))
    if p.target == "log_gdp":
        df = df.withColumn(TARGET, forward_log_growth(F.col("gdp"), ORDER, KEYS))
    else:
        df = df.withColumn(TARGET, F.lead(growth_name("personal_consumption"), 1).over(w))
    return df


def feature_table(series: DataFrame, preset: str) -> DataFrame:
    """The model-ready table of a preset: area_code, Year, features and target.

    ``forest`` and ``lasso``: rows without a target are dropped and remaining missing
    features become 0. ``consumption``: any row with a missing value (features, target
    or the raw measures still present at that point) is dropped, then the target is
    recomputed over the remaining rows and the last row of each area, which now has
    none, is dropped as well.
    """
    p = PRESETS[preset]
    names = feature_names(preset)
    df = raw_features(series, preset)
    if p.keep_levels:
        missing = [c for c in LEVELS if c not in df.columns]
        if missing:
            raise KeyError(f"series lacks measures {missing}")
    if p.target == "log_gdp":
        out = df.where(F.col(TARGET).isNotNull()).select("area_code", "Year", *names, TARGET)
        return out.na.fill(0.0, subset=[n for n in names if n not in ("is_recession", "is_recession_lag1")])
    dropped_levels = set(LEVELS)
    remaining_raw = [m for m in ECON_MEASURES if m not in dropped_levels and m in df.columns]
    complete = df.select("area_code", "Year", *names, TARGET, *remaining_raw).na.drop(
        how="any", subset=names + [TARGET] + remaining_raw
    )
    w = series_window(KEYS, ORDER)
    recomputed = complete.withColumn(TARGET, F.lead(growth_name("personal_consumption"), 1).over(w))
    return recomputed.where(F.col(TARGET).isNotNull()).select("area_code", "Year", *names, TARGET)
