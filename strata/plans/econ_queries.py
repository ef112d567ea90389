"""Reports and feature views over the regional economic accounts.

Each public function takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected. They all start from the latest-vintage
clean series (``strata.sources.econ``) and its per-area window features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import direction, ratio, relative_gap, signed_label, threshold_flag
from strata.operators.metrics import regression_metrics
from strata.operators.scaling import robust_scale_by_group
from strata.operators.timeseries import (
    backward_log_growth,
    carried_growth,
    expanding_folds,
    forward_log_growth,
    lags,
    rolling_stats,
    series_window,
)
from strata.plans.econ_features import (
    GROWTH_MEASURES,
    KEYS,
    ORDER,
    ROLLING_MEASURES,
    feature_names,
    feature_table,
    measures_needed,
)
from strata.sources import econ
from strata.sources.tables import read_table

CUTOFF_YEAR = 2014


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "econ_series")


def _long(df: DataFrame, id_cols: list[str], name_col: str, value_specs: dict[str, list[str]]) -> DataFrame:
    """Unpivot several value columns per name at once (one struct per name)."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[F.col(src).alias(dst) for dst, src in cols.items()])
        for name, cols in value_specs.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def econ_series_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean annual series: latest vintage per area-year, every measure parsed to double."""
    return econ.clean_series(_raw(spark, base_dir))


def measure_parse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unparsable published cells per measure and token."""
    return econ.measure_parse_report(_raw(spark, base_dir))


def econ_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """GDP revisions between the first and latest release of each area-year."""
    return econ.revision_report(_raw(spark, base_dir))


def year_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years missing inside each area's series."""
    return econ.year_gaps(_raw(spark, base_dir))


def yoy_growth_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year growth of six measures, last known value carried over gaps, long form."""
    series = econ.load_clean_series(spark, base_dir, GROWTH_MEASURES)
    grown = carried_growth(series, GROWTH_MEASURES, ORDER, KEYS)
    return _long(grown, ["area_code", "Year"], "measure", {m: {"growth": f"{m}_growth"} for m in GROWTH_MEASURES})


def next_year_log_gdp_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast target: ln GDP of the next present year minus ln GDP of this year."""
    series = econ.load_clean_series(spark, base_dir, ["gdp"])
    return series.select("area_code", "Year", forward_log_growth(F.col("gdp"), ORDER, KEYS).alias("target"))


def _gdp_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    series = econ.load_clean_series(spark, base_dir, ["gdp"])
    return carried_growth(series, ["gdp"], ORDER, KEYS).select("area_code", "Year", "gdp_growth")


def recession_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """GDP growth, recession flag (growth < 0) and the previous year's flag per area-year."""
    g = _gdp_growth(spark, base_dir)
    flagged = g.withColumn("is_recession", threshold_flag(F.col("gdp_growth")))
    w = series_window(KEYS, ORDER)
    return flagged.withColumn("is_recession_lag1", F.lag("is_recession", 1, 0).over(w))


def recession_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive rows with negative GDP growth, per area.

    Gaps-and-islands: a running count of non-negative rows gives every run of negative
    rows a shared id, then one grouped aggregate measures each run. A missing year does
    not break a run; a null or non-negative growth does.
    """
    g = _gdp_growth(spark, base_dir)
    w = series_window(KEYS, ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    negative = F.coalesce(F.col("gdp_growth") < 0, F.lit(False))
    runs = g.withColumn("_neg", negative).withColumn(
        "_run", F.sum(F.when(F.col("_neg"), 0).otherwise(1)).over(w)
    )
    return (
        runs.where("_neg")
        .groupBy("area_code", "_run")
        .agg(
            F.min("Year").alias("start_year"),
            F.max("Year").alias("end_year"),
            F.count(F.lit(1)).cast("int").alias("years"),
            F.min("gdp_growth").alias("worst_growth"),
            (F.product(F.lit(1.0) + F.col("gdp_growth")) - F.lit(1.0)).alias("total_change"),
        )
        .drop("_run")
    )


def fastest_growing_areas(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the highest GDP growth in every year.

    ``row_number() <= k`` over a per-year window is planned as a window group limit:
    each task keeps only its local top ``k`` per year before the shuffle, so the
    shuffle stays small however many areas a year has.
    """
    g = _gdp_growth(spark, base_dir).where(F.col("gdp_growth").isNotNull())
    w = Window.partitionBy("Year").orderBy(F.col("gdp_growth").desc(), F.col("area_code").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("Year", "rank", "area_code", "gdp_growth")


def income_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Savings rates and income composition ratios per area-year, unrounded."""
    cols = ["saving_rate_pct", "wages_and_salaries", "personal_consumption", "personal_income",
            "transfer_receipts", "gdp", "personal_current_taxes"]
    s = econ.load_clean_series(spark, base_dir, cols)
    return s.select(
        "area_code",
        "Year",
        (F.col("saving_rate_pct") / F.lit(100.0)).alias("savings_rate"),
        relative_gap(F.col("wages_and_salaries"), F.col("personal_consumption")).alias("wage_savings_rate"),
        ratio(F.col("wages_and_salaries"), F.col("personal_income")).alias("wage_ratio"),
        ratio(F.col("transfer_receipts"), F.col("personal_income")).alias("transfer_dependency"),
        ratio(F.col("personal_consumption"), F.col("gdp")).alias("pce_share"),
        ratio(F.col("personal_current_taxes"), F.col("personal_income")).alias("tax_ratio"),
    )


_LAG_GROWTHS = ["wages_and_salaries", "disposable_personal_income", "personal_consumption",
                "compensation_of_employees", "personal_income"]


def growth_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One- and two-row lags of five growths, the savings rate and transfer dependency."""
    s = econ.load_clean_series(spark, base_dir,
                               _LAG_GROWTHS + ["saving_rate_pct", "transfer_receipts"])
    df = carried_growth(s, _LAG_GROWTHS, ORDER, KEYS).withColumns({
        "savings_rate": F.col("saving_rate_pct") / F.lit(100.0),
        "transfer_dependency": ratio(F.col("transfer_receipts"), F.col("personal_income")),
    })
    features = [f"{m}_growth" for m in _LAG_GROWTHS] + ["savings_rate", "transfer_dependency"]
    df = lags(df, features, ORDER, KEYS)
    return _long(df, ["area_code", "Year"], "feature",
                 {f: {"value": f, "lag1": f"{f}_lag1", "lag2": f"{f}_lag2"} for f in features})


def _rolling(spark: SparkSession, base_dir: str, include_current: bool) -> DataFrame:
    s = econ.load_clean_series(spark, base_dir, ROLLING_MEASURES)
    df = carried_growth(s, ROLLING_MEASURES, ORDER, KEYS)
    gcols = [f"{m}_growth" for m in ROLLING_MEASURES]
    df = rolling_stats(df, gcols, ORDER, KEYS, include_current=include_current)
    return _long(df, ["area_code", "Year"], "measure", {
        m: {"growth": f"{m}_growth", "rmean3": f"{m}_growth_rmean3", "rstd3": f"{m}_growth_rstd3",
            "trend_dev": f"{m}_growth_trend_dev"}
        for m in ROLLING_MEASURES
    })


def rolling_growth_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-row rolling mean, deviation and trend deviation of growth, current year included."""
    return _rolling(spark, base_dir, include_current=True)


def lagged_rolling_growth_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling statistics of the three previous rows' growth; the current row is excluded."""
    return _rolling(spark, base_dir, include_current=False)


def forest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32-feature GDP forest table."""
    return feature_table(econ.load_clean_series(spark, base_dir, measures_needed("forest")), "forest")


def lasso_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 45-feature Lasso table."""
    return feature_table(econ.load_clean_series(spark, base_dir, measures_needed("lasso")), "lasso")


def consumption_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 31-feature rounded consumption table."""
    return feature_table(econ.load_clean_series(spark, base_dir), "consumption")


def expanding_time_folds(spark: SparkSession, base_dir: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds over each area's training years of the Lasso table."""
    train = lasso_features(spark, base_dir).where(F.col("Year") <= CUTOFF_YEAR).select("area_code", "Year")
    folds = expanding_folds(train, ORDER, KEYS, n_splits)
    return folds.select("area_code", F.col("fold").cast("int").alias("fold"), "Year", "role")


def robust_feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest features scaled by each area's training median and IQR, long form."""
    names = feature_names("forest")
    table = forest_features(spark, base_dir)
    scaled = robust_scale_by_group(table, names, F.col("Year") <= CUTOFF_YEAR, KEYS)
    return _long(scaled, ["area_code", "Year"], "feature", {f: {"scaled": f} for f in names})


def approx_robust_feature_scaling(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Pooled approximate quartiles of every forest feature over all areas' train rows.

    ``percentile_approx`` merges fixed-size sketches per task, so the cost does not
    depend on the number of rows; its rank error is at most ``n / accuracy``.
    """
    names = feature_names("forest")
    train = forest_features(spark, base_dir).where(F.col("Year") <= CUTOFF_YEAR)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = train.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, accuracy).alias(f) for f in names])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f)[0].alias("q25"), F.col(f)[1].alias("q50"),
                 F.col(f)[2].alias("q75"))
        for f in names
    ])))
    iqr = F.col("q75") - F.col("q25")
    return long.withColumn("iqr", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))


def _naive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    s = econ.load_clean_series(spark, base_dir, ["gdp"])
    df = s.select(
        "area_code", "Year",
        forward_log_growth(F.col("gdp"), ORDER, KEYS).alias("actual"),
        backward_log_growth(F.col("gdp"), ORDER, KEYS).alias("predicted"),
    )
    return df.where((F.col("Year") > CUTOFF_YEAR) & F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def naive_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persistence forecast (next growth = this year's growth) scored per area on test years."""
    return regression_metrics(_naive_forecast(spark, base_dir), ["area_code"], "actual", "predicted")


def naive_forecast_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals of the persistence forecast, with direction and a signed text label."""
    df = _naive_forecast(spark, base_dir).withColumn("residual", F.col("actual") - F.col("predicted"))
    return df.withColumns({"direction": direction(F.col("residual")), "label": signed_label(F.col("residual"))})

