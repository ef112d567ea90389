"""Ingest of the published regional economic accounts.

The raw table holds one row per (area_code, Year, vintage): each September release
republishes a window of years and may revise any earlier year. Measures arrive as
published text with thousands separators, padding and suppression codes such as
``(D)``. The clean series keeps, for every area-year, the row of its latest release
with every measure parsed to a double.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numeric import is_unparsable, parse_number, strip_outer
from strata.sources.delimited import layout_differences, read_delimited_table, read_mixed_layouts
from strata.sources.schemas import ECON_MEASURES, ECON_SERIES
from strata.sources.tables import read_table
from strata.sources.workbook import read_workbooks, sheet_cells

SERIES_KEY = ["area_code", "Year"]
ACCOUNTS_SHEET = "Merged Data"


def latest_vintage_rows(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One raw row per (area_code, Year): the one from the latest vintage.

    Written as one aggregate of ``max(struct(vintage, ...))`` rather than a window, so
    each task keeps only the best row per key seen so far (map-side partial
    aggregation) and the shuffle carries at most one row per key per task. Exact
    repeats share a vintage and are identical, so ties cannot pick different values.
    A null or suppressed cell in the latest vintage stays as published there.
    """
    measures = ECON_MEASURES if measures is None else measures
    name = ["area_name"] if "area_name" in raw.columns else []
    payload = name + [m for m in measures if m in raw.columns]
    best = raw.groupBy(*SERIES_KEY).agg(F.max(F.struct("vintage", *payload)).alias("_r"))
    return best.select("area_code", *[f"_r.{c}" for c in name], "Year", "_r.vintage",
                       *[f"_r.{c}" for c in payload if c != "area_name"])


def parse_measures(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Replace each published text measure by its parsed double (see ``parse_number``)."""
    measures = ECON_MEASURES if measures is None else measures
    present = [m for m in measures if m in df.columns]
    return df.withColumns({m: parse_number(F.col(m)) for m in present})


def clean_series(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Latest-vintage, parsed annual series keyed by (area_code, Year)."""
    measures = ECON_MEASURES if measures is None else measures
    return parse_measures(latest_vintage_rows(raw, measures), measures)


def load_clean_series(spark: SparkSession, base_dir: str, measures: list[str] | None = None,
                      with_name: bool = False) -> DataFrame:
    """Read ``econ_series`` under ``base_dir`` and return the clean series.

    Only the requested measures (and the area name when asked for) are read: the
    latest-vintage aggregate packs its payload into a struct, which Catalyst cannot
    prune afterwards, so the selection happens here, before the scan.
    """
    measures = ECON_MEASURES if measures is None else measures
    name = ["area_name"] if with_name else []
    raw = read_table(spark, base_dir, "econ_series").select("area_code", *name, "Year", "vintage", *measures)
    return clean_series(raw, measures)


def unparsable_cells(raw: DataFrame, measures: list[str] | None = None,
                     keys: Sequence[str] = ("area_code", "Year", "vintage")) -> DataFrame:
    """Quarantine rows: one per published cell that is not null and does not parse.

    Columns: ``keys``, column, raw. The filter runs right after the
    unpivot, so only failing cells leave the scan stage.
    """
    measures = ECON_MEASURES if measures is None else measures
    cells = F.inline(
        F.array(*[F.struct(F.lit(m).alias("column"), F.col(m).alias("raw")) for m in measures])
    )
    return (
        raw.select(*keys, cells)
        .where(is_unparsable(F.col("raw")))
    )


def measure_parse_report(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Failing cells per (measure, token), with the number of distinct areas affected.

    Every raw row counts, repeats included. The token is the cell text with outer
    white space removed, so a blank cell reports the empty string.
    """
    bad = unparsable_cells(raw.select("area_code", "Year", "vintage", *(measures or ECON_MEASURES)), measures)
    return (
        bad.select(F.col("column").alias("measure"), strip_outer(F.col("raw")).alias("token"), "area_code")
        .groupBy("measure", "token")
        .agg(F.count(F.lit(1)).alias("cells"), F.countDistinct("area_code").alias("areas"))
    )


def revision_report(raw: DataFrame) -> DataFrame:
    """How much later releases revised each area-year's GDP.

    One row per (area_code, Year) published in at least two vintages: the count of
    distinct vintages, GDP in the earliest and latest vintage and ``latest / first - 1``.
    """
    gdp = raw.select("area_code", "Year", "vintage", parse_number(F.col("gdp")).alias("gdp"))
    per_key = gdp.groupBy(*SERIES_KEY).agg(
        F.countDistinct("vintage").alias("vintages"),
        F.min(F.struct("vintage", "gdp")).alias("_first"),
        F.max(F.struct("vintage", "gdp")).alias("_last"),
    )
    return per_key.where(F.col("vintages") >= 2).select(
        *SERIES_KEY,
        "vintages",
        F.col("_first.gdp").alias("first_gdp"),
        F.col("_last.gdp").alias("latest_gdp"),
        (F.try_divide(F.col("_last.gdp"), F.col("_first.gdp")) - F.lit(1.0)).alias("revision"),
    )


def year_gaps(raw: DataFrame) -> DataFrame:
    """Years missing inside each area's series.

    Lags and rolling frames count rows, not years, so a gap silently stretches them;
    this report shows where that happens.
    """
    years = raw.select("area_code", "Year").distinct()
    return years.groupBy("area_code").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
    ).withColumn(
        "missing", (F.col("last_year") - F.col("first_year") + F.lit(1)).cast("long") - F.col("years")
    )


def ingest(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: clean series and quarantine written under ``output_dir``.

    Writes ``series`` (Parquet, keyed by area_code and Year, overwritten as a whole so a
    rerun on the same input leaves the same table) and ``quarantine`` (one row per
    unparsable cell with area, year, vintage, column and raw text).
    """
    raw = read_table(spark, input_dir, "econ_series")
    series_path = os.path.join(output_dir, "series")
    quarantine_path = os.path.join(output_dir, "quarantine")
    clean_series(raw).repartition("area_code").write.mode("overwrite").parquet(series_path)
    unparsable_cells(raw).distinct().write.mode("overwrite").parquet(quarantine_path)
    return {"series": series_path, "quarantine": quarantine_path}


def load_delimited_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Published accounts from delimited text whose header names personal consumption twice.

    The second column of that name becomes ``personal_consumption_repeat``. Measures stay text.
    """
    renamed = {"personal_consumption_repeat": "personal_consumption.1"}
    schema = T.StructType([T.StructField(renamed.get(f.name, f.name), f.dataType) for f in ECON_SERIES.fields])
    return read_delimited_table(spark, path, schema).toDF(*ECON_SERIES.fieldNames())


def load_mixed_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Published accounts from delimited files whose columns change from release to release. Measures stay text."""
    return read_mixed_layouts(spark, path, ECON_SERIES)


def ingest_delimited(spark: SparkSession, path: str, output_dir: str) -> dict[str, str]:
    """Batch job: accounts of all delimited files at ``path``, and each file's missing and unknown columns."""
    paths = {k: os.path.join(output_dir, k) for k in ("accounts", "layouts")}
    load_mixed_accounts(spark, path).write.mode("overwrite").parquet(paths["accounts"])
    layout_differences(spark, path, ECON_SERIES).write.mode("overwrite").parquet(paths["layouts"])
    return paths


def workbook_cells(workbooks: DataFrame) -> DataFrame:
    """Accounts of every release as published cell texts, with workbook and sheet row."""
    cells = sheet_cells(workbooks, ACCOUNTS_SHEET, ECON_SERIES.fieldNames())
    return cells.withColumns({"Year": F.col("Year").cast("int"), "vintage": F.col("vintage").cast("timestamp_ntz")})


def workbook_accounts(workbooks: DataFrame) -> DataFrame:
    """Accounts of every release from workbooks (``path``, ``content``), measures as doubles."""
    return parse_measures(workbook_cells(workbooks).select(*ECON_SERIES.fieldNames()))


def ingest_workbooks(spark: SparkSession, path_glob: str, output_dir: str) -> dict[str, str]:
    """Batch job: accounts and quarantine of all workbooks matching ``path_glob``.

    The quarantine has one row per measure cell that is neither blank nor a number: workbook,
    sheet row, column and raw text.
    """
    paths = {k: os.path.join(output_dir, k) for k in ("accounts", "quarantine")}
    workbooks = read_workbooks(spark, path_glob)
    workbook_accounts(workbooks).write.mode("overwrite").parquet(paths["accounts"])
    bad = unparsable_cells(workbook_cells(workbooks), keys=["source_file", "sheet_row"])
    bad.where(strip_outer(F.col("raw")) != "").write.mode("overwrite").parquet(paths["quarantine"])
    return paths
