"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["econ_series", "students", "teachers", "schools", "heights", "orders", "customer", "events"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual[sorted(actual.columns)].sort_values(keys).reset_index(drop=True)
    e = expected[sorted(actual.columns)].sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_numeric_dtype(av) and pd.api.types.is_numeric_dtype(ev) and not pd.api.types.is_bool_dtype(av):
            x = av.astype("float64").to_numpy()
            y = ev.astype("float64").to_numpy()
            same_null = np.isnan(x) == np.isnan(y)
            assert same_null.all(), f"null mismatch in {c}: {a[~same_null].head()} vs {e[~same_null].head()}"
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"value mismatch in {c}:\n{a[~ok].head()}\n{e[~ok].head()}"
        else:
            xa = [_plain(v) for v in av.astype(object).where(av.notna(), None).tolist()]
            ye = [_plain(v) for v in ev.astype(object).where(ev.notna(), None).tolist()]
            bad = [i for i, (p, q) in enumerate(zip(xa, ye)) if str(p) != str(q)]
            assert not bad, f"mismatch in {c} at rows {bad[:5]}: {[xa[i] for i in bad[:5]]} vs {[ye[i] for i in bad[:5]]}"


def _plain(value):
    """Dates and timestamps as one comparable text form (engines return different types)."""
    if isinstance(value, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(value).isoformat()
    return value


def check(spark_df, base_dir: str, sql: str, keys: list[str], **tol) -> None:
    actual = spark_df.toPandas()
    expected = duck(base_dir, sql)
    assert_frames_match(actual, expected, keys, **tol)
