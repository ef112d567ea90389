"""Column-set helpers with the checks Spark leaves out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop ``cols``, raising on a name the table does not have.

    ``DataFrame.drop`` ignores unknown names, which would hide a misspelt column.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in table: {missing}")
    return df.drop(*cols)
