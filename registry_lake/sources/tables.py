"""Readers for Parquet tables of the lake.

Every reader takes a folder (or explicit paths) as an argument.  A table
``name`` lives at ``<folder>/<name>.parquet``; a directory of part files and a
single file are read the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table by name (scan; filters and projections push down)."""
    return spark.read.parquet(table_path(folder, name))


def select_periods(df: DataFrame, years: dict[int, bool] | Iterable[int], year_column: str = "anio") -> DataFrame:
    """Rows of the enabled years only; on a table partitioned by year the
    filter prunes whole partition directories."""
    if isinstance(years, dict):
        enabled = [y for y, on in years.items() if on]
    else:
        enabled = list(years)
    return df.where(F.col(year_column).isin(enabled))
