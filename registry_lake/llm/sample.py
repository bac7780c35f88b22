"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """All of ``df``, or about ``rows`` rows of it, chosen by a hash of ``key`` and so the same in every run."""
    n = df.count()
    if n <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_PARTS)) < int(_PARTS * rows / n))
