"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = (
    "encounters", "births", "deaths", "disease_cases", "covid_followups", "vaccine_doses",
    "raw_lines", "archives", "landed_files", "dx_groups", "comorbidity_codes", "repair_rules",
)


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sql_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 6):
    got = Counter(_norm(tuple(r), digits) for r in rows_of(df))
    want = Counter(_norm(tuple(r), digits) for r in sql_rows(sql, tables_dir))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
