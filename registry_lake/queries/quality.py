"""Quality reports over all six stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.ids import id_status
from registry_lake.functions.periods import period_columns
from registry_lake.operators import quality
from registry_lake.queries.sql import month_sql, year_sql
from registry_lake.registries import REGISTRIES, REGISTRY_NAMES
from registry_lake.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values of every column of every registry."""
    parts = []
    for name in REGISTRY_NAMES:
        prof = quality.column_profile(read_table(spark, tables_dir, name))
        parts.append(prof.select(F.lit(name).alias("source"), "column_name", "rows", "nulls", "blanks", "distinct_values"))
    return _union(parts)


def _column_null_profile_sql() -> str:
    parts = []
    for name in REGISTRY_NAMES:
        for c in REGISTRIES[name].columns:
            parts.append(
                f"""SELECT '{name}' AS source, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({c}) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\x0b\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {name}"""
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _column_null_profile_sql()


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each registry (NULL equal to NULL)."""
    return _union([
        quality.duplicate_profile(read_table(spark, tables_dir, n)).select(
            F.lit(n).alias("source"), "rows", "distinct_rows", "duplicate_rows", "max_copies"
        )
        for n in REGISTRY_NAMES
    ])


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows, CAST(max(c) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS c FROM {n} GROUP BY {', '.join(REGISTRIES[n].columns)})"""
    for n in REGISTRY_NAMES
)


def _period_status(name: str) -> F.Column:
    reg = REGISTRIES[name]
    value = F.col(reg.period_column)
    y, m = period_columns(value, reg.period_kind)
    key = y * 100 + m
    first, last = reg.span
    return (
        F.when(value.isNull() | (F.trim(value) == ""), "missing")
        .when(y.isNull(), "unreadable")
        .when(m.isNull(), "no_month")
        .when(~m.between(1, 12), "bad_month")
        .when(key < first, "before_span")
        .when(key > last, "after_span")
        .otherwise("ok")
    )


def period_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's period as missing, unreadable, no_month, bad_month,
    before_span, after_span or ok, counted per registry."""
    return _union([
        read_table(spark, tables_dir, n)
        .select(_period_status(n).alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("source"), "status", "rows")
        for n in REGISTRY_NAMES
    ])


def _period_quality_sql() -> str:
    parts = []
    for n in REGISTRY_NAMES:
        reg = REGISTRIES[n]
        c = reg.period_column
        y, m = year_sql(n), month_sql(n)
        first, last = reg.span
        parts.append(
            f"""SELECT '{n}' AS source, CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'missing'
       WHEN ({y}) IS NULL THEN 'unreadable' WHEN ({m}) IS NULL THEN 'no_month'
       WHEN ({m}) NOT BETWEEN 1 AND 12 THEN 'bad_month'
       WHEN ({y}) * 100 + ({m}) < {first} THEN 'before_span'
       WHEN ({y}) * 100 + ({m}) > {last} THEN 'after_span' ELSE 'ok' END AS status,
       CAST(count(*) AS BIGINT) AS rows FROM {n} GROUP BY ALL"""
        )
    return "\nUNION ALL\n".join(parts)


PERIOD_QUALITY_SQL = _period_quality_sql()


def person_id_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids as missing, unknown, non_digit, zero_padded or ordinary."""
    parts = []
    for n in REGISTRY_NAMES:
        idc = F.col(REGISTRIES[n].id_column)
        parts.append(
            read_table(spark, tables_dir, n)
            .select(idc.alias("id"), id_status(idc).alias("status"))
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
            .select(F.lit(n).alias("source"), "status", "rows", "distinct_ids")
        )
    return _union(parts)


PERSON_ID_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'missing' WHEN {c} = '1' THEN 'unknown'
       WHEN regexp_matches({c}, '[^0-9]') THEN 'non_digit' WHEN starts_with({c}, '0') THEN 'zero_padded' ELSE 'ordinary' END AS status,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_ids FROM {n} GROUP BY ALL"""
    for n, c in ((n, REGISTRIES[n].id_column) for n in REGISTRY_NAMES)
)
