"""SQL fragments that state the lake's parsing rules for reference queries.

The reference SQL beside each query is written for DuckDB over the Parquet
tables registered under their names; these helpers spell out the period,
id and code rules once.
"""

from __future__ import annotations

from registry_lake.registries import REGISTRIES

COMPACT_YEAR_SQL = "CASE WHEN regexp_full_match(substr({c}, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substr({c}, 1, 4) AS INTEGER) END"
COMPACT_MONTH_SQL = "CASE WHEN regexp_full_match(substr({c}, 5, 2), '[+-]?[0-9]+') THEN TRY_CAST(substr({c}, 5, 2) AS INTEGER) END"
DATE_VALUE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?', 's') THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"
NORMALIZED_CODE_SQL = "regexp_replace(upper({c}), '[.\\s\\x0b\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]', '', 'g')"


# Upper case without outer white space; NULL if nothing is left.
LABEL_SQL = "nullif(regexp_replace(upper({c}), '^[\\s\\x0b\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}]+|[\\s\\x0b\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}]+$', '', 'g'), '')"


def compact_year_sql(c: str) -> str:
    return COMPACT_YEAR_SQL.format(c=c)


def compact_month_sql(c: str) -> str:
    return COMPACT_MONTH_SQL.format(c=c)


def date_value_sql(c: str) -> str:
    return DATE_VALUE_SQL.format(c=c)


def date_year_sql(c: str) -> str:
    return f"CAST(year({date_value_sql(c)}) AS INTEGER)"


def date_month_sql(c: str) -> str:
    return f"CAST(month({date_value_sql(c)}) AS INTEGER)"


def year_sql(registry: str) -> str:
    reg = REGISTRIES[registry]
    if reg.period_kind == "compact":
        return compact_year_sql(reg.period_column)
    return date_year_sql(reg.period_column)


def month_sql(registry: str) -> str:
    reg = REGISTRIES[registry]
    if reg.period_kind == "compact":
        return compact_month_sql(reg.period_column)
    return date_month_sql(reg.period_column)


def month_key_sql(registry: str) -> str:
    y, m = year_sql(registry), month_sql(registry)
    return f"CASE WHEN ({y}) IS NOT NULL AND ({m}) BETWEEN 1 AND 12 THEN ({y}) * 100 + ({m}) END"


def id_sql(registry: str) -> str:
    return REGISTRIES[registry].id_column


def valid_id_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '1')"


def normalized_code_sql(c: str) -> str:
    return NORMALIZED_CODE_SQL.format(c=c)


def label_sql(c: str) -> str:
    return LABEL_SQL.format(c=c)
