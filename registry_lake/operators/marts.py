"""Monthly dashboard summaries ("marts").

A mart counts records per month and per dimension values.  NULL dimension
values form their own group, months without rows are absent, and repeated
rows are each counted.  Person counts are exact distinct counts of the stored
id (NULL not counted).

Several marts over one input come from one scan: long-form marts stack the
variables with ``unpivot`` and aggregate once, and the encounter breakdowns
use grouping sets, so partial aggregation happens before the single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.periods import period_columns

PERSONS = "Número_de_Personas"
RECORDS = "Número_de_Atenciones"


def with_period(df: DataFrame, period_column: str, kind: str, year: str = "anio", month: str = "mes") -> DataFrame:
    """Adds integer ``anio`` and ``mes`` from a compact or date period column."""
    y, m = period_columns(F.col(period_column), kind)
    return df.withColumns({year: y.cast("int"), month: m.cast("int")})


def monthly_count(df: DataFrame, period_column: str, kind: str, dims: Sequence[str] = (), total: str = "total") -> DataFrame:
    """``(anio, mes, *dims, total)``: rows per month and dimension values."""
    return (
        with_period(df.select(period_column, *dims), period_column, kind)
        .groupBy("anio", "mes", *dims)
        .agg(F.count(F.lit(1)).alias(total))
    )


def monthly_mart(
    df: DataFrame,
    period_column: str,
    kind: str,
    dims: Sequence[str],
    person: str | None = None,
    persons_name: str = PERSONS,
    records_name: str = RECORDS,
) -> DataFrame:
    """``(anio, mes, *dims, [persons], records)`` per month and dimension values.

    With ``person`` given, adds the exact number of distinct non-NULL ids.
    """
    cols = [period_column, *dims] + ([person] if person else [])
    base = with_period(df.select(*dict.fromkeys(cols)), period_column, kind)
    aggs: list[Column] = []
    if person:
        aggs.append(F.count_distinct(F.col(person)).alias(persons_name))
    aggs.append(F.count(F.lit(1)).alias(records_name))
    return base.groupBy("anio", "mes", *dims).agg(*aggs)


def variable_mart(
    df: DataFrame,
    period_column: str,
    kind: str,
    variables: Sequence[str],
    fixed: Sequence[str] = (),
    total: str = "total",
) -> DataFrame:
    """Long form of one mart per variable: ``(variable, anio, mes, *fixed, value, total)``.

    Every variable sees every row, so each variable's totals sum to the row
    count.  One scan and one aggregation serve all variables.
    """
    base = with_period(df.select(period_column, *fixed, *variables), period_column, kind)
    stacked = base.unpivot(
        ["anio", "mes", *fixed], list(variables), "variable", "value"
    )
    return (
        stacked.groupBy("variable", "anio", "mes", *fixed, "value")
        .agg(F.count(F.lit(1)).alias(total))
    )


def grouping_id_of(columns: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` for a grouping set: bit set = column rolled up."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)


def breakdown_parents(breakdowns: Sequence[Sequence[str]]) -> dict[int, int | None]:
    """For each breakdown, numbered from 1, the one it can be summed from.

    That is the breakdown with the fewest keys among those that have all its
    keys and more; None if there is none, so that it needs the records.
    """
    keys = {n: frozenset(b) for n, b in enumerate(breakdowns, start=1)}
    return {n: min((m for m in keys if own < keys[m]), key=lambda m: len(keys[m]), default=None) for n, own in keys.items()}


def breakdown_mart(
    df: DataFrame,
    period_column: str,
    kind: str,
    breakdowns: Sequence[Sequence[str]],
    dimensions: Sequence[str],
    label: str = "breakdown",
    total: str = "total",
    numbers: Sequence[int] | None = None,
) -> DataFrame:
    """Several monthly breakdowns in one pass, numbered from 1 in ``label``.

    Dimensions outside a breakdown are NULL; a stored NULL inside one is a
    group of its own, told apart by the breakdown number.  With ``numbers``
    only these breakdowns are counted.
    """
    columns = ["anio", "mes", *dimensions]
    numbers = list(range(1, len(breakdowns) + 1)) if numbers is None else list(numbers)
    sets = [["anio", "mes", *breakdowns[n - 1]] for n in numbers]
    gid_to_number: dict[int, int] = {}
    for number, s in zip(numbers, sets, strict=True):
        gid = grouping_id_of(columns, s)
        if gid in gid_to_number:
            raise ValueError(f"breakdowns {gid_to_number[gid]} and {number} group by the same keys")
        gid_to_number[gid] = number
    mapping = F.create_map(*[F.lit(x) for kv in gid_to_number.items() for x in kv])
    base = with_period(df.select(period_column, *dimensions), period_column, kind)
    agg = base.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        F.count(F.lit(1)).alias(total), F.grouping_id().alias("_gid")
    )
    return agg.select(
        F.element_at(mapping, F.col("_gid").cast("int")).alias(label), *columns, total
    )
