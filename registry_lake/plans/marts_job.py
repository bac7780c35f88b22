"""Stage to marts: every dashboard table of every registry in one run.

Marts over the same input come from one read of it: the long-form aggregate
of an input is written once and each mart is written from its partition.
The run reports, per mart, its number of groups and the sum of its record
count, which equals the input's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators import marts
from registry_lake.registries import (
    BIRTH_DEATH_KEYS,
    CASE_VARIABLES,
    ENCOUNTER_BREAKDOWNS,
    ENCOUNTER_DIMENSIONS,
    FOLLOWUP_FLAGS,
    VACCINATION_KEYS,
)
from registry_lake.sinks.parquet import fan_out, open_partitions, overwrite, replace_partitions, run_concurrently
from registry_lake.sources.tables import select_periods


def breakdown_table_name(number: int) -> str:
    return f"encounters_{number:02d}"


def write_breakdown_marts(
    spark: SparkSession, encounters: DataFrame, analytic_root: str, write: Callable[[DataFrame, str], None] = overwrite, rows: Column | None = None
) -> dict[str, str]:
    """Writes ``encounters_01`` .. ``encounters_12``; returns their paths by name.

    Only the breakdowns that no other one contains are counted from the
    records, in one read.  Each of the others is summed from the smallest
    written table that has its keys.  ``write`` stores a table at its path;
    ``rows`` says which rows of a written table are summed, by default all.
    The finest table has almost as many rows as there are records, so no write
    sorts its rows by partition.
    """
    parents = marts.breakdown_parents(ENCOUNTER_BREAKDOWNS)
    paths = {n: f"{analytic_root}/{breakdown_table_name(n)}" for n in parents}
    columns = {n: ["anio", "mes", *keys] for n, keys in enumerate(ENCOUNTER_BREAKDOWNS, start=1)}
    done = {n for n, parent in parents.items() if parent is None}
    long_df = marts.breakdown_mart(encounters, "fechaid", "compact", ENCOUNTER_BREAKDOWNS, ENCOUNTER_DIMENSIONS, numbers=sorted(done))

    def summed(n: int) -> None:
        parent = spark.read.parquet(paths[parents[n]])
        parent = parent if rows is None else parent.where(rows)
        write(parent.groupBy(*columns[n]).agg(F.sum("total").alias("total")), paths[n])

    with open_partitions(spark):
        fan_out(spark, long_df, "breakdown", [(breakdown_table_name(n), n, [*columns[n], "total"]) for n in sorted(done)], analytic_root, write)
        while len(done) < len(parents):
            ready = [n for n, parent in parents.items() if n not in done and parent in done]
            run_concurrently([lambda n=n: summed(n) for n in ready])
            done.update(ready)
    return {breakdown_table_name(n): path for n, path in paths.items()}


def read_breakdown_marts(spark: SparkSession, analytic_root: str) -> DataFrame:
    """The twelve stored tables in long form; dimensions outside a breakdown are NULL."""
    parts = []
    for n, keys in enumerate(ENCOUNTER_BREAKDOWNS, start=1):
        dimensions = [F.col(d) if d in keys else F.lit(None).cast("string").alias(d) for d in ENCOUNTER_DIMENSIONS]
        table = spark.read.parquet(f"{analytic_root}/{breakdown_table_name(n)}")
        parts.append(table.select(F.lit(n).alias("breakdown"), "anio", "mes", *dimensions, "total"))
    return reduce(DataFrame.unionByName, parts)


def refresh_breakdown_marts(spark: SparkSession, encounters: DataFrame, analytic_root: str, years: Sequence[int] | None = None) -> None:
    """Writes the twelve encounter tables partitioned by ``anio``, all of them or only chosen years.

    ``encounters`` is the stage table partitioned by ``anio``.  With ``years``,
    only their partitions are read and only their rows are replaced in each of
    the tables; every other stored year, NULL included, keeps its rows.  A
    chosen year without encounters has no rows afterwards.  Refreshing again
    changes nothing.
    """
    if years is None:
        write_breakdown_marts(spark, encounters, analytic_root, lambda df, path: overwrite(df, path, ["anio"]))
        return
    chosen = F.col("anio").isin(list(years))
    write_breakdown_marts(
        spark, select_periods(encounters, years), analytic_root, lambda df, path: replace_partitions(df, path, ["anio"], chosen), chosen
    )


def stage_to_marts(spark: SparkSession, stage: dict[str, DataFrame], analytic_root: str) -> DataFrame:
    """Builds the 38 marts from the stage tables and returns ``(mart, n_groups, n_records)``.

    ``stage`` maps registry names (encounters, births, deaths, disease_cases,
    covid_followups, vaccine_doses) to their stage tables; missing ones are
    skipped.
    """
    reports: list[tuple[str, str, str]] = []
    jobs = []

    def followups() -> list[tuple[str, str, str]]:
        long_df = marts.variable_mart(stage["covid_followups"], "fecharegistro", "date", FOLLOWUP_FLAGS)
        tables = [(f"followups_{v}", v, ["anio", "mes", "value", "total"]) for v in FOLLOWUP_FLAGS]
        return [(n, p, "total") for n, p in fan_out(spark, long_df, "variable", tables, analytic_root).items()]

    def cases() -> list[tuple[str, str, str]]:
        long_df = marts.variable_mart(
            stage["disease_cases"], "fechanotificacion", "date", CASE_VARIABLES, fixed=("edad", "sexo")
        )
        tables = [(f"cases_{v}", v, ["anio", "mes", "edad", "sexo", "value", "total"]) for v in CASE_VARIABLES]
        return [(n, p, "total") for n, p in fan_out(spark, long_df, "variable", tables, analytic_root).items()]

    def person_mart(name, source, period, kind, keys, person) -> list[tuple[str, str, str]]:
        path = f"{analytic_root}/{name}"
        overwrite(marts.monthly_mart(stage[source], period, kind, keys, person=person), path)
        return [(name, path, marts.RECORDS)]

    def encounters() -> list[tuple[str, str, str]]:
        return [(n, p, "total") for n, p in write_breakdown_marts(spark, stage["encounters"], analytic_root).items()]

    if "covid_followups" in stage:
        jobs.append(followups)
    if "disease_cases" in stage:
        jobs.append(cases)
    person_marts = (
        ("vaccinations", "vaccine_doses", "fechaaplicacion", "date", VACCINATION_KEYS, "idanonimizado"),
        ("births", "births", "fechanacimiento", "compact", BIRTH_DEATH_KEYS, "personaid"),
        ("deaths", "deaths", "fechadefuncion", "compact", BIRTH_DEATH_KEYS, "personaid"),
    )
    for spec in person_marts:
        if spec[1] in stage:
            jobs.append(lambda spec=spec: person_mart(*spec))
    if "encounters" in stage:
        jobs.append(encounters)
    # Inputs are independent: their scans and writes run as concurrent jobs.
    for written in run_concurrently(jobs, max_workers=4):
        reports.extend(written)
    order = {name: i for i, name in enumerate(n for n, _, _ in reports)}
    frames = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("mart"),
            F.count(F.lit(1)).alias("n_groups"),
            F.coalesce(F.sum(records), F.lit(0)).cast("long").alias("n_records"),
        )
        for name, path, records in sorted(reports, key=lambda r: order[r[0]])
    ]
    out = frames[0]
    for r in frames[1:]:
        out = out.unionByName(r)
    return out


def refresh_monthly_count(
    spark: SparkSession, stage: DataFrame, mart_path: str, years: list[int] | None = None
) -> None:
    """Writes the encounter monthly count mart partitioned by ``anio``.

    With ``years`` given, only those years are recomputed from ``stage`` and
    only their partitions are replaced; every other stored year, the NULL-year
    groups included, keeps its rows.  A chosen year without rows in ``stage``
    has none in the mart afterwards.  Rerunning gives the same table.
    """
    mart = marts.monthly_count(stage, "fechaid", "compact")
    if years is None:
        overwrite(mart, mart_path, partition_by=["anio"])
        return
    chosen = F.col("anio").isin(list(years))
    replace_partitions(mart.where(chosen), mart_path, ["anio"], chosen)
