"""Monthly dashboard queries over the stage tables.

Each function takes ``(spark, tables_dir)``, reads the stage tables it needs
from ``tables_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over tables registered under their names; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.ids import valid_id
from registry_lake.operators import marts
from registry_lake.registries import (
    BIRTH_DEATH_KEYS,
    CASE_VARIABLES,
    ENCOUNTER_BREAKDOWNS,
    ENCOUNTER_DIMENSIONS,
    FOLLOWUP_FLAGS,
    VACCINATION_KEYS,
)
from registry_lake.queries.sql import compact_month_sql, compact_year_sql, date_month_sql, date_year_sql
from registry_lake.sources.tables import read_table

# ---------------------------------------------------------------------------
# Encounters per month from the compact period code.

ENCOUNTER_MONTHLY_COUNT_SQL = f"""
SELECT {compact_year_sql('fechaid')} AS anio, {compact_month_sql('fechaid')} AS mes,
       CAST(count(*) AS BIGINT) AS total
FROM encounters GROUP BY ALL
"""


def encounter_monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per (anio, mes) of ``fechaid``; unreadable parts are NULL groups."""
    enc = read_table(spark, tables_dir, "encounters")
    return marts.monthly_count(enc, "fechaid", "compact")


# ---------------------------------------------------------------------------
# COVID-19 follow-ups: one table per comorbidity / risk-factor flag.

FOLLOWUP_MONTHLY_BY_VARIABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS variable, {date_year_sql('fecharegistro')} AS anio,
       {date_month_sql('fecharegistro')} AS mes, {v} AS value, CAST(count(*) AS BIGINT) AS total
FROM covid_followups GROUP BY ALL"""
    for v in FOLLOWUP_FLAGS
)


def followup_monthly_by_variable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 flag tables of the follow-ups in long form, from one scan."""
    df = read_table(spark, tables_dir, "covid_followups")
    return marts.variable_mart(df, "fecharegistro", "date", FOLLOWUP_FLAGS).select(
        "variable", "anio", "mes", "value", "total"
    )


# ---------------------------------------------------------------------------
# Notifiable-disease cases by age, sex and one case variable.

CASE_MONTHLY_AGE_SEX_BY_VARIABLE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS variable, {date_year_sql('fechanotificacion')} AS anio,
       {date_month_sql('fechanotificacion')} AS mes, edad, sexo, {v} AS value,
       CAST(count(*) AS BIGINT) AS total
FROM disease_cases GROUP BY ALL"""
    for v in CASE_VARIABLES
)


def case_monthly_age_sex_by_variable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six case tables (age, sex and one variable per month) in long form."""
    df = read_table(spark, tables_dir, "disease_cases")
    return marts.variable_mart(
        df, "fechanotificacion", "date", CASE_VARIABLES, fixed=("edad", "sexo")
    ).select("variable", "anio", "mes", "edad", "sexo", "value", "total")


# ---------------------------------------------------------------------------
# The twelve encounter breakdowns.

def _breakdown_sql() -> str:
    parts = []
    for number, keys in enumerate(ENCOUNTER_BREAKDOWNS, start=1):
        dims = ", ".join(f"{d}" if d in keys else f"CAST(NULL AS VARCHAR) AS {d}" for d in ENCOUNTER_DIMENSIONS)
        group = ", ".join(["2", "3", *keys])
        parts.append(
            f"""SELECT {number} AS breakdown, {compact_year_sql('fechaid')} AS anio,
       {compact_month_sql('fechaid')} AS mes, {dims}, CAST(count(*) AS BIGINT) AS total
FROM encounters GROUP BY {group}"""
        )
    return "\nUNION ALL\n".join(parts)


ENCOUNTER_BREAKDOWNS_SQL = _breakdown_sql()


def encounter_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the twelve breakdown tables, the coarse ones summed from the fine
    ones, and returns them in long form, read back from the written tables."""
    from registry_lake.plans.marts_job import read_breakdown_marts, write_breakdown_marts
    from registry_lake.session import new_run_root

    root = f"{new_run_root(spark, 'breakdowns')}/analytic"
    write_breakdown_marts(spark, read_table(spark, tables_dir, "encounters"), root)
    return read_breakdown_marts(spark, root)


# ---------------------------------------------------------------------------
# Person marts: vaccinations, births and deaths.

VACCINATION_MART_SQL = f"""
SELECT {date_year_sql('fechaaplicacion')} AS anio, {date_month_sql('fechaaplicacion')} AS mes,
       {', '.join(VACCINATION_KEYS)},
       CAST(count(DISTINCT idanonimizado) AS BIGINT) AS "Número_de_Personas",
       CAST(count(*) AS BIGINT) AS "Número_de_Atenciones"
FROM vaccine_doses GROUP BY ALL
"""


def vaccination_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccine doses and distinct vaccinated persons per month and 12 keys."""
    df = read_table(spark, tables_dir, "vaccine_doses")
    return marts.monthly_mart(df, "fechaaplicacion", "date", VACCINATION_KEYS, person="idanonimizado")


BIRTHS_MART_SQL = f"""
SELECT {compact_year_sql('fechanacimiento')} AS anio, {compact_month_sql('fechanacimiento')} AS mes,
       {', '.join(BIRTH_DEATH_KEYS)},
       CAST(count(DISTINCT personaid) AS BIGINT) AS "Número_de_Personas",
       CAST(count(*) AS BIGINT) AS "Número_de_Atenciones"
FROM births GROUP BY ALL
"""


def births_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births and distinct persons per month, sex, mother's age and scheme."""
    df = read_table(spark, tables_dir, "births")
    return marts.monthly_mart(df, "fechanacimiento", "compact", BIRTH_DEATH_KEYS, person="personaid")


DEATHS_MART_SQL = f"""
SELECT {compact_year_sql('fechadefuncion')} AS anio, {compact_month_sql('fechadefuncion')} AS mes,
       {', '.join(BIRTH_DEATH_KEYS)},
       CAST(count(DISTINCT personaid) AS BIGINT) AS "Número_de_Personas",
       CAST(count(*) AS BIGINT) AS "Número_de_Atenciones"
FROM deaths GROUP BY ALL
"""


def deaths_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths and distinct persons per month, sex, mother's age and scheme."""
    df = read_table(spark, tables_dir, "deaths")
    return marts.monthly_mart(df, "fechadefuncion", "compact", BIRTH_DEATH_KEYS, person="personaid")


# ---------------------------------------------------------------------------
# Other monthly summaries.

ENCOUNTER_PERSONS_BY_MUNICIPALITY_SQL = f"""
SELECT {compact_year_sql('fechaid')} AS anio, {compact_month_sql('fechaid')} AS mes, municipiocd,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(DISTINCT CASE WHEN personaid <> '1' THEN personaid END) AS BIGINT) AS persons
FROM encounters GROUP BY ALL
"""


def encounter_persons_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters and distinct known persons per month and municipality."""
    enc = read_table(spark, tables_dir, "encounters").select("fechaid", "municipiocd", "personaid")
    return (
        marts.with_period(enc, "fechaid", "compact")
        .groupBy("anio", "mes", "municipiocd")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct(F.when(valid_id(F.col("personaid")), F.col("personaid"))).alias("persons"),
        )
    )


CASES_BY_EPI_WEEK_SQL = """
SELECT CASE WHEN regexp_full_match(trim(anioepidemiologico), '[+-]?[0-9]+') THEN TRY_CAST(trim(anioepidemiologico) AS INTEGER) END AS epi_year,
       CASE WHEN regexp_full_match(trim(semanaepidemilogica), '[+-]?[0-9]+') THEN TRY_CAST(trim(semanaepidemilogica) AS INTEGER) END AS epi_week,
       evento, CAST(count(*) AS BIGINT) AS cases, CAST(count(DISTINCT personaid) AS BIGINT) AS persons
FROM disease_cases GROUP BY ALL
"""


def cases_by_epi_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and distinct persons per epidemiological year, week and event."""
    from registry_lake.functions.periods import strict_int

    df = read_table(spark, tables_dir, "disease_cases")
    return (
        df.select(
            strict_int(F.trim(F.col("anioepidemiologico"))).alias("epi_year"),
            strict_int(F.trim(F.col("semanaepidemilogica"))).alias("epi_week"),
            "evento",
            "personaid",
        )
        .groupBy("epi_year", "epi_week", "evento")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_distinct("personaid").alias("persons"))
    )


ENCOUNTER_COST_TOTALS_SQL = f"""
WITH t AS (
  SELECT {compact_year_sql('fechaid')} AS anio, {compact_month_sql('fechaid')} AS mes, municipiocd,
         CASE WHEN regexp_full_match(costoconsulta, '[0-9]+([.,][0-9]+)?') THEN CAST(replace(costoconsulta, ',', '.') AS DOUBLE) END AS c,
         CASE WHEN regexp_full_match(costoprocedimiento, '[0-9]+([.,][0-9]+)?') THEN CAST(replace(costoprocedimiento, ',', '.') AS DOUBLE) END AS p,
         costoconsulta, costoprocedimiento
  FROM encounters)
SELECT anio, mes, municipiocd, CAST(count(*) AS BIGINT) AS encounters,
       coalesce(sum(c), 0) AS consult_total, coalesce(sum(p), 0) AS procedure_total,
       CAST(sum(CASE WHEN costoconsulta IS NOT NULL AND c IS NULL THEN 1 ELSE 0 END)
          + sum(CASE WHEN costoprocedimiento IS NOT NULL AND p IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unreadable
FROM t GROUP BY ALL
"""


def encounter_cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consultation and procedure cost totals per municipality."""
    from registry_lake.functions.amounts import amount

    enc = read_table(spark, tables_dir, "encounters").select(
        "fechaid", "municipiocd", "costoconsulta", "costoprocedimiento"
    )
    c, p = F.col("costoconsulta"), F.col("costoprocedimiento")
    base = marts.with_period(enc, "fechaid", "compact").withColumns(
        {"_c": amount(c), "_p": amount(p)}
    )
    bad = (c.isNotNull() & F.col("_c").isNull()).cast("long") + (p.isNotNull() & F.col("_p").isNull()).cast("long")
    return base.groupBy("anio", "mes", "municipiocd").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.coalesce(F.sum("_c"), F.lit(0.0)).alias("consult_total"),
        F.coalesce(F.sum("_p"), F.lit(0.0)).alias("procedure_total"),
        F.sum(bad).alias("unreadable"),
    )


# ---------------------------------------------------------------------------
# All dashboard tables in one run.


def stage_to_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds all 38 dashboard tables from the six stage tables (one read per
    input) and reports each table's groups and record total."""
    from registry_lake.plans.marts_job import stage_to_marts as build
    from registry_lake.registries import REGISTRY_NAMES
    from registry_lake.session import new_run_root

    stage = {n: read_table(spark, tables_dir, n) for n in REGISTRY_NAMES}
    return build(spark, stage, f"{new_run_root(spark, 'marts')}/analytic")
