"""Histories of persons and diseases: timelines, care after vaccination, outbreaks, and care that did not happen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.ids import valid_id
from registry_lake.functions.periods import date_value, month_key, period_columns, strict_int
from registry_lake.functions.text import label
from registry_lake.operators.codes import assign_category
from registry_lake.operators.histories import daily_census, merged_stays, numbered_history, seasonal_forecast, usual_range, with_earlier_dates
from registry_lake.queries.sql import date_value_sql, id_sql, label_sql, month_key_sql, valid_id_sql
from registry_lake.registries import REGISTRIES
from registry_lake.session import new_run_root
from registry_lake.sinks.parquet import overwrite
from registry_lake.sources.tables import read_table

# What a timeline tells of an event, by registry; births and deaths have no detail.
DETAILS = {
    "encounters": "dxprincipal",
    "births": None,
    "deaths": None,
    "disease_cases": "evento",
    "covid_followups": "ambitoatencion",
    "vaccine_doses": "biologico",
}

PERSON_TIMELINE_SQL = (
    "WITH e AS ("
    + " UNION ALL ".join(
        f"SELECT {id_sql(n)} AS personaid, '{n}' AS source, CAST({month_key_sql(n)} AS INTEGER) AS period_month, {d or 'CAST(NULL AS VARCHAR)'} AS detail FROM {n}"
        for n, d in DETAILS.items()
    )
    + f""")
SELECT personaid, row_number() OVER (PARTITION BY personaid ORDER BY period_month NULLS LAST, source, detail NULLS FIRST) AS position,
       source, period_month, detail
FROM e WHERE {valid_id_sql('personaid')}
"""
)


def person_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered history per person over all registries, written to the analytic zone."""
    parts = []
    for name, detail in DETAILS.items():
        registry = REGISTRIES[name]
        month = month_key(*period_columns(F.col(registry.period_column), registry.period_kind)).cast("int")
        person = F.col(registry.id_column)
        what = F.col(detail) if detail else F.lit(None).cast("string")
        rows = read_table(spark, tables_dir, name).where(valid_id(person))
        parts.append(rows.select(person.alias("personaid"), F.lit(name).alias("source"), month.alias("period_month"), what.alias("detail")))
    history = numbered_history(reduce(DataFrame.unionByName, parts), "personaid", "period_month", ["source", "detail"])
    path = f"{new_run_root(spark, 'timeline')}/analytic/person_timeline"
    overwrite(history.select("personaid", "position", "source", "period_month", "detail"), path)
    return spark.read.parquet(path)


FOLLOWUP_CARE_BY_DOSES_SQL = f"""
WITH f AS (
  SELECT row_number() OVER () AS i, personaid, {date_value_sql('fecharegistro')} AS day, {label_sql('ambitoatencion')} AS care_setting
  FROM covid_followups WHERE {valid_id_sql('personaid')}),
d AS (
  SELECT DISTINCT personabasicaid AS personaid, {date_value_sql('fechaaplicacion')} AS dose
  FROM vaccine_doses WHERE {valid_id_sql('personabasicaid')}),
j AS (
  SELECT f.i, f.personaid, f.day, f.care_setting, count(d.dose) AS doses_before, f.day - max(d.dose) AS days
  FROM f LEFT JOIN d ON f.personaid = d.personaid AND d.dose < f.day AND d.dose BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
  WHERE f.day BETWEEN DATE '2020-03-01' AND DATE '2023-04-30' GROUP BY f.i, f.personaid, f.day, f.care_setting)
SELECT CAST(year(day) AS INTEGER) AS anio, CAST(month(day) AS INTEGER) AS mes, CAST(doses_before AS INTEGER) AS doses_before, care_setting,
       CAST(count(*) AS BIGINT) AS followups, CAST(count(DISTINCT personaid) AS BIGINT) AS persons, avg(days) AS mean_days
FROM j GROUP BY 1, 2, 3, 4
"""


def followup_care_by_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Care settings of COVID follow-ups by month and by the number of dose dates before them."""
    followups = read_table(spark, tables_dir, "covid_followups").select("personaid", date_value(F.col("fecharegistro")).alias("day"), "ambitoatencion")
    doses = read_table(spark, tables_dir, "vaccine_doses").select(F.col("personabasicaid").alias("personaid"), date_value(F.col("fechaaplicacion")).alias("day"))
    known = valid_id(F.col("personaid"))
    per_day = (
        followups.where(known & F.col("day").between("2020-03-01", "2023-04-30"))
        .groupBy("personaid", "day", label(F.col("ambitoatencion")).alias("care_setting"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    doses = doses.where(known & F.col("day").between("2021-01-01", "2023-12-31"))
    matched = with_earlier_dates(per_day, doses, "personaid", "day", "doses_before", "latest")
    days = F.date_diff("day", "latest")
    return matched.groupBy(F.year("day").alias("anio"), F.month("day").alias("mes"), "doses_before", "care_setting").agg(
        F.sum("n").alias("followups"),
        F.count_distinct("personaid").alias("persons"),
        F.try_divide(F.sum(days * F.col("n")), F.sum(F.when(days.isNotNull(), F.col("n")))).alias("mean_days"),
    )


_EPI_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"

ENDEMIC_CHANNEL_SQL = f"""
WITH c AS (
  SELECT evento, {_EPI_INT.format(c='anioepidemiologico')} AS epi_year, {_EPI_INT.format(c='semanaepidemilogica')} AS epi_week, count(*) AS cases
  FROM disease_cases WHERE evento IS NOT NULL GROUP BY ALL HAVING epi_year BETWEEN 2009 AND 2023 AND epi_week BETWEEN 1 AND 53),
r AS (
  SELECT c.evento, c.epi_year, c.epi_week, c.cases, list_sort(list(coalesce(p.cases, 0))) AS usual
  FROM c CROSS JOIN range(1, 6) b(back) LEFT JOIN c p ON p.evento = c.evento AND p.epi_week = c.epi_week AND p.epi_year = c.epi_year - back
  WHERE c.epi_year >= 2014 GROUP BY ALL)
SELECT evento, epi_year, epi_week, cases, usual[2] AS low, usual[3] AS median, usual[4] AS high,
       CASE WHEN cases > usual[4] THEN 'epidemic' WHEN cases > usual[3] THEN 'warning' WHEN cases > usual[2] THEN 'safety' ELSE 'success' END AS zone
FROM r
"""


def endemic_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cases per event against the same week of the five years before."""
    cases = read_table(spark, tables_dir, "disease_cases").select(
        "evento",
        strict_int(F.trim("anioepidemiologico")).alias("epi_year"),
        strict_int(F.trim("semanaepidemilogica")).alias("epi_week"),
    )
    counted = F.col("evento").isNotNull() & F.col("epi_year").between(2009, 2023) & F.col("epi_week").between(1, 53)
    weekly = cases.where(counted).groupBy("evento", "epi_year", "epi_week").agg(F.count(F.lit(1)).alias("cases"))
    found, usual = usual_range(weekly, ["evento", "epi_week"], "epi_year", "cases")
    limits = found.where("epi_year >= 2014").withColumn("usual", usual)
    low, median, high = (F.col("usual")[k] for k in (1, 2, 3))
    n = F.col("cases")
    zone = F.when(n > high, "epidemic").when(n > median, "warning").when(n > low, "safety").otherwise("success")
    return limits.select("evento", "epi_year", "epi_week", "cases", low.alias("low"), median.alias("median"), high.alias("high"), zone.alias("zone"))


FIRST_YEAR, MONTHS = 2009, 14 * 12
# The months of each phase, and how many months from January 2009 on it learns from.
PHASES = {"check": (122, 134), "pandemic": (134, MONTHS)}


def care_gap_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly encounters per disease category against a seasonal forecast.

    The year before the pandemic checks the forecast; the months from March
    2020 on show the care that was given and that would have been expected.
    """
    encounters = read_table(spark, tables_dir, "encounters").select("fechaid", "dxprincipal")
    month = month_key(*period_columns(F.col("fechaid"), "compact"))
    at = (F.floor(month / 100) - FIRST_YEAR) * 12 + month % 100 - 1
    counts = (
        assign_category(encounters, "dxprincipal", read_table(spark, tables_dir, "dx_groups"))
        .groupBy("category", at.cast("int").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("at").between(0, MONTHS - 1))
    )
    by_month = counts.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("counts"))
    series = F.transform(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda i: F.coalesce(F.try_element_at("counts", i), F.lit(0)))
    rows = by_month.select("category", series.alias("series"))
    parts = []
    for phase, (first, last) in PHASES.items():
        months = rows.withColumn("at", F.explode(F.sequence(F.lit(first), F.lit(last - 1))))
        parts.append(
            months.select(
                "category",
                (F.floor(F.col("at") / 12 + FIRST_YEAR) * 100 + F.col("at") % 12 + 1).cast("int").alias("period_month"),
                F.lit(phase).alias("phase"),
                F.get("series", F.col("at")).alias("observed"),
                seasonal_forecast(F.col("series"), first, F.col("at") - first + 1).alias("expected"),
            )
        )
    return parts[0].unionByName(parts[1])


CENSUS_DAYS = ("2020-03-01", "2023-04-30")

HOSPITAL_CENSUS_SQL = f"""
WITH s AS (
  SELECT personaid, municipioatencion AS municipality, {label_sql('ambitoatencion')} AS care_setting,
         {date_value_sql('fechaingresoatencion')} AS entry, {date_value_sql('fechaegresoatencion')} AS leave
  FROM covid_followups WHERE {valid_id_sql('personaid')}),
p AS (
  SELECT DISTINCT personaid, municipality, care_setting, CAST(unnest(generate_series(entry, least(greatest(entry, coalesce(leave, entry)), DATE '2023-05-01'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM s WHERE care_setting IN ('HOSPITALARIO', 'UCI') AND entry BETWEEN DATE '2020-03-01' AND DATE '2023-04-30'),
n AS (
  SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 AS first, lead(day) OVER w IS DISTINCT FROM day + 1 AS last
  FROM p WINDOW w AS (PARTITION BY personaid, municipality, care_setting ORDER BY day))
SELECT day, municipality, care_setting, CAST(count(*) AS BIGINT) AS present,
       CAST(count(*) FILTER (first) AS BIGINT) AS admitted, CAST(count(*) FILTER (last) AS BIGINT) AS discharged
FROM n WHERE day <= DATE '2023-04-30' GROUP BY ALL
"""


def hospital_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID patients in hospital and intensive care on each day, by municipality."""
    stays = read_table(spark, tables_dir, "covid_followups").where(valid_id(F.col("personaid"))).select(
        "personaid",
        F.col("municipioatencion").alias("municipality"),
        label(F.col("ambitoatencion")).alias("care_setting"),
        date_value(F.col("fechaingresoatencion")).alias("entry"),
        date_value(F.col("fechaegresoatencion")).alias("leave"),
    )
    stays = stays.where(F.col("care_setting").isin("HOSPITALARIO", "UCI") & F.col("entry").between(*CENSUS_DAYS))
    # Greatest skips NULL.  A stay beyond the last day ends on the day after it, which is not reported.
    until = F.least(F.greatest("entry", "leave"), F.date_add(F.lit(CENSUS_DAYS[1]).cast("date"), 1))
    place = ["municipality", "care_setting"]
    episodes = merged_stays(stays.withColumn("leave", until), ["personaid", *place], "entry", "leave")
    census = daily_census(episodes, place, "entry", "leave").where(F.col("day") <= CENSUS_DAYS[1])
    return census.select("day", *place, "present", "admitted", "discharged")
