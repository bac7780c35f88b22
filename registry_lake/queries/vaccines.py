"""Vaccine-dose checks: dose sequences, intervals and id linkage conflicts.

Doses carry two pseudonyms: ``idanonimizado`` (used for counting) and
``personabasicaid`` (used for linkage).  These queries audit how consistent
the two are and how doses of one person follow each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.periods import date_value, strict_int
from registry_lake.operators.graph import bipartite_components
from registry_lake.queries.sql import date_value_sql
from registry_lake.sources.tables import read_table

DOSE_SEQUENCE_CHECK_SQL = """
WITH d AS (SELECT idanonimizado, CASE WHEN regexp_full_match(trim(nrodosis), '[+-]?[0-9]+') THEN TRY_CAST(trim(nrodosis) AS INTEGER) END AS dose
           FROM vaccine_doses WHERE idanonimizado IS NOT NULL),
c AS (SELECT idanonimizado, dose, count(*) AS n FROM d GROUP BY ALL),
p AS (SELECT idanonimizado, sum(n) AS doses, max(dose) AS max_dose,
             coalesce(max(n) FILTER (WHERE dose IS NOT NULL), 0) >= 2 AS repeated,
             count(*) FILTER (WHERE dose >= 1) AS k
      FROM c GROUP BY idanonimizado)
SELECT idanonimizado, CAST(doses AS BIGINT) AS doses, CAST(max_dose AS INTEGER) AS max_dose, repeated,
       coalesce(max_dose >= 1 AND k < max_dose, false) AS gap
FROM p WHERE repeated OR coalesce(max_dose >= 1 AND k < max_dose, false)
"""


def dose_sequence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose numeric dose numbers repeat or skip a number.

    Doses are counted per (person, dose number) first, so each person's
    check runs over at most one row per distinct dose number.
    """
    vac = read_table(spark, tables_dir, "vaccine_doses").select("idanonimizado", "nrodosis")
    per_dose = (
        vac.where(F.col("idanonimizado").isNotNull())
        .select("idanonimizado", strict_int(F.trim(F.col("nrodosis"))).alias("dose"))
        .groupBy("idanonimizado", "dose")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dose = F.col("dose")
    per_person = per_dose.groupBy("idanonimizado").agg(
        F.sum("n").cast("long").alias("doses"),
        F.max(dose).alias("max_dose"),
        (F.coalesce(F.max(F.when(dose.isNotNull(), F.col("n"))), F.lit(0)) >= 2).alias("repeated"),
        F.count_if(dose >= 1).alias("_k"),
    )
    gap = F.coalesce((F.col("max_dose") >= 1) & (F.col("_k") < F.col("max_dose")), F.lit(False))
    return (
        per_person.withColumn("gap", gap)
        .where(F.col("repeated") | F.col("gap"))
        .select("idanonimizado", "doses", "max_dose", "repeated", "gap")
    )


DOSE_INTERVALS_SQL = f"""
WITH d AS (SELECT idanonimizado, {date_value_sql('fechaaplicacion')} AS dt, nrodosis, biologico
           FROM vaccine_doses WHERE idanonimizado IS NOT NULL),
o AS (SELECT *, lag(dt) OVER (PARTITION BY idanonimizado ORDER BY dt, nrodosis NULLS FIRST, biologico NULLS FIRST) AS prev
      FROM d WHERE dt IS NOT NULL),
i AS (SELECT biologico, CAST(dt - prev AS INTEGER) AS days FROM o WHERE prev IS NOT NULL)
SELECT biologico, CAST(count(*) AS BIGINT) AS intervals, min(days) AS min_days, max(days) AS max_days,
       avg(days) AS mean_days FROM i GROUP BY biologico
"""


def dose_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive doses of a person, by product of the later dose.

    Rows identical in (person, date, dose number, product) are collapsed to
    one row with a count before ordering: ``c`` such rows are consecutive and
    contribute ``c - 1`` zero-day intervals, and the first of them pairs with
    the previous distinct row.  The per-person window therefore spans distinct
    (date, dose, product) values only, which the calendar bounds, not the
    number of records of a very frequent id.
    """
    vac = read_table(spark, tables_dir, "vaccine_doses").select(
        "idanonimizado", "fechaaplicacion", "nrodosis", "biologico"
    )
    dated = vac.where(F.col("idanonimizado").isNotNull()).withColumn("dt", date_value(F.col("fechaaplicacion")))
    tuples = (
        dated.where(F.col("dt").isNotNull())
        .groupBy("idanonimizado", "dt", "nrodosis", "biologico")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("idanonimizado").orderBy(
        F.col("dt").asc(), F.col("nrodosis").asc_nulls_first(), F.col("biologico").asc_nulls_first()
    )
    days = F.datediff(F.col("dt"), F.lag("dt").over(w))
    steps = tuples.withColumn("days", days)
    zero = F.when(F.col("c") > 1, F.lit(0))
    per_row = steps.select(
        "biologico",
        (F.col("c") - 1 + F.col("days").isNotNull().cast("long")).alias("n"),
        F.least(zero, F.col("days")).alias("lo"),
        F.greatest(zero, F.col("days")).alias("hi"),
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("total"),
    )
    agg = per_row.groupBy("biologico").agg(
        F.sum("n").cast("long").alias("intervals"),
        F.min("lo").cast("int").alias("min_days"),
        F.max("hi").cast("int").alias("max_days"),
        F.sum("total").alias("_sum"),
    )
    return agg.where(F.col("intervals") > 0).select(
        "biologico", "intervals", "min_days", "max_days", (F.col("_sum") / F.col("intervals")).alias("mean_days")
    )


VACCINE_ID_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT idanonimizado, personabasicaid FROM vaccine_doses
           WHERE idanonimizado IS NOT NULL AND personabasicaid IS NOT NULL AND personabasicaid <> '1')
SELECT 'anon_to_many' AS kind, idanonimizado AS id, CAST(count(*) AS BIGINT) AS n_linked FROM l GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'link_to_many', personabasicaid, CAST(count(*) AS BIGINT) FROM l GROUP BY 2 HAVING count(*) >= 2
"""


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    vac = read_table(spark, tables_dir, "vaccine_doses").select("idanonimizado", "personabasicaid")
    return vac.where(
        F.col("idanonimizado").isNotNull()
        & F.col("personabasicaid").isNotNull()
        & (F.col("personabasicaid") != "1")
    ).distinct()


def vaccine_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting ids linked to several linkage ids, and the reverse."""
    links = _links(spark, tables_dir)

    def many(key: str, kind: str) -> DataFrame:
        return (
            links.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_linked"))
            .where(F.col("n_linked") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "n_linked")
        )

    return many("idanonimizado", "anon_to_many").unionByName(many("personabasicaid", "link_to_many"))


def id_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of counting and linkage ids, labelled by their
    smallest linkage id."""
    return bipartite_components(_links(spark, tables_dir), "idanonimizado", "personabasicaid")
