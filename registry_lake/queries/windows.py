"""Ordered and windowed encounter queries: rolling totals, quantiles, first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.amounts import amount
from registry_lake.functions.periods import compact_month, compact_year, month_index, month_key
from registry_lake.queries.sql import month_key_sql
from registry_lake.registries import ENCOUNTER_COLUMNS
from registry_lake.sources.tables import read_table

ROLLING_12M_ENCOUNTERS_SQL = f"""
WITH c AS (SELECT municipiocd, {month_key_sql('encounters')} AS period_month, count(*) AS encounters
           FROM encounters WHERE {month_key_sql('encounters')} IS NOT NULL GROUP BY ALL),
i AS (SELECT *, (period_month // 100) * 12 + period_month % 100 AS idx FROM c)
SELECT a.municipiocd, CAST(a.period_month AS INTEGER) AS period_month, CAST(a.encounters AS BIGINT) AS encounters,
       CAST(sum(b.encounters) AS BIGINT) AS last_12m
FROM i a JOIN i b ON a.municipiocd IS NOT DISTINCT FROM b.municipiocd AND b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY a.municipiocd, a.period_month, a.encounters
"""


def rolling_12m_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly encounters per municipality and their running 12-calendar-month total.

    Counts are aggregated per (municipality, month) first; the range window
    then spans at most twelve month rows per municipality.
    """
    enc = read_table(spark, tables_dir, "encounters").select("fechaid", "municipiocd")
    month = month_key(compact_year(F.col("fechaid")), compact_month(F.col("fechaid")))
    counts = (
        enc.select("municipiocd", month.alias("period_month"))
        .where(F.col("period_month").isNotNull())
        .groupBy("municipiocd", "period_month")
        .agg(F.count(F.lit(1)).alias("encounters"))
        .withColumn("_idx", month_index(F.col("period_month")))
    )
    w = Window.partitionBy("municipiocd").orderBy("_idx").rangeBetween(-11, 0)
    return counts.select(
        "municipiocd", F.col("period_month").cast("int"), "encounters",
        F.sum("encounters").over(w).alias("last_12m"),
    )


def encounter_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of consultation cost per
    encounter type (rank error at most 1/10,000 of the group)."""
    enc = read_table(spark, tables_dir, "encounters").select("tipoeventoripsdesc", "costoconsulta")
    costs = enc.select("tipoeventoripsdesc", amount(F.col("costoconsulta")).alias("cost")).where(
        F.col("cost").isNotNull()
    )
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], 10000)
    return costs.groupBy("tipoeventoripsdesc").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "tipoeventoripsdesc", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


FIRST_ROWS_BY_ORDER_SQL = (
    "SELECT * FROM encounters ORDER BY "
    + ", ".join(f"{c} COLLATE \"C\" ASC NULLS FIRST" for c in ENCOUNTER_COLUMNS)
    + " LIMIT 1000"
)


def first_rows_by_order(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` encounter rows ordered by all columns (code-point order,
    NULLs first): a repeatable input cap for trial runs.  Spark plans a
    per-partition top-n followed by a merge."""
    enc = read_table(spark, tables_dir, "encounters")
    return enc.orderBy(*[F.col(c).asc_nulls_first() for c in ENCOUNTER_COLUMNS]).limit(n)
