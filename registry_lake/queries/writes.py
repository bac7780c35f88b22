"""Stage-table rewrites: partitioned by year, and with capped file sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.amounts import amount
from registry_lake.functions.ids import valid_id
from registry_lake.functions.periods import compact_year, month_key, period_columns
from registry_lake.functions.text import label, strip_outer_space
from registry_lake.operators.codes import assign_category
from registry_lake.queries.sql import label_sql, month_key_sql, normalized_code_sql
from registry_lake.registries import REGISTRY_NAMES
from registry_lake.session import new_run_root
from registry_lake.sinks.parquet import open_partitions, overwrite, overwrite_partitions, rows_per_file_cap, write_capped
from registry_lake.sources.tables import read_table


def write_by_year(df: DataFrame, path: str, period_column: str = "fechaid", years: list[int] | None = None) -> None:
    """Writes ``df`` partitioned by ``anio`` (characters 1-4 of the compact
    period; NULL rows in their own partition).  With ``years``, only those
    partitions are replaced and every other stored year stays untouched."""
    with_year = df.withColumn("anio", compact_year(F.col(period_column)))
    with open_partitions(df.sparkSession):
        if years is None:
            overwrite(with_year, path, partition_by=["anio"])
        else:
            overwrite_partitions(with_year.where(F.col("anio").isin(list(years))), path, ["anio"])


PARTITION_BY_PERIOD_SQL = """
SELECT CASE WHEN regexp_full_match(substr(fechaid, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substr(fechaid, 1, 4) AS INTEGER) END AS anio,
       CAST(count(*) AS BIGINT) AS rows
FROM encounters GROUP BY ALL
"""


def partition_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites encounters partitioned by year; rows per partition, read back."""
    path = f"{new_run_root(spark, 'by-year')}/stage/encounters"
    write_by_year(read_table(spark, tables_dir, "encounters"), path)
    return spark.read.parquet(path).groupBy("anio").agg(F.count(F.lit(1)).alias("rows"))


CAPPED_FILE_WRITE_CAP = rows_per_file_cap(32, 128)


def capped_file_write(spark: SparkSession, tables_dir: str, target_mib: int = 32, bytes_per_row: int = 128) -> DataFrame:
    """Writes every registry with at most ``target_mib x 2^20 // bytes_per_row``
    rows per file (262,144 for 32 MiB); reports rows, files and the largest file."""
    root = new_run_root(spark, "capped")
    cap = rows_per_file_cap(target_mib, bytes_per_row)
    parts = []
    for name in REGISTRY_NAMES:
        path = f"{root}/{name}"
        write_capped(read_table(spark, tables_dir, name), path, cap)
        per_file = (
            spark.read.parquet(path)
            .select(F.col("_metadata.file_path").alias("f"))
            .groupBy("f")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parts.append(
            per_file.agg(
                F.lit(name).alias("source"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("files"),
                F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_rows_per_file"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_COST_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]+([.,][0-9]+)?') THEN TRY_CAST(replace({c}, ',', '.') AS DOUBLE) END"
_WHOLE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

ENCOUNTERS_TO_ANALYTIC_SQL = f"""
SELECT nullif(personaid, '1') AS personaid, CAST({month_key_sql('encounters')} AS INTEGER) AS period_month,
       {label_sql('municipiocd')} AS municipality, {label_sql('tipoeventoripsdesc')} AS event_type, {label_sql('sexodesc')} AS sex,
       {_WHOLE_SQL.format(c=label_sql('edad'))} AS age, {_WHOLE_SQL.format(c=label_sql('numerodiasestancia'))} AS stay_days,
       nullif({normalized_code_sql('dxprincipal')}, '') AS dx_code, g.category AS dx_category,
       {_COST_SQL.format(c='costoconsulta')} AS consult_cost, {_COST_SQL.format(c='costoprocedimiento')} AS procedure_cost
FROM encounters LEFT JOIN dx_groups g ON g.code = {normalized_code_sql('dxprincipal')}
"""


def encounters_to_analytic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged encounter with typed, cleaned columns, written to the analytic zone."""

    def whole(column: str) -> Column:
        digits = strip_outer_space(F.col(column))
        return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("int"))

    rows = assign_category(read_table(spark, tables_dir, "encounters"), "dxprincipal", read_table(spark, tables_dir, "dx_groups"))
    typed = rows.select(
        F.when(valid_id(F.col("personaid")), F.col("personaid")).alias("personaid"),
        month_key(*period_columns(F.col("fechaid"), "compact")).cast("int").alias("period_month"),
        label(F.col("municipiocd")).alias("municipality"),
        label(F.col("tipoeventoripsdesc")).alias("event_type"),
        label(F.col("sexodesc")).alias("sex"),
        whole("edad").alias("age"),
        whole("numerodiasestancia").alias("stay_days"),
        F.when(F.col("code") != "", F.col("code")).alias("dx_code"),
        F.col("category").alias("dx_category"),
        amount(F.col("costoconsulta")).alias("consult_cost"),
        amount(F.col("costoprocedimiento")).alias("procedure_cost"),
    )
    path = f"{new_run_root(spark, 'encounters')}/analytic/encounters"
    overwrite(typed, path)
    return spark.read.parquet(path)
