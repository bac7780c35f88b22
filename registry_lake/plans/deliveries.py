"""From deliveries to monthly counts in one run, with an account of every delivered line.

Deliveries are the raw lines of registry files and the archives of a landing
folder.  Archives land first; what they held is then one more file each of
their source.  All files are staged, rejected lines are repaired, and the
monthly tables count what the stage tables hold.  The account lists, for every
file, the data lines that were delivered and where they are now: valid from the
start, repaired, or residual.  These three add up to the lines read unless the
source failed because its headers differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators.marts import with_period
from registry_lake.operators.validation import classify
from registry_lake.plans.landing import land_archives
from registry_lake.plans.layout import LOADED, LakeLayout
from registry_lake.plans.repairing import repair_to_stage
from registry_lake.plans.staging import SourceReport, raw_to_stage
from registry_lake.registries import RAW_SOURCES, REGISTRIES, RawSource
from registry_lake.session import measured
from registry_lake.sinks.parquet import overwrite, run_concurrently, table_exists
from registry_lake.sources.archives import base_name
from registry_lake.sources.raw import decode_lines, file_headers, read_text_source

MONTHLY_SCHEMA = "source string, anio int, mes int, records bigint, repaired bigint"
RESIDUAL_SCHEMA = "source string, file string, line_no bigint, line string, n_fields int, expected_fields int"
ARCHIVE_SOURCE = "rips"


def _landed_lines(spark: SparkSession, layout: LakeLayout) -> list[DataFrame]:
    """Lines and first lines of every file that has landed, also in earlier runs; files are named ``landed/<name>``."""
    try:
        parts = read_text_source(spark, [layout.raw(ARCHIVE_SOURCE)], ARCHIVE_SOURCE)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [part.withColumn("file", F.concat(F.lit("landed/"), base_name(F.col("file")))) for part in parts]


def _monthly(spark: SparkSession, layout: LakeLayout, source: RawSource) -> DataFrame:
    """Staged records of one source per month, and how many of them were repaired; writes the source's monthly table."""
    registry = REGISTRIES[source.stage_table]
    rows = with_period(spark.read.parquet(layout.stage(source.stage_table)), registry.period_column, registry.period_kind)
    repaired = F.count_if(~F.col("batch").cast("string").rlike(LOADED)).alias("repaired")
    counts = rows.groupBy("anio", "mes").agg(F.count(F.lit(1)).alias("records"), repaired)
    path = layout.analytic(f"{source.stage_table}_monthly")
    overwrite(counts.select(F.lit(source.name).alias("source"), "anio", "mes", "records", "repaired"), path)
    return spark.read.schema(MONTHLY_SCHEMA).parquet(path)


def _account(
    spark: SparkSession, lines: DataFrame, headers: DataFrame, reports: list[SourceReport], sources: Mapping[str, RawSource], layout: LakeLayout
) -> None:
    """Writes the audit table ``deliveries``: ``(source, file, status, lines_read, valid, repaired, residual)``."""
    counts = [classify(lines, sources, headers=headers).groupBy("source", "file").agg(F.count(F.lit(1)).alias("lines_read"))]
    for r in reports:
        if r.status == "header_mismatch":
            continue
        stage = layout.stage(sources[r.source].stage_table)
        if table_exists(spark, stage):
            loaded = F.col("batch").cast("string").rlike(LOADED)
            staged = spark.read.parquet(stage).groupBy(F.col("file").cast("string"))
            counts.append(staged.agg(F.count_if(loaded).alias("valid"), F.count_if(~loaded).alias("repaired")).withColumn("source", F.lit(r.source)))
        left = spark.read.schema(RESIDUAL_SCHEMA).parquet(layout.residual(r.source))
        counts.append(left.groupBy("source", "file").agg(F.count(F.lit(1)).alias("residual")))
    numbers = ("lines_read", "valid", "repaired", "residual")
    files = headers.select("source", "file")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [files, *counts])
    total = every.groupBy("source", "file").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numbers))
    status = spark.createDataFrame([(r.source, r.status) for r in reports], "source string, status string")
    overwrite(total.join(status, "source", "left").select("source", "file", "status", *numbers), layout.audit("deliveries"))


def deliveries_to_marts(
    spark: SparkSession,
    raw_lines: DataFrame,
    archives: DataFrame,
    landed_files: DataFrame,
    rules: DataFrame,
    layout: LakeLayout,
    sources: Mapping[str, RawSource] = RAW_SOURCES,
) -> DataFrame:
    """Carries all deliveries to monthly counts ``(source, anio, mes, records, repaired)``.

    ``raw_lines`` are lines of registry files; ``archives`` and
    ``landed_files`` are those of :func:`land_archives`, taken in path order.
    Writes the stage, reject and residual tables, a monthly table per source
    and two audit tables: ``landing`` with an outcome per archive, and
    ``deliveries`` with an account per file.  A source whose headers differ is
    marked there as failed and counts nothing; damaged archives and failed
    sources stop nothing else.  Another run on the same lake leaves the same
    tables.
    """
    outcomes = land_archives(spark, archives, landed_files, layout, ARCHIVE_SOURCE, order=["path"])
    overwrite(outcomes, layout.audit("landing"))
    landed = _landed_lines(spark, layout)
    lines = reduce(DataFrame.unionByName, [raw_lines.select("source", "file", "line_no", "line"), *landed[:1]])
    firsts = reduce(DataFrame.unionByName, [raw_lines.where("line_no = 1").select("source", "file", "line_no", "line"), *landed[1:]])
    headers = measured(file_headers(decode_lines(firsts)), "headers")
    reports = raw_to_stage(spark, lines, layout, sources, fail_on_mismatch=False, headers=headers)
    good = [r.source for r in reports if r.status != "header_mismatch"]
    if good:
        repair_to_stage(spark, layout, rules, "repair", good, sources)
    _account(spark, decode_lines(lines), headers, reports, sources, layout)
    staged = [sources[name] for name in good if table_exists(spark, layout.stage(sources[name].stage_table))]
    monthly = run_concurrently([lambda source=source: _monthly(spark, layout, source) for source in staged])
    return reduce(DataFrame.unionByName, monthly, spark.createDataFrame([], MONTHLY_SCHEMA))
