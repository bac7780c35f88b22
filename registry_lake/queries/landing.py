"""Landing queries over the ``archives`` and ``landed_files`` tables.

``archives`` is a binary-file listing of a landing folder (``path,
modification_time, length, content``); ``landed_files`` lists the raw zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.text import decode_line, drop_trailing_cr
from registry_lake.plans import deliveries, landing
from registry_lake.plans.layout import LakeLayout
from registry_lake.session import new_run_root
from registry_lake.sources.archives import inspect_archives, matching_archives, member_lines
from registry_lake.sources.tables import read_table


def land_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands each RIPS_*.zip archive's first text member; one outcome per archive."""
    layout = LakeLayout(new_run_root(spark, "landing"))
    archives = read_table(spark, tables_dir, "archives")
    landed = read_table(spark, tables_dir, "landed_files")
    return landing.land_archives(spark, archives, landed, layout)


def zip_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each archive's text member, read in place (not landed)."""
    archives = matching_archives(read_table(spark, tables_dir, "archives"))
    ok = inspect_archives(archives).where(F.col("status") == "ok").select("path")
    readable = archives.join(ok, "path", "left_semi")
    lines = member_lines(readable)
    return lines.select(
        "path", "member", "line_no", drop_trailing_cr(decode_line(F.col("line"), "ISO-8859-1")).alias("line")
    )


def archives_to_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands archives and stages the landed text in one run; counts per archive."""
    layout = LakeLayout(new_run_root(spark, "landing"))
    archives = read_table(spark, tables_dir, "archives")
    landed = read_table(spark, tables_dir, "landed_files")
    outcomes = landing.land_archives(spark, archives, landed, layout)
    return landing.stage_landed(spark, outcomes, layout)


def deliveries_to_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands, stages and repairs all deliveries in one run; records per source and month."""
    tables = [read_table(spark, tables_dir, name) for name in ("raw_lines", "archives", "landed_files", "repair_rules")]
    return deliveries.deliveries_to_marts(spark, *tables, LakeLayout(new_run_root(spark, "deliveries")))
