"""Repair of rejected raw lines by ordered literal replacements.

For each rejected line: outer white space is removed, then the source's
rules are applied in ``rule_order``, each replacing every case-sensitive
literal occurrence of ``search`` by ``replacement`` and seeing the previous
result; the line is then split again by the staging rules.  Lines of the
right width are *repaired*, the rest *residual* (kept in repaired form).

The rules of a source are gathered into one sorted array and joined to the
lines; the replacements run as a higher-order ``aggregate`` expression,
so repair is a single projection with no shuffle of the lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions.text import strip_outer_space
from registry_lake.operators.validation import fields_of, stage_rows
from registry_lake.plans.layout import LOADED, LakeLayout
from registry_lake.registries import RAW_SOURCES, RawSource
from registry_lake.sinks.parquet import overwrite, replace_partitions, run_concurrently

REPAIR_REPORT_SCHEMA = "source string, rejected bigint, repaired bigint, residual bigint"

# The reject table as staging writes it (``file`` is its partition column).
REJECT_SCHEMA = "source string, line_no bigint, line string, n_fields int, expected_fields int, reason string, file string"


def rules_by_source(rules: DataFrame) -> DataFrame:
    """``(source, rules)``: each source's distinct rules sorted by ``rule_order``."""
    return (
        rules.select("source", "rule_order", "search", "replacement")
        .distinct()
        .groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct("rule_order", "search", "replacement"))).alias("rules"))
    )


def repair_lines(
    rejects: DataFrame,
    rules: DataFrame,
    sources: Mapping[str, RawSource] = RAW_SOURCES,
    quoted: bool = True,
) -> DataFrame:
    """Rejected lines ``(source, file, line_no, line, ...)`` with ``repaired_line``,
    ``fields``, ``n_fields``, ``expected_fields`` and ``ok``."""
    joined = rejects.join(rules_by_source(rules), "source", "left")
    applied = F.aggregate(
        F.coalesce(F.col("rules"), F.array().cast("array<struct<rule_order:int,search:string,replacement:string>>")),
        strip_outer_space(F.col("line")),
        lambda acc, r: F.replace(acc, r["search"], r["replacement"]),
    )
    width = None
    for name, s in sources.items():
        width = F.when(F.col("source") == name, F.lit(s.width)) if width is None else width.when(F.col("source") == name, F.lit(s.width))
    out = joined.withColumn("repaired_line", applied).drop("rules")
    out = out.withColumn("fields", fields_of(sources, quoted, text="repaired_line"))
    out = out.withColumn("n_fields", F.size("fields").cast("int")).withColumn("expected_fields", width)
    ok = (F.col("repaired_line") != "") & F.coalesce(F.col("n_fields") == F.col("expected_fields"), F.lit(False))
    return out.withColumn("ok", ok)


def repair_source(
    spark: SparkSession,
    rejects: DataFrame,
    rules: DataFrame,
    layout: LakeLayout,
    source: RawSource,
    batch_id: str,
    quoted: bool = True,
) -> tuple[int, int, int]:
    """Repairs one source's rejects: appends repaired rows to its stage table
    under ``batch_id``, in place of all that earlier repairs added, and
    overwrites its residual table, even when empty.  Returns
    ``(rejected, repaired, residual)``."""
    checked = repair_lines(rejects, rules, {source.name: source}, quoted)
    obs = Observation(f"repair_{source.name}")
    observed = checked.observe(obs, F.count(F.lit(1)).alias("rejected"), F.count_if(F.col("ok")).alias("repaired"))
    residual = observed.where(~F.col("ok")).select(
        "source", "file", "line_no", F.col("repaired_line").alias("line"), "n_fields", "expected_fields"
    )
    overwrite(residual, layout.residual(source.name))
    rejected, repaired = int(obs.get.get("rejected", 0)), int(obs.get.get("repaired", 0))
    rows = stage_rows(checked.where(F.col("ok")), source.columns, keep=["file"])
    replace_partitions(
        rows.withColumn("batch", F.lit(batch_id)),
        layout.stage(source.stage_table),
        ["file", "batch"],
        ~F.col("batch").cast("string").rlike(LOADED),
    )
    return rejected, repaired, rejected - repaired


def repair_to_stage(
    spark: SparkSession,
    layout: LakeLayout,
    rules: DataFrame,
    batch_id: str,
    source_names: list[str],
    sources: Mapping[str, RawSource] = RAW_SOURCES,
    quoted: bool = True,
) -> DataFrame:
    """Repairs the stored rejects of each named source; returns the counts."""
    def one(name: str) -> tuple:
        rejects = spark.read.schema(REJECT_SCHEMA).parquet(layout.rejects(name))
        return (name, *repair_source(spark, rejects, rules, layout, sources[name], batch_id, quoted))

    rows = run_concurrently([lambda name=name: one(name) for name in source_names], max_workers=4)
    return spark.createDataFrame(rows, REPAIR_REPORT_SCHEMA)
