"""Raw to stage: validate delivery lines and write stage and reject tables.

Per source:

1. Every file's header must equal the first file's (file-name order); a
   source that fails writes nothing and is reported as failed.
2. The reject table is replaced with the source's rejected lines, even when
   there are none.  The same pass counts read and valid lines (an observed
   metric of the write), so counting costs no extra scan.
3. The stage table is replaced only when the source has at least one valid
   line, so a delivery with every row rejected never wipes a good table.

Stage rows keep their originating file and a batch label as partition
columns, which lets a re-delivered file replace only its own rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators.validation import classify, header_check, reject_rows, stage_rows
from registry_lake.plans.layout import LOAD_BATCH, LakeLayout
from registry_lake.registries import DELIVERED_NAMES, RAW_SOURCES, RawSource
from registry_lake.sinks.parquet import overwrite, replace_partitions, run_concurrently
from registry_lake.session import measured
from registry_lake.sources.raw import decode_lines, file_headers, read_text_source, short_name

REPORT_SCHEMA = "source string, files bigint, lines_read bigint, valid bigint, rejected bigint"
AUDIT_SCHEMA = "source string, status string, files bigint, lines_read bigint, valid bigint, rejected bigint"


class HeaderMismatchError(ValueError):
    """Files of one source have different headers."""


@dataclass
class SourceReport:
    source: str
    files: int
    lines_read: int
    valid: int
    rejected: int
    status: str


def delivered_columns(header: str, source: RawSource, renames: Mapping[str, str]) -> list[str]:
    """Stage names of a delivered header's columns: those without a pair in ``renames`` keep their name.

    Fields beyond the header's own have the declared names of the source.
    """
    names = [name.strip('"') for name in header.split(source.separator)][: source.width]
    return [renames.get(name, name) for name in names] + list(source.columns[len(names) :])


def stage_source(
    spark: SparkSession,
    lines: DataFrame,
    layout: LakeLayout,
    source: RawSource,
    quoted: bool = True,
    headers: DataFrame | None = None,
    renames: Mapping[str, str] | None = None,
) -> SourceReport:
    """Validates one source's decoded lines and writes its tables.

    ``headers`` (``source, file, header``) defaults to line 1 of each file in
    ``lines``.  Stage columns have the declared names of the source; with
    ``renames``, those of the delivered header, renamed by these pairs.
    """
    only = {source.name: source}
    headers = measured(file_headers(lines), "headers") if headers is None else headers
    checks = header_check(lines, only, headers).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.min(F.col("same_as_first").cast("int")), F.lit(1)).alias("same"),
        F.min_by("header", "file").alias("header"),
    ).first()
    files = int(checks["files"])
    if checks["same"] == 0:
        return SourceReport(source.name, files, 0, 0, 0, "header_mismatch")
    classified = classify(lines, only, quoted, headers)
    obs = Observation(f"stage_{source.name}")
    observed = classified.observe(
        obs, F.count(F.lit(1)).alias("read"), F.count_if(F.col("valid")).alias("valid")
    )
    overwrite(reject_rows(observed), layout.rejects(source.name), partition_by=["file"])
    metrics = obs.get
    read, valid = int(metrics.get("read", 0)), int(metrics.get("valid", 0))
    status = "staged"
    if valid > 0:
        columns = source.columns if renames is None else delivered_columns(checks["header"], source, renames)
        rows = stage_rows(classified.where(F.col("valid")), columns, keep=["file"])
        overwrite(rows.withColumn("batch", F.lit(LOAD_BATCH)), layout.stage(source.stage_table), ["file", "batch"])
    else:
        status = "no_valid_rows"
    return SourceReport(source.name, files, read, valid, read - valid, status)


def raw_to_stage(
    spark: SparkSession,
    raw_lines: DataFrame,
    layout: LakeLayout,
    sources: Mapping[str, RawSource] = RAW_SOURCES,
    quoted: bool = True,
    fail_on_mismatch: bool = True,
    headers: DataFrame | None = None,
) -> list[SourceReport]:
    """Stages every source present in ``raw_lines`` (``source, file, line_no, line``).

    Sources are processed independently; a source with mismatched headers
    writes nothing.  With ``fail_on_mismatch`` the run raises
    :class:`HeaderMismatchError` after the other sources are done.
    ``headers`` (``source, file, header``) defaults to line 1 of each file.
    """
    present = [r["source"] for r in raw_lines.select("source").distinct().collect()]
    jobs = []
    for name in sorted(present):
        if name not in sources:
            continue
        lines = decode_lines(raw_lines.where(F.col("source") == name), sources[name].charset)
        own = None if headers is None else headers.where(F.col("source") == name)
        jobs.append(lambda lines=lines, src=sources[name], own=own: stage_source(spark, lines, layout, src, quoted, own))
    # Sources write separate tables, so they are staged as concurrent jobs.
    reports = run_concurrently(jobs, max_workers=4)
    failed = [r.source for r in reports if r.status == "header_mismatch"]
    if failed and fail_on_mismatch:
        raise HeaderMismatchError(f"headers differ between files of: {', '.join(failed)}")
    return reports


def stage_directories(
    spark: SparkSession,
    directories: Mapping[str, Sequence[str]],
    layout: LakeLayout,
    sources: Mapping[str, RawSource] = RAW_SOURCES,
    renames: Mapping[str, Mapping[str, str]] = DELIVERED_NAMES,
) -> list[SourceReport]:
    """Stages each source straight from the text files in its directories.

    All directories of a source are read as one table, wherever its files lie
    and whatever they are called.  Stage columns are named by the delivered
    header, renamed by the source's pairs.  Each text is read three times: to
    find its lines' numbers and headers, and for each of the two tables.  A
    source whose headers differ writes nothing and is reported as
    ``header_mismatch``, also in the audit table ``staging``; others go on.
    """

    def stage(name: str) -> SourceReport:
        parts = [part.withColumn("file", short_name(F.col("file"))) for part in read_text_source(spark, directories[name], name)]
        lines, firsts = (decode_lines(part, sources[name].charset) for part in parts)
        return stage_source(spark, lines, layout, sources[name], headers=file_headers(firsts), renames=renames.get(name, {}))

    reports = run_concurrently([lambda name=name: stage(name) for name in sorted(directories)], max_workers=4)
    rows = [(r.source, r.status, r.files, r.lines_read, r.valid, r.rejected) for r in reports]
    overwrite(spark.createDataFrame(rows, AUDIT_SCHEMA), layout.audit("staging"))
    return reports


def report_frame(spark: SparkSession, reports: list[SourceReport]) -> DataFrame:
    rows = [(r.source, r.files, r.lines_read, r.valid, r.rejected) for r in reports if r.status != "header_mismatch"]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def restage_file(
    spark: SparkSession,
    raw_lines: DataFrame,
    layout: LakeLayout,
    source: RawSource,
    expected_header: str,
    quoted: bool = True,
) -> SourceReport:
    """Replaces the stage rows (and rejects) of the files in ``raw_lines`` only.

    The re-delivery is validated first: its header must equal
    ``expected_header`` and it must hold at least one valid line, otherwise
    nothing is written and the previous rows stay.  Rows that repairs of the
    old delivery added go too.  Rerunning gives the same table.
    """
    lines = decode_lines(raw_lines, source.charset)
    only = {source.name: source}
    headers = header_check(lines, only).select("file", "header").collect()
    if any(h["header"] != expected_header for h in headers):
        return SourceReport(source.name, len(headers), 0, 0, 0, "header_mismatch")
    classified = classify(lines, only, quoted)
    counts = classified.agg(F.count(F.lit(1)).alias("read"), F.count_if("valid").alias("valid")).first()
    read, valid = int(counts["read"]), int(counts["valid"] or 0)
    if valid == 0:
        return SourceReport(source.name, len(headers), read, 0, read, "no_valid_rows")
    same_files = F.col("file").isin([h["file"] for h in headers])
    replace_partitions(reject_rows(classified), layout.rejects(source.name), ["file"], same_files)
    rows = stage_rows(classified.where(F.col("valid")), source.columns, keep=["file"])
    replace_partitions(
        rows.withColumn("batch", F.lit(LOAD_BATCH)), layout.stage(source.stage_table), ["file", "batch"], same_files
    )
    return SourceReport(source.name, len(headers), read, valid, read - valid, "restaged")
