"""Raw-zone queries: staging, header checks, delivery profiles, repair, exports.

All of them read ``raw_lines`` (``source, file, line_no, line``), the
physical lines of delimited Latin-1 deliveries.  Jobs that write do so under
a fresh folder of the lake root (see :mod:`registry_lake.session`).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.operators.quality import column_profile
from registry_lake.operators.validation import classify, header_check, stage_rows
from registry_lake.plans.layout import LakeLayout
from registry_lake.plans.repairing import repair_lines, repair_to_stage as repair_job
from registry_lake.plans.staging import raw_to_stage as stage_job, report_frame
from registry_lake.registries import RAW_SOURCES
from registry_lake.session import new_run_root
from registry_lake.sinks.parquet import sized_file_count, table_exists
from registry_lake.sinks.text import export_size, write_lines
from registry_lake.sources.raw import decode_lines, file_headers
from registry_lake.sources.tables import read_table

# Lines as escaped text (bytes >= 0x80 as \xNN, CR as \x0D), separators and
# widths per source, and the quote-aware field count, for reference SQL.
_LINES_SQL = """
WITH l AS (
  SELECT source, file, line_no, replace(regexp_replace(CAST(line AS VARCHAR), '\\\\x0D$', ''), '\\x22', '"') AS t,
         CASE source WHEN 'nacimientos' THEN ',' ELSE '|' END AS sep,
         CASE source WHEN 'rips' THEN 20 ELSE 12 END AS w
  FROM raw_lines),
h AS (SELECT file, t AS header FROM l WHERE line_no = 1),
d AS (
  SELECT l.*, length(regexp_replace(t, '"[^"]*"', '', 'g'))
              - length(replace(regexp_replace(t, '"[^"]*"', '', 'g'), sep, '')) + 1 AS nf
  FROM l LEFT JOIN h USING (file) WHERE h.header IS NULL OR l.t <> h.header)
"""


def _lines(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_lines")
    if source is not None:
        raw = raw.where(F.col("source") == source)
    return decode_lines(raw)


RAW_TO_STAGE_SQL = _LINES_SQL + """,
f AS (SELECT source, count(DISTINCT file) AS files FROM l GROUP BY source)
SELECT source, CAST(f.files AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines_read,
       CAST(count(*) FILTER (WHERE t <> '' AND nf = w) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT (t <> '' AND nf = w)) AS BIGINT) AS rejected
FROM d JOIN f USING (source) GROUP BY source, f.files
"""


def raw_to_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates and stages every source of ``raw_lines``; reports counts per source."""
    layout = LakeLayout(new_run_root(spark, "stage"))
    reports = stage_job(spark, read_table(spark, tables_dir, "raw_lines"), layout)
    return report_frame(spark, reports)


def staged_columns(spark: SparkSession, layout: LakeLayout, sources: Iterable[str]) -> DataFrame:
    """Position, rows, filled and distinct values of every column of the stage tables of ``sources``."""
    parts = [spark.createDataFrame([], "source string, column_name string, position int, rows bigint, filled bigint, distinct_values bigint")]
    for name in sources:
        path = layout.stage(RAW_SOURCES[name].stage_table)
        if table_exists(spark, path):
            table = spark.read.parquet(path).drop("file", "batch")
            position = F.array_position(F.array(*map(F.lit, table.columns)), F.col("column_name")).cast("int")
            filled = (F.col("rows") - F.col("nulls")).alias("filled")
            parts.append(column_profile(table).select(F.lit(name).alias("source"), "column_name", position.alias("position"), "rows", filled, "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header: width against the declared one, text against the
    source's first file."""
    return header_check(_lines(spark, tables_dir))


FILE_PROFILE_SQL = _LINES_SQL + """,
per_file AS (
  SELECT l.source, l.file,
         CAST((SELECT count(*) FROM d WHERE d.file = l.file) AS BIGINT) AS rows,
         CAST(length(l.t) - length(replace(l.t, l.sep, '')) + 1 AS INTEGER) AS n_columns
  FROM l WHERE l.line_no = 1)
SELECT source, file, rows, n_columns FROM per_file
UNION ALL
SELECT source, NULL, CAST(sum(rows) AS BIGINT), CAST(arg_min(n_columns, file) AS INTEGER) FROM per_file GROUP BY source
"""


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines and header columns per file, plus one total row per source."""
    lines = _lines(spark, tables_dir)
    checks = header_check(lines).select("source", "file", "n_columns")
    rows = classify(lines).groupBy("source", "file").agg(F.count(F.lit(1)).alias("rows"))
    per_file = checks.join(rows, ["source", "file"], "left").select(
        "source", "file", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "n_columns"
    )
    per_source = per_file.groupBy("source").agg(
        F.lit(None).cast("string").alias("file"),
        F.sum("rows").cast("long").alias("rows"),
        F.min_by("n_columns", "file").alias("n_columns"),
    )
    return per_file.unionByName(per_source)


MALFORMED_COUNT_SQL = _LINES_SQL + """
SELECT h.source, h.file, CAST(count(d.file) AS BIGINT) AS lines,
       CAST(count(d.file) FILTER (WHERE d.t = '') AS BIGINT) AS blank,
       CAST(count(d.file) FILTER (WHERE d.t <> '' AND d.nf <> d.w) AS BIGINT) AS malformed
FROM (SELECT DISTINCT source, file FROM l) h LEFT JOIN d USING (file) GROUP BY ALL
"""


def malformed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines, blank lines and malformed lines per file (every file listed)."""
    lines = _lines(spark, tables_dir)
    files = lines.select("source", "file").distinct()
    c = classify(lines)
    counts = c.groupBy("source", "file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("text") == "").alias("blank"),
        F.count_if((F.col("text") != "") & ~F.col("valid")).alias("malformed"),
    )
    return files.join(counts, ["source", "file"], "left").select(
        "source", "file", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in ("lines", "blank", "malformed")]
    )


def well_formed_rows(spark: SparkSession, tables_dir: str, source: str = "nacimientos") -> DataFrame:
    """Valid lines of one source parsed into its staged columns, keyed by file and line."""
    src = RAW_SOURCES[source]
    valid = classify(_lines(spark, tables_dir, source), {source: src}).where(F.col("valid"))
    return stage_rows(valid, src.columns, keep=["file", "line_no"])


def first_rows_per_file(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` data lines of every file (header lines skipped).

    The rank filter lets Spark keep at most ``n`` rows per file in each map
    partition before the shuffle, so a large file is never gathered.
    """
    data = classify(_lines(spark, tables_dir))
    w = Window.partitionBy("file").orderBy("line_no")
    return (
        data.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("source", "file", "line_no", F.col("text").alias("line"))
    )


def csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converts each source's raw lines to Parquet named by the first file's
    header, in ``max(1, rows x columns x 8 // 7 MiB)`` files; reports rows per file.

    No validation: short lines are padded with NULL, long ones truncated;
    blank lines are skipped.
    """
    root = new_run_root(spark, "converted")
    lines = _lines(spark, tables_dir)
    reports = []
    sources = sorted(r["source"] for r in lines.select("source").distinct().collect())
    for name in sources:
        src = RAW_SOURCES[name]
        one = lines.where(F.col("source") == name)
        first = file_headers(one).orderBy("file").select("header").first()
        names = first["header"].split(src.separator) if first else list(src.columns)
        data = classify(one, {name: src}).where(F.col("text") != "")
        table = stage_rows(data, names, keep=["file"])
        n_rows = table.count()
        n_files = sized_file_count(n_rows, len(names))
        table.drop("file").repartition(n_files).write.mode("overwrite").parquet(f"{root}/{name}")
        reports.append(table.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "file", "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def reject_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each source's rejected lines as Latin-1 text after the source
    header, in (file, line_no) order; reports lines and bytes as written."""
    root = new_run_root(spark, "exports")
    lines = _lines(spark, tables_dir)
    rows = []
    sources = sorted(r["source"] for r in lines.select("source").distinct().collect())
    for name in sources:
        one = lines.where(F.col("source") == name)
        header = file_headers(one).orderBy("file").select(
            F.lit(0).alias("_k"), F.lit("").alias("file"), F.lit(0).cast("long").alias("line_no"), F.col("header").alias("text")
        ).limit(1)
        rejects = classify(one, {name: RAW_SOURCES[name]}).where(~F.col("valid")).select(
            F.lit(1).alias("_k"), "file", "line_no", "text"
        )
        path = f"{root}/{name}"
        write_lines(header.unionByName(rejects), path, "text", ["_k", "file", "line_no"], RAW_SOURCES[name].charset)
        rows.append((name, *export_size(spark, path)))
    return spark.createDataFrame(rows, "source string, lines bigint, bytes bigint")


def repair_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected line, its repaired text and whether repair makes it well formed."""
    rejects = classify(_lines(spark, tables_dir)).where(~F.col("valid")).select(
        "source", "file", "line_no", F.col("text").alias("line")
    )
    checked = repair_lines(rejects, read_table(spark, tables_dir, "repair_rules"))
    return checked.select("source", "file", "line_no", "repaired_line", "n_fields", "ok")


def repair_to_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages raw lines, then repairs every source's rejects into its stage table."""
    layout = LakeLayout(new_run_root(spark, "repair"))
    raw = read_table(spark, tables_dir, "raw_lines")
    reports = stage_job(spark, raw, layout)
    names = [r.source for r in reports if r.status != "header_mismatch"]
    return repair_job(spark, layout, read_table(spark, tables_dir, "repair_rules"), "repair-1", names)
