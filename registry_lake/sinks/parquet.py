"""Parquet writers with the rerun rules of the lake.

* ``overwrite`` replaces a table completely.
* ``overwrite_partitions`` replaces only the partitions present in the new
  rows (dynamic partition overwrite), so a batch or a year can be rebuilt
  alone and a rerun of the same batch adds nothing.
* ``replace_partitions`` also empties the partitions that are to be replaced
  and get no new rows.
* ``write_capped`` caps rows per file and refuses an existing path unless
  asked to replace it.
* ``sized_file_count`` is the number of evenly sized files for a size target.
* ``fan_out`` writes one table per label from one long-form table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1 << 20


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces only the partitions that ``df`` writes; others stay as they were."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


@contextmanager
def open_partitions(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Writes inside keep up to ``most`` partitions of a task open at once, instead of sorting all its rows by partition.

    Sorting whole rows spills to disk when a task has many.  This is a setting
    of the session, so other writes must not begin or end it at the same time.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; any error but a missing one is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], replaced: Column) -> None:
    """Makes ``df`` all that the table holds where ``replaced``, a condition on partition columns, is true.

    Partitions that get no new rows are emptied, after the new rows are
    written; what does not meet the condition stays as it was.
    """
    spark = df.sparkSession

    def partitions() -> set[tuple[str, str]]:
        """Each partition's folder with the first of its files."""
        if not table_exists(spark, path):
            return set()
        file = F.col("_metadata.file_path")
        found = spark.read.parquet(path).where(replaced).select(F.regexp_extract(file, "^(.*)/", 1).alias("folder"), file.alias("file"))
        return {(r["folder"], r["file"]) for r in found.groupBy("folder").agg(F.min("file").alias("file")).collect()}

    before = partitions()
    overwrite_partitions(df, path, partition_by)
    # Written partitions have new files only.
    left = {unquote(folder) for folder, _ in before & partitions()}
    nothing = spark.createDataFrame([], df.drop(*partition_by).schema)
    run_concurrently([lambda folder=folder: overwrite(nothing, folder) for folder in sorted(left)])


def rows_per_file_cap(target_mib: int, bytes_per_row: int = 128) -> int:
    """Rows per file for a size target at an assumed row width (32 MiB -> 262,144)."""
    return max(1, target_mib * MIB // bytes_per_row)


def write_capped(df: DataFrame, path: str, max_rows_per_file: int, replace: bool = False) -> None:
    """At most ``max_rows_per_file`` rows per output file; an existing path is
    an error unless ``replace`` is true."""
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )


def sized_file_count(rows: int, columns: int, target_bytes: int = 7 * MIB, bytes_per_cell: int = 8) -> int:
    return max(1, rows * columns * bytes_per_cell // target_bytes)


def fan_out(
    spark: SparkSession,
    long_df: DataFrame,
    label: str,
    tables: Iterable[tuple[str, object, Sequence[str]]],
    root: str,
    write: Callable[[DataFrame, str], None] = overwrite,
) -> dict[str, str]:
    """One table per ``(name, label value, columns)`` from a long-form table.

    The long table is written once, partitioned by ``label``; each named table
    is then written from its own partition, so the input of ``long_df`` is
    scanned a single time however many tables there are.  ``write`` stores a
    table at its path.
    """
    # A fresh staging folder per call, so concurrent fan-outs never share one.
    long_path = f"{root}/_long_{label}_{uuid.uuid4().hex[:12]}"
    overwrite(long_df, long_path, partition_by=[label])
    written = spark.read.parquet(long_path)
    jobs = []
    paths = {}
    for name, value, columns in tables:
        path = f"{root}/{name}"
        part = written.where(F.col(label) == F.lit(value)).select(*columns)
        jobs.append(lambda part=part, path=path: write(part, path))
        paths[name] = path
    run_concurrently(jobs)
    return paths


def run_concurrently(jobs: Sequence[Callable[[], object]], max_workers: int = 8) -> list[object]:
    """Runs independent Spark actions from driver threads so their (small)
    jobs share the cluster instead of queuing one after another."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]
