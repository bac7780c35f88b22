"""Raw delivery lines: decoding, and reading delimited text files.

The raw zone holds delimited Latin-1 text with a header line.  Inside the
lake, raw lines are handled as ``(source, file, line_no, line)`` where
``line`` holds the bytes of one physical line without its newline; decoding
and the carriage return of CRLF files are handled here, once.

``read_text_source`` reads files of the raw zone into that shape.  Spark's
text source keeps the undecoded bytes, so any ASCII-compatible charset can be
decoded afterwards; line numbers are assigned per file from the position of
each line in the file (block start, then scan order), so the first line of a
file is found without collecting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions.text import decode_line, drop_trailing_cr
from registry_lake.session import measured


def decode_lines(raw: DataFrame, charset: str = "ISO-8859-1") -> DataFrame:
    """``(source, file, line_no, text)`` with ``text`` decoded and one trailing CR dropped."""
    return raw.select(
        "source", "file", "line_no", drop_trailing_cr(decode_line(F.col("line"), charset)).alias("text")
    )


def read_text_source(spark: SparkSession, paths: Sequence[str], source: str) -> tuple[DataFrame, DataFrame]:
    """Text files of one source: their lines ``(source, file, line_no, line)``, and line 1 of each.

    ``paths`` are files or directories, read as one table with all that lies
    below them.  Lines split on LF only; a trailing CR stays in the bytes and
    is dropped when decoding.  ``line_no`` counts from 1 within each file.  The
    text is read once here and once by whatever reads the lines.
    """
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
    tagged = df.select(
        # The listing encodes blanks and other characters, but writes a plus as it is.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").cast("binary").alias("line"),
    )
    # Within a split, ids are consecutive in scan order; a split's first line
    # number is one plus the lines of the file's earlier splits.  Only the
    # small (file, split) table is aggregated and windowed; it is stored, so
    # that Spark knows its size when it joins it to the lines.
    splits = tagged.groupBy("file", "_block").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n"), F.min_by("line", "_seq").alias("_line")
    )
    in_order = Window.partitionBy("file").orderBy("_block")
    before = F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = F.when(F.row_number().over(in_order) == 1, F.col("_line"))
    known = measured(splits.select("file", "_block", "_first_seq", before.alias("_offset"), first.alias("_line")), "splits")
    lines = tagged.join(known.drop("_line"), ["file", "_block"]).select(
        F.lit(source).alias("source"),
        "file",
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).cast("long").alias("line_no"),
        "line",
    )
    firsts = known.where("_line is not null").select(F.lit(source).alias("source"), "file", F.lit(1).cast("long").alias("line_no"), F.col("_line").alias("line"))
    return lines, firsts


def short_name(path: Column) -> Column:
    """The end of a file's name with a digest of its path: unique, and short enough for the name of a partition."""
    return F.concat(F.right(F.regexp_extract(path, r"([^/]*)$", 1), F.lit(60)), F.lit("-"), F.substring(F.md5(path.cast("binary")), 1, 12))


def read_text_lines(spark: SparkSession, paths: Sequence[str], source: str) -> DataFrame:
    """The lines of :func:`read_text_source` alone."""
    return read_text_source(spark, paths, source)[0]


def file_headers(lines: DataFrame) -> DataFrame:
    """``(source, file, header)``: the decoded first line of every file."""
    return lines.where(F.col("line_no") == 1).select("source", "file", F.col("text").alias("header"))
