"""Text exports in a delivery charset.

Each line is encoded to the target charset inside the JVM (characters the
charset cannot hold become ``?`` first) and written by the text writer, which
stores the encoded bytes unchanged followed by LF.  Empty lines stay lines.
Rows are written in the order of ``order_by`` across part files (a global
sort), so concatenating the part files in name order gives the export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OUTSIDE_LATIN1 = r"[^\x{00}-\x{FF}]"


def write_lines(df: DataFrame, path: str, text: str, order_by: Sequence[str], charset: str = "ISO-8859-1") -> None:
    """Writes ``text`` of every row as one LF-terminated line, replacing ``path``."""
    value = F.col(text)
    if charset.upper() in ("ISO-8859-1", "LATIN1", "LATIN-1"):
        value = F.regexp_replace(value, _OUTSIDE_LATIN1, "?")
    encoded = F.encode(F.coalesce(value, F.lit("")), charset).cast("string")
    ordered = df.orderBy(*order_by).select(encoded.alias("value"))
    ordered.write.mode("overwrite").option("lineSep", "\n").text(path)


def export_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """``(lines, bytes)`` of an export folder, measured on the files as written."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("length")
    n_bytes = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    n_lines = spark.read.option("lineSep", "\n").text(path).count()
    return int(n_lines), int(n_bytes)
