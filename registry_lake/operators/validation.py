"""Validation of raw delivery lines against their source's declared width.

Rules, per source (separator and width from :mod:`registry_lake.registries`):

* Line 1 of each file is its header; every line of that file equal to it is
  a header line: neither data nor counted.
* A data line is valid when it splits into exactly the declared number of
  fields; in quote-aware mode a double-quoted field may hold the separator.
  Trailing empty fields count.  Blank lines are rejected.
* Valid lines become stage rows: fields named by position, enclosing quotes
  removed, empty fields NULL, other text unchanged.

Headers are one row per file.  They are stored first, so that Spark knows their
size and joins them without shuffling the lines while they are few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.text import split_fields, unquote_field
from registry_lake.registries import RAW_SOURCES, RawSource
from registry_lake.session import measured
from registry_lake.sources.raw import file_headers


def _per_source(sources: Mapping[str, RawSource], make) -> Column:
    expr = None
    for name, src in sources.items():
        branch = make(src)
        expr = F.when(F.col("source") == name, branch) if expr is None else expr.when(F.col("source") == name, branch)
    return expr if expr is not None else F.lit(None)


def fields_of(sources: Mapping[str, RawSource], quoted: bool = True, text: str = "text") -> Column:
    return _per_source(sources, lambda s: split_fields(F.col(text), s.separator, quoted))


def header_check(
    lines: DataFrame, sources: Mapping[str, RawSource] = RAW_SOURCES, headers: DataFrame | None = None
) -> DataFrame:
    """``(source, file, header, n_columns, width_ok, same_as_first)`` per file.

    ``same_as_first`` compares with the header of the source's first file in
    file-name order (exact and ordered).  ``headers`` (``source, file, header``)
    defaults to line 1 of each file in ``lines``.
    """
    headers = file_headers(lines) if headers is None else headers
    n_cols = _per_source(sources, lambda s: F.size(split_fields(F.col("header"), s.separator, quoted=False)))
    width = _per_source(sources, lambda s: F.lit(s.width))
    first = headers.groupBy("source").agg(F.min_by("header", "file").alias("_first"))
    return (
        headers.join(first, "source")
        .select(
            "source", "file", "header",
            n_cols.cast("int").alias("n_columns"),
            F.coalesce(n_cols == width, F.lit(False)).alias("width_ok"),
            (F.col("header") == F.col("_first")).alias("same_as_first"),
        )
    )


def classify(
    lines: DataFrame,
    sources: Mapping[str, RawSource] = RAW_SOURCES,
    quoted: bool = True,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Data lines with ``fields``, ``n_fields``, ``expected_fields``, ``valid``, ``reason``.

    Header lines are removed; every other line is kept, valid or not.
    ``headers`` (``source, file, header``) defaults to line 1 of each file in
    ``lines``; an incremental job passes the headers of all files seen so far.
    """
    known = measured(file_headers(lines), "headers") if headers is None else headers.select("source", "file", "header")
    joined = lines.join(known, ["source", "file"], "left")
    data = joined.where(F.col("header").isNull() | (F.col("text") != F.col("header"))).drop("header")
    with_fields = data.withColumns(
        {
            "fields": fields_of(sources, quoted),
            "expected_fields": _per_source(sources, lambda s: F.lit(s.width)),
        }
    ).withColumn("n_fields", F.size("fields"))
    blank = F.col("text") == ""
    exact = F.col("n_fields") == F.col("expected_fields")
    valid = ~blank & F.coalesce(exact, F.lit(False))
    reason = (
        F.when(valid, F.lit(None))
        .when(blank, "blank")
        .when(F.col("expected_fields").isNull(), "unknown_source")
        .when(F.col("n_fields") < F.col("expected_fields"), "too_few_fields")
        .otherwise("too_many_fields")
    )
    return with_fields.withColumns({"valid": valid, "reason": reason.cast("string")})


def stage_rows(valid_lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Stage rows of one source: fields named by position, unquoted, '' as NULL."""
    return valid_lines.select(
        *keep, *[unquote_field(F.get(F.col("fields"), i)).alias(c) for i, c in enumerate(columns)]
    )


def reject_rows(classified: DataFrame) -> DataFrame:
    """The reject table: ``(source, file, line_no, line, n_fields, expected_fields, reason)``."""
    return classified.where(~F.col("valid")).select(
        "source", "file", "line_no", F.col("text").alias("line"),
        F.col("n_fields").cast("int"), F.col("expected_fields").cast("int"), "reason",
    )
