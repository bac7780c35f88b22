"""Data-quality profiles of stage tables.

Profiles are aggregations over whole tables: every column of a table is
profiled from one scan (the columns are stacked and aggregated with partial
aggregation before the shuffle), and repeated-row counts group on all
columns, NULL equal to NULL, with a SHA-256 digest in place of all text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.text import is_blank


def column_profile(df: DataFrame) -> DataFrame:
    """``(column_name, rows, nulls, blanks, distinct_values)`` for every column.

    A table without rows has zeros.  Values are compared exactly; blanks are non-NULL values that are empty or
    only white space.
    """
    cols = [c for c in df.columns]
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    found = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank(v), F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count(v).alias("distinct_values"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")]
    return every.join(found, "column_name", "left").select("column_name", *numbers)


def duplicate_profile(df: DataFrame) -> DataFrame:
    """``(rows, distinct_rows, duplicate_rows, max_copies)`` of a whole table."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    # Lengths tell null from empty, and keep apart texts that are cut into columns differently.
    lengths = F.concat_ws(",", *(F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in texts))
    digest = F.unhex(F.sha2(F.concat_ws("|", lengths, *texts), 256)).alias("_digest")
    copies = df.groupBy(digest, *(c for c in df.columns if c not in texts)).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.max("_copies"), F.lit(0)).cast("long").alias("max_copies"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "max_copies")
