"""Remove passages that repeat across or within texts, found by windows of lines.

Every three consecutive non-blank lines are one window, known by hashes.  So
are one or two lines of more than 50 words together, and all lines of a text
that has fewer than three.  Of the windows that occur more than once anywhere,
the first occurrence by ``doc_id`` and position stays; the lines that any later
occurrence covers go.  Windows overlap, so a repeated passage of any length
goes as a whole.  All of it is SQL expressions: texts are cut and hashed once,
counting is partial before the shuffle, and whole texts meet only the small
list of lines that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.store import stored

WINDOW_LINES = 3
# Passages of more words count as windows however few lines they have.
PASSAGE_WORDS = 50


def _spots(text: Column) -> Column:
    """The non-blank lines of a text, each with its place among all lines."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), F.btrim(line, F.lit(" \t\r\f\v")).alias("line")))
    return F.filter(lines, lambda x: x["line"] != "")


def without_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``lines_removed``.

    Lines are compared without surrounding blanks.  A text with fewer than
    ``window`` non-blank lines goes as a whole if an earlier text has just the
    same ones.  Null texts and rows without ``doc_id`` stay as they are.  Rows
    that share a ``doc_id`` count as one document: neither is a later copy of
    the other.  Other columns pass through; an existing column
    ``lines_removed`` is replaced.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _spots(F.col("text").cast("string")).alias("spots"))
    hashed = texts.where(F.size("spots") > 0).select(
        "doc_id",
        F.transform("spots", lambda x: F.xxhash64(x["line"])).alias("h"),
        F.transform("spots", lambda x: F.hash(x["line"])).alias("g"),
        F.transform("spots", lambda x: F.size(F.split(x["line"], r"\s+"))).alias("words"),
    )
    hashed = stored(hashed, "lines")

    def of_lines(n: int) -> Column:
        """The windows of ``n`` lines of a text."""

        def counts(i: Column) -> Column:
            if n == window:
                return i + n <= F.size("h")
            return (i + n <= F.size("h")) & ((F.size("h") == n) | (sum(F.get("words", i + k) for k in range(n)) > PASSAGE_WORDS))

        def whole(i: Column) -> Column:
            return F.struct(
                i.alias("pos"),
                F.lit(n).alias("n"),
                F.xxhash64(*(F.get("h", i + k) for k in range(n))).alias("a"),
                F.hash(*(F.get("g", i + k) for k in range(n))).alias("b"),
            )

        return F.transform(F.filter(F.sequence(F.lit(0), F.size("h") - 1), counts), whole)

    windows = hashed.select("doc_id", F.inline(F.concat(*(of_lines(n) for n in range(1, window + 1)))))
    spot_of = F.struct("doc_id", "pos")
    first = windows.groupBy("a", "b").agg(F.min(spot_of).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    later = windows.join(first, ["a", "b"]).where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("pos") > F.col("first.pos")))
    covered = later.groupBy("doc_id").agg(F.collect_set(F.struct("pos", "n")).alias("passages")).withColumnRenamed("doc_id", "id")

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own")).join(covered, F.col("own") == F.col("id"), "left")
    places = F.array_distinct(F.flatten(F.transform("passages", lambda p: F.sequence(p["pos"], p["pos"] + p["n"] - 1))))
    text = F.col("row.text").cast("string")
    lines = F.split(text, "\n", -1)
    gone = F.transform("places", lambda p: F.get(F.col("spots"), p)["at"])
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    cut = (
        rows.withColumn("places", places)
        .withColumn("spots", F.when(F.col("places").isNotNull(), _spots(text)))
        .withColumn("lines", F.when(F.col("places").isNotNull(), lines))
        .withColumn("gone", gone)
        .withColumn("cut", F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n"))
    )
    columns = [F.coalesce("cut", text).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return cut.select(*columns, F.coalesce(F.size("places"), F.lit(0)).alias("lines_removed"))
