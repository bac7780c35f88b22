"""Quality rules with thresholds that adapt to each language and source.

Every text is measured by built-in functions.  The spread of each measure is
kept in mergeable quantile sketches (KLL) per language and source; their
quartiles give the limits that replace fixed cutoffs.  Sketches of small groups
are too rough, so such a group uses those of its language, or of everything,
merged from the same sketches.  Limits are joined back to the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.store import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A group with fewer texts borrows the limits of the next wider one.
LEAST_TEXTS = 200
# A limit lies this many interquartile ranges beyond the quartile, and at least so far from it.
RANGES = 4
MARGINS = {"word_length": 1.5, "symbol_share": 0.05, "duplicate_line_share": 0.5, "repeated_word_share": 0.3}


def _repeated(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more."""
    ends = F.sequence(F.lit(2), F.size(words) - 1)
    windows = F.sort_array(F.transform(ends, lambda i: F.struct(F.xxhash64(F.get(words, i - 2), F.get(words, i - 1), F.get(words, i)).alias("h"), i.alias("i"))))
    return windows


def measured(docs: DataFrame) -> DataFrame:
    """Per document the counts that rules look at; a null text counts as one without words.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    in three-word windows found twice or more, first ones included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(
        "doc_id", "lang", "source", words.alias("words"), lines.alias("lines"), F.char_length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols")
    )
    base = base.withColumn("windows", F.when(F.size("words") > 3, _repeated(F.col("words"))))
    same = F.filter(
        "windows",
        lambda w, k: (w["h"] == F.get("windows", k - 1)["h"]) | (w["h"] == F.get("windows", k + 1)["h"]),
    )
    ends = F.transform(same, lambda w: w["i"])
    covered = F.array_union(F.array_union(ends, F.transform(ends, lambda i: i - 1)), F.transform(ends, lambda i: i - 2))
    return base.select(
        "doc_id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _limits(sketches: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Lower and upper limits of each measure per group of ``keys``, from merged sketches."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in names))

    def bounds(m: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(RANGES * (high - low), F.lit(MARGINS[m]))
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m)

    return merged.select(*keys, "n", F.struct(*(bounds(m) for m in names)).alias("limits"))


def judged(docs: DataFrame) -> DataFrame:
    """``measured`` documents with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves.
    The others are kept unless a measure lies outside the limits of their
    language and source.  A null language or source is a group of its own.
    """
    rows = measured(docs)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    share = {
        "word_length": F.col("word_chars") / F.col("n_words"),
        "symbol_share": F.col("n_symbols") / F.col("word_chars"),
        "duplicate_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_word_share": F.col("n_repeat_words") / F.col("n_words"),
    }
    names = list(share)
    rows = stored(rows.withColumn("base_failed", failed), "measures")
    shares = rows.withColumns({m: F.when(F.col("n_words") > 0, c) for m, c in share.items()})
    sound = shares.where(~F.col("base_failed"))
    sketches = sound.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in names))
    sketches = stored(sketches, "sketches")

    own = _limits(sketches, ["lang", "source"], names).where(F.col("n") >= LEAST_TEXTS).select(F.col("lang").alias("l1"), F.col("source").alias("s1"), F.col("limits").alias("own"))
    wide = _limits(sketches, ["lang"], names).where(F.col("n") >= LEAST_TEXTS).select(F.col("lang").alias("l2"), F.col("limits").alias("wide"))
    every = _limits(sketches, [], names).select(F.col("limits").alias("every"), F.lit(1).alias("one"))
    joined = (
        shares.join(own, F.col("lang").eqNullSafe(F.col("l1")) & F.col("source").eqNullSafe(F.col("s1")), "left")
        .join(wide, F.col("lang").eqNullSafe(F.col("l2")), "left")
        .withColumn("one", F.lit(1))
        .join(F.broadcast(every), "one", "left")  # a single row
        .withColumn("limits", F.coalesce("own", "wide", "every"))
    )
    inside = reduce(Column.__and__, (F.col(m).between(F.col("limits")[m]["low"], F.col("limits")[m]["high"]) for m in names))
    return joined.select(*rows.columns, F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(True))).alias("kept"))
