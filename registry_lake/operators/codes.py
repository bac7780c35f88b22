"""Grouping diagnosis codes into disease and comorbidity categories.

The mappings are small lookup tables supplied by the caller: a disease
mapping ``(code, category)`` with each code once, and comorbidity prefixes
``(prefix, grp)`` where a code matches every prefix it starts with.  Spark
knows the size of their files and sends them to every task while they are
small, so the large side (encounters, deaths) is not shuffled for the lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.codes import normalize_code
from registry_lake.operators.linkage import names_in_mask

MASK_BITS = 63


class DuplicateCodeError(ValueError):
    """A code mapping lists the same code more than once."""


def require_unique_codes(mapping: DataFrame, key: str = "code") -> DataFrame:
    """Raises :class:`DuplicateCodeError` when ``key`` repeats; returns ``mapping``."""
    dup = mapping.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(5).collect()
    if dup:
        raise DuplicateCodeError(f"codes mapped more than once: {[r[key] for r in dup]}")
    return mapping


def assign_category(df: DataFrame, code_column: str, mapping: DataFrame, out: str = "category") -> DataFrame:
    """Adds ``code`` (normal form of ``code_column``) and its ``category`` (NULL if unmapped).

    A left join on the normalised code: rows are never lost or doubled,
    because the mapping is checked to hold each code once.
    """
    lookup = require_unique_codes(mapping.select("code", F.col("category").alias(out)))
    with_code = df.withColumn("code", normalize_code(F.col(code_column)))
    return with_code.join(lookup, "code", "left")


def code_prefixes(code: F.Column, max_len: int) -> F.Column:
    """Array of the distinct prefixes of ``code`` up to ``max_len`` characters."""
    n = F.least(F.length(code), F.lit(max_len))
    return F.when(
        n > 0,
        F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(code, F.lit(1), i))),
    )


def comorbidity_matches(codes: DataFrame, prefixes: DataFrame, code_column: str = "code") -> DataFrame:
    """Rows of ``codes`` paired with every group whose prefix their code starts with.

    Each code is expanded into its own prefixes (up to the longest prefix in
    the table) and equi-joined to the prefix table, so no range or
    pattern join is needed.
    """
    table = prefixes.select("prefix", "grp").distinct()
    max_len = table.agg(F.max(F.length("prefix"))).first()[0] or 0
    expanded = codes.withColumn("prefix", F.explode(code_prefixes(F.col(code_column), max_len)))
    return expanded.join(table, "prefix").drop("prefix")


def groups_held(matches: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """``key`` and its ``groups``: those of ``names`` that any of its rows in ``matches`` has as ``grp``, in the order of ``names``.

    Each group is a bit of a mask, so all rows of a key become one short row
    before they are shuffled.  More groups than a mask has bits take several.
    """
    parts = [names[i : i + MASK_BITS] for i in range(0, max(len(names), 1), MASK_BITS)]
    masks = []
    for k, part in enumerate(parts):
        bits = F.create_map(*[x for i, n in enumerate(part) for x in (F.lit(n), F.lit(1 << i))]).cast("map<string,bigint>")
        masks.append(F.bit_or(F.element_at(bits, F.col("grp"))).alias(f"_mask{k}"))
    groups = F.concat(*(names_in_mask(F.col(f"_mask{k}"), part).cast("array<string>") for k, part in enumerate(parts)))
    return matches.groupBy(key).agg(*masks).select(key, groups.alias("groups"))
