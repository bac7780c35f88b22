"""Person-id rules.

Ids are pseudonyms compared as exact text: ``"01"`` and ``"1"`` are different
persons.  The id ``"1"`` stands for an unknown person and, like NULL, never
takes part in linkage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ID = "1"


def valid_id(person: Column) -> Column:
    return person.isNotNull() & (person != F.lit(UNKNOWN_ID))


def id_status(person: Column) -> Column:
    """missing, unknown, non_digit, zero_padded or ordinary (first that applies)."""
    return (
        F.when(person.isNull() | (F.trim(person) == ""), "missing")
        .when(person == F.lit(UNKNOWN_ID), "unknown")
        .when(person.rlike("[^0-9]"), "non_digit")
        .when(person.startswith("0"), "zero_padded")
        .otherwise("ordinary")
    )
