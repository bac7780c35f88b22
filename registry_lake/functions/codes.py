"""ICD-10-style diagnosis codes.

Stored codes vary in case, dots and spacing (``I219``, ``i219``, ``I21.9``,
``I219 ``).  The normal form is upper case with dots and all white space
removed; a well-formed code is a letter, two digits and an optional digit or
letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dots plus Unicode white space, including the separator controls 0x1C-0x1F.
_DROP = r"(?U)[.\s\x{1c}-\x{1f}]"
_WELL_FORMED = r"^[A-Z][0-9]{2}[0-9A-Z]?$"


def normalize_code(code: Column) -> Column:
    return F.regexp_replace(F.upper(code), _DROP, "")


def code_format_ok(code: Column) -> Column:
    return code.rlike(_WELL_FORMED)
