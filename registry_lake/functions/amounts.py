"""Money amounts stored as text (``1234.50``, ``1234,50``, ``0``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_AMOUNT_TEXT = r"^[0-9]+([.,][0-9]+)?$"


def amount(text: Column) -> Column:
    """Digits with an optional decimal part after '.' or ','; otherwise NULL."""
    return F.when(
        text.rlike(_AMOUNT_TEXT), F.regexp_replace(text, ",", ".").try_cast("double")
    )
