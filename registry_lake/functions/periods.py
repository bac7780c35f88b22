"""Period parsing: registries carry months as compact codes or as date text.

* Compact rule: characters 1-4 are the year and 5-6 the month, each an
  integer or NULL, with no range check (``202113`` is month 13, ``2021`` has no
  month, ``20210304`` is March 2021).
* Date rule: ``yyyy-MM-dd`` optionally followed by a space or ``T`` and
  anything; every other form (``dd/MM/yyyy``, junk, NULL) gives NULL.  Nothing
  is guessed, and nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_ISO_DATE_TEXT = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"


def strict_int(text: Column) -> Column:
    """``text`` as an int when it is an integer literal, else NULL."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def compact_year(code: Column) -> Column:
    return strict_int(F.substring(code, 1, 4))


def compact_month(code: Column) -> Column:
    return strict_int(F.substring(code, 5, 2))


def date_value(text: Column) -> Column:
    """The date of ``yyyy-MM-dd[ T...]`` text, NULL for any other form."""
    return F.when(
        text.rlike(_ISO_DATE_TEXT),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def period_columns(value: Column, kind: str) -> tuple[Column, Column]:
    """(year, month) of a period column under the ``compact`` or ``date`` rule."""
    if kind == "compact":
        return compact_year(value), compact_month(value)
    if kind == "date":
        d = date_value(value)
        return F.year(d), F.month(d)
    raise ValueError(f"unknown period kind {kind!r}")


def month_key(year: Column, month: Column) -> Column:
    """``yyyyMM`` as an int when the year is known and the month is 1-12."""
    return F.when(
        year.isNotNull() & month.between(1, 12), year * F.lit(100) + month
    )


def month_index(yyyymm: Column) -> Column:
    """Months since year 0, so that calendar-month distances are differences."""
    return (yyyymm / 100).cast("int") * 12 + (yyyymm % 100) - 1
