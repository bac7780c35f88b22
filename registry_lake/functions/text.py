"""Delimited-text fields as column expressions.

A delivery line is decoded from its charset, loses one trailing carriage
return (CRLF files) and is split on its separator.  In quote-aware mode a
double-quoted field may hold the separator; the split then happens only at
separators followed by an even number of quotes.  Lines without any quote
take the plain split, which is the common and cheap case.  Trailing empty
fields count, so ``a,b,`` has three fields and an empty line has one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\s\x{1c}-\x{1f}"


def decode_line(raw: Column, charset: str = "ISO-8859-1") -> Column:
    """Bytes to text in ``charset`` (an ASCII-compatible one, e.g. Latin-1)."""
    return F.decode(raw, charset)


def drop_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _plain_pattern(separator: str) -> str:
    return r"\Q" + separator + r"\E" if separator != "\\" else re.escape(separator)


# Stands for a separator outside quotes while a line is split; no single-byte charset has it.
_MARK = "\ue000"


def split_fields(text: Column, separator: str, quoted: bool = True) -> Column:
    """Array of raw field texts (quotes kept), trailing empty fields included.

    With ``quoted``, a separator counts only if an even number of quotes
    follows it.  The text is cut at its quotes, so the work is linear in its
    length however many quoted fields it has.
    """
    plain = F.split(text, F.lit(_plain_pattern(separator)), -1)
    if not quoted:
        return plain
    pieces = F.split(text, '"', -1)
    outside = F.transform(
        pieces,
        lambda piece, at: F.when((F.size(pieces) - at) % 2 == 1, F.replace(piece, F.lit(separator), F.lit(_MARK))).otherwise(piece),
    )
    return F.when(F.instr(text, '"') > 0, F.split(F.array_join(outside, '"'), _MARK, -1)).otherwise(plain)


def field_count(text: Column, separator: str, quoted: bool = True) -> Column:
    return F.size(split_fields(text, separator, quoted))


def unquote_field(field: Column) -> Column:
    """Removes enclosing double quotes (``""`` inside becomes ``"``); '' becomes NULL."""
    unquoted = F.when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)
    return F.when(unquoted != "", unquoted)


def strip_outer_space(text: Column) -> Column:
    """Removes leading and trailing Unicode white space, like ``str.strip``."""
    return F.regexp_replace(text, rf"(?U)^[{_SPACE}]+|[{_SPACE}]+\z", "")


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text (NULL stays NULL)."""
    return text.rlike(rf"(?U)^[{_SPACE}]*\z")


def label(text: Column) -> Column:
    """A label in upper case without outer white space; NULL if nothing is left."""
    plain = F.upper(strip_outer_space(text))
    return F.when(plain != "", plain)
