"""Column expressions used by every job.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none evaluates Python per row.
"""

from registry_lake.functions.amounts import amount
from registry_lake.functions.codes import code_format_ok, normalize_code
from registry_lake.functions.ids import id_status, valid_id
from registry_lake.functions.periods import (
    compact_month,
    compact_year,
    date_value,
    month_index,
    month_key,
    period_columns,
    strict_int,
)
from registry_lake.functions.text import (
    decode_line,
    drop_trailing_cr,
    field_count,
    is_blank,
    split_fields,
    strip_outer_space,
    unquote_field,
)

__all__ = [
    "amount",
    "code_format_ok",
    "compact_month",
    "compact_year",
    "date_value",
    "decode_line",
    "drop_trailing_cr",
    "field_count",
    "id_status",
    "is_blank",
    "month_index",
    "month_key",
    "normalize_code",
    "period_columns",
    "split_fields",
    "strict_int",
    "strip_outer_space",
    "unquote_field",
    "valid_id",
]
