"""Column expressions shared by the jobs and reports.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and is pushed into scans where possible.
"""

from voltlake.functions.columns import (
    DECIMAL_PATTERN,
    DAY_OR_INSTANT_PATTERN,
    event_month,
    is_data_file,
    norm_id,
    listed_path,
    normalize_path,
    parse_day_or_instant,
    parse_decimal,
    strip_ws,
    usable_measure,
    utc_instant,
    zoneless,
)

__all__ = [
    "DECIMAL_PATTERN",
    "DAY_OR_INSTANT_PATTERN",
    "event_month",
    "is_data_file",
    "norm_id",
    "listed_path",
    "normalize_path",
    "parse_day_or_instant",
    "parse_decimal",
    "strip_ws",
    "usable_measure",
    "utc_instant",
    "zoneless",
]
