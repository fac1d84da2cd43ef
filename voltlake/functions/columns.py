"""Scalar rules used across datasets.

The raw files are published by hand-maintained exports, so measures arrive as
text with padding, decimal commas or placeholders such as ``n/d``. The silver
layer accepts a measure only when its trimmed text is a plain decimal number
with ``.`` as separator; anything else becomes NULL without dropping the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as separator: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar day, optionally followed by a time of day.
DAY_OR_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def zoneless(value: dt.datetime | str) -> Column:
    """A zoneless time as a literal. Its text is passed on, because a datetime
    would be read in the zone of the host or session."""
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_instant(value: dt.datetime | str) -> Column:
    """A UTC clock reading as an instant, whatever the session's zone."""
    return F.lit(f"{value}+00:00").cast("timestamp")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Text to double under the silver rule; anything that is not a plain
    decimal number (``'1,5'``, ``''``, ``'n/d'``, ``'NaN'``) becomes NULL."""
    t = strip_ws(_col(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_day_or_instant(c: str | Column) -> Column:
    """ENA day text to ``timestamp_ntz``: ``YYYY-MM-DD`` is midnight,
    ``YYYY-MM-DD HH:MM:SS`` that instant, anything else (``DD/MM/YYYY``,
    impossible dates, empty text) NULL."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(DAY_OR_INSTANT_PATTERN), t.try_cast("timestamp_ntz"))


def norm_id(c: str | Column) -> Column:
    """Identifier key: trimmed and upper-cased, so ``' se '`` equals ``'SE'``."""
    return F.upper(strip_ws(_col(c)))


def normalize_path(c: str | Column) -> Column:
    """One spelling per file: drop a leading ``file://`` or ``file:`` and decode
    percent escapes. A literal ``+`` stays a plus sign; a malformed escape keeps
    the text as it is."""
    bare = F.regexp_replace(_col(c), r"^file:(//)?", "")
    return F.coalesce(F.try_url_decode(F.replace(bare, F.lit("+"), F.lit("%2B"))), bare)


def listed_path(c: str | Column) -> Column:
    """A path from a folder listing, which has no escapes, spelled like the
    :func:`normalize_path` of a scan's ``_metadata.file_path``."""
    return F.regexp_replace(_col(c), r"^file:(//)?", "")


def event_month(ts: str | Column) -> Column:
    """Calendar month of an event time as ``YYYY-MM`` (NULL for a NULL time)."""
    return F.date_format(_col(ts), "yyyy-MM")


def is_data_file(file_name: str | Column, size_bytes: str | Column) -> Column:
    """What a reader treats as data: not hidden (``_``/``.`` prefix), not empty."""
    name = _col(file_name)
    return (~name.startswith("_")) & (~name.startswith(".")) & (_col(size_bytes) > 0)


def usable_measure(c: str | Column) -> Column:
    """A double that is neither NULL nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)
