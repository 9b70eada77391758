"""Strict parsing of the text values found in tracker records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, since $ would also match before a final line break.
# ISO 8601 instant ending in a literal Z, with an optional fraction of a second.
UTC_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
# The same, with a numeric offset such as +02:00 allowed in place of the Z.
OFFSET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def utc_time(text: Column) -> Column:
    """Timestamp of a literal-Z ISO time naming a real instant, else NULL.

    Offsets, bare dates, the text ``null`` and impossible dates such as
    2025-02-30 all give NULL.  The shape is checked first because a plain cast
    would also accept bare dates and one-digit months.
    """
    return F.when(text.rlike(UTC_TIME_PATTERN), text.try_cast("timestamp"))


def offset_time(text: Column) -> Column:
    """Timestamp of an ISO time ending in Z or a numeric offset, converted to UTC."""
    return F.when(text.rlike(OFFSET_TIME_PATTERN), text.try_cast("timestamp"))


def integer_or_null(text: Column) -> Column:
    """The integer spelled by ``text`` when it fits 64 bits, else NULL
    (``"x"``, ``"12.5"``, ``"#12"`` and padded text are all NULL)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
