"""Column-level building blocks: JSON access, strict value parsing, calendar
arithmetic and exact statistics.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from trackwise.functions.calendar import (
    midnight,
    monday,
    org_of,
    whole_days,
    whole_hours,
    window_start,
)
from trackwise.functions.json import (
    has_key,
    json_array,
    label_names,
    scalar_text,
    typed_rows,
    whole_value,
)
from trackwise.functions.stats import lower_median
from trackwise.functions.values import integer_or_null, offset_time, utc_time

__all__ = [
    "midnight", "monday", "org_of", "whole_days", "whole_hours", "window_start",
    "has_key", "json_array", "label_names", "scalar_text", "typed_rows", "whole_value",
    "lower_median", "integer_or_null", "offset_time", "utc_time",
]
