"""Exact order statistics that aggregate in parallel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_median(column: str) -> Column:
    """The ceil(n/2)-th smallest value of ``column`` (NULLs ignored).

    ``percentile_disc`` keeps a count per distinct value and merges partial
    buffers across tasks, so a hot group is pre-aggregated before the shuffle.
    Day and hour counts have few distinct values, which keeps the buffers small.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")
