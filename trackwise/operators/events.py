"""Counting several kinds of dated events per key and Monday week in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.calendar import monday


def weekly_event_counts(rows: DataFrame, key: str, events: dict) -> DataFrame:
    """Count rows per (key, Monday week) of several event times at once.

    Each row emits one (week, flags) element per event that happened, and one
    aggregation sums the flags, so the input is read and shuffled once.
    """
    names = list(events)
    items = []
    for name, (when, ts) in events.items():
        flags = [F.lit(1 if other == name else 0).alias(other) for other in names]
        items.append(F.when(when, F.struct(monday(ts).alias("week_start"), *flags)))
    exploded = rows.select(key, F.explode(F.filter(F.array(*items), lambda e: e.isNotNull())).alias("e"))
    return exploded.groupBy(key, F.col("e.week_start").alias("week_start")).agg(
        *[F.sum(f"e.{n}").cast("long").alias(n) for n in names]
    )
