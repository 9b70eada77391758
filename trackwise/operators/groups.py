"""Groups that links between rows form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.sources.sinks import stored


def components(pairs: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for each id in ``pairs``.

    ``pairs`` has the linked ids ``a`` and ``b``.  With ``within``, ids are only
    known together with those columns, and links never leave them.

    Each round links every id's neighbours to the smallest of them, first its
    larger ones, then its smaller ones, until only stars are left.  The number of
    rounds grows with the logarithm of a group's size.
    """
    keys = [*within, "a"]

    def linked(a, b):
        return [*within, F.col(a).alias("a"), F.col(b).alias("b")]

    once = pairs.where("a != b").select(*within, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = stored(once, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64(*keys, "b"))).first()
        if not now[0] or now == state:
            found = links.select(*linked("a", "b")).union(links.select(*linked("b", "b")).distinct())
            return found.withColumnsRenamed({"a": "id", "b": "component_id"})
        state = now
        both = links.select(*linked("a", "b")).union(links.select(*linked("b", "a")))
        least = both.groupBy(*keys).agg(F.min("b").alias("low")).select(*keys, F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, keys).select(*linked("b", "low")).distinct()
        lowest = larger.groupBy(*keys).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, keys).where("b != low").select(*linked("b", "low"))
        links = stored(smaller.union(lowest).distinct().withColumnRenamed("low", "b"), "links")
