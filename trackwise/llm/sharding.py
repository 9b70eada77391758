"""Even and stable placement of documents on shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

import xxhash

SLOTS = 65_537  # a prime, so that every step size visits all slots


def lookup_table(shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of each slot.

    Every shard has its own order of preference over the slots.  Shards take turns
    and each claims its first free slot, so that their shares differ by one slot at
    most and few slots change hands when the number of shards changes.
    """
    if not 0 < shards <= slots:
        raise ValueError(f"the number of shards must be from 1 to {slots}")
    names = [f"shard-{s}" for s in range(shards)]
    place = [xxhash.xxh64_intdigest(n, 1) % slots for n in names]
    step = [xxhash.xxh64_intdigest(n, 2) % (slots - 1) + 1 for n in names]
    owner, left = [-1] * slots, slots
    while True:
        for shard in range(shards):
            at = place[shard]
            while owner[at] >= 0:
                at = (at + step[shard]) % slots
            owner[at], place[shard] = shard, (at + step[shard]) % slots
            left -= 1
            if not left:
                return owner


def place_on_shards(spark: SparkSession, documents: DataFrame, shards: int = 256) -> DataFrame:
    """``doc_id``, ``slot`` and ``shard`` of every document.

    The slot comes from the doc_id's hash alone, so a repeated id keeps its shard
    and rows without an id share one.  The lookup table has a fixed number of rows
    and is broadcast.
    """
    schema = StructType([StructField("slot", LongType()), StructField("shard", LongType())])
    table = spark.createDataFrame(list(enumerate(lookup_table(shards))), schema)
    slots = documents.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot"))
    return slots.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
