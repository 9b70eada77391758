"""JSON Lines landing files.

Each ingested record is written as one line ``{"payload": <record>}`` into the
file set of its (repo, kind, tag).  The folders are Hive-style partitions of
the real repo value, so two repos never share files even when they differ only
by '/' or letter case.  Writing a tag again replaces only that tag's files
(dynamic partition overwrite).

Folders nest as kind, tag, repo.  A sync fetches many repositories but few tags, so
this order needs the fewest new folders, which storage makes one at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_SCHEMA = "payload string, repo string, kind string, tag string"
FOLDERS = ["kind", "tag", "repo"]
# Characters that partition folders spell as a percent sign and two digits.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def envelope(records: DataFrame) -> DataFrame:
    """Wrap each ``payload`` JSON text under a ``payload`` key, as one line of text."""
    return records.select(
        F.concat(F.lit('{"payload":'), F.col("payload"), F.lit("}")).alias("value"), "repo", "kind", "tag"
    )


def write_landing(records: DataFrame, path: str, fetched: DataFrame | None = None) -> None:
    """Write ``payload, repo, kind, tag`` rows as landing files under ``path``.

    ``fetched`` may list the (repo, kind, tag) batches that were fetched.  One
    without records gets an empty line, which readers skip, so that it replaces
    what an earlier fetch left there.

    The ``rebalance`` hint groups each landing partition's rows before the
    write, so a task writes few files, and adaptive execution splits a hot
    repository's partition over several tasks instead of one.
    """
    lines = envelope(records)
    if fetched is not None:
        empty = fetched.join(records.select("repo", "kind", "tag").distinct(), ["repo", "kind", "tag"], "left_anti")
        lines = lines.unionByName(empty.select(F.lit("").alias("value"), "repo", "kind", "tag"))
    (
        lines
        .hint("rebalance", "repo", "kind", "tag")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FOLDERS)
        .text(path)
    )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Load landing files with the fixed one-column ``payload`` schema.

    The record comes back as its JSON text; repo, kind and tag come from the
    file's place and stay strings (no partition type inference).
    """
    return spark.read.schema(LANDING_SCHEMA).json(path).select("payload", "repo", "kind", "tag")


def batch_folder(repo: str, kind: str, tag: str) -> str:
    """Where a batch's files lie, below the landing folder."""

    def spelled(value: str) -> str:
        return _ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value)

    return f"kind={spelled(kind)}/tag={spelled(tag)}/repo={spelled(repo)}"


def read_batches(spark: SparkSession, path: str, batches: DataFrame) -> DataFrame:
    """Load only the landing files of ``batches`` (``repo``, ``kind``, ``tag``).

    Their folders are named to the reader, so it doesn't list or open what other
    syncs landed.  Only these names pass through the calling process.
    """
    folders = [f"{path}/{batch_folder(*b)}" for b in batches.select("repo", "kind", "tag").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).option("basePath", path).json(folders).select("payload", "repo", "kind", "tag")
