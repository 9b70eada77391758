"""Stored tables whose readers change over to new files all at once.

A table's data lies in folders that are written once and never changed.  A log
beside the tables says which folders count.  Rows that a stopped job left behind
aren't in the log, so nobody reads them, and running the job again is safe.  One
log entry can release several tables together.

One job at a time may write under a root.  Folders that no longer count stay until
whoever keeps the storage deletes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "releases"
LOG_SCHEMA = "version long, name string, part string, folder string"


@dataclass(frozen=True)
class Written:
    """A folder of new rows for the table ``name``, relative to the tables' root.

    Once released, it replaces the folder that the same ``part`` had before.
    """

    name: str
    folder: str
    part: str = ""


def write_new(df: DataFrame, root: str, name: str) -> Written:
    """Write ``df`` to a new folder, which replaces the whole table once released."""
    folder = f"{name}/{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    return Written(name, folder)


def write_more(df: DataFrame, root: str, name: str) -> Written:
    """Write ``df`` to a new folder, which adds to the table once released."""
    new = write_new(df, root, name)
    return Written(name, new.folder, new.folder)


def write_parts(df: DataFrame, root: str, name: str, part: Column) -> list[Written]:
    """Write ``df`` with a folder for each value of ``part``, which replaces that part alone once released."""
    folder = f"{name}/{uuid.uuid4().hex}"
    df.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/{folder}")
    found = df.sparkSession.read.schema("part string").parquet(f"{root}/{folder}").distinct().collect()
    return [Written(name, f"{folder}/part={r['part']}", r["part"]) for r in found]


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def release(spark: SparkSession, root: str, *written: Written) -> None:
    """Let readers see the written folders, all at the same moment."""
    log = _log(spark, root)
    last = log.agg(F.max("version")).first()[0] if log is not None else 0
    rows = [(last + 1, w.name, w.part, w.folder) for w in written]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def released(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The folder that counts for each part of the table ``name``; empty before its first release.

    Nothing written before the whole table was last replaced counts.
    """
    log = _log(spark, root)
    if log is None:
        return {}
    newest = log.where(F.col("name") == name).groupBy("part").agg(F.max("version").alias("version"), F.max_by("folder", "version").alias("folder"))
    rows = newest.collect()
    start = max((r["version"] for r in rows if not r["part"]), default=0)
    return {r["part"]: f"{root}/{r['folder']}" for r in rows if r["version"] >= start}


def written_table(spark: SparkSession, root: str, *written: Written) -> DataFrame:
    """The rows of written folders, released or not."""
    return spark.read.parquet(*[f"{root}/{w.folder}" for w in written])
