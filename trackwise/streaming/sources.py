"""Streaming reads of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.sources.tables import PAGE_SCHEMA, RAW_SCHEMA, SYNC_RUN_SCHEMA


def page_stream(spark: SparkSession, inbox: str, files_per_batch: int = 64) -> DataFrame:
    """Page files (``run_id, repo, tag, page, body``) as they land in ``inbox``."""
    return spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)


def raw_stream(spark: SparkSession, inbox: str, files_per_batch: int = 64) -> DataFrame:
    """Raw snapshot files (``payload, repo, tag``) as they are appended to ``inbox``."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)


def run_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Files of sync runs as they are recorded in ``inbox``."""
    return spark.readStream.schema(SYNC_RUN_SCHEMA).parquet(inbox)
