"""Reading the stored tables with fixed schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "payload string, repo string, tag string"
PAGE_SCHEMA = "run_id bigint, repo string, tag string, page int, body string"
SYNC_RUN_SCHEMA = "run_id bigint, repo string, since date, tag string, started_at timestamp"


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    # a given schema also spares the job that would read file footers to infer one
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only issue snapshots: ``payload`` JSON text, requested ``repo``, batch ``tag``."""
    return _read(spark, folder, "raw_issues", RAW_SCHEMA)


def raw_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only pull-request snapshots, same columns as :func:`raw_issues`."""
    return _read(spark, folder, "raw_prs", RAW_SCHEMA)


def raw_pr_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only snapshots of PR reviews and comments, same columns as :func:`raw_issues`."""
    return _read(spark, folder, "raw_pr_activity", RAW_SCHEMA)


def issue_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages of the issue feed, one JSON array ``body`` per page."""
    return _read(spark, folder, "issue_pages", PAGE_SCHEMA)


def pr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages of the pull-request listing."""
    return _read(spark, folder, "pr_pages", PAGE_SCHEMA)


def sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sync request: requested repo, optional ``since``, batch tag, start time."""
    return _read(spark, folder, "sync_runs", SYNC_RUN_SCHEMA)
