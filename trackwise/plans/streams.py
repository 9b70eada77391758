"""Streaming and incremental-merge entry points over a folder of stored tables.

Each streams the stored table's own files until all are processed, and returns
the table that the stream maintains.  A stored table may be one file or a folder of
files; the pattern after its name lets a stream read either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.plans.tables import Tables
from trackwise.session import run_folder, use_utc
from trackwise.streaming import ingest, state


def stream_ingest_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the issue-feed pages of ``folder`` continuously; returns the raw issues appended."""
    use_utc(spark)
    root = run_folder(spark, "stream_ingest_issues")
    ingest.await_all(ingest.ingest_issue_stream(spark, f"{folder}/issue_pages.parquet*", f"{folder}/sync_runs.parquet*", root))
    return ingest.ingested_issues(spark, root)


def stream_ingest_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the PR listing pages of ``folder`` continuously; returns the raw PRs appended."""
    use_utc(spark)
    root = run_folder(spark, "stream_ingest_prs")
    ingest.await_all(ingest.ingest_pr_stream(spark, f"{folder}/pr_pages.parquet*", root))
    return spark.read.parquet(f"{root}/raw_prs")


def stream_curate_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw issues of ``folder`` as a stream; returns the curated table."""
    use_utc(spark)
    root = run_folder(spark, "stream_curate_issues")
    ingest.await_all([ingest.curate_issue_stream(spark, f"{folder}/raw_issues.parquet*", root)])
    return spark.read.parquet(f"{root}/issues")


def stream_latest_issue_state(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the newest issue snapshots up to date as the raw issues of ``folder`` stream in."""
    use_utc(spark)
    root = run_folder(spark, "stream_latest_issue_state")
    ingest.await_all([state.latest_issue_stream(spark, f"{folder}/raw_issues.parquet*", root)])
    return state.issue_state(spark, f"{root}/issue_state")


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running opened and closed counts per repository and day as raw issues stream in."""
    use_utc(spark)
    root = run_folder(spark, "stream_daily_counts")
    ingest.await_all([state.daily_count_stream(spark, f"{folder}/raw_issues.parquet*", root)])
    return state.daily_counts(spark, f"{root}/daily_counts")


def upsert_issue_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every raw issue batch of ``folder`` into a current-state issue table."""
    path = run_folder(spark, "upsert_issue_state") + "/issue_state"
    state.upsert_issue_batches(Tables(spark, folder).raw_issues, path)
    return state.issue_state(spark, path)


def upsert_pr_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every raw PR batch of ``folder`` into a current-state PR table."""
    path = run_folder(spark, "upsert_pr_state") + "/pr_state"
    state.upsert_pr_batches(Tables(spark, folder).raw_prs, path)
    return state.pr_state(spark, path)
