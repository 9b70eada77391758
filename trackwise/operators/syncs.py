"""Sync runs: what each run fetched and kept, and how runs cover time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.calendar import window_start
from trackwise.sources.pages import classify_feed_records


def ingest_counts(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Rows per (repo, kind, tag) in the raw tables, repeats included."""
    rows = raw_issues.select("repo", F.lit("issues").alias("kind"), "tag").unionByName(
        raw_prs.select("repo", F.lit("prs").alias("kind"), "tag")
    )
    return rows.groupBy("repo", "kind", "tag").agg(F.count("*").alias("rows"))


def feed_filter_counts(issue_pages: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """Per run: pages, unreadable pages, and how the feed's records split into
    pull requests, records outside the window and kept issues.

    Pages are parsed once: a page without records stays as one row without a position.
    """
    is_record = F.col("position").isNotNull()
    return (
        classify_feed_records(issue_pages, sync_runs, every_page=True)
        .groupBy("run_id")
        .agg(
            F.count_if(~is_record | (F.col("position") == 1)).alias("pages"),
            F.count_if(~F.col("readable")).alias("unreadable_pages"),
            F.count("position").alias("records"),
            F.count_if(is_record & F.col("is_pr")).alias("prs"),
            F.count_if(is_record & ~F.col("is_pr") & ~F.col("in_window")).alias("outside_window"),
            F.count_if(is_record & ~F.col("is_pr") & F.col("in_window")).alias("kept"),
        )
    )


def tag_collisions(sync_runs: DataFrame) -> DataFrame:
    """Batch tags written by runs with different windows, so one landing file replaced another."""
    return (
        sync_runs.groupBy("repo", "tag")
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct(window_start(F.col("since"), F.col("started_at"))).alias("windows"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .filter(F.col("windows") >= 2)
    )


def sync_freshness(sync_runs: DataFrame) -> DataFrame:
    """Per repository: runs, last start and its tag, runs without ``since``, distinct tags."""
    return sync_runs.groupBy("repo").agg(
        F.count("*").alias("runs"),
        F.max("started_at").alias("last_started_at"),
        F.max_by("tag", F.struct("started_at", "run_id")).alias("last_tag"),
        F.count_if(F.col("since").isNull()).alias("runs_without_since"),
        F.count_distinct("tag").alias("distinct_tags"),
    ).select("repo", "runs", "last_started_at", "last_tag", "runs_without_since", "distinct_tags")


def sync_gaps(sync_runs: DataFrame) -> DataFrame:
    """Periods no sync covered: a run whose window starts after every earlier run had ended.

    A window per repository over its runs in start order; one repository's
    runs are a handful per week, so partitions stay small.
    """
    order = Window.partitionBy("repo").orderBy("started_at", "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    runs = sync_runs.select(
        "repo", "run_id", "started_at", window_start(F.col("since"), F.col("started_at")).alias("gap_end")
    ).withColumn("gap_start", F.max("started_at").over(earlier))
    return runs.filter(F.col("gap_end") > F.col("gap_start")).select("repo", "run_id", "gap_start", "gap_end")


def sync_run_counts(outcomes: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """Per run found in the fetched pages: issue records kept and PR records loaded.

    ``outcomes`` has the pages' records (see ``pages.sync_outcomes``).  Runs whose pages
    were empty or unreadable report zeros.
    """
    loaded = F.col("payload").isNotNull()
    counts = outcomes.groupBy("run_id").agg(
        F.count_if(loaded & (F.col("kind") == "issues")).alias("issues"), F.count_if(loaded & (F.col("kind") == "prs")).alias("prs")
    )
    return counts.join(sync_runs.select("run_id", "repo", "tag"), "run_id").select("run_id", "repo", "tag", "issues", "prs")
