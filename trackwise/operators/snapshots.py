"""Snapshot history: the newest snapshot per issue or PR, and state changes.

Every sync appends a snapshot of each record it fetched, and PR syncs refetch
the full history, so raw tables hold many rows per record.  The newest
snapshot is chosen by ``updated_at``, then batch ``tag``, then payload text, a
total order that makes the choice deterministic and lets repeated loads
collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.calendar import as_date, midnight, whole_days
from trackwise.operators.curate import ISSUE_COLUMNS, PR_COLUMNS, curate_issues, curate_prs

LATEST_ISSUE_COLUMNS = [
    "repo", "issue_number", "title", "state", "created_at", "closed_at", "updated_at",
    "labels", "author", "assignee", "is_bug", "is_feature", "tag",
]
LATEST_PR_COLUMNS = [
    "repo", "pr_number", "title", "state", "created_at", "merged_at", "closed_at", "updated_at",
    "author", "additions", "deletions", "changed_files", "tag",
]


def newest_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest (updated_at, tag, payload).

    A grouped ``max`` over a struct led by the ordering columns: it aggregates
    partially inside each task before the shuffle, so repeated loads of the
    same batch and a hot repository's many snapshots shrink early.  The key
    includes the record number, so no single group is large.
    """
    rest = [c for c in columns if c not in keys and c not in ("updated_at", "tag", "payload")]
    best = F.max(F.struct("updated_at", "tag", "payload", *rest)).alias("best")
    return rows.groupBy(*keys).agg(best).select(*keys, "best.*").select(*columns)


def without_repeated_loads(raw: DataFrame) -> DataFrame:
    """Raw rows with each (repo, payload) text once, under its greatest tag.

    Every newest-snapshot rule gives the same over these rows as over all of
    them, and compacting them again, or with further batches, loses nothing.
    """
    return raw.groupBy("repo", "payload").agg(F.max("tag").alias("tag")).select("payload", "repo", "tag")


def latest_issue_snapshot(raw_issues: DataFrame) -> DataFrame:
    """One curated row per (repo, issue_number): its newest snapshot, with
    ``updated_at`` and the batch ``tag``."""
    cur = curate_issues(raw_issues, extra=("updated_at", "tag", "payload")).filter(
        F.col("repo").isNotNull() & F.col("issue_number").isNotNull() & F.col("updated_at").isNotNull()
    )
    return newest_per_key(cur, ["repo", "issue_number"], LATEST_ISSUE_COLUMNS)


def latest_pr_snapshot(raw_prs: DataFrame) -> DataFrame:
    """One curated row per (repo, pr_number): its newest snapshot."""
    cur = curate_prs(raw_prs, extra=("updated_at", "tag", "payload")).filter(
        F.col("repo").isNotNull() & F.col("pr_number").isNotNull() & F.col("updated_at").isNotNull()
    )
    return newest_per_key(cur, ["repo", "pr_number"], LATEST_PR_COLUMNS)


def _issue_states(raw_issues: DataFrame) -> DataFrame:
    return curate_issues(raw_issues, extra=("updated_at",)).filter(
        F.col("repo").isNotNull() & F.col("issue_number").isNotNull() & F.col("updated_at").isNotNull()
    )


def issue_state_changes(raw_issues: DataFrame) -> DataFrame:
    """Each issue's open/closed history: its first observed state and every
    later snapshot whose state differs from the one before it.

    Snapshots are first reduced to distinct (issue, updated_at, state), then a
    window per issue compares neighbours.  A window partition is one issue's
    history, which stays small even in the largest repository.
    """
    snaps = (
        _issue_states(raw_issues)
        .filter(F.col("state").isNotNull())
        .select("repo", "issue_number", "updated_at", "state")
        .distinct()
    )
    order = Window.partitionBy("repo", "issue_number").orderBy("updated_at", "state")
    with_prev = snaps.withColumn("previous_state", F.lag("state").over(order)).withColumn(
        "n", F.row_number().over(order)
    )
    return with_prev.filter((F.col("n") == 1) | (F.col("previous_state") != F.col("state"))).select(
        "repo", "issue_number", F.col("updated_at").alias("changed_at"), "previous_state", "state"
    )


def reopened_issues(raw_issues: DataFrame) -> DataFrame:
    """Issues seen closed in one snapshot and open in a strictly later one.

    Repeated copies of a snapshot are first collapsed into a count (a partial
    aggregation, so a batch loaded many times shrinks inside each task).  A
    window per issue over its distinct snapshots then finds the earliest closed
    one, and the grouped sum that follows reuses the window's partitioning.
    """
    snaps = (
        _issue_states(raw_issues)
        .groupBy("repo", "issue_number", "updated_at", "state")
        .agg(F.count("*").alias("copies"))
    )
    per_issue = Window.partitionBy("repo", "issue_number")
    first_closed = F.min(F.when(F.col("state") == "closed", F.col("updated_at"))).over(per_issue)
    reopened = (F.col("state") == "open") & (F.col("updated_at") > F.col("first_closed"))
    counted = (
        snaps.withColumn("first_closed", first_closed)
        .groupBy("repo", "issue_number")
        .agg(
            F.sum(F.when(reopened, F.col("copies")).otherwise(0)).cast("long").alias("reopen_count"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    return counted.filter(F.col("reopen_count") > 0).select("repo", "issue_number", "reopen_count", "last_updated_at")


def stale_open_issues(latest_issues: DataFrame, as_of) -> DataFrame:
    """Open issues whose newest snapshot is older than 30 days before ``as_of``."""
    day = as_date(as_of)
    cut = midnight(F.date_sub(day, 30))
    return latest_issues.filter((F.col("state") == "open") & (F.col("updated_at") < cut)).select(
        "repo",
        "issue_number",
        "title",
        "assignee",
        "updated_at",
        whole_days(F.col("updated_at"), midnight(day)).alias("idle_days"),
    )


def lifetime_histogram(latest_issues: DataFrame) -> DataFrame:
    """Closed issues per repository and whole days open; closed before created counts negative."""
    closed = latest_issues.filter(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
    days = whole_days(F.col("created_at"), F.col("closed_at")).alias("days_open")
    return closed.groupBy("repo", days).agg(F.count("*").alias("issues"))


__all__ = [
    "ISSUE_COLUMNS", "PR_COLUMNS", "LATEST_ISSUE_COLUMNS", "LATEST_PR_COLUMNS",
    "newest_per_key", "latest_issue_snapshot", "latest_pr_snapshot",
    "issue_state_changes", "reopened_issues", "stale_open_issues", "lifetime_histogram",
]
