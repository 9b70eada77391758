"""Backlog and velocity: opened, closed and open counts over time.

The daily backlog is dense (every repository gets every day, zeros included)
but is built without pairing issues with days.  Each issue emits at most four
dated events plus a marker on the first calendar day; events are summed per
(repo, day), and one window per repository, in date order, turns the summed
deltas into the running open count and expands each event day into the days
up to the next one.  Work grows with issues + repositories x days, never with
issues x days; the input is read once, and a window partition holds at most
one row per calendar day of one repository, so the largest repository does
not skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.calendar import as_date, midnight, monday, org_of

DEFAULT_START = dt.date(2025, 1, 1)

BACKLOG_COLUMNS = ["date", "repo", "opened_today", "closed_today", "open_issues"]


def calendar_days(start, end) -> Column:
    """Every date from ``start`` to ``end`` inclusive; empty when reversed."""
    lo, hi = as_date(start), as_date(end)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def _event(day: Column, opened: int, closed: int, delta: int) -> Column:
    return F.struct(
        day.alias("date"),
        F.lit(opened).alias("opened"),
        F.lit(closed).alias("closed"),
        F.lit(delta).alias("delta"),
    )


def daily_backlog(issues: DataFrame, as_of, start=DEFAULT_START) -> DataFrame:
    """Opened, closed and open issue counts for every repository and day.

    An issue is open on day d when ``created_at`` is not NULL and at or before
    the midnight starting d, and ``closed_at`` is NULL or on a later date;
    ``state`` is ignored.  So an issue created at 10:00 is first open the next
    day, and NULL-created issues still count as closed.  The input may be all
    curated snapshots or one row per issue.
    """
    lo, hi = as_date(start), as_date(as_of)
    created, closed = F.col("created_at"), F.col("closed_at")
    created_day, closed_day = F.to_date(created), F.to_date(closed)
    # first day the issue counts as open, raised to the calendar start
    first_open = F.greatest(
        F.when(midnight(created_day) == created, created_day).otherwise(F.date_add(created_day, 1)), lo
    )
    live = created.isNotNull() & (closed.isNull() | (closed_day > first_open))

    def in_range(day: Column) -> Column:
        return day.isNotNull() & (day >= lo) & (day <= hi)

    events = F.filter(
        F.array(
            F.when(lo <= hi, _event(lo, 0, 0, 0)),  # marks the repository as present
            F.when(in_range(created_day), _event(created_day, 1, 0, 0)),
            F.when(in_range(closed_day), _event(closed_day, 0, 1, 0)),
            F.when(live & (first_open <= hi), _event(first_open, 0, 0, 1)),
            F.when(live & in_range(closed_day), _event(closed_day, 0, 0, -1)),
        ),
        lambda e: e.isNotNull(),
    )
    daily = (
        issues.select("repo", F.explode(events).alias("e"))
        .select("repo", "e.*")
        .groupBy("repo", "date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("delta").alias("delta"))
    )
    # One pass per repository in date order: the running sum of the deltas is
    # the open count, and each event day stands for every day up to the next.
    by_day = Window.partitionBy("repo").orderBy("date")
    marked = daily.select(
        "repo",
        "date",
        "opened",
        "closed",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open_issues"),
        F.lead("date").over(by_day).alias("next_date"),
    )
    day = F.col("day")
    filled = marked.select(
        "*", F.explode(F.sequence(F.col("date"), F.coalesce(F.date_sub("next_date", 1), hi))).alias("day")
    )
    return filled.select(
        day.alias("date"),
        "repo",
        F.when(day == F.col("date"), F.col("opened")).otherwise(0).cast("long").alias("opened_today"),
        F.when(day == F.col("date"), F.col("closed")).otherwise(0).cast("long").alias("closed_today"),
        F.col("open_issues").cast("long").alias("open_issues"),
    )


def weekly_velocity(backlog: DataFrame, prs: DataFrame) -> DataFrame:
    """Issues closed and PRs merged per repository and Monday week.

    ``issues_closed`` sums the backlog's daily closings, so the edge weeks are
    partial.  PRs count in their merge week.  Both sides are aggregated before
    the left join, which keeps only weeks and repositories in the backlog; a
    NULL repo never matches a PR.
    """
    weeks = backlog.groupBy(monday(F.col("date")).alias("week_start"), "repo").agg(
        F.sum("closed_today").cast("long").alias("issues_closed")
    )
    merged = (
        prs.filter(F.col("merged_at").isNotNull())
        .groupBy(monday(F.col("merged_at")).alias("week_start"), "repo")
        .agg(F.count("*").alias("prs_merged"))
    )
    return weeks.join(merged, ["week_start", "repo"], "left").select(
        "week_start", "repo", "issues_closed", F.coalesce("prs_merged", F.lit(0)).cast("long").alias("prs_merged")
    )


def weekly_cohort(curated_basic: DataFrame, *by: str) -> DataFrame:
    """The weekly cohort table, per creation week (and optionally per ``by`` columns).

    ``opened_count`` counts issues created that week that are still in state
    'open'; ``closed_in_same_week`` counts those closed in their creation week.
    Rows without a creation time are dropped and empty weeks have no row.
    """
    week = monday(F.col("created_at"))
    return (
        curated_basic.filter(F.col("created_at").isNotNull())
        .groupBy(*by, week.alias("week_start"))
        .agg(
            F.count_if(F.col("state") == "open").alias("opened_count"),
            F.count_if(F.col("closed_at").isNotNull() & (monday(F.col("closed_at")) == week)).alias(
                "closed_in_same_week"
            ),
        )
        .select(*by, "week_start", "opened_count", "closed_in_same_week")
    )


def weekly_backlog(backlog: DataFrame) -> DataFrame:
    """Per repository and Monday week: issues opened and closed in the week, and
    issues open on the week's last calendar day (a burn-down series).

    ``backlog`` is a daily backlog; the open count is taken with ``max_by`` on
    the date, a fixed-width aggregate that combines partially inside tasks.
    """
    return backlog.groupBy("repo", monday(F.col("date")).alias("week_start")).agg(
        F.sum("opened_today").cast("long").alias("opened"),
        F.sum("closed_today").cast("long").alias("closed"),
        F.max_by("open_issues", "date").alias("open_at_week_end"),
        F.max("date").alias("week_end"),
    )


def org_daily_backlog(backlog: DataFrame) -> DataFrame:
    """The daily backlog summed from repositories to their organisations."""
    return (
        backlog.groupBy(org_of(F.col("repo")).alias("org"), "date")
        .agg(
            F.count("repo").alias("repos"),
            F.sum("opened_today").alias("opened_today"),
            F.sum("closed_today").alias("closed_today"),
            F.sum("open_issues").alias("open_issues"),
        )
        .select("org", "date", "repos", "opened_today", "closed_today", "open_issues")
    )


def org_weekly_velocity(velocity: DataFrame) -> DataFrame:
    """Weekly closings and merges summed from repositories to organisations."""
    return velocity.groupBy(org_of(F.col("repo")).alias("org"), "week_start").agg(
        F.sum("issues_closed").cast("long").alias("issues_closed"),
        F.sum("prs_merged").cast("long").alias("prs_merged"),
    )


def stream_day_counts(issues: DataFrame) -> DataFrame:
    """Opened and closed counts per (repo, UTC date) with no calendar filling."""
    events = F.filter(
        F.array(
            F.when(F.col("created_at").isNotNull(), F.struct(F.to_date("created_at").alias("date"),
                                                              F.lit(1).alias("opened"), F.lit(0).alias("closed"))),
            F.when(F.col("closed_at").isNotNull(), F.struct(F.to_date("closed_at").alias("date"),
                                                             F.lit(0).alias("opened"), F.lit(1).alias("closed"))),
        ),
        lambda e: e.isNotNull(),
    )
    return (
        issues.select("repo", F.explode(events).alias("e"))
        .groupBy("repo", F.col("e.date").alias("date"))
        .agg(F.sum("e.opened").cast("long").alias("opened"), F.sum("e.closed").cast("long").alias("closed"))
    )
