"""One function per derived table or report over the stored tables.

Each takes the session and the folder holding the raw tables and returns a
lazy DataFrame; the reporting parameters default to the shipped period
(:data:`REPORT_START`, :data:`REPORT_AS_OF`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators import backlog, digest, hotspots, outlook, payloads, people, pulls, quality, reviews, similar, snapshots, syncs, threads
from trackwise.operators.digest import outline_digest
from trackwise.plans.tables import (
    HISTORY_FIRST,
    HISTORY_LAST,
    REPORT_AS_OF,
    REPORT_START,
    Tables,
    mondays,
)
from trackwise.session import run_folder
from trackwise.sources import pages


# Curated tables ---------------------------------------------------------------------------

def curate_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Typed issues, one per raw row."""
    return Tables(spark, folder).issues


def curate_issues_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Basic issue curation: text ids, offset-aware times, no repository."""
    return Tables(spark, folder).issues_basic


def curate_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pull requests, one per raw row."""
    return Tables(spark, folder).prs


def latest_issue_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of each issue."""
    return Tables(spark, folder).latest_issues


def latest_pr_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot of each pull request."""
    return Tables(spark, folder).latest_prs


def issue_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per issue snapshot and label."""
    return hotspots.issue_labels(Tables(spark, folder).issues)


# Backlog and velocity -----------------------------------------------------------------------

def daily_backlog(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Daily opened, closed and open issues per repository, over every snapshot row."""
    return backlog.daily_backlog(Tables(spark, folder).issues, as_of, start)


def weekly_velocity(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly issues closed (from the backlog) and PRs merged per repository."""
    t = Tables(spark, folder)
    return backlog.weekly_velocity(backlog.daily_backlog(t.issues, as_of, start), t.prs)


def weekly_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly cohort: per creation week, still-open issues and same-week closings."""
    return backlog.weekly_cohort(Tables(spark, folder).issues_basic)


def weekly_cohort_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly cohort split by repository."""
    return backlog.weekly_cohort(Tables(spark, folder).issues, "repo")


def daily_backlog_latest(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """The daily backlog over one snapshot per issue."""
    return backlog.daily_backlog(Tables(spark, folder).latest_issues, as_of, start)


def weekly_velocity_latest(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly velocity with each issue and PR counted once."""
    t = Tables(spark, folder)
    return backlog.weekly_velocity(backlog.daily_backlog(t.latest_issues, as_of, start), t.latest_prs)


def weekly_backlog(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly opened, closed and week-end open issues per repository, one snapshot per issue."""
    return backlog.weekly_backlog(daily_backlog_latest(spark, folder, start=start, as_of=as_of))


def org_daily_backlog(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """The daily backlog rolled up to organisations."""
    return backlog.org_daily_backlog(daily_backlog(spark, folder, start=start, as_of=as_of))


def org_weekly_velocity(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly velocity rolled up to organisations."""
    return backlog.org_weekly_velocity(weekly_velocity(spark, folder, start=start, as_of=as_of))


# Pull requests -----------------------------------------------------------------------------

def pr_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days from creation to merge for every merged PR row."""
    return pulls.pr_cycle_times(Tables(spark, folder).prs)


def pr_cycle_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly merged PRs with mean, median and longest cycle time."""
    return pulls.pr_cycle_stats(Tables(spark, folder).latest_prs)


def pr_cycle_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile cycle time per repository."""
    return pulls.pr_cycle_quantiles_approx(Tables(spark, folder).latest_prs)


def pr_cycle_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Merged PRs and their cycle days per repository and change-size bucket."""
    return pulls.pr_cycle_by_size(Tables(spark, folder).latest_prs)


def pr_size_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly PRs opened and the lines and files they changed."""
    return pulls.pr_size_weekly(Tables(spark, folder).latest_prs)


def pr_flow_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly PRs opened, merged and closed unmerged."""
    return pulls.pr_flow_weekly(Tables(spark, folder).latest_prs)


def open_pr_age(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Open PRs per repository with median and oldest age."""
    return pulls.open_pr_age(Tables(spark, folder).latest_prs, as_of)


# Reviews and comments ----------------------------------------------------------------------

def pr_review_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per PR, how long its author waited for the first response and the first review."""
    t = Tables(spark, folder)
    return reviews.pr_review_latency(t.latest_prs, t.pr_activity)


def review_latency_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly PRs opened, answered and reviewed, with the median waits."""
    return reviews.review_latency_weekly(pr_review_latency(spark, folder))


def pr_issue_links(spark: SparkSession, folder: str) -> DataFrame:
    """The issues each PR resolves, and the hours from issue to merge."""
    t = Tables(spark, folder)
    return reviews.pr_issue_links(t.raw_prs, t.pr_activity, t.latest_issues)


def work_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and PRs that mention one another, grouped into threads of work."""
    t = Tables(spark, folder)
    return threads.work_threads(t.raw_issues, t.raw_prs, t.pr_activity)


def similar_issues(spark: SparkSession, folder: str) -> DataFrame:
    """For each open issue, the earlier issue with the most similar title."""
    return similar.similar_issues(Tables(spark, folder).latest_issues)


def backlog_forecast(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Per repository, issues open now and probably open in four weeks."""
    return outlook.backlog_forecast(Tables(spark, folder).latest_issues, as_of)


def emerging_topics(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Per repository, the title words that rose most in the last 30 days."""
    return outlook.emerging_topics(Tables(spark, folder).latest_issues, as_of)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Issue and PR numbers that no sync loaded, and since when to fetch them."""
    t = Tables(spark, folder)
    return outlook.backfill_plan(t.issues, t.prs)


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the raw payloads with its JSON types and batches."""
    t = Tables(spark, folder)
    return payloads.payload_fields({"issues": t.raw_issues, "prs": t.raw_prs, "activity": t.raw_pr_activity})


# Hotspots and labels -----------------------------------------------------------------------

def bug_hotspots(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Per repository and bug label: 30-day openings and closings, median days to close."""
    return hotspots.bug_hotspots(Tables(spark, folder).issues, as_of)


def bug_hotspots_approx(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Bug hotspots with the median days to close taken from a mergeable quantile sketch."""
    return hotspots.bug_hotspots(Tables(spark, folder).issues, as_of, approximate=True)


def bug_hotspots_latest(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Bug hotspots counting each issue once by its newest snapshot."""
    return hotspots.bug_hotspots(Tables(spark, folder).latest_issues, as_of)


def hotspot_history(spark: SparkSession, folder: str, *, first=HISTORY_FIRST, last=HISTORY_LAST) -> DataFrame:
    """Bug hotspots as they stood on every Monday of a span."""
    return hotspots.hotspot_history(Tables(spark, folder).issues, mondays(first, last))


def top_hotspots(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF, n: int = 15) -> DataFrame:
    """The hotspots with most recent openings, ranked."""
    return hotspots.top_hotspots(bug_hotspots(spark, folder, as_of=as_of), n)


def label_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Issues and open issues per repository and label."""
    return hotspots.label_usage(Tables(spark, folder).latest_issues)


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that differ only by case or surrounding spaces."""
    return hotspots.label_variants(Tables(spark, folder).issues)


def bug_share_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly issues opened and the share flagged as bugs."""
    return hotspots.bug_share_weekly(Tables(spark, folder).latest_issues)


# People and ages -----------------------------------------------------------------------------

def author_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly issues opened, PRs opened and PRs merged per author."""
    t = Tables(spark, folder)
    return people.author_weekly_activity(t.latest_issues, t.latest_prs)


def assignee_open_load(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Open issues per repository and assignee with the oldest creation time."""
    return people.assignee_open_load(Tables(spark, folder).latest_issues, as_of)


def open_issue_age(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Open issues per repository by age bucket."""
    return people.open_issue_age(Tables(spark, folder).latest_issues, as_of)


def time_to_close_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly issues created and closed with median days to close."""
    return people.time_to_close_monthly(Tables(spark, folder).latest_issues)


def stale_open_issues(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """Open issues idle for more than 30 days."""
    return snapshots.stale_open_issues(Tables(spark, folder).latest_issues, as_of)


def issue_lifetime_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Closed issues per repository, counted by the whole days they were open."""
    return snapshots.lifetime_histogram(Tables(spark, folder).latest_issues)


def new_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly authors filing their first issue or PR in a repository."""
    t = Tables(spark, folder)
    return people.new_contributors(t.latest_issues, t.latest_prs)


def active_authors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active authors per repository and week."""
    t = Tables(spark, folder)
    return people.active_authors_approx(t.issues, t.prs)


def top_repos_weekly(spark: SparkSession, folder: str, *, n: int = 10) -> DataFrame:
    """Per week, the repositories with most issues opened, ranked."""
    return people.top_repos_weekly(Tables(spark, folder).latest_issues, n)


# Snapshot history ----------------------------------------------------------------------------

def issue_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed open/closed change of every issue."""
    return snapshots.issue_state_changes(Tables(spark, folder).raw_issues)


def reopened_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues seen closed and later open again."""
    return snapshots.reopened_issues(Tables(spark, folder).raw_issues)


# Digest --------------------------------------------------------------------------------------

def report_week(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """The weekly cohort rows of the report week."""
    return digest.report_week(weekly_cohort(spark, folder), as_of)


def digest_report(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF, top_n: int = 15) -> DataFrame:
    """The weekly JSON report: the report week's cohort rows and the top hotspots."""
    return digest.digest_report(weekly_cohort(spark, folder), bug_hotspots(spark, folder, as_of=as_of), as_of, top_n)


def digest_history(spark: SparkSession, folder: str, *, first=HISTORY_FIRST, last=HISTORY_LAST) -> DataFrame:
    """The weekly JSON report back-filled for every Monday of a span."""
    dates = mondays(first, last)
    t = Tables(spark, folder)
    return digest.digest_history(
        backlog.weekly_cohort(t.issues_basic), hotspots.hotspot_history(t.issues, dates), dates
    )


def digest_prompts(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF) -> DataFrame:
    """The summary request for the weekly report."""
    return digest.digest_prompts(digest_report(spark, folder, as_of=as_of), as_of)


def summarize_digests(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF, generate=outline_digest) -> DataFrame:
    """A Markdown digest for the weekly report, from ``generate``."""
    return digest.summarize(digest_prompts(spark, folder, as_of=as_of), generate, answers=run_folder(spark, "answers"))


def repo_week_reports(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """One JSON report per repository for the report week."""
    return digest.repo_week_reports(
        weekly_velocity(spark, folder, start=start, as_of=as_of), bug_hotspots(spark, folder, as_of=as_of), as_of
    )


def repo_digest_summaries(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF, generate=outline_digest) -> DataFrame:
    """A Markdown digest per repository for the report week."""
    prompts = digest.digest_prompts(repo_week_reports(spark, folder, as_of=as_of), as_of, keep=("repo", "week_start"))
    return digest.summarize(prompts, generate, keep=("repo", "week_start"), answers=run_folder(spark, "answers"))


# Ingestion and sync runs -----------------------------------------------------------------------

def ingest_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Raw issue rows from the fetched issue-feed pages."""
    t = Tables(spark, folder)
    return pages.ingest_issues(t.issue_pages, t.sync_runs)


def ingest_prs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw PR rows from the fetched PR listing pages."""
    return pages.ingest_prs(Tables(spark, folder).pr_pages)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every readable page, with its place."""
    t = Tables(spark, folder)
    return pages.page_records(t.issue_pages, t.pr_pages)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per repository, kind and batch tag."""
    t = Tables(spark, folder)
    return syncs.ingest_counts(t.raw_issues, t.raw_prs)


def feed_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how the issue feed splits into PRs, out-of-window records and kept issues."""
    t = Tables(spark, folder)
    return syncs.feed_filter_counts(t.issue_pages, t.sync_runs)


def tag_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch tags written by differently windowed runs."""
    return syncs.tag_collisions(Tables(spark, folder).sync_runs)


def sync_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: runs, last run and runs without a window start."""
    return syncs.sync_freshness(Tables(spark, folder).sync_runs)


def sync_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods no sync covered."""
    return syncs.sync_gaps(Tables(spark, folder).sync_runs)


# Data quality -----------------------------------------------------------------------------------

def parse_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and field: values present and values failing to parse."""
    t = Tables(spark, folder)
    return quality.parse_failure_summary(t.raw_issues, t.raw_prs)


def duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batches holding exactly repeated rows."""
    t = Tables(spark, folder)
    return quality.duplicate_loads(t.raw_issues, t.raw_prs)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw issue snapshots older than their batch's window."""
    t = Tables(spark, folder)
    return quality.late_records(t.raw_issues, t.sync_runs)


def repo_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose requested repository differs from the record's name."""
    t = Tables(spark, folder)
    return quality.repo_name_mismatches(t.raw_issues, t.raw_prs)
