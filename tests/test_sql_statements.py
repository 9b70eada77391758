"""Each query against DuckDB SQL stating what it returns, at sf0.01 and on the odd rows."""

from __future__ import annotations

import os

import pytest

from tests import compare
from trackwise.operators import (
    backlog_sql,
    curate_sql,
    digest_sql,
    hotspots_sql,
    outlook_sql,
    people_sql,
    pulls_sql,
    quality_sql,
    reviews_sql,
    snapshots_sql,
    syncs_sql,
    threads_sql,
)
from trackwise.plans import jobs, jobs_sql, reports, streams
from trackwise.sources import pages_sql
from trackwise.streaming import state_sql

CASES = [
    (reports.curate_issues, curate_sql.CURATED_ISSUES_SQL),
    (reports.curate_issues_basic, curate_sql.CURATED_ISSUES_BASIC_SQL),
    (reports.curate_prs, curate_sql.CURATED_PRS_SQL),
    (reports.latest_issue_snapshot, curate_sql.LATEST_ISSUE_SNAPSHOT_SQL),
    (reports.latest_pr_snapshot, curate_sql.LATEST_PR_SNAPSHOT_SQL),
    (reports.backlog_forecast, outlook_sql.BACKLOG_FORECAST_SQL),
    (reports.emerging_topics, outlook_sql.EMERGING_TOPICS_SQL),
    (reports.backfill_plan, outlook_sql.BACKFILL_PLAN_SQL),
    (reports.issue_labels, curate_sql.ISSUE_LABELS_SQL),
    (reports.daily_backlog, backlog_sql.DAILY_BACKLOG_SQL),
    (reports.daily_backlog_latest, backlog_sql.DAILY_BACKLOG_LATEST_SQL),
    (reports.weekly_velocity, backlog_sql.WEEKLY_VELOCITY_SQL),
    (reports.weekly_velocity_latest, backlog_sql.WEEKLY_VELOCITY_LATEST_SQL),
    (reports.weekly_backlog, backlog_sql.WEEKLY_BACKLOG_SQL),
    (reports.org_daily_backlog, backlog_sql.ORG_DAILY_BACKLOG_SQL),
    (reports.org_weekly_velocity, backlog_sql.ORG_WEEKLY_VELOCITY_SQL),
    (reports.weekly_cohort, backlog_sql.WEEKLY_COHORT_SQL),
    (reports.weekly_cohort_by_repo, backlog_sql.WEEKLY_COHORT_BY_REPO_SQL),
    (reports.report_week, backlog_sql.REPORT_WEEK_SQL),
    (reports.bug_hotspots, hotspots_sql.BUG_HOTSPOTS_SQL),
    (reports.bug_hotspots_latest, hotspots_sql.BUG_HOTSPOTS_LATEST_SQL),
    (reports.hotspot_history, hotspots_sql.HOTSPOT_HISTORY_SQL),
    (reports.top_hotspots, hotspots_sql.TOP_HOTSPOTS_SQL),
    (reports.label_usage, hotspots_sql.LABEL_USAGE_SQL),
    (reports.bug_share_weekly, hotspots_sql.BUG_SHARE_WEEKLY_SQL),
    (reports.pr_cycle_times, pulls_sql.PR_CYCLE_TIMES_SQL),
    (reports.pr_cycle_stats, pulls_sql.PR_CYCLE_STATS_SQL),
    (reports.pr_cycle_by_size, pulls_sql.PR_CYCLE_BY_SIZE_SQL),
    (reports.pr_size_weekly, pulls_sql.PR_SIZE_WEEKLY_SQL),
    (reports.pr_flow_weekly, pulls_sql.PR_FLOW_WEEKLY_SQL),
    (reports.open_pr_age, pulls_sql.OPEN_PR_AGE_SQL),
    (jobs.curate_pr_activity_job, reviews_sql.PR_ACTIVITY_SQL),
    (reports.pr_review_latency, reviews_sql.REVIEW_LATENCY_SQL),
    (reports.review_latency_weekly, reviews_sql.REVIEW_LATENCY_WEEKLY_SQL),
    (reports.work_threads, threads_sql.WORK_THREADS_SQL),
    (reports.author_weekly_activity, people_sql.AUTHOR_WEEKLY_ACTIVITY_SQL),
    (reports.assignee_open_load, people_sql.ASSIGNEE_OPEN_LOAD_SQL),
    (reports.open_issue_age, people_sql.OPEN_ISSUE_AGE_SQL),
    (reports.time_to_close_monthly, people_sql.TIME_TO_CLOSE_MONTHLY_SQL),
    (reports.stale_open_issues, people_sql.STALE_OPEN_ISSUES_SQL),
    (reports.issue_lifetime_histogram, snapshots_sql.LIFETIME_HISTOGRAM_SQL),
    (reports.new_contributors, people_sql.NEW_CONTRIBUTORS_SQL),
    (reports.top_repos_weekly, people_sql.TOP_REPOS_WEEKLY_SQL),
    (reports.issue_state_changes, snapshots_sql.ISSUE_STATE_CHANGES_SQL),
    (reports.reopened_issues, snapshots_sql.REOPENED_ISSUES_SQL),
    (reports.page_records, pages_sql.PAGE_RECORDS_SQL),
    (reports.ingest_issues, pages_sql.INGEST_ISSUES_SQL),
    (reports.ingest_prs, pages_sql.INGEST_PRS_SQL),
    (reports.feed_filter_counts, pages_sql.FEED_FILTER_COUNTS_SQL),
    (jobs.sync_repos_job, pages_sql.SYNC_REPOS_SQL),
    (reports.ingest_counts, syncs_sql.INGEST_COUNTS_SQL),
    (reports.tag_collisions, syncs_sql.TAG_COLLISIONS_SQL),
    (reports.sync_freshness, syncs_sql.SYNC_FRESHNESS_SQL),
    (reports.sync_gaps, syncs_sql.SYNC_GAPS_SQL),
    (jobs.validate_raw_issues_job, quality_sql.VALIDATE_RAW_ISSUES_SQL),
    (jobs.validate_raw_prs_job, quality_sql.VALIDATE_RAW_PRS_SQL),
    (reports.parse_failure_summary, quality_sql.PARSE_FAILURE_SUMMARY_SQL),
    (reports.duplicate_loads, quality_sql.DUPLICATE_LOADS_SQL),
    (reports.late_records, quality_sql.LATE_RECORDS_SQL),
    (reports.repo_name_mismatches, quality_sql.REPO_NAME_MISMATCHES_SQL),
    (reports.label_variants, quality_sql.LABEL_VARIANTS_SQL),
    (reports.digest_report, digest_sql.DIGEST_REPORT_SQL),
    (reports.digest_history, digest_sql.DIGEST_HISTORY_SQL),
    (reports.repo_week_reports, digest_sql.REPO_WEEK_REPORTS_SQL),
    (jobs.landing_roundtrip_job, jobs_sql.LANDED_RECORDS_SQL),
    (jobs.raw_append_job, jobs_sql.RAW_ISSUES_AFTER_APPEND_SQL),
    (jobs.compact_raw_tables_job, jobs_sql.COMPACTED_RAW_ROWS_SQL),
    (jobs.refresh_tables_job, jobs_sql.REFRESHED_TABLE_ROWS_SQL),
    (jobs.aggregate_daily_job, backlog_sql.WEEKLY_COHORT_SQL),
    (streams.stream_ingest_issues, pages_sql.INGEST_ISSUES_SQL),
    (streams.stream_ingest_prs, pages_sql.INGEST_PRS_SQL),
    (streams.stream_curate_issues, curate_sql.CURATED_ISSUES_SQL),
    (streams.stream_latest_issue_state, curate_sql.LATEST_ISSUE_SNAPSHOT_SQL),
    (streams.stream_daily_counts, state_sql.DAILY_COUNTS_SQL),
    (streams.upsert_issue_state, curate_sql.LATEST_ISSUE_SNAPSHOT_SQL),
    (streams.upsert_pr_state, curate_sql.LATEST_PR_SNAPSHOT_SQL),
]


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_statement(spark, folder, query, sql):
    df = query(spark, folder)
    spark_rows = compare.canonical_rows(df.columns, [tuple(r) for r in df.collect()])
    cols, duck = compare.duckdb_rows(folder, sql)
    assert cols == df.columns
    problems = compare.diff(spark_rows, compare.canonical_rows(cols, duck))
    assert not problems, problems
