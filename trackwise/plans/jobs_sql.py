"""DuckDB SQL stating what the writing jobs leave behind, used to test them."""

from trackwise.operators.backlog_sql import DAILY_BACKLOG_SQL, WEEKLY_COHORT_SQL, WEEKLY_VELOCITY_SQL
from trackwise.operators.curate_sql import CURATED_ISSUES_SQL, CURATED_PRS_SQL
from trackwise.operators.hotspots_sql import BUG_HOTSPOTS_SQL
from trackwise.operators.pulls_sql import PR_CYCLE_TIMES_SQL
from trackwise.sources.pages_sql import INGEST_ISSUES_SQL, INGEST_PRS_SQL

LANDED_RECORDS_SQL = f"""
SELECT payload, repo, 'issues' AS kind, tag FROM ({INGEST_ISSUES_SQL})
UNION ALL
SELECT payload, repo, 'prs' AS kind, tag FROM ({INGEST_PRS_SQL})"""

RAW_ISSUES_AFTER_APPEND_SQL = f"""
SELECT payload, repo, tag FROM raw_issues
UNION ALL
SELECT payload, repo, tag FROM ({INGEST_ISSUES_SQL})"""

COMPACTED_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS kind, repo, payload, max(tag) AS tag FROM {table} GROUP BY repo, payload"
    for kind, table in [("issues", "raw_issues"), ("prs", "raw_prs"), ("activity", "raw_pr_activity")]
)

REFRESHED_TABLE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})"
    for name, sql in [
        ("curated_issues", "SELECT * FROM raw_issues"),
        ("issues", CURATED_ISSUES_SQL),
        ("pull_requests", CURATED_PRS_SQL),
        ("daily_issue_backlog", DAILY_BACKLOG_SQL),
        ("weekly_velocity", WEEKLY_VELOCITY_SQL),
        ("weekly_cohort", WEEKLY_COHORT_SQL),
        ("pr_cycle_times", PR_CYCLE_TIMES_SQL),
        ("bug_hotspots", BUG_HOTSPOTS_SQL),
    ]
)
