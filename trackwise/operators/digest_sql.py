"""DuckDB SQL stating the digest reports, used to test the Spark operators.

JSON is compared as parsed JSON, so key order and spacing do not matter.
"""

from trackwise.operators.backlog_sql import WEEKLY_COHORT_SQL, WEEKLY_VELOCITY_SQL
from trackwise.operators.curate_sql import CURATED_ISSUES_CTE
from trackwise.operators.hotspots_sql import BUG_HOTSPOTS_SQL, TOP_HOTSPOTS_SQL, _hotspots

AS_OF = "2025-06-30"
REPORT_WEEK = f"CAST(date_trunc('week', DATE '{AS_OF}' - INTERVAL 1 DAY) AS DATE)"

_WEEK_ITEM = "{'week_start': strftime(week_start, '%Y-%m-%d'), 'opened_count': opened_count, " \
             "'closed_in_same_week': closed_in_same_week}"
_SPOT_ITEM = "{'repo': repo, 'label': label, 'opened_30d': opened_30d, 'closed_30d': closed_30d, " \
             "'median_close_days': median_close_days}"

DIGEST_REPORT_SQL = f"""
WITH cohort AS ({WEEKLY_COHORT_SQL}), top AS ({TOP_HOTSPOTS_SQL})
SELECT CAST(to_json({{
  'weekly_velocity': (SELECT CASE WHEN count(*) > 0 THEN list({_WEEK_ITEM} ORDER BY week_start) END
                      FROM cohort WHERE week_start = {REPORT_WEEK}),
  'bug_hotspots': (SELECT CASE WHEN count(*) > 0 THEN list({_SPOT_ITEM} ORDER BY rank) END FROM top)
}}) AS VARCHAR) AS json_report"""

DIGEST_HISTORY_SQL = f"""
WITH {CURATED_ISSUES_CTE},
dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-03-03', DATE '2025-06-30' + INTERVAL 1 DAY, INTERVAL 7 DAY) t(d)),
paired AS (SELECT * FROM curated_issues CROSS JOIN dates),
hist AS ({_hotspots('paired', 'as_of', 'as_of, ')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY opened_30d DESC, repo ASC NULLS LAST, label ASC) AS rank
           FROM hist),
cohort AS ({WEEKLY_COHORT_SQL})
SELECT d.as_of, CAST(to_json({{
  'weekly_velocity': (SELECT CASE WHEN count(*) > 0 THEN list({_WEEK_ITEM} ORDER BY week_start) END FROM cohort
                      WHERE week_start = CAST(date_trunc('week', d.as_of - INTERVAL 1 DAY) AS DATE)),
  'bug_hotspots': (SELECT CASE WHEN count(*) > 0 THEN list({_SPOT_ITEM} ORDER BY rank) END FROM ranked r
                   WHERE r.as_of = d.as_of AND r.rank <= 15)
}}) AS VARCHAR) AS json_report
FROM dates d"""

REPO_WEEK_REPORTS_SQL = f"""
WITH velocity AS ({WEEKLY_VELOCITY_SQL}), spots AS ({BUG_HOTSPOTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY opened_30d DESC, label ASC) AS rank FROM spots)
SELECT v.repo, v.week_start, CAST(to_json({{
  'repo': v.repo, 'week_start': strftime(v.week_start, '%Y-%m-%d'), 'issues_closed': v.issues_closed,
  'prs_merged': v.prs_merged,
  'bug_hotspots': (SELECT CASE WHEN count(*) > 0 THEN list({{'label': label, 'opened_30d': opened_30d,
                     'closed_30d': closed_30d, 'median_close_days': median_close_days}} ORDER BY rank) END
                   FROM ranked r WHERE r.repo IS NOT DISTINCT FROM v.repo AND r.rank <= 15)
}}) AS VARCHAR) AS json_report
FROM velocity v WHERE v.week_start = {REPORT_WEEK}"""
