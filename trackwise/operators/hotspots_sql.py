"""DuckDB SQL stating the hotspot and label tables, used to test the Spark operators."""

from trackwise.operators.curate_sql import CURATED_ISSUES_CTE, LATEST_ISSUES_CTE

AS_OF = "2025-06-30"


def _hotspots(issues: str, as_of: str = f"DATE '{AS_OF}'", extra_key: str = "") -> str:
    days = "trunc(epoch(closed_at - created_at) / 86400)"
    return f"""SELECT {extra_key}repo, label,
       count(*) FILTER (WHERE created_at >= CAST({as_of} - INTERVAL 30 DAY AS TIMESTAMP)) AS opened_30d,
       count(*) FILTER (WHERE closed_at >= CAST({as_of} - INTERVAL 30 DAY AS TIMESTAMP)) AS closed_30d,
       CAST(quantile_disc(CAST({days} AS BIGINT), 0.5) FILTER (WHERE closed_at IS NOT NULL) AS BIGINT)
         AS median_close_days
FROM (SELECT *, unnest(labels) AS label FROM {issues}
      WHERE created_at >= CAST({as_of} - INTERVAL 60 DAY AS TIMESTAMP)) m
WHERE label LIKE '%bug%'
GROUP BY {extra_key}repo, label"""


BUG_HOTSPOTS_SQL = f"WITH {CURATED_ISSUES_CTE} {_hotspots('curated_issues')}"
BUG_HOTSPOTS_LATEST_SQL = f"WITH {LATEST_ISSUES_CTE} {_hotspots('latest_issues')}"

HOTSPOT_HISTORY_SQL = f"""WITH {CURATED_ISSUES_CTE},
dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-03-03', DATE '2025-06-30' + INTERVAL 1 DAY, INTERVAL 7 DAY) t(d)),
paired AS (SELECT * FROM curated_issues CROSS JOIN dates)
{_hotspots('paired', 'as_of', 'as_of, ')}"""

TOP_HOTSPOTS_SQL = f"""WITH {CURATED_ISSUES_CTE}, h AS ({_hotspots('curated_issues')})
SELECT CAST(row_number() OVER (ORDER BY opened_30d DESC, repo ASC NULLS LAST, label ASC) AS INTEGER) AS rank,
       repo, label, opened_30d, closed_30d, median_close_days
FROM h ORDER BY rank LIMIT 15"""

LABEL_USAGE_SQL = f"""WITH {LATEST_ISSUES_CTE}
SELECT repo, label, count(*) AS issues, count(*) FILTER (WHERE state = 'open') AS open_issues
FROM (SELECT repo, state, unnest(list_distinct(labels)) AS label FROM latest_issues)
GROUP BY repo, label"""

BUG_SHARE_WEEKLY_SQL = f"""WITH {LATEST_ISSUES_CTE}
SELECT repo, CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start, count(*) AS opened,
       count(*) FILTER (WHERE is_bug) AS bugs, count(*) FILTER (WHERE is_bug) / count(*) AS bug_share
FROM latest_issues WHERE created_at IS NOT NULL GROUP BY 1, 2"""
