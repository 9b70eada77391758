"""DuckDB SQL stating the people and age tables, used to test the Spark operators."""

from trackwise.operators.curate_sql import CURATED_ISSUES_CTE, CURATED_PRS_CTE, LATEST_ISSUES_CTE, LATEST_PRS_CTE
from trackwise.operators.pulls_sql import CUT, _week

AUTHOR_WEEKLY_ACTIVITY_SQL = f"""WITH {LATEST_ISSUES_CTE}, {LATEST_PRS_CTE},
events AS (
  SELECT author, {_week('created_at')} AS week_start, 1 AS i, 0 AS p, 0 AS m FROM latest_issues
    WHERE author IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT author, {_week('created_at')}, 0, 1, 0 FROM latest_prs WHERE author IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT author, {_week('merged_at')}, 0, 0, 1 FROM latest_prs WHERE author IS NOT NULL AND merged_at IS NOT NULL
)
SELECT author, week_start, CAST(sum(i) AS BIGINT) AS issues_opened, CAST(sum(p) AS BIGINT) AS prs_opened,
       CAST(sum(m) AS BIGINT) AS prs_merged
FROM events GROUP BY 1, 2"""

_OPEN = f"created_at IS NOT NULL AND created_at < {CUT} AND (closed_at IS NULL OR closed_at >= {CUT})"

ASSIGNEE_OPEN_LOAD_SQL = f"""WITH {LATEST_ISSUES_CTE}
SELECT repo, assignee, count(*) AS open_issues, min(created_at) AS oldest_created_at
FROM latest_issues WHERE assignee IS NOT NULL AND {_OPEN} GROUP BY 1, 2"""

OPEN_ISSUE_AGE_SQL = f"""WITH {LATEST_ISSUES_CTE},
a AS (SELECT repo, trunc(epoch({CUT} - created_at) / 86400) AS age FROM latest_issues WHERE {_OPEN})
SELECT repo, CASE WHEN age <= 6 THEN '0-6' WHEN age <= 29 THEN '7-29' WHEN age <= 89 THEN '30-89' ELSE '90+' END
       AS bucket, count(*) AS issues
FROM a GROUP BY 1, 2"""

TIME_TO_CLOSE_MONTHLY_SQL = f"""WITH {LATEST_ISSUES_CTE}
SELECT repo, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, count(*) AS created,
       count(closed_at) AS closed,
       CAST(quantile_disc(CAST(trunc(epoch(closed_at - created_at) / 86400) AS BIGINT), 0.5)
            FILTER (WHERE closed_at IS NOT NULL) AS BIGINT) AS median_close_days
FROM latest_issues WHERE created_at IS NOT NULL GROUP BY 1, 2"""

STALE_OPEN_ISSUES_SQL = f"""WITH {LATEST_ISSUES_CTE}
SELECT repo, issue_number, title, assignee, updated_at,
       CAST(trunc(epoch(TIMESTAMP '2025-06-30 00:00:00' - updated_at) / 86400) AS BIGINT) AS idle_days
FROM latest_issues WHERE state = 'open' AND updated_at < TIMESTAMP '2025-05-31 00:00:00'"""

NEW_CONTRIBUTORS_SQL = f"""WITH {LATEST_ISSUES_CTE}, {LATEST_PRS_CTE},
people AS (
  SELECT repo, author, created_at FROM latest_issues WHERE author IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT repo, author, created_at FROM latest_prs WHERE author IS NOT NULL AND created_at IS NOT NULL
),
firsts AS (SELECT repo, author, min(created_at) AS first_at FROM people GROUP BY 1, 2)
SELECT repo, {_week('first_at')} AS week_start, count(*) AS new_authors FROM firsts GROUP BY 1, 2"""

TOP_REPOS_WEEKLY_SQL = f"""WITH {LATEST_ISSUES_CTE},
o AS (SELECT {_week('created_at')} AS week_start, repo, count(*) AS opened FROM latest_issues
      WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY opened DESC, repo ASC NULLS LAST) AS INTEGER)
      AS rank FROM o)
SELECT week_start, rank, repo, opened FROM r WHERE rank <= 10"""

ACTIVE_AUTHORS_EXACT_SQL = f"""WITH {CURATED_ISSUES_CTE}, {CURATED_PRS_CTE},
people AS (
  SELECT repo, author, created_at FROM curated_issues WHERE author IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT repo, author, created_at FROM curated_prs WHERE author IS NOT NULL AND created_at IS NOT NULL
)
SELECT repo, {_week('created_at')} AS week_start, count(DISTINCT author) AS active_authors FROM people GROUP BY 1, 2"""
