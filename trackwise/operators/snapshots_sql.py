"""DuckDB SQL stating the snapshot-history tables, used to test the Spark operators."""

from trackwise.operators.curate_sql import CURATED_ISSUES_CTE, LATEST_ISSUE_SNAPSHOT_SQL

_STATES = f"""{CURATED_ISSUES_CTE},
states AS (SELECT repo, issue_number, updated_at, state FROM curated_issues
           WHERE repo IS NOT NULL AND issue_number IS NOT NULL AND updated_at IS NOT NULL)"""

ISSUE_STATE_CHANGES_SQL = f"""WITH {_STATES},
s AS (SELECT DISTINCT * FROM states WHERE state IS NOT NULL),
w AS (SELECT *, lag(state) OVER (PARTITION BY repo, issue_number ORDER BY updated_at, state) AS previous_state,
             row_number() OVER (PARTITION BY repo, issue_number ORDER BY updated_at, state) AS n FROM s)
SELECT repo, issue_number, updated_at AS changed_at, previous_state, state FROM w
WHERE n = 1 OR previous_state <> state"""

REOPENED_ISSUES_SQL = f"""WITH {_STATES},
fc AS (SELECT repo, issue_number, min(updated_at) FILTER (WHERE state = 'closed') AS first_closed,
              max(updated_at) AS last_updated_at FROM states GROUP BY 1, 2)
SELECT f.repo, f.issue_number,
       count(*) FILTER (WHERE s.state = 'open' AND s.updated_at > f.first_closed) AS reopen_count,
       f.last_updated_at
FROM fc f JOIN states s ON s.repo = f.repo AND s.issue_number = f.issue_number
WHERE f.first_closed IS NOT NULL
GROUP BY f.repo, f.issue_number, f.last_updated_at
HAVING count(*) FILTER (WHERE s.state = 'open' AND s.updated_at > f.first_closed) > 0"""

# A day is whole once 24 hours have passed, in either direction.
LIFETIME_HISTOGRAM_SQL = f"""SELECT repo, CAST(trunc((epoch_us(closed_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS days_open,
       count(*) AS issues
FROM ({LATEST_ISSUE_SNAPSHOT_SQL})
WHERE created_at IS NOT NULL AND closed_at IS NOT NULL
GROUP BY 1, 2"""
