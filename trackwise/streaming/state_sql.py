"""DuckDB SQL stating the running daily counts the stream maintains, used to test it."""

from trackwise.operators.curate_sql import CURATED_ISSUES_CTE

DAILY_COUNTS_SQL = f"""WITH {CURATED_ISSUES_CTE},
events AS (
  SELECT repo, CAST(created_at AS DATE) AS date, 1 AS o, 0 AS c FROM curated_issues WHERE created_at IS NOT NULL
  UNION ALL
  SELECT repo, CAST(closed_at AS DATE), 0, 1 FROM curated_issues WHERE closed_at IS NOT NULL
)
SELECT repo, date, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed FROM events GROUP BY 1, 2"""
