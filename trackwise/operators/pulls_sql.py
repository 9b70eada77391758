"""DuckDB SQL stating the pull-request tables, used to test the Spark operators."""

from trackwise.operators.curate_sql import CURATED_PRS_CTE, LATEST_PRS_CTE

CUT = "TIMESTAMP '2025-07-01 00:00:00'"  # end of the as-of day 2025-06-30
CYCLE = "trunc(epoch(merged_at - created_at) / 3600) / 24.0"


def _week(col: str) -> str:
    return f"CAST(date_trunc('week', CAST({col} AS DATE)) AS DATE)"


PR_CYCLE_TIMES_SQL = f"""WITH {CURATED_PRS_CTE}
SELECT repo, pr_number, created_at, merged_at, CAST({CYCLE} AS DOUBLE) AS cycle_days
FROM curated_prs WHERE merged_at IS NOT NULL"""

PR_CYCLE_STATS_SQL = f"""WITH {LATEST_PRS_CTE},
m AS (SELECT *, CAST({CYCLE} AS DOUBLE) AS cycle_days FROM latest_prs
      WHERE merged_at IS NOT NULL AND created_at IS NOT NULL)
SELECT repo, {_week('merged_at')} AS week_start, count(*) AS merged, avg(cycle_days) AS mean_cycle_days,
       CAST(quantile_disc(cycle_days, 0.5) AS DOUBLE) AS median_cycle_days, max(cycle_days) AS max_cycle_days
FROM m GROUP BY 1, 2"""

PR_SIZE_WEEKLY_SQL = f"""WITH {LATEST_PRS_CTE}
SELECT repo, {_week('created_at')} AS week_start, count(*) AS opened, count(additions) AS sized,
       CAST(sum(additions) AS BIGINT) AS additions, CAST(sum(deletions) AS BIGINT) AS deletions,
       CAST(sum(changed_files) AS BIGINT) AS changed_files
FROM latest_prs WHERE created_at IS NOT NULL GROUP BY 1, 2"""

PR_FLOW_WEEKLY_SQL = f"""WITH {LATEST_PRS_CTE},
events AS (
  SELECT repo, {_week('created_at')} AS week_start, 1 AS o, 0 AS m, 0 AS c FROM latest_prs WHERE created_at IS NOT NULL
  UNION ALL
  SELECT repo, {_week('merged_at')}, 0, 1, 0 FROM latest_prs WHERE merged_at IS NOT NULL
  UNION ALL
  SELECT repo, {_week('closed_at')}, 0, 0, 1 FROM latest_prs WHERE merged_at IS NULL AND closed_at IS NOT NULL
)
SELECT repo, week_start, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(m) AS BIGINT) AS merged,
       CAST(sum(c) AS BIGINT) AS closed_unmerged
FROM events GROUP BY 1, 2"""

OPEN_PR_AGE_SQL = f"""WITH {LATEST_PRS_CTE},
o AS (SELECT repo, CAST(trunc(epoch({CUT} - created_at) / 86400) AS BIGINT) AS age FROM latest_prs
      WHERE created_at IS NOT NULL AND created_at < {CUT} AND (closed_at IS NULL OR closed_at >= {CUT})
        AND (merged_at IS NULL OR merged_at >= {CUT}))
SELECT repo, count(*) AS open_prs, CAST(quantile_disc(age, 0.5) AS BIGINT) AS median_age_days,
       max(age) AS max_age_days
FROM o GROUP BY repo"""

PR_CYCLE_BY_SIZE_SQL = f"""WITH {LATEST_PRS_CTE},
m AS (SELECT *, CAST({CYCLE} AS DOUBLE) AS cycle_days, additions + deletions AS lines FROM latest_prs
      WHERE merged_at IS NOT NULL AND created_at IS NOT NULL)
SELECT repo, CASE WHEN lines IS NULL THEN 'unknown' WHEN lines < 10 THEN 'XS' WHEN lines < 50 THEN 'S'
                  WHEN lines < 250 THEN 'M' WHEN lines < 1000 THEN 'L' ELSE 'XL' END AS size_bucket,
       count(*) AS merged, avg(cycle_days) AS mean_cycle_days,
       CAST(quantile_disc(cycle_days, 0.5) AS DOUBLE) AS median_cycle_days
FROM m GROUP BY 1, 2"""
