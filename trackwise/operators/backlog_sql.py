"""DuckDB SQL stating the backlog and velocity tables, used to test the Spark operators.

The daily backlog here pairs every issue with every calendar day, the literal
form of the definition, so it checks the event-based Spark plan independently.
"""

from trackwise.operators.curate_sql import (
    CURATED_ISSUES_CTE,
    CURATED_PRS_CTE,
    LATEST_ISSUES_CTE,
    LATEST_PRS_CTE,
    offset_time,
    parsed,
    scalar,
)

START, AS_OF = "2025-01-01", "2025-06-30"


def _backlog_cte(issues: str) -> str:
    return f"""calendar AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '{START}', DATE '{AS_OF}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
backlog AS (
  SELECT c.d AS date, i.repo,
    CAST(count(*) FILTER (WHERE CAST(i.created_at AS DATE) = c.d) AS BIGINT) AS opened_today,
    CAST(count(*) FILTER (WHERE CAST(i.closed_at AS DATE) = c.d) AS BIGINT) AS closed_today,
    CAST(count(*) FILTER (WHERE i.created_at IS NOT NULL AND i.created_at <= CAST(c.d AS TIMESTAMP)
                          AND (i.closed_at IS NULL OR CAST(i.closed_at AS DATE) > c.d)) AS BIGINT) AS open_issues
  FROM {issues} i CROSS JOIN calendar c
  GROUP BY c.d, i.repo
)"""


def _velocity_cte(prs: str) -> str:
    return f"""weeks AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, repo, CAST(sum(closed_today) AS BIGINT) AS issues_closed
  FROM backlog GROUP BY 1, 2
),
merged AS (
  SELECT CAST(date_trunc('week', CAST(merged_at AS DATE)) AS DATE) AS week_start, repo, count(*) AS prs_merged
  FROM {prs} WHERE merged_at IS NOT NULL GROUP BY 1, 2
),
velocity AS (
  SELECT w.week_start, w.repo, w.issues_closed, CAST(coalesce(m.prs_merged, 0) AS BIGINT) AS prs_merged
  FROM weeks w LEFT JOIN merged m ON w.week_start = m.week_start AND w.repo = m.repo
)"""


DAILY_BACKLOG_SQL = f"""WITH {CURATED_ISSUES_CTE}, {_backlog_cte('curated_issues')}
SELECT date, repo, opened_today, closed_today, open_issues FROM backlog"""

DAILY_BACKLOG_LATEST_SQL = f"""WITH {LATEST_ISSUES_CTE}, {_backlog_cte('latest_issues')}
SELECT date, repo, opened_today, closed_today, open_issues FROM backlog"""

WEEKLY_VELOCITY_SQL = f"""WITH {CURATED_ISSUES_CTE}, {CURATED_PRS_CTE}, {_backlog_cte('curated_issues')},
{_velocity_cte('curated_prs')}
SELECT week_start, repo, issues_closed, prs_merged FROM velocity"""

WEEKLY_VELOCITY_LATEST_SQL = f"""WITH {LATEST_ISSUES_CTE}, {LATEST_PRS_CTE}, {_backlog_cte('latest_issues')},
{_velocity_cte('latest_prs')}
SELECT week_start, repo, issues_closed, prs_merged FROM velocity"""

WEEKLY_BACKLOG_SQL = f"""WITH {LATEST_ISSUES_CTE}, {_backlog_cte('latest_issues')}
SELECT repo, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(opened_today) AS BIGINT) AS opened,
       CAST(sum(closed_today) AS BIGINT) AS closed, arg_max(open_issues, date) AS open_at_week_end,
       max(date) AS week_end
FROM backlog GROUP BY 1, 2"""

ORG_DAILY_BACKLOG_SQL = f"""WITH {CURATED_ISSUES_CTE}, {_backlog_cte('curated_issues')}
SELECT split_part(repo, '/', 1) AS org, date, count(DISTINCT repo) AS repos,
       CAST(sum(opened_today) AS BIGINT) AS opened_today, CAST(sum(closed_today) AS BIGINT) AS closed_today,
       CAST(sum(open_issues) AS BIGINT) AS open_issues
FROM backlog GROUP BY 1, 2"""

ORG_WEEKLY_VELOCITY_SQL = f"""WITH {CURATED_ISSUES_CTE}, {CURATED_PRS_CTE}, {_backlog_cte('curated_issues')},
{_velocity_cte('curated_prs')}
SELECT split_part(repo, '/', 1) AS org, week_start, CAST(sum(issues_closed) AS BIGINT) AS issues_closed,
       CAST(sum(prs_merged) AS BIGINT) AS prs_merged
FROM velocity GROUP BY 1, 2"""

_BASIC_CTE = """basic AS (
  SELECT json_extract_string(j, '$.state') AS state, {created} AS created_at, {closed} AS closed_at
  FROM {parsed} p
)"""


def _cohort(select_repo: bool) -> str:
    if select_repo:
        source, by = "curated_issues", "repo, "
        prefix = f"WITH {CURATED_ISSUES_CTE}"
    else:
        source, by = "basic", ""
        prefix = "WITH " + _BASIC_CTE.format(
            created=offset_time(scalar("$.created_at")), closed=offset_time(scalar("$.closed_at")),
            parsed=parsed("raw_issues"),
        )
    week = "CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE)"
    return f"""{prefix}
SELECT {by}{week} AS week_start,
       count(*) FILTER (WHERE state = 'open') AS opened_count,
       count(*) FILTER (WHERE closed_at IS NOT NULL
                        AND date_trunc('week', CAST(closed_at AS DATE)) = date_trunc('week', CAST(created_at AS DATE)))
         AS closed_in_same_week
FROM {source} WHERE created_at IS NOT NULL GROUP BY {by}{week}"""


WEEKLY_COHORT_SQL = _cohort(False)
WEEKLY_COHORT_BY_REPO_SQL = _cohort(True)

REPORT_WEEK_SQL = f"""SELECT * FROM ({WEEKLY_COHORT_SQL}) w
WHERE week_start = CAST(date_trunc('week', DATE '{AS_OF}' - INTERVAL 1 DAY) AS DATE)"""
