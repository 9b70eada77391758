"""DuckDB SQL stating the review tables, used to test the Spark operators."""

from trackwise.operators.curate_sql import LATEST_PRS_CTE, integer, parsed, text, z_time

ACTIVITY_CTE = f"""activity AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id
              ORDER BY updated_at DESC, tag DESC, payload DESC, requested DESC) AS rn
    FROM (SELECT {integer(text('$.id'))} AS activity_id, coalesce({text('$.repository.full_name')}, repo) AS repo,
                 {integer(text('$.number'))} AS pr_number, {text('$.event')} AS event, {text('$.state')} AS review_state,
                 {text('$.user.login')} AS actor, coalesce({text('$.user.type')} = 'Bot', false) AS is_bot,
                 {text('$.body')} AS body, {z_time(text('$.created_at'))} AS created_at,
                 {z_time(text('$.updated_at'))} AS updated_at, tag, payload, repo AS requested
          FROM {parsed('raw_pr_activity')} p)
    WHERE activity_id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1
)"""

PR_ACTIVITY_SQL = f"WITH {ACTIVITY_CTE} SELECT * EXCLUDE (tag, payload, requested) FROM activity"


def _hours(end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us(created_at)) / 3600000000) AS BIGINT)"


LATENCY_CTE = f"""{LATEST_PRS_CTE}, {ACTIVITY_CTE},
responses AS (
  SELECT p.repo, p.pr_number, a.activity_id, a.actor, a.event, a.created_at AS answered_at
  FROM latest_prs p JOIN activity a ON a.repo = p.repo AND a.pr_number = p.pr_number
  WHERE NOT a.is_bot AND a.actor IS NOT NULL AND a.created_at IS NOT NULL AND a.actor IS DISTINCT FROM p.author
),
firsts AS (
  SELECT repo, pr_number, min(answered_at) AS first_response_at, first(actor ORDER BY answered_at, activity_id) AS first_responder,
         min(answered_at) FILTER (WHERE event = 'reviewed') AS first_review_at
  FROM responses GROUP BY 1, 2
),
latency AS (
  SELECT p.repo, p.pr_number, p.author, p.created_at, f.first_response_at, f.first_responder,
         {_hours('f.first_response_at')} AS response_hours, f.first_review_at, {_hours('f.first_review_at')} AS review_hours
  FROM latest_prs p LEFT JOIN firsts f ON f.repo = p.repo AND f.pr_number = p.pr_number
  WHERE p.created_at IS NOT NULL
)"""

REVIEW_LATENCY_SQL = f"WITH {LATENCY_CTE} SELECT * FROM latency"

REVIEW_LATENCY_WEEKLY_SQL = f"""WITH {LATENCY_CTE}
SELECT repo, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS prs,
       count(first_response_at) AS responded, quantile_disc(response_hours, 0.5) AS median_response_hours,
       count(first_review_at) AS reviewed, quantile_disc(review_hours, 0.5) AS median_review_hours
FROM latency GROUP BY 1, 2"""
