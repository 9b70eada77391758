"""DuckDB SQL stating what ingestion yields from fetched pages, used to test the Spark readers."""

from trackwise.operators.curate_sql import z_time


def _records(pages: str) -> str:
    return f"""(SELECT run_id, repo, tag, page, unnest(recs) AS record, generate_subscripts(recs, 1) AS position
   FROM (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
                   THEN json_extract(body, '$[*]') END END AS recs FROM {pages}))"""


WINDOW_START = "CAST(coalesce(since, CAST(timezone('UTC', started_at) AS DATE) - 7) AS TIMESTAMP)"

FEED_RECORDS_CTE = f"""feed AS (
  SELECT r.run_id, r.repo, r.tag, r.record, json_exists(r.record, '$.pull_request') AS is_pr,
         coalesce({z_time("json_extract_string(r.record, '$.updated_at')")} >= s.window_start, false) AS in_window
  FROM {_records('issue_pages')} r
  LEFT JOIN (SELECT run_id, {WINDOW_START} AS window_start FROM sync_runs) s ON r.run_id = s.run_id
)"""

PAGE_RECORDS_SQL = f"""
SELECT 'issues' AS kind, run_id, page, CAST(position AS INTEGER) AS position, CAST(record AS VARCHAR) AS record,
       json_exists(record, '$.pull_request') AS has_pull_request FROM {_records('issue_pages')}
UNION ALL
SELECT 'prs', run_id, page, CAST(position AS INTEGER), CAST(record AS VARCHAR),
       json_exists(record, '$.pull_request') FROM {_records('pr_pages')}"""

INGEST_ISSUES_SQL = f"""WITH {FEED_RECORDS_CTE}
SELECT CAST(record AS VARCHAR) AS payload, repo, tag FROM feed WHERE NOT is_pr AND in_window"""

INGEST_PRS_SQL = f"SELECT CAST(record AS VARCHAR) AS payload, repo, tag FROM {_records('pr_pages')}"

FEED_FILTER_COUNTS_SQL = f"""WITH {FEED_RECORDS_CTE},
p AS (SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE coalesce(t, '') <> 'ARRAY') AS unreadable_pages
      FROM (SELECT run_id, CASE WHEN json_valid(body) THEN json_type(body) END AS t FROM issue_pages)
      GROUP BY run_id),
r AS (SELECT run_id, count(*) AS records, count(*) FILTER (WHERE is_pr) AS prs,
             count(*) FILTER (WHERE NOT is_pr AND NOT in_window) AS outside_window,
             count(*) FILTER (WHERE NOT is_pr AND in_window) AS kept FROM feed GROUP BY run_id)
SELECT p.run_id, p.pages, p.unreadable_pages, coalesce(r.records, 0) AS records, coalesce(r.prs, 0) AS prs,
       coalesce(r.outside_window, 0) AS outside_window, coalesce(r.kept, 0) AS kept
FROM p LEFT JOIN r ON p.run_id = r.run_id"""

SYNC_REPOS_SQL = f"""WITH {FEED_RECORDS_CTE},
runs AS (SELECT run_id FROM issue_pages UNION SELECT run_id FROM pr_pages),
i AS (SELECT run_id, count(*) AS n FROM feed WHERE NOT is_pr AND in_window GROUP BY run_id),
pr AS (SELECT run_id, count(*) AS n FROM {_records('pr_pages')} GROUP BY run_id)
SELECT s.run_id, s.repo, s.tag, coalesce(i.n, 0) AS issues, coalesce(pr.n, 0) AS prs
FROM runs JOIN sync_runs s ON s.run_id = runs.run_id
LEFT JOIN i ON i.run_id = s.run_id LEFT JOIN pr ON pr.run_id = s.run_id"""
