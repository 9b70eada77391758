"""DuckDB SQL stating the sync-run tables, used to test the Spark operators."""

from trackwise.sources.pages_sql import WINDOW_START

INGEST_COUNTS_SQL = """
SELECT repo, kind, tag, count(*) AS rows FROM (
  SELECT repo, 'issues' AS kind, tag FROM raw_issues UNION ALL SELECT repo, 'prs', tag FROM raw_prs)
GROUP BY 1, 2, 3"""

TAG_COLLISIONS_SQL = f"""
SELECT repo, tag, count(*) AS runs, count(DISTINCT {WINDOW_START}) AS windows,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM sync_runs GROUP BY repo, tag HAVING count(DISTINCT {WINDOW_START}) >= 2"""

SYNC_FRESHNESS_SQL = """
SELECT repo, count(*) AS runs, max(started_at) AS last_started_at, arg_max(tag, (started_at, run_id)) AS last_tag,
       count(*) FILTER (WHERE since IS NULL) AS runs_without_since, count(DISTINCT tag) AS distinct_tags
FROM sync_runs GROUP BY repo"""

SYNC_GAPS_SQL = f"""
SELECT repo, run_id, gap_start, gap_end FROM (
  SELECT repo, run_id, {WINDOW_START} AS gap_end,
         max(started_at) OVER (PARTITION BY repo ORDER BY started_at, run_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
  FROM sync_runs)
WHERE gap_end > timezone('UTC', gap_start)"""
