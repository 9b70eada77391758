"""DuckDB SQL stating the threads of work, used to test the Spark operator."""

from trackwise.operators.curate_sql import LATEST_ISSUES_CTE, LATEST_PRS_CTE
from trackwise.operators.reviews_sql import ACTIVITY_CTE

# A text is cut at each '#'.  A piece that starts with a number is a mention where the piece before it ends outside a word.
WORK_THREADS_SQL = rf"""WITH RECURSIVE {LATEST_ISSUES_CTE}, {LATEST_PRS_CTE}, {ACTIVITY_CTE},
items AS (
  SELECT repo, issue_number AS number, 'issue' AS kind, state = 'open' AS active, updated_at,
         [title, json_extract_string(payload, '$.body')] AS texts FROM latest_issues
  UNION ALL
  SELECT repo, pr_number, 'pr', merged_at IS NOT NULL, updated_at, [title, json_extract_string(payload, '$.body')] FROM latest_prs
),
texts AS (
  SELECT repo, number, unnest(texts) AS said FROM items
  UNION ALL
  SELECT a.repo, a.pr_number, a.body FROM activity a JOIN latest_prs p ON p.repo = a.repo AND p.pr_number = a.pr_number
),
pieces AS (SELECT repo, number, string_split(said, '#') AS cut FROM texts WHERE said LIKE '%#%'),
places AS (SELECT repo, number, cut, unnest(range(2, len(cut) + 1)) AS k FROM pieces),
mentions AS (
  SELECT repo, number, TRY_CAST(regexp_extract(cut[k], '^(0|[1-9][0-9]*)($|[^\p{{L}}\p{{Nd}}_])', 1) AS BIGINT) AS other
  FROM places WHERE NOT regexp_matches(cut[k - 1], '[\p{{L}}\p{{Nd}}_]$')
),
links AS (
  SELECT m.repo, m.number AS a, m.other AS b FROM mentions m
  WHERE m.number <> m.other AND EXISTS (FROM items i WHERE i.repo = m.repo AND i.number = m.other)
),
both_ways AS (SELECT repo, a, b FROM links UNION SELECT repo, b, a FROM links),
reached AS (
  SELECT repo, a, b FROM both_ways
  UNION
  SELECT r.repo, r.a, l.b FROM reached r JOIN both_ways l ON l.repo = r.repo AND l.a = r.b
),
threads AS (SELECT repo, a AS number, min(b) AS thread FROM reached GROUP BY 1, 2)
SELECT i.repo, t.thread, count(*) FILTER (kind = 'issue') AS issues, count(*) FILTER (kind = 'issue' AND active) AS open_issues,
       count(*) FILTER (kind = 'pr') AS prs, count(*) FILTER (kind = 'pr' AND active) AS merged_prs, max(updated_at) AS last_updated_at
FROM items i JOIN threads t ON t.repo = i.repo AND t.number = i.number
GROUP BY 1, 2"""
