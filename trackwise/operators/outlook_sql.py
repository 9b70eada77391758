"""DuckDB SQL stating the forecast, the new topics and the missing records, used to test the Spark operators."""

from trackwise.operators.curate_sql import CURATED_ISSUES_CTE, CURATED_PRS_CTE, LATEST_ISSUES_CTE

BACKLOG_FORECAST_SQL = f"""WITH {LATEST_ISSUES_CTE},
i AS (SELECT repo, created_at, closed_at FROM latest_issues WHERE created_at IS NOT NULL),
repos AS (SELECT repo, count(*) FILTER (WHERE created_at < TIMESTAMP '2025-06-30'
                                        AND coalesce(closed_at >= TIMESTAMP '2025-06-30', true)) AS open_issues
          FROM i GROUP BY repo),
weeks AS (SELECT unnest(range(TIMESTAMP '2025-04-07', TIMESTAMP '2025-06-30', INTERVAL 7 DAY)) AS w),
changes AS (
  SELECT r.repo, w, (SELECT count(*) FROM i WHERE i.repo = r.repo AND i.created_at >= w AND i.created_at < w + INTERVAL 7 DAY)
                  - (SELECT count(*) FROM i WHERE i.repo = r.repo AND i.closed_at >= w AND i.closed_at < w + INTERVAL 7 DAY) AS c
  FROM repos r, weeks),
two AS (SELECT a.repo, a.c + b.c AS c FROM changes a JOIN changes b ON a.repo = b.repo),
outcomes AS (
  SELECT r.repo, r.open_issues, greatest(r.open_issues + a.c + b.c, 0) AS o
  FROM repos r JOIN two a ON a.repo = r.repo JOIN two b ON b.repo = r.repo),
placed AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY o) AS place FROM outcomes)
SELECT repo, open_issues, CAST(max(o) FILTER (WHERE place = 2074) AS BIGINT) AS low_open,
       CAST(max(o) FILTER (WHERE place = 10368) AS BIGINT) AS median_open,
       CAST(max(o) FILTER (WHERE place = 18663) AS BIGINT) AS high_open
FROM placed GROUP BY repo, open_issues"""

EMERGING_TOPICS_SQL = f"""WITH {LATEST_ISSUES_CTE},
i AS (SELECT repo, created_at >= TIMESTAMP '2025-05-31' AS recent,
             list_distinct(list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w))) AS words
      FROM latest_issues WHERE title IS NOT NULL AND created_at >= TIMESTAMP '2025-05-01'),
n AS (SELECT repo, count(*) FILTER (WHERE recent) AS x, count(*) FILTER (WHERE NOT recent) AS y FROM i GROUP BY repo),
w AS (SELECT repo, word, count(*) FILTER (WHERE recent) AS a, count(*) FILTER (WHERE NOT recent) AS b
      FROM (SELECT repo, recent, unnest(words) AS word FROM i) GROUP BY repo, word),
s AS (SELECT repo, word, a, b,
             2 * (a * ln(a / (x * ((a + b) / (x + y)))) + CASE WHEN b > 0 THEN b * ln(b / (y * ((a + b) / (x + y)))) ELSE 0 END) AS score
      FROM w JOIN n USING (repo) WHERE a * y > b * x),
r AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY score DESC, word) AS rank FROM s)
SELECT repo, CAST(rank AS INTEGER) AS rank, word, a AS recent, b AS earlier, score FROM r WHERE rank <= 15"""

BACKFILL_PLAN_SQL = f"""WITH {CURATED_ISSUES_CTE}, {CURATED_PRS_CTE},
n AS (SELECT repo, issue_number AS number, created_at FROM curated_issues
      UNION ALL SELECT repo, pr_number, created_at FROM curated_prs),
k AS (SELECT lower(repo) AS repo, number, min(created_at) AS created_at FROM n WHERE number >= 1 GROUP BY 1, 2),
g AS (SELECT repo, number, coalesce(max(number) OVER w, 0) + 1 AS first_missing,
             last_value(created_at IGNORE NULLS) OVER w AS created_at
      FROM k WINDOW w AS (PARTITION BY repo ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT repo, first_missing, number - 1 AS last_missing, number - first_missing AS missing, CAST(created_at AS DATE) AS since
FROM g WHERE first_missing < number"""
