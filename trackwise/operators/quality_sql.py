"""DuckDB SQL stating the data-quality tables, used to test the Spark operators."""

from trackwise.operators.curate_sql import CURATED_ISSUES_CTE, integer, parsed, text, z_time
from trackwise.sources.pages_sql import WINDOW_START


def _present(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {expr} <> 'null')"


def _reasons(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{items}], lambda r: r IS NOT NULL)"


_ISSUE_CHECKS = [
    ("bad_number", f"{integer(text('$.number'))} IS NULL"),
    ("bad_created_at", f"{z_time(text('$.created_at'))} IS NULL"),
    ("bad_closed_at", f"{_present(text('$.closed_at'))} AND {z_time(text('$.closed_at'))} IS NULL"),
    ("closed_before_created", f"coalesce({z_time(text('$.closed_at'))} < {z_time(text('$.created_at'))}, false)"),
]

_SIZES = " OR ".join(
    f"({text(f'$.{k}')} IS NOT NULL AND {integer(text(f'$.{k}'))} IS NULL)"
    for k in ("additions", "deletions", "changed_files")
)
_PR_CHECKS = [
    ("bad_number", f"{integer(text('$.number'))} IS NULL"),
    ("bad_created_at", f"{z_time(text('$.created_at'))} IS NULL"),
    ("bad_closed_at", f"{_present(text('$.closed_at'))} AND {z_time(text('$.closed_at'))} IS NULL"),
    ("bad_merged_at", f"{_present(text('$.merged_at'))} AND {z_time(text('$.merged_at'))} IS NULL"),
    ("bad_size", f"({_SIZES})"),
    ("merged_before_created", f"coalesce({z_time(text('$.merged_at'))} < {z_time(text('$.created_at'))}, false)"),
]


def _validate(table: str, checks) -> str:
    return f"""SELECT payload, repo, tag, reasons FROM (
  SELECT payload, repo, tag,
         CASE WHEN j IS NULL THEN ['invalid_json'] ELSE {_reasons(checks)} END AS reasons
  FROM {parsed(table)} p) WHERE len(reasons) > 0"""


VALIDATE_RAW_ISSUES_SQL = _validate("raw_issues", _ISSUE_CHECKS)
VALIDATE_RAW_PRS_SQL = _validate("raw_prs", _PR_CHECKS)


def _failures(table: str, fields: dict) -> str:
    parts = []
    for name, kind in fields.items():
        value = text(f"$.{name}")
        ok = f"{integer(value)} IS NOT NULL" if kind == "integer" else f"{z_time(value)} IS NOT NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS field, count(*) FILTER (WHERE {_present(value)}) AS present, "
            f"count(*) FILTER (WHERE {_present(value)} AND NOT ({ok})) AS failed "
            f"FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS j FROM {table}) p WHERE j IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


PARSE_FAILURE_SUMMARY_SQL = (
    _failures("raw_issues", {"number": "integer", "created_at": "time", "closed_at": "time"})
    + "\nUNION ALL\n"
    + _failures("raw_prs", {"number": "integer", "created_at": "time", "merged_at": "time", "closed_at": "time",
                            "additions": "integer", "deletions": "integer", "changed_files": "integer"})
)

DUPLICATE_LOADS_SQL = """
SELECT kind, repo, tag, count(*) AS rows, count(DISTINCT payload) AS distinct_rows,
       count(*) - count(DISTINCT payload) AS repeated
FROM (SELECT 'issues' AS kind, repo, tag, payload FROM raw_issues UNION ALL
      SELECT 'prs', repo, tag, payload FROM raw_prs)
GROUP BY 1, 2, 3 HAVING count(*) > count(DISTINCT payload)"""

LATE_RECORDS_SQL = f"""
WITH b AS (SELECT repo, tag, min({WINDOW_START}) AS window_start FROM sync_runs GROUP BY 1, 2),
r AS (SELECT repo, tag, {integer(text('$.number'))} AS issue_number, {z_time(text('$.updated_at'))} AS updated_at
      FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM raw_issues) p WHERE j IS NOT NULL)
SELECT r.repo, r.tag, r.issue_number, r.updated_at, b.window_start
FROM r JOIN b ON r.repo = b.repo AND r.tag = b.tag WHERE r.updated_at < b.window_start"""

REPO_NAME_MISMATCHES_SQL = """
WITH rows AS (
  SELECT 'issues' AS kind, repo AS requested, json_extract_string(j, '$.repository.full_name') AS recorded
  FROM (SELECT repo, CASE WHEN json_valid(payload) THEN payload END AS j FROM raw_issues) p
  UNION ALL
  SELECT 'prs', repo, json_extract_string(j, '$.base.repo.full_name')
  FROM (SELECT repo, CASE WHEN json_valid(payload) THEN payload END AS j FROM raw_prs) p)
SELECT kind, requested, recorded, count(*) AS rows, lower(requested) = lower(recorded) AS case_only
FROM rows WHERE recorded IS NOT NULL AND requested <> recorded GROUP BY 1, 2, 3"""

LABEL_VARIANTS_SQL = f"""WITH {CURATED_ISSUES_CTE},
l AS (SELECT unnest(labels) AS label FROM curated_issues)
SELECT lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS norm, list_sort(list(DISTINCT label)) AS variants,
       count(*) AS uses
FROM l GROUP BY 1 HAVING count(DISTINCT label) >= 2"""
