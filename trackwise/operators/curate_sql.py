"""DuckDB SQL stating what the curated tables hold, used to test the Spark operators.

Each constant is one SELECT over the stored tables registered as views under
their own names (``raw_issues``, ``raw_prs``, ...).  The fragments below type
raw rows the same way the curation operators do.
"""

# ISO time ending in a literal Z (hours 00-23), and the same with a numeric offset allowed.
Z_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z"
OFFSET_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"
INTEGER_RE = r"[+-]?[0-9]+"


def z_time(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{Z_TIME_RE}') THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END"


def offset_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{OFFSET_TIME_RE}') "
        f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END"
    )


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_RE}') THEN TRY_CAST({expr} AS BIGINT) END"


def text(path: str) -> str:
    return f"json_extract_string(j, '{path}')"


def scalar(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '{path}') END"


LABELS = "coalesce(list_filter(json_extract_string(j, '$.labels[*].name'), lambda x: x IS NOT NULL), [])"


def parsed(table: str) -> str:
    """The table with ``j``: the payload when it is a valid JSON object, else NULL."""
    return (
        f"(SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END "
        f"AS j FROM {table})"
    )


CURATED_ISSUES_CTE = f"""curated_issues AS (
  SELECT coalesce({text('$.repository.full_name')}, repo) AS repo,
         {integer(text('$.number'))} AS issue_number,
         {text('$.title')} AS title,
         {text('$.state')} AS state,
         {z_time(text('$.created_at'))} AS created_at,
         {z_time(text('$.closed_at'))} AS closed_at,
         {LABELS} AS labels,
         {text('$.user.login')} AS author,
         {text('$.assignee.login')} AS assignee,
         coalesce(array_to_string({LABELS}, ',') LIKE '%bug%', false) AS is_bug,
         coalesce(array_to_string({LABELS}, ',') LIKE '%feature%', false) AS is_feature,
         {z_time(text('$.updated_at'))} AS updated_at,
         tag, payload
  FROM {parsed('raw_issues')} p
)"""

CURATED_PRS_CTE = f"""curated_prs AS (
  SELECT coalesce({text('$.base.repo.full_name')}, repo) AS repo,
         {integer(text('$.number'))} AS pr_number,
         {text('$.title')} AS title,
         {text('$.state')} AS state,
         {z_time(text('$.created_at'))} AS created_at,
         {z_time(text('$.merged_at'))} AS merged_at,
         {z_time(text('$.closed_at'))} AS closed_at,
         {text('$.user.login')} AS author,
         {integer(text('$.additions'))} AS additions,
         {integer(text('$.deletions'))} AS deletions,
         {integer(text('$.changed_files'))} AS changed_files,
         CAST(NULL AS BIGINT) AS linked_issue,
         {z_time(text('$.updated_at'))} AS updated_at,
         tag, payload
  FROM {parsed('raw_prs')} p
)"""

LATEST_ISSUES_CTE = f"""{CURATED_ISSUES_CTE},
latest_issues AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, issue_number ORDER BY updated_at DESC, tag DESC, payload DESC) rn
    FROM curated_issues
    WHERE repo IS NOT NULL AND issue_number IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1
)"""

LATEST_PRS_CTE = f"""{CURATED_PRS_CTE},
latest_prs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, pr_number ORDER BY updated_at DESC, tag DESC, payload DESC) rn
    FROM curated_prs
    WHERE repo IS NOT NULL AND pr_number IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1
)"""

ISSUE_COLS = "repo, issue_number, title, state, created_at, closed_at, labels, author, assignee, is_bug, is_feature"
PR_COLS = (
    "repo, pr_number, title, state, created_at, merged_at, closed_at, author, additions, deletions, "
    "changed_files, linked_issue"
)

CURATED_ISSUES_SQL = f"WITH {CURATED_ISSUES_CTE} SELECT {ISSUE_COLS} FROM curated_issues"

CURATED_ISSUES_BASIC_SQL = f"""
SELECT {scalar('$.id')} AS issue_id, {scalar('$.number')} AS number, {scalar('$.state')} AS state,
       {scalar('$.title')} AS title, {scalar('$.user.login')} AS author, {scalar('$.html_url')} AS html_url,
       {offset_time(scalar('$.created_at'))} AS created_at, {offset_time(scalar('$.closed_at'))} AS closed_at,
       {LABELS} AS labels
FROM {parsed('raw_issues')} p"""

CURATED_PRS_SQL = f"WITH {CURATED_PRS_CTE} SELECT {PR_COLS} FROM curated_prs"

LATEST_ISSUE_SNAPSHOT_SQL = f"""WITH {LATEST_ISSUES_CTE}
SELECT repo, issue_number, title, state, created_at, closed_at, updated_at, labels, author, assignee,
       is_bug, is_feature, tag FROM latest_issues"""

LATEST_PR_SNAPSHOT_SQL = f"""WITH {LATEST_PRS_CTE}
SELECT repo, pr_number, title, state, created_at, merged_at, closed_at, updated_at, author, additions,
       deletions, changed_files, tag FROM latest_prs"""

ISSUE_LABELS_SQL = f"""WITH {CURATED_ISSUES_CTE}
SELECT repo, issue_number, created_at, closed_at, unnest(labels) AS label FROM curated_issues"""
