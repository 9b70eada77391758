"""Typing raw JSON payloads into curated tables.

Each payload is parsed once; every column is read from the parsed form.  No
row is dropped: one curated row per raw row, repeats kept.  Curation is a
narrow projection, so it runs in the scan's tasks with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.json import field, label_names, scalar_text, typed_rows
from trackwise.functions.values import integer_or_null, offset_time, utc_time

ISSUE_COLUMNS = [
    "repo", "issue_number", "title", "state", "created_at", "closed_at",
    "labels", "author", "assignee", "is_bug", "is_feature",
]
BASIC_ISSUE_COLUMNS = [
    "issue_id", "number", "state", "title", "author", "html_url", "created_at", "closed_at", "labels",
]
PR_COLUMNS = [
    "repo", "pr_number", "title", "state", "created_at", "merged_at", "closed_at",
    "author", "additions", "deletions", "changed_files", "linked_issue",
]


# The payload fields typed curation reads; every leaf is read as text and typed afterwards.
ISSUE_FIELDS = (
    "struct<number:string,title:string,state:string,created_at:string,closed_at:string,updated_at:string,"
    "labels:array<struct<name:string>>,user:struct<login:string>,assignee:struct<login:string>,"
    "repository:struct<full_name:string>>"
)
BASIC_FIELDS = (
    "struct<id:string,number:string,state:string,title:string,user:struct<login:string>,html_url:string,"
    "created_at:string,closed_at:string,labels:array<struct<name:string>>>"
)
PR_FIELDS = (
    "struct<number:string,title:string,state:string,created_at:string,merged_at:string,closed_at:string,"
    "updated_at:string,user:struct<login:string>,additions:string,deletions:string,changed_files:string,"
    "base:struct<repo:struct<full_name:string>>>"
)
# The scalars that basic curation keeps as the record spells them.
BASIC_SCALARS = {
    "id": "issue_id", "number": "number", "state": "state", "title": "title", "user.login": "author", "html_url": "html_url",
}


def curate_issues(raw: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed issues.

    ``repo`` is the record's ``repository.full_name``, falling back to the
    row's requested repo.  Times must end in a literal Z.  ``is_bug`` and
    ``is_feature`` are case-sensitive substring tests on the comma-joined label
    names ('debug' is a bug, 'Bug' is not).  ``extra`` may name ``updated_at``
    (parsed like the other times), ``tag`` and ``payload`` to carry along.
    """
    keep = [c for c in ("repo", "tag", "payload") if c in raw.columns]
    r = F.col("_r")
    typed = typed_rows(raw, ISSUE_FIELDS, keep=tuple(keep)).select(
        F.coalesce(r["repository"]["full_name"], F.col("repo")).alias("repo"),
        integer_or_null(r["number"]).alias("issue_number"),
        r["title"].alias("title"),
        r["state"].alias("state"),
        utc_time(r["created_at"]).alias("created_at"),
        utc_time(r["closed_at"]).alias("closed_at"),
        utc_time(r["updated_at"]).alias("updated_at"),
        label_names(r["labels"]).alias("labels"),
        r["user"]["login"].alias("author"),
        r["assignee"]["login"].alias("assignee"),
        *[c for c in ("tag", "payload") if c in keep],
    )
    joined = F.array_join(F.col("labels"), ",")
    out = typed.withColumn("is_bug", joined.contains("bug")).withColumn("is_feature", joined.contains("feature"))
    return out.select(*ISSUE_COLUMNS, *extra)


def curate_issues_basic(raw: DataFrame) -> DataFrame:
    """Basic issue curation, the table the daily aggregation stores.

    Ids and numbers stay text as the record spells them (so ``"x"`` and ``12.5``
    survive), non-scalar values are NULL, times accept a numeric offset and are
    converted to UTC, and there is no repository column.
    """
    r = F.col("_r")
    return typed_rows(raw, BASIC_FIELDS, keep=("payload",)).select(
        *[scalar_text(field(r, path), F.col("payload"), path).alias(name) for path, name in BASIC_SCALARS.items()],
        offset_time(r["created_at"]).alias("created_at"),
        offset_time(r["closed_at"]).alias("closed_at"),
        label_names(r["labels"]).alias("labels"),
    )


def curate_prs(raw: DataFrame, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed pull requests.

    ``repo`` is ``base.repo.full_name``, falling back to the requested repo.
    Numbers and change sizes must be integer text; times must end in Z.
    ``linked_issue`` is a typed NULL placeholder.
    """
    keep = [c for c in ("repo", "tag", "payload") if c in raw.columns]
    r = F.col("_r")
    out = typed_rows(raw, PR_FIELDS, keep=tuple(keep)).select(
        F.coalesce(r["base"]["repo"]["full_name"], F.col("repo")).alias("repo"),
        integer_or_null(r["number"]).alias("pr_number"),
        r["title"].alias("title"),
        r["state"].alias("state"),
        utc_time(r["created_at"]).alias("created_at"),
        utc_time(r["merged_at"]).alias("merged_at"),
        utc_time(r["closed_at"]).alias("closed_at"),
        utc_time(r["updated_at"]).alias("updated_at"),
        r["user"]["login"].alias("author"),
        integer_or_null(r["additions"]).alias("additions"),
        integer_or_null(r["deletions"]).alias("deletions"),
        integer_or_null(r["changed_files"]).alias("changed_files"),
        F.lit(None).cast("long").alias("linked_issue"),
        *[c for c in ("tag", "payload") if c in keep],
    )
    return out.select(*PR_COLUMNS, *extra)
