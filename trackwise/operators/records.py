"""Raw rows with their payloads read once, for the several steps that need their fields.

Validation and both issue curations take such rows in place of raw ones and give the same
results.  Reading the JSON text is most of their work, so a job that runs more than one of
them stores these rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.json import field, needs_text, typed_rows
from trackwise.operators.curate import BASIC_SCALARS, ISSUE_FIELDS, PR_FIELDS
from trackwise.operators.quality import issue_faults, pr_faults


def _records(raw: DataFrame, schema: str, needed: Column) -> DataFrame:
    rows = typed_rows(raw, schema, keep=("payload", "repo", "tag"))
    return rows.select(F.when(needed, F.col("payload")).alias("payload"), "repo", "tag", F.col("_r").dropFields("_end").alias("_r"))


def issue_records(raw_issues: DataFrame) -> DataFrame:
    """Raw issues with the fields of their payload in ``_r``.

    ``payload`` stays only where a step looks at the text again: to set aside a row that
    fails validation, and to find out how a record spells a value.
    """
    r = F.col("_r")
    needed = F.size(issue_faults(r)) > 0
    for path in BASIC_SCALARS:
        needed = needed | needs_text(field(r, path))
    return _records(raw_issues, ISSUE_FIELDS.replace("struct<", "struct<id:string,html_url:string,", 1), needed)


def pr_records(raw_prs: DataFrame) -> DataFrame:
    """Raw pull requests with the fields of their payload in ``_r``; ``payload`` stays only where validation fails."""
    return _records(raw_prs, PR_FIELDS, F.size(pr_faults(F.col("_r"))) > 0)


def suspects(records: DataFrame) -> DataFrame:
    """The few rows that validation has to judge: those that kept their text or have no fields."""
    return records.where(F.col("payload").isNotNull() | F.col("_r").isNull())
