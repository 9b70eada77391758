"""Data quality of the raw tables: rows that would curate badly, parse
failures, repeated loads, late snapshots and repository-name mismatches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.calendar import window_start
from trackwise.functions.json import typed_rows
from trackwise.functions.values import INTEGER_PATTERN, UTC_TIME_PATTERN, integer_or_null, utc_time


def _present(value: Column) -> Column:
    """The field exists and is neither JSON null nor the text 'null'."""
    return value.isNotNull() & (value != "null")


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def _texts(fields) -> str:
    return "struct<" + ",".join(f"{name}:string" for name in fields) + ">"


def issue_faults(r: Column) -> Column:
    """Every failed check of an issue record ``r``, in order."""
    number, created, closed = (r[k] for k in ("number", "created_at", "closed_at"))
    created_t, closed_t = utc_time(created), utc_time(closed)
    return _faults(r, [
        ("bad_number", integer_or_null(number).isNull()),
        ("bad_created_at", created_t.isNull()),
        ("bad_closed_at", _present(closed) & closed_t.isNull()),
        ("closed_before_created", F.coalesce(closed_t < created_t, F.lit(False))),
    ])


def pr_faults(r: Column) -> Column:
    """Every failed check of a pull-request record ``r``, in order."""
    number, created, closed, merged = (r[k] for k in ("number", "created_at", "closed_at", "merged_at"))
    created_t, merged_t = utc_time(created), utc_time(merged)
    sizes = [r[k] for k in ("additions", "deletions", "changed_files")]
    bad_size = F.lit(False)
    for s in sizes:
        bad_size = bad_size | (s.isNotNull() & integer_or_null(s).isNull())
    return _faults(r, [
        ("bad_number", integer_or_null(number).isNull()),
        ("bad_created_at", created_t.isNull()),
        ("bad_closed_at", _present(closed) & utc_time(closed).isNull()),
        ("bad_merged_at", _present(merged) & merged_t.isNull()),
        ("bad_size", bad_size),
        ("merged_before_created", F.coalesce(merged_t < created_t, F.lit(False))),
    ])


def _faults(r: Column, checks: list[tuple[str, Column]]) -> Column:
    return F.when(r.isNull(), F.array(F.lit("invalid_json"))).otherwise(_reasons(checks))


def _failing(raw: DataFrame, fields, faults: Callable[[Column], Column]) -> DataFrame:
    return (
        typed_rows(raw, _texts(fields), keep=("payload", "repo", "tag"))
        .select("payload", "repo", "tag", faults(F.col("_r")).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def validate_raw_issues(raw_issues: DataFrame) -> DataFrame:
    """Raw issue rows that would curate badly, with every failed check in order."""
    return _failing(raw_issues, ISSUE_FIELDS, issue_faults)


def validate_raw_prs(raw_prs: DataFrame) -> DataFrame:
    """Raw pull-request rows that would curate badly, with every failed check in order."""
    return _failing(raw_prs, PR_FIELDS, pr_faults)


ISSUE_FIELDS = {"number": "integer", "created_at": "time", "closed_at": "time"}
PR_FIELDS = {
    "number": "integer", "created_at": "time", "merged_at": "time", "closed_at": "time",
    "additions": "integer", "deletions": "integer", "changed_files": "integer",
}


def parse_failure_summary(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Per raw table and field: values present, and present values that fail to parse.

    Each table is scanned once; all its fields are counted by one global
    aggregation, then unpivoted to one row per field (zeros included).
    """

    def one(raw: DataFrame, table: str, fields: dict) -> DataFrame:
        parsed = typed_rows(raw, _texts(fields)).filter(F.col("_r").isNotNull())
        aggs = []
        for name, kind in fields.items():
            value = F.col("_r")[name]
            ok = integer_or_null(value).isNotNull() if kind == "integer" else utc_time(value).isNotNull()
            aggs += [
                F.count_if(_present(value)).alias(f"{name}__present"),
                F.count_if(_present(value) & ~ok).alias(f"{name}__failed"),
            ]
        totals = parsed.agg(*aggs)
        rows = F.array(
            *[F.struct(F.lit(n).alias("field"), F.col(f"{n}__present").alias("present"),
                       F.col(f"{n}__failed").alias("failed")) for n in fields]
        )
        return totals.select(F.lit(table).alias("table_name"), F.inline(rows))

    return one(raw_issues, "raw_issues", ISSUE_FIELDS).unionByName(one(raw_prs, "raw_prs", PR_FIELDS))


def duplicate_loads(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Raw batches holding exactly repeated rows, such as a batch loaded twice.

    Rows are first counted per (batch, payload digest): a SHA-256 digest stands
    for the payload text, so the shuffle carries 32 bytes per distinct row
    instead of the whole record, and equal digests mean equal text.
    """
    rows = raw_issues.select(F.lit("issues").alias("kind"), "repo", "tag", "payload").unionByName(
        raw_prs.select(F.lit("prs").alias("kind"), "repo", "tag", "payload")
    )
    per_row = rows.groupBy("kind", "repo", "tag", F.unhex(F.sha2("payload", 256)).alias("digest")).agg(
        F.count("*").alias("copies")
    )
    return (
        per_row.groupBy("kind", "repo", "tag")
        .agg(F.sum("copies").cast("long").alias("rows"), F.count("*").alias("distinct_rows"))
        .filter(F.col("rows") > F.col("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def batch_windows(sync_runs: DataFrame) -> DataFrame:
    """Per (repo, tag) batch: the earliest window start among the runs that wrote it."""
    return sync_runs.groupBy("repo", "tag").agg(
        F.min(window_start(F.col("since"), F.col("started_at"))).alias("window_start")
    )


def late_records(raw_issues: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """Raw issue snapshots updated before their batch's window started.

    The batch table has one row per (repo, tag) and is joined on those keys;
    Spark broadcasts it when its measured size allows.
    """
    r = F.col("_r")
    typed = typed_rows(raw_issues, _texts(["number", "updated_at"]), keep=("repo", "tag")).select(
        "repo", "tag", integer_or_null(r["number"]).alias("issue_number"), utc_time(r["updated_at"]).alias("updated_at")
    )
    return (
        typed.join(batch_windows(sync_runs), ["repo", "tag"])
        .filter(F.col("updated_at") < F.col("window_start"))
        .select("repo", "tag", "issue_number", "updated_at", "window_start")
    )


def repo_name_mismatches(raw_issues: DataFrame, raw_prs: DataFrame) -> DataFrame:
    """Raw rows whose requested repository differs from the record's own name."""

    def one(raw: DataFrame, kind: str, schema: str, recorded: Column) -> DataFrame:
        return typed_rows(raw, schema, keep=("repo",)).select(
            F.lit(kind).alias("kind"), F.col("repo").alias("requested"), recorded.alias("recorded")
        )

    r = F.col("_r")
    rows = one(
        raw_issues, "issues", "struct<repository:struct<full_name:string>>", r["repository"]["full_name"]
    ).unionByName(
        one(raw_prs, "prs", "struct<base:struct<repo:struct<full_name:string>>>", r["base"]["repo"]["full_name"])
    )
    return (
        rows.filter(F.col("recorded").isNotNull() & (F.col("requested") != F.col("recorded")))
        .groupBy("kind", "requested", "recorded")
        .agg(F.count("*").alias("rows"))
        .withColumn("case_only", F.lower("requested") == F.lower("recorded"))
    )


__all__ = [
    "INTEGER_PATTERN", "UTC_TIME_PATTERN", "validate_raw_issues", "validate_raw_prs",
    "parse_failure_summary", "duplicate_loads", "batch_windows", "late_records", "repo_name_mismatches",
]
