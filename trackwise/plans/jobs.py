"""Jobs that write tables: sync, daily aggregation, weekly digest, full refresh.

Each job takes explicit input and output folders.  What it writes counts only once
it is released (see ``sources.releases``), so readers never see half a result, and a
job stopped part-way is made whole by running it again.  Each stage reads its inputs
back from storage, which also cuts the lineage a lost executor would otherwise have
to recompute.  The ``*_job`` variants taking
``(spark, folder)`` write under a fresh run folder of the session's work root
and return what they wrote.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.operators import backlog, digest, hotspots, payloads, pulls, quality, snapshots, syncs
from trackwise.operators.curate import curate_issues, curate_issues_basic, curate_prs
from trackwise.operators.digest import outline_digest
from trackwise.operators.records import issue_records, pr_records, suspects
from trackwise.plans.tables import HISTORY_FIRST, HISTORY_LAST, NEXT_AS_OF, REPORT_AS_OF, REPORT_START, Tables, mondays
from trackwise.session import run_folder, use_utc
from trackwise.sources import landing, pages
from trackwise.sources.releases import Written, release, released, write_more, write_new, written_table
from trackwise.sources.sinks import (
    append_table,
    ensure_namespace,
    overwrite_table,
    read_markdown,
    read_table,
    register_table,
    write_markdown,
)

DERIVED_TABLES = [
    "curated_issues", "issues", "pull_requests", "daily_issue_backlog",
    "weekly_velocity", "weekly_cohort", "pr_cycle_times", "bug_hotspots",
]


def _publish(spark: SparkSession, root: str, namespace: str, tables: list[Written]) -> None:
    """Let readers of ``root`` and of ``namespace`` change over to the new ``tables``."""
    release(spark, root, *tables)
    for table in tables:
        register_table(spark, namespace, root, table)


def aggregate_daily(spark: SparkSession, raw_issues: DataFrame, root: str, namespace: str = "tracker") -> DataFrame:
    """The daily aggregation: raw issues to the basic curated issues, stored,
    then to its weekly cohort table, stored.  Returns the weekly table."""
    use_utc(spark)
    ensure_namespace(spark, namespace)
    curated = write_new(curate_issues_basic(raw_issues), root, "curated_issues")
    weekly = write_new(backlog.weekly_cohort(written_table(spark, root, curated)), root, "weekly_cohort")
    _publish(spark, root, namespace, [curated, weekly])
    return written_table(spark, root, weekly)


def refresh(spark: SparkSession, raw_issues: DataFrame, raw_prs: DataFrame, root: str,
            start=REPORT_START, as_of=REPORT_AS_OF, namespace: str = "tracker") -> DataFrame:
    """Rebuild every derived table under ``root`` in dependency order, and keep them in ``namespace``.

    Readers change over to all new tables together, at the end.  Returns one row per
    table with its row count, read from the stored tables.  The raw tables may also come
    as ``operators.records`` reads them.
    """
    use_utc(spark)
    ensure_namespace(spark, namespace)
    if "_r" not in raw_issues.columns:  # two tables need the fields
        raw_issues = written_table(spark, root, write_new(issue_records(raw_issues), root, "issue_records"))
    tables = {}

    def build(name: str, df: DataFrame) -> DataFrame:
        written = write_new(df, root, name)
        tables[name] = written
        return written_table(spark, root, written)

    curated = build("curated_issues", curate_issues_basic(raw_issues))
    issues = build("issues", curate_issues(raw_issues))
    prs = build("pull_requests", curate_prs(raw_prs))
    daily = build("daily_issue_backlog", backlog.daily_backlog(issues, as_of, start))
    build("weekly_velocity", backlog.weekly_velocity(daily, prs))
    build("weekly_cohort", backlog.weekly_cohort(curated))
    build("pr_cycle_times", pulls.pr_cycle_times(prs))
    build("bug_hotspots", hotspots.bug_hotspots(issues, as_of))
    _publish(spark, root, namespace, list(tables.values()))
    counts = [
        written_table(spark, root, tables[name]).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        for name in DERIVED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def weekly_digest(spark: SparkSession, weekly: DataFrame, hotspot_table: DataFrame, root: str, as_of=REPORT_AS_OF,
                  generate: Callable[[str], str] = outline_digest) -> DataFrame:
    """The weekly digest: report JSON, summary request, Markdown text stored
    under ``root/digests`` in a folder per report date.  Returns the report,
    prompt and text."""
    use_utc(spark)
    report = digest.digest_report(weekly, hotspot_table, as_of)
    prompts = digest.digest_prompts(report.select("json_report"), as_of, keep=("json_report",))
    texts = digest.summarize(prompts, generate, keep=("json_report", "prompt"), answers=f"{root}/answers")
    overwrite_table(texts, root, "digest_texts")
    stored = read_table(spark, root, "digest_texts")
    write_markdown(stored, f"{root}/digests")
    return stored.select("report_date", "json_report", "prompt", "text")


def sync(spark: SparkSession, issue_pages: DataFrame, pr_pages: DataFrame, sync_runs: DataFrame, root: str) -> DataFrame:
    """The sync: fetched pages become landing files and rows added to the raw tables.

    Pages are parsed once, into ``root/sync_outcomes``.  Their records are written as
    landing files under ``root/landing``, where a tag written again replaces only its own
    files.  The rows of this sync's files are then added to ``raw_issues`` and ``raw_prs``
    without deduplication, and unreadable pages to ``quarantine_pages``.

    The table ``loaded_pages`` lists the pages behind these rows and is released together
    with them.  So a sync that stopped anywhere can be run again, also with more pages:
    each fetched page is loaded once.  An issue page whose run isn't recorded yet is left for
    a later sync.  Returns per-run counts of kept issue records and PR records.
    """
    use_utc(spark)
    outcomes = written_table(spark, root, write_new(pages.sync_outcomes(issue_pages, pr_pages, sync_runs), root, "sync_outcomes"))
    page = ["kind", "run_id", "page", "fetched"]
    new_pages = outcomes.where("not waiting").select(page).distinct()
    if released(spark, root, "loaded_pages"):
        new_pages = new_pages.join(read_table(spark, root, "loaded_pages"), page, "left_anti")
    loaded = write_more(new_pages, root, "loaded_pages")
    new = outcomes.join(written_table(spark, root, loaded), page, "left_semi")
    records = new.where("payload is not null").select("payload", "repo", "kind", "tag")
    fetched = new.groupBy("repo", "kind", "tag").agg(F.every("readable").alias("whole")).where("whole")
    landing.write_landing(records, f"{root}/landing", fetched.drop("whole"))
    landed = landing.read_batches(spark, f"{root}/landing", records)
    added = [write_more(landed.where(F.col("kind") == kind).select("payload", "repo", "tag"), root, f"raw_{kind}") for kind in ("issues", "prs")]
    unreadable = write_more(new.where("not readable").select("kind", "run_id", "repo", "tag", "page", "body"), root, "quarantine_pages")
    release(spark, root, loaded, unreadable, *added)
    return syncs.sync_run_counts(outcomes, sync_runs)


def landing_roundtrip(spark: SparkSession, issue_pages: DataFrame, pr_pages: DataFrame, sync_runs: DataFrame,
                      path: str) -> DataFrame:
    """Write the ingested records as landing files under ``path`` and load them back."""
    use_utc(spark)
    records = pages.ingest_issues(issue_pages, sync_runs).select(
        "payload", "repo", F.lit("issues").alias("kind"), "tag"
    ).unionByName(pages.ingest_prs(pr_pages).select("payload", "repo", F.lit("prs").alias("kind"), "tag"))
    landing.write_landing(records, path)
    return landing.read_landing(spark, path)


def raw_append(spark: SparkSession, batch: DataFrame, root: str, table: str = "raw_issues") -> DataFrame:
    """Append ``batch`` to the stored raw table; existing rows are untouched."""
    append_table(batch.select("payload", "repo", "tag"), root, table)
    return read_table(spark, root, table)


def compact_raw(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each raw table under ``root`` without repeated loads, and return their rows with the table's ``kind``."""
    kept = []
    for kind, raw in tables.items():
        overwrite_table(snapshots.without_repeated_loads(raw), root, f"compact_{kind}")
        kept.append(read_table(spark, root, f"compact_{kind}").select(F.lit(kind).alias("kind"), "repo", "payload", "tag"))
    return reduce(DataFrame.unionByName, kept)


def quarantine(spark: SparkSession, failing: DataFrame, root: str, name: str) -> DataFrame:
    """Store raw rows that failed validation as the table ``name``, and return it."""
    overwrite_table(failing, root, name)
    return read_table(spark, root, name)


def weekly_run(spark: SparkSession, issue_pages: DataFrame, pr_pages: DataFrame, sync_runs: DataFrame, root: str,
               start=REPORT_START, as_of=REPORT_AS_OF, generate: Callable[[str], str] = outline_digest) -> DataFrame:
    """The Monday run: load the fetched pages into the raw tables under ``root``, set aside raw
    rows that fail validation, rebuild every derived table and store the digest.

    Returns one report per repository for the finished week.
    """
    sync(spark, issue_pages, pr_pages, sync_runs, root)
    issues = written_table(spark, root, write_new(issue_records(read_table(spark, root, "raw_issues")), root, "issue_records"))
    prs = written_table(spark, root, write_new(pr_records(read_table(spark, root, "raw_prs")), root, "pr_records"))
    quarantine(spark, quality.validate_raw_issues(suspects(issues)), root, "quarantine_issues")
    quarantine(spark, quality.validate_raw_prs(suspects(prs)), root, "quarantine_prs")
    refresh(spark, issues, prs, root, start, as_of)
    spots = read_table(spark, root, "bug_hotspots")
    weekly_digest(spark, read_table(spark, root, "weekly_cohort"), spots, root, as_of, generate)
    return digest.repo_week_reports(read_table(spark, root, "weekly_velocity"), spots, as_of)


# Entry points over a folder of stored tables ---------------------------------------------------

def aggregate_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily aggregation over the raw issues in ``folder``."""
    return aggregate_daily(spark, Tables(spark, folder).raw_issues, run_folder(spark, "aggregate_daily"))


def refresh_tables_job(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=REPORT_AS_OF) -> DataFrame:
    """Rebuild all derived tables from the raw tables in ``folder``."""
    t = Tables(spark, folder)
    return refresh(spark, t.raw_issues, t.raw_prs, run_folder(spark, "refresh_tables"), start, as_of)


def weekly_digest_job(spark: SparkSession, folder: str, *, as_of=REPORT_AS_OF,
                      generate: Callable[[str], str] = outline_digest) -> DataFrame:
    """Store the two tables the digest reads (weekly cohort, bug hotspots), then write the weekly digest."""
    t = Tables(spark, folder)
    root = run_folder(spark, "weekly_digest")
    overwrite_table(backlog.weekly_cohort(t.issues_basic), root, "weekly_cohort")
    overwrite_table(hotspots.bug_hotspots(t.issues, as_of), root, "bug_hotspots")
    return weekly_digest(spark, read_table(spark, root, "weekly_cohort"), read_table(spark, root, "bug_hotspots"),
                         root, as_of, generate)


def curate_pr_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the typed table of PR reviews and comments."""
    root = run_folder(spark, "pr_activity")
    overwrite_table(Tables(spark, folder).pr_activity, root, "pr_activity")
    return read_table(spark, root, "pr_activity")


def sync_repos_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sync over the fetched pages in ``folder``."""
    t = Tables(spark, folder)
    return sync(spark, t.issue_pages, t.pr_pages, t.sync_runs, run_folder(spark, "sync_repos"))


def landing_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetched pages of ``folder`` as JSON Lines and read them back."""
    t = Tables(spark, folder)
    return landing_roundtrip(spark, t.issue_pages, t.pr_pages, t.sync_runs, run_folder(spark, "landing") + "/landing")


def compact_raw_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the three raw tables of ``folder``."""
    t = Tables(spark, folder)
    tables = {"issues": t.raw_issues, "prs": t.raw_prs, "activity": t.raw_pr_activity}
    return compact_raw(spark, tables, run_folder(spark, "compact_raw"))


def share_raw_tables_job(spark: SparkSession, folder: str, *, secret: str | None = None) -> DataFrame:
    """Export the three raw tables of ``folder`` with pseudonyms for logins.

    Give the same ``secret`` again to get the same pseudonyms; by default each export has its own.
    """
    t, root, secret = Tables(spark, folder), run_folder(spark, "shared_raw"), secret or secrets.token_hex(32)
    kinds = {"issues": t.raw_issues, "prs": t.raw_prs, "activity": t.raw_pr_activity}
    exports = {kind: write_new(payloads.shareable(raw, secret), root, f"shared_{kind}") for kind, raw in kinds.items()}
    release(spark, root, *exports.values())
    rows = [written_table(spark, root, table).select(F.lit(kind).alias("kind"), "payload", "repo", "tag") for kind, table in exports.items()]
    return reduce(DataFrame.unionByName, rows)


def validate_raw_issues_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw issue rows of ``folder`` that would curate badly, with reasons."""
    failing = quality.validate_raw_issues(Tables(spark, folder).raw_issues)
    return quarantine(spark, failing, run_folder(spark, "validate_raw"), "quarantine_issues")


def validate_raw_prs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw PR rows of ``folder`` that would curate badly, with reasons."""
    failing = quality.validate_raw_prs(Tables(spark, folder).raw_prs)
    return quarantine(spark, failing, run_folder(spark, "validate_raw"), "quarantine_prs")


def digest_files_job(spark: SparkSession, folder: str, *, first=HISTORY_FIRST, last=HISTORY_LAST) -> DataFrame:
    """Store a short Markdown digest for every Monday of a span as files, and read all of them back."""
    t, dates = Tables(spark, folder), mondays(first, last)
    history = digest.digest_history(backlog.weekly_cohort(t.issues_basic), hotspots.hotspot_history(t.issues, dates), dates)
    path = run_folder(spark, "digest_files") + "/digests"
    write_markdown(digest.plain_digests(history), path)
    return read_markdown(spark, path).withColumnRenamed("text", "markdown")


def weekly_run_job(spark: SparkSession, folder: str, *, start=REPORT_START, as_of=NEXT_AS_OF) -> DataFrame:
    """The Monday run over copies of the raw tables in ``folder`` and the pages fetched since."""
    t, root = Tables(spark, folder), run_folder(spark, "weekly_run")
    overwrite_table(t.raw_issues, root, "raw_issues")
    overwrite_table(t.raw_prs, root, "raw_prs")
    return weekly_run(spark, t.issue_pages, t.pr_pages, t.sync_runs, root, start, as_of)


def raw_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw issues of ``folder``, then append the batch ingested from its pages."""
    t = Tables(spark, folder)
    root = run_folder(spark, "raw_append")
    overwrite_table(t.raw_issues, root, "raw_issues")
    return raw_append(spark, pages.ingest_issues(t.issue_pages, t.sync_runs), root)
