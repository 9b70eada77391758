"""Fetched page files to records.

A page is one JSON array of up to 100 records.  Each page body is parsed once;
a body that is not a valid JSON array is unreadable and yields no records.  The
work is one task per file split with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.functions.calendar import window_start
from trackwise.functions.json import has_key, json_array, whole_value
from trackwise.functions.values import utc_time


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved page files under ``path``, one JSON array per file, as ``file, body`` rows.

    Each file is read whole (one row per file, one task per file), so a page is
    never split across tasks; the result feeds :func:`explode_records` like
    the stored page tables do.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")
    )


def page_array(body: Column) -> Column:
    """The page's records, each as JSON text; NULL when unreadable."""
    return json_array(body)


def unreadable_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Pages whose body is not a JSON array, kept for quarantine."""
    return pages.filter(page_array(F.col("body")).isNull()).select(
        F.lit(kind).alias("kind"), "run_id", "repo", "tag", "page", "body"
    )


def explode_records(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per record of every readable page.

    Adds ``position`` (1-based) and ``record`` (JSON text), and keeps the page
    columns named in ``keep``.
    """
    return pages.select(*keep, F.posexplode(page_array(F.col("body"))).alias("pos", "record")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "record"
    )


def page_records(issue_pages: DataFrame, pr_pages: DataFrame) -> DataFrame:
    """Every record of every readable page with where it came from.

    ``has_pull_request`` marks feed records carrying a ``pull_request`` key,
    whatever its value.
    """

    def one(pages: DataFrame, kind: str) -> DataFrame:
        return explode_records(pages, "run_id", "page").select(
            F.lit(kind).alias("kind"),
            "run_id",
            "page",
            "position",
            "record",
            has_key(F.col("record"), "pull_request").alias("has_pull_request"),
        )

    return one(issue_pages, "issues").unionByName(one(pr_pages, "prs"))


def page_outcomes(pages: DataFrame, *keep: str) -> DataFrame:
    """Like :func:`explode_records`, with one row also for a page without records.

    ``readable`` tells an empty page from an unreadable one; both have no ``position``.
    """
    parsed = pages.select(*keep, F.explode(F.array(page_array(F.col("body")))).alias("records"))
    return parsed.select(
        *keep, F.col("records").isNotNull().alias("readable"), F.posexplode_outer("records").alias("pos", "record")
    ).select(*keep, "readable", (F.col("pos") + 1).cast("int").alias("position"), "record")


def classify_feed_records(
    issue_pages: DataFrame, sync_runs: DataFrame, *, every_page: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Issue-feed records with their run's window and how the feed filter treats them.

    ``is_pr``: the record has a ``pull_request`` key.  ``in_window``: its
    literal-Z ``updated_at`` is at or after the run's window start.  The join to
    ``sync_runs`` is on ``run_id``; the run table has one small row per sync, so
    Spark broadcasts it when its measured size allows and shuffles otherwise.
    A page whose run is unknown has no window, so none of its records is kept.
    With ``every_page``, pages without records have a row too (see :func:`page_outcomes`).
    ``keep`` names more columns of the pages to carry, or ``window_start``.
    """
    runs = sync_runs.select("run_id", window_start(F.col("since"), F.col("started_at")).alias("window_start"))
    explode = page_outcomes if every_page else explode_records
    carried = dict.fromkeys(["run_id", "repo", "tag", "window_start", *keep])
    records = explode(issue_pages.join(runs, "run_id", "left"), *carried)
    updated = utc_time(whole_value(F.col("record"), "struct<updated_at:string>")["updated_at"])
    return records.select(
        "run_id",
        "repo",
        "tag",
        *(["readable", "position"] if every_page else []),
        "record",
        has_key(F.col("record"), "pull_request").alias("is_pr"),
        F.coalesce(updated >= F.col("window_start"), F.lit(False)).alias("in_window"),
        *keep,
    )


def ingest_issues(issue_pages: DataFrame, sync_runs: DataFrame, *, with_run: bool = False) -> DataFrame:
    """Issue-feed pages to raw issue rows.

    Drops records that are pull requests and records last updated before the
    sync window.  All pages of a listing are read, so a PR on page 1 does not
    hide the issues on page 2.
    """
    kept = classify_feed_records(issue_pages, sync_runs).filter(~F.col("is_pr") & F.col("in_window"))
    cols = [F.col("record").alias("payload"), "repo", "tag"]
    return kept.select(*cols, "run_id") if with_run else kept.select(*cols)


def ingest_prs(pr_pages: DataFrame, *, with_run: bool = False) -> DataFrame:
    """Pull-request listing pages to raw PR rows, every record kept."""
    records = explode_records(pr_pages, "run_id", "repo", "tag")
    cols = [F.col("record").alias("payload"), "repo", "tag"]
    return records.select(*cols, "run_id") if with_run else records.select(*cols)


def sync_outcomes(issue_pages: DataFrame, pr_pages: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """What a sync makes of fetched pages, with each page parsed once.

    One row per record, and one for a page without any.  ``payload`` is the record if it
    is to be loaded, ``readable`` tells whether the page was, and ``body`` holds the page
    if it wasn't.  ``fetched`` is a hash of the page's text.  Issue pages whose run isn't
    recorded yet can't be judged and are ``waiting``.
    """
    key = ["run_id", "repo", "tag", "page"]

    def shaped(rows: DataFrame, kind: str, kept: Column, waiting: Column) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("kind"),
            *key,
            F.xxhash64("body").alias("fetched"),
            "readable",
            waiting.alias("waiting"),
            F.when(~F.col("readable"), F.col("body")).alias("body"),
            F.when(kept, F.col("record")).alias("payload"),
        )

    feed = classify_feed_records(issue_pages, sync_runs, every_page=True, keep=("page", "body", "window_start"))
    issues = shaped(feed, "issues", ~F.col("is_pr") & F.col("in_window"), F.col("readable") & F.col("window_start").isNull())
    return issues.unionByName(shaped(page_outcomes(pr_pages, *key, "body"), "prs", F.lit(True), F.lit(False)))
