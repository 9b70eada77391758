"""Authors, assignees and issue ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.calendar import as_date, midnight, monday, whole_days
from trackwise.functions.stats import lower_median
from trackwise.operators.events import weekly_event_counts


def _open_at(cut: Column) -> Column:
    created, closed = F.col("created_at"), F.col("closed_at")
    return created.isNotNull() & (created < cut) & (closed.isNull() | (closed >= cut))


def end_of_day(as_of) -> Column:
    """The midnight that ends ``as_of``."""
    return midnight(F.date_add(as_date(as_of), 1))


def author_weekly_activity(latest_issues: DataFrame, latest_prs: DataFrame) -> DataFrame:
    """Per author and Monday week: issues opened, PRs opened and PRs merged, repositories pooled."""
    issues = latest_issues.filter(F.col("author").isNotNull()).select(
        "author", "created_at", F.lit(None).cast("timestamp").alias("merged_at"), F.lit(True).alias("is_issue")
    )
    prs = latest_prs.filter(F.col("author").isNotNull()).select(
        "author", "created_at", "merged_at", F.lit(False).alias("is_issue")
    )
    created, merged, is_issue = F.col("created_at"), F.col("merged_at"), F.col("is_issue")
    return weekly_event_counts(
        issues.unionByName(prs),
        "author",
        {
            "issues_opened": (is_issue & created.isNotNull(), created),
            "prs_opened": (~is_issue & created.isNotNull(), created),
            "prs_merged": (~is_issue & merged.isNotNull(), merged),
        },
    ).select("author", "week_start", "issues_opened", "prs_opened", "prs_merged")


def assignee_open_load(latest_issues: DataFrame, as_of) -> DataFrame:
    """Open issues per (repo, assignee) at the end of ``as_of``, with the oldest creation time."""
    return (
        latest_issues.filter(F.col("assignee").isNotNull() & _open_at(end_of_day(as_of)))
        .groupBy("repo", "assignee")
        .agg(F.count("*").alias("open_issues"), F.min("created_at").alias("oldest_created_at"))
    )


AGE_BUCKETS = [(0, 6, "0-6"), (7, 29, "7-29"), (30, 89, "30-89")]  # days; older is "90+"


def open_issue_age(latest_issues: DataFrame, as_of) -> DataFrame:
    """Open issues per repository by whole-day age bucket at the end of ``as_of``."""
    cut = end_of_day(as_of)
    age = whole_days(F.col("created_at"), cut)
    bucket = F.lit("90+")
    for lo, hi, name in reversed(AGE_BUCKETS):
        bucket = F.when(age.between(lo, hi), F.lit(name)).otherwise(bucket)
    return (
        latest_issues.filter(_open_at(cut))
        .groupBy("repo", bucket.alias("bucket"))
        .agg(F.count("*").alias("issues"))
    )


def time_to_close_monthly(latest_issues: DataFrame) -> DataFrame:
    """Per repository and creation month: created, closed and lower-median whole days to close."""
    return (
        latest_issues.filter(F.col("created_at").isNotNull())
        .withColumn("days_to_close", whole_days(F.col("created_at"), F.col("closed_at")))
        .groupBy("repo", F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("created"),
            F.count("closed_at").alias("closed"),
            lower_median("days_to_close").cast("long").alias("median_close_days"),
        )
    )


def new_contributors(latest_issues: DataFrame, latest_prs: DataFrame) -> DataFrame:
    """Per repository and week: authors whose first issue or PR there was filed that week."""
    people = (
        latest_issues.select("repo", "author", "created_at")
        .unionByName(latest_prs.select("repo", "author", "created_at"))
        .filter(F.col("author").isNotNull() & F.col("created_at").isNotNull())
    )
    first = people.groupBy("repo", "author").agg(F.min("created_at").alias("first_at"))
    return first.groupBy("repo", monday(F.col("first_at")).alias("week_start")).agg(
        F.count("*").alias("new_authors")
    )


def active_authors_approx(issues: DataFrame, prs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct authors per repository and creation week.

    Uses a DataSketches HLL sketch per group: it keeps exact hashed coupons
    while a group is small and switches to a fixed-size sketch (2^``lg_config_k``
    buckets, about 0.8% relative error at 14) when it grows.  Sketches merge
    across tasks, so a hot repository-week never gathers its logins in one place.
    """
    people = (
        issues.select("repo", "author", "created_at")
        .unionByName(prs.select("repo", "author", "created_at"))
        .filter(F.col("author").isNotNull() & F.col("created_at").isNotNull())
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_config_k))
    return people.groupBy("repo", monday(F.col("created_at")).alias("week_start")).agg(
        F.greatest(estimate, F.lit(1)).cast("long").alias("active_authors")
    )


def top_repos_weekly(latest_issues: DataFrame, n: int = 10) -> DataFrame:
    """Per Monday week, the ``n`` repositories with most issues opened, ranked."""
    opened = (
        latest_issues.filter(F.col("created_at").isNotNull())
        .groupBy(monday(F.col("created_at")).alias("week_start"), "repo")
        .agg(F.count("*").alias("opened"))
    )
    order = Window.partitionBy("week_start").orderBy(F.col("opened").desc(), F.col("repo").asc_nulls_last())
    return (
        opened.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select("week_start", "rank", "repo", "opened")
    )
