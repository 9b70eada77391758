"""Pull-request flow: cycle times, sizes, weekly flow and open age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwise.functions.calendar import as_date, midnight, monday, whole_days, whole_hours
from trackwise.functions.stats import lower_median
from trackwise.operators.events import weekly_event_counts


def cycle_days():
    """Whole hours from creation to merge, truncated toward zero, divided by 24."""
    return F.try_divide(whole_hours(F.col("created_at"), F.col("merged_at")), F.lit(24.0))


def pr_cycle_times(prs: DataFrame) -> DataFrame:
    """Days from creation to merge for every merged PR row (59 minutes is 0.0;
    negative durations are kept; NULL when the creation time is unknown)."""
    return prs.filter(F.col("merged_at").isNotNull()).select(
        "repo", "pr_number", "created_at", "merged_at", cycle_days().alias("cycle_days")
    )


def _merged_cycles(latest_prs: DataFrame) -> DataFrame:
    return latest_prs.filter(F.col("merged_at").isNotNull() & F.col("created_at").isNotNull()).withColumn(
        "cycle_days", cycle_days()
    )


def pr_cycle_stats(latest_prs: DataFrame) -> DataFrame:
    """Per repository and merge week: merged PRs and mean, lower-median and longest cycle days."""
    return (
        _merged_cycles(latest_prs)
        .groupBy("repo", monday(F.col("merged_at")).alias("week_start"))
        .agg(
            F.count("*").alias("merged"),
            F.avg("cycle_days").alias("mean_cycle_days"),
            lower_median("cycle_days").cast("double").alias("median_cycle_days"),
            F.max("cycle_days").alias("max_cycle_days"),
        )
    )


def pr_cycle_quantiles_approx(latest_prs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per repository: merged PRs and approximate 50th and 90th percentile cycle days.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; each returned value is an actual cycle time with a rank error
    of at most n / ``accuracy``.
    """
    q = F.percentile_approx("cycle_days", [0.5, 0.9], accuracy)
    return (
        _merged_cycles(latest_prs)
        .groupBy("repo")
        .agg(F.count("*").alias("merged"), q.alias("q"))
        .select("repo", "merged", F.col("q")[0].alias("p50_cycle_days"), F.col("q")[1].alias("p90_cycle_days"))
    )


# Change-size buckets by lines added plus deleted: (upper bound exclusive, name); larger is "XL".
SIZE_BUCKETS = [(10, "XS"), (50, "S"), (250, "M"), (1000, "L")]


def size_bucket():
    """The change-size bucket of a PR, or 'unknown' when its size is not reported."""
    lines = F.col("additions") + F.col("deletions")
    bucket = F.lit("XL")
    for bound, name in reversed(SIZE_BUCKETS):
        bucket = F.when(lines < bound, F.lit(name)).otherwise(bucket)
    return F.when(lines.isNull(), F.lit("unknown")).otherwise(bucket)


def pr_cycle_by_size(latest_prs: DataFrame) -> DataFrame:
    """Per repository and change-size bucket: merged PRs and their mean and lower-median cycle days."""
    return (
        _merged_cycles(latest_prs)
        .groupBy("repo", size_bucket().alias("size_bucket"))
        .agg(
            F.count("*").alias("merged"),
            F.avg("cycle_days").alias("mean_cycle_days"),
            lower_median("cycle_days").cast("double").alias("median_cycle_days"),
        )
    )


def pr_size_weekly(latest_prs: DataFrame) -> DataFrame:
    """Per repository and creation week: PRs opened, how many report a size, and the sizes summed."""
    return (
        latest_prs.filter(F.col("created_at").isNotNull())
        .groupBy("repo", monday(F.col("created_at")).alias("week_start"))
        .agg(
            F.count("*").alias("opened"),
            F.count("additions").alias("sized"),
            F.sum("additions").alias("additions"),
            F.sum("deletions").alias("deletions"),
            F.sum("changed_files").alias("changed_files"),
        )
    )


def pr_flow_weekly(latest_prs: DataFrame) -> DataFrame:
    """Per repository and Monday week: PRs opened, merged, and closed without merging."""
    created, merged, closed = F.col("created_at"), F.col("merged_at"), F.col("closed_at")
    return weekly_event_counts(
        latest_prs,
        "repo",
        {
            "opened": (created.isNotNull(), created),
            "merged": (merged.isNotNull(), merged),
            "closed_unmerged": (merged.isNull() & closed.isNotNull(), closed),
        },
    )


def open_pr_age(latest_prs: DataFrame, as_of) -> DataFrame:
    """PRs open at the end of ``as_of`` per repository, with lower-median and oldest age in whole days."""
    cut = midnight(F.date_add(as_date(as_of), 1))
    created, closed, merged = F.col("created_at"), F.col("closed_at"), F.col("merged_at")
    is_open = (
        created.isNotNull() & (created < cut) & (closed.isNull() | (closed >= cut)) & (merged.isNull() | (merged >= cut))
    )
    return (
        latest_prs.filter(is_open)
        .withColumn("age_days", whole_days(created, cut))
        .groupBy("repo")
        .agg(
            F.count("*").alias("open_prs"),
            lower_median("age_days").cast("long").alias("median_age_days"),
            F.max("age_days").alias("max_age_days"),
        )
    )
