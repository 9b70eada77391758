"""Bug hotspots and label metrics.

A hotspot is a (repository, label) pair for every label whose text contains
'bug' (case-sensitive: 'debug' and 'type:bug' count, 'Bug' does not).  Labels
are expanded laterally, one row per issue and label, and aggregated per pair.
The aggregates (counts and an exact lower median over a per-value count map)
combine partially inside each task, so a repository holding a third of all
issues is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.calendar import as_date, midnight, monday, whole_days
from trackwise.functions.stats import lower_median

HOTSPOT_COLUMNS = ["repo", "label", "opened_30d", "closed_30d", "median_close_days"]
COHORT_DAYS = 60
RECENT_DAYS = 30


def issue_labels(issues: DataFrame) -> DataFrame:
    """One row per issue row and label element; empty label lists give nothing."""
    return issues.select(
        "repo", "issue_number", "created_at", "closed_at", F.explode("labels").alias("label")
    )


def _bug_members(issues: DataFrame, cohort_start: Column) -> DataFrame:
    """Issue-label memberships of bug labels for issues created since ``cohort_start``."""
    return (
        issues.filter((F.col("created_at") >= cohort_start) & F.col("is_bug"))
        .select("repo", "created_at", "closed_at", F.explode("labels").alias("label"))
        .filter(F.col("label").contains("bug"))
    )


def _hotspot_aggregates(recent_start: Column) -> list[Column]:
    return [
        F.count_if(F.col("created_at") >= recent_start).alias("opened_30d"),
        F.count_if(F.col("closed_at") >= recent_start).alias("closed_30d"),
        lower_median("days_to_close").cast("long").alias("median_close_days"),
    ]


def bug_hotspots(issues: DataFrame, as_of, *, approximate: bool = False) -> DataFrame:
    """Per repository and bug label, over issues created in the 60 days to ``as_of``.

    ``opened_30d`` and ``closed_30d`` count members created or closed at or
    after midnight 30 days before ``as_of`` (no upper bound).
    ``median_close_days`` is the lower median of whole days to close over
    closed members, NULL when none closed; with ``approximate`` it comes from
    ``percentile_approx`` instead, which returns an actual member value.
    ``issues`` must carry ``is_bug`` (see ``curate_issues``), which lets rows
    without any bug label skip the expansion.
    """
    day = as_date(as_of)
    cohort_start, recent_start = midnight(F.date_sub(day, COHORT_DAYS)), midnight(F.date_sub(day, RECENT_DAYS))
    members = _bug_members(issues, cohort_start).withColumn(
        "days_to_close", whole_days(F.col("created_at"), F.col("closed_at"))
    )
    aggs = _hotspot_aggregates(recent_start)
    if approximate:
        aggs[2] = F.percentile_approx("days_to_close", 0.5).cast("long").alias("median_close_days")
    return members.groupBy("repo", "label").agg(*aggs).select(*HOTSPOT_COLUMNS)


def hotspot_history(issues: DataFrame, as_of_dates: list) -> DataFrame:
    """Bug hotspots as they stood on each date in ``as_of_dates``.

    Memberships are first counted per creation day, closing day and days to
    close, since a report depends on nothing else.  Only these counts are
    repeated for the report dates whose 60-day cohort holds them: every date up
    to 60 days after creation, and all earlier ones, since a cohort has no upper
    date.  The date list is a parameter, bounded by the caller.
    """
    dates = sorted(set(as_of_dates))
    date_array = F.array(*[as_date(d) for d in dates])
    earliest_cut = midnight(F.date_sub(as_date(dates[0]), COHORT_DAYS))
    counted = (
        _bug_members(issues, earliest_cut)
        .groupBy(
            "repo",
            "label",
            F.to_date("created_at").alias("created"),
            F.to_date("closed_at").alias("closed"),
            whole_days(F.col("created_at"), F.col("closed_at")).alias("days_to_close"),
        )
        .agg(F.count("*").alias("n"))
    )
    paired = counted.withColumn(
        "as_of", F.explode(F.filter(date_array, lambda d: F.col("created") >= F.date_sub(d, COHORT_DAYS)))
    )
    recent = F.date_sub(F.col("as_of"), RECENT_DAYS)
    group = ["as_of", "repo", "label"]
    per_days = paired.groupBy(*group, "days_to_close").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("created") >= recent, F.col("n")).otherwise(0)).alias("opened"),
        F.sum(F.when(F.col("closed") >= recent, F.col("n")).otherwise(0)).alias("closed"),
    )
    # the lower median is the first value that at least half of the closed members don't exceed
    known = F.when(F.col("days_to_close").isNotNull(), F.col("n"))
    so_far = F.sum(known).over(Window.partitionBy(*group).orderBy("days_to_close"))
    in_all = F.sum(known).over(Window.partitionBy(*group))
    return (
        per_days.withColumn("half", so_far * 2 >= in_all)
        .groupBy(*group)
        .agg(
            F.sum("opened").cast("long").alias("opened_30d"),
            F.sum("closed").cast("long").alias("closed_30d"),
            F.min(F.when(F.col("half"), F.col("days_to_close"))).cast("long").alias("median_close_days"),
        )
        .select("as_of", *HOTSPOT_COLUMNS)
    )


def hotspot_order() -> list[Column]:
    """Most opened first; ties by repo then label, by code point, NULL repo last."""
    return [F.col("opened_30d").desc(), F.col("repo").asc_nulls_last(), F.col("label").asc_nulls_last()]


def top_hotspots(hotspots: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` hotspots with most recent openings, ranked 1..n.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per task, so
    only ``n`` x tasks rows reach the final ranking.
    """
    top = hotspots.orderBy(*hotspot_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*hotspot_order())).cast("int")
    return top.select(rank.alias("rank"), *HOTSPOT_COLUMNS)


def top_hotspots_per(hotspots: DataFrame, by: list[str], n: int = 15) -> DataFrame:
    """The top ``n`` hotspots within each group of ``by`` columns, with ``rank``.

    The window keeps a running top-``n`` per group before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*hotspot_order()))
    return hotspots.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= n)


def label_usage(latest_issues: DataFrame) -> DataFrame:
    """Issues per (repo, exact label), and how many of them are open.

    A label repeated within one issue counts once: labels are de-duplicated
    per row before expanding.
    """
    return (
        latest_issues.select("repo", "state", F.explode(F.array_distinct("labels")).alias("label"))
        .groupBy("repo", "label")
        .agg(F.count("*").alias("issues"), F.count_if(F.col("state") == "open").alias("open_issues"))
    )


def label_variants(issues: DataFrame) -> DataFrame:
    """Labels that differ only by letter case or surrounding white space.

    Exact texts are first counted per text (a partial aggregation), then
    grouped by their normal form; the variant lists hold distinct label texts,
    whose number is bounded by the label vocabulary, not by the issues.
    """
    labels = issues.select(F.explode("labels").alias("label"))
    per_text = labels.groupBy("label").agg(F.count("*").alias("uses"))
    norm = F.lower(F.regexp_replace(F.col("label"), r"(?U)^\s+|\s+$", ""))
    return (
        per_text.groupBy(norm.alias("norm"))
        .agg(F.sort_array(F.collect_list("label")).alias("variants"), F.sum("uses").cast("long").alias("uses"))
        .filter(F.size("variants") >= 2)
    )


def bug_share_weekly(latest_issues: DataFrame) -> DataFrame:
    """Per repository and creation week: issues opened and the share that are bugs."""
    return (
        latest_issues.filter(F.col("created_at").isNotNull())
        .groupBy("repo", monday(F.col("created_at")).alias("week_start"))
        .agg(F.count("*").alias("opened"), F.count_if(F.col("is_bug")).alias("bugs"))
        .withColumn("bug_share", F.col("bugs") / F.col("opened"))
    )
