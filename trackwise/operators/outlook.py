"""What to expect and to look into: open issues in four weeks, new topics, and records that no sync loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAST_WEEKS = 12
# The lowest, middle and highest of the 20,736 outcomes, in ascending order, that four of five cases lie between.
LOW, MIDDLE, HIGH = 2074, 10368, 18663
BLOCK_NUMBERS = 1 << 20


def _midnight(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp")


def backlog_forecast(latest_issues: DataFrame, as_of: dt.date) -> DataFrame:
    """Per repository, how many issues are open and how many probably will be in four weeks.

    Each coming week is taken to repeat one of the last twelve, all equally likely.
    That gives 12**4 outcomes, so the range is exact.  ``as_of`` is a Monday.  One row
    per issue is expected, and the aggregate leaves thirteen numbers of each repository.
    """

    def within(time: str, first: dt.date, end: dt.date) -> Column:
        return (F.col(time) >= _midnight(first)) & (F.col(time) < _midnight(end))

    weeks = [as_of - dt.timedelta(weeks=k) for k in range(PAST_WEEKS, 0, -1)]
    changes = [
        F.count_if(within("created_at", week, week + dt.timedelta(weeks=1))) - F.count_if(within("closed_at", week, week + dt.timedelta(weeks=1)))
        for week in weeks
    ]
    still_open = F.col("closed_at").isNull() | (F.col("closed_at") >= _midnight(as_of))
    repos = latest_issues.filter(F.col("created_at").isNotNull()).groupBy("repo").agg(
        F.count_if((F.col("created_at") < _midnight(as_of)) & still_open).alias("open_issues"), F.array(*changes).alias("changes")
    )

    def sums(values: Column) -> Column:
        return F.flatten(F.transform(values, lambda a: F.transform(values, lambda b: a + b)))

    # each step is a column of its own behind an explode, so that it is computed once
    two = repos.select("repo", "open_issues", F.explode(F.array(sums(F.col("changes")))).alias("two"))
    four = two.select("repo", "open_issues", F.explode(F.array(F.array_sort(sums(F.col("two"))))).alias("four"))
    zero = F.lit(0).cast("long")
    return four.select(
        "repo",
        "open_issues",
        *[
            F.greatest(F.col("open_issues") + F.element_at("four", place), zero).alias(name)
            for name, place in (("low_open", LOW), ("median_open", MIDDLE), ("high_open", HIGH))
        ],
    )


def emerging_topics(latest_issues: DataFrame, as_of: dt.date, *, days: int = 30, top: int = 15) -> DataFrame:
    """Per repository, the title words that became most unusually frequent in the last ``days`` days.

    Recent issues are compared with those of as many days before, by the
    log-likelihood ratio of a word's share of titles.  A word counts once for each title.
    """
    start, middle = as_of - dt.timedelta(days=2 * days), as_of - dt.timedelta(days=days)
    recent = F.col("created_at") >= _midnight(middle)
    titled = latest_issues.filter(F.col("title").isNotNull() & (F.col("created_at") >= _midnight(start)))
    words = F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))
    # a row without a word counts the issue itself, so titles are read once
    spread = titled.select("repo", recent.alias("recent"), F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
    counts = spread.groupBy("repo", "word").agg(F.count_if("recent").alias("recent"), F.count_if(~F.col("recent")).alias("earlier"))
    issues = counts.filter(F.col("word").isNull()).select("repo", F.col("recent").alias("all_recent"), F.col("earlier").alias("all_earlier"))
    a, b, all_a, all_b = (F.col(c) for c in ("recent", "earlier", "all_recent", "all_earlier"))
    share = (a + b) / (all_a + all_b)
    score = 2 * (a * F.log(a / (all_a * share)) + F.when(b > 0, b * F.log(b / (all_b * share))).otherwise(0.0))
    rising = counts.filter(F.col("word").isNotNull()).join(issues, "repo").filter(a * all_b > b * all_a)
    best = Window.partitionBy("repo").orderBy(F.desc("score"), "word")
    return (
        rising.select("repo", "word", "recent", "earlier", score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top)
        .select("repo", "rank", "word", "recent", "earlier", "score")
    )


def backfill_plan(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Runs of issue and PR numbers that no sync loaded, and since when a new sync would fetch them.

    Issues and PRs of a repository share one sequence of numbers from 1.  ``since`` is the
    day on which the nearest loaded number below was created; without one, the whole
    history is needed.  Numbers are put in order in blocks of a million, and each
    block learns from one row per earlier block what came before it.
    """
    loaded = issues.select("repo", F.col("issue_number").alias("number"), "created_at").unionByName(
        prs.select("repo", F.col("pr_number").alias("number"), "created_at")
    )
    numbers = (
        loaded.filter(F.col("number") >= 1)
        .groupBy(F.lower("repo").alias("repo"), "number")
        .agg(F.min("created_at").alias("created_at"))
        .withColumn("block", F.expr(f"number div {BLOCK_NUMBERS}"))
    )
    blocks = numbers.groupBy("repo", "block").agg(
        F.max("number").alias("number"), F.max_by("created_at", F.when(F.col("created_at").isNotNull(), F.col("number"))).alias("created_at")
    )
    earlier = Window.partitionBy("repo").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "repo", "block", F.max("number").over(earlier).alias("before"), F.last("created_at", True).over(earlier).alias("created_before")
    )
    lower = Window.partitionBy("repo", "block").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbers.select("repo", "block", "number", F.max("number").over(lower).alias("last"), F.last("created_at", True).over(lower).alias("created_at"))
    first = F.coalesce("last", "before", F.lit(0)) + 1
    return placed.join(blocks, ["repo", "block"]).filter(first < F.col("number")).select(
        "repo",
        first.alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - first).alias("missing"),
        F.to_date(F.coalesce("created_at", "created_before")).alias("since"),
    )
