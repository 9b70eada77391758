"""Threads of work: issues and pull requests that mention one another by number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.json import typed_rows
from trackwise.operators.curate import curate_issues, curate_prs
from trackwise.operators.groups import components
from trackwise.operators.snapshots import newest_per_key
from trackwise.sources.sinks import stored

# '#' and a decimal number, none of it inside a word.  Cs keeps the match from starting in the middle
# of a character outside the basic plane.
MENTION = r"(?:^|[^\p{L}\p{Nd}_\p{Cs}])#(0|[1-9][0-9]*)(?![\p{L}\p{Nd}_])"
KEYS = ["repo", "number"]


def mentions(text: Column) -> Column:
    """Numbers of the issues and PRs that ``text`` mentions, each once; a null text mentions none."""
    numbers = F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)), lambda n: n.try_cast("long"))
    return F.coalesce(F.array_distinct(F.filter(numbers, lambda n: n.isNotNull())), F.array().cast("array<long>"))


def _newest_items(curated: DataFrame, number: str, done: str) -> DataFrame:
    """The newest snapshot of each issue or PR, with the numbers that its title and description mention."""
    rows = curated.withColumnRenamed(number, "number").where("repo IS NOT NULL AND number IS NOT NULL AND updated_at IS NOT NULL")
    columns = [*KEYS, "title", done, "updated_at"]
    newest = newest_per_key(rows.select(*columns, "tag", "payload"), KEYS, [*columns, "payload"])
    return typed_rows(newest, "struct<body:string>", keep=tuple(columns)).select(
        *KEYS, done, "updated_at", F.array_union(mentions(F.col("title")), mentions(F.col("_r.body"))).alias("mentioned")
    )


def work_threads(raw_issues: DataFrame, raw_prs: DataFrame, activity: DataFrame) -> DataFrame:
    """One row for each group of several numbers of a repository that mentions join, over any number of steps.

    An issue and a PR of the same number are one item.  Numbers are taken from
    titles, descriptions and a PR's reviews and comments before texts are
    shuffled, and each pair of numbers counts once, so a much discussed PR is no
    larger than the numbers that it mentions.
    """
    extra = ("updated_at", "tag", "payload")
    issues = _newest_items(curate_issues(raw_issues, extra=extra), "issue_number", "state")
    prs = _newest_items(curate_prs(raw_prs, extra=extra), "pr_number", "merged_at")
    kinds = issues.select(
        *KEYS, F.lit(1).alias("issue"), (F.col("state") == "open").cast("int").alias("open"),
        F.lit(0).alias("pr"), F.lit(0).alias("merged"), "updated_at", "mentioned",
    ).union(
        prs.select(*KEYS, F.lit(0), F.lit(0), F.lit(1), F.col("merged_at").isNotNull().cast("int"), "updated_at", "mentioned")
    )
    items = stored(kinds, "thread_items")
    said = activity.select("repo", F.col("pr_number").alias("number"), F.explode(mentions(F.col("body"))).alias("other")).distinct()
    links = (
        said.join(items.where("pr = 1"), KEYS, "left_semi")
        .union(items.select(*KEYS, F.explode("mentioned").alias("other")))
        .join(items.select("repo", F.col("number").alias("other")), ["repo", "other"], "left_semi")
        .select("repo", F.col("number").alias("a"), F.col("other").alias("b"))
    )
    threads = components(links, within=("repo",)).withColumnsRenamed({"id": "number", "component_id": "thread"})
    return items.join(threads, KEYS).groupBy("repo", "thread").agg(
        F.sum("issue").alias("issues"),
        F.coalesce(F.sum("open"), F.lit(0)).cast("long").alias("open_issues"),
        F.sum("pr").alias("prs"),
        F.sum("merged").alias("merged_prs"),
        F.max("updated_at").alias("last_updated_at"),
    )
