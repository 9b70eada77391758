"""Pull-request reviews and comments: typed activity, waiting times and the issues a PR resolves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackwise.functions.calendar import monday, whole_hours
from trackwise.functions.json import typed_rows
from trackwise.functions.stats import lower_median
from trackwise.functions.values import integer_or_null, utc_time
from trackwise.operators.curate import curate_prs
from trackwise.operators.snapshots import newest_per_key

ACTIVITY_FIELDS = (
    "struct<id:string,number:string,event:string,state:string,body:string,user:struct<login:string,type:string>,"
    "created_at:string,updated_at:string,repository:struct<full_name:string>>"
)
ACTIVITY_COLUMNS = [
    "activity_id", "repo", "pr_number", "event", "review_state", "actor", "is_bot", "body", "created_at", "updated_at",
]
# A word that closes an issue, an optional colon, spaces, and the issue's number, none of it inside a longer
# word.  Cs keeps the match from starting in the middle of a character outside the basic plane.
CLOSING_REFERENCE = (
    r"(?:^|[^\p{L}\p{Nd}_\p{Cs}])(?i:close[sd]?|fix(?:es|ed)?|resolve[sd]?):? +#([0-9]+)(?![\p{L}\p{Nd}_])"
)


def curate_pr_activity(raw_activity: DataFrame) -> DataFrame:
    """Typed reviews and comments, each once in its newest wording.

    The newest row of an activity has the greatest ``updated_at``, then tag,
    payload text and requested repository.  Rows without a readable id or
    ``updated_at`` are dropped, as is text that isn't a JSON object.
    """
    r = F.col("_r")
    typed = typed_rows(raw_activity, ACTIVITY_FIELDS, keep=("payload", "repo", "tag")).select(
        integer_or_null(r["id"]).alias("activity_id"),
        utc_time(r["updated_at"]).alias("updated_at"),
        "tag",
        "payload",
        F.col("repo").alias("requested"),
        F.coalesce(r["repository"]["full_name"], F.col("repo")).alias("repo"),
        integer_or_null(r["number"]).alias("pr_number"),
        r["event"].alias("event"),
        r["state"].alias("review_state"),
        r["user"]["login"].alias("actor"),
        F.coalesce(r["user"]["type"] == "Bot", F.lit(False)).alias("is_bot"),
        r["body"].alias("body"),
        utc_time(r["created_at"]).alias("created_at"),
    )
    known = typed.filter(F.col("activity_id").isNotNull() & F.col("updated_at").isNotNull())
    best = F.max(F.struct(*[c for c in known.columns if c != "activity_id"])).alias("best")
    return known.groupBy("activity_id").agg(best).select("activity_id", "best.*").select(*ACTIVITY_COLUMNS)


def pr_review_latency(latest_prs: DataFrame, activity: DataFrame) -> DataFrame:
    """Per PR, the first response and first review by somebody other than its author or a bot.

    The join and the aggregation share their key, so the PRs and their activity
    are shuffled once.
    """
    prs = latest_prs.filter(F.col("created_at").isNotNull()).select("repo", "pr_number", "author", "created_at")
    acts = activity.filter(~F.col("is_bot") & F.col("actor").isNotNull() & F.col("created_at").isNotNull()).select(
        "repo", "pr_number", "actor", "activity_id", "event", F.col("created_at").alias("at")
    )
    response = F.col("actor").isNotNull() & ~F.coalesce(F.col("actor") == F.col("author"), F.lit(False))
    found = (
        prs.join(acts, ["repo", "pr_number"], "left")
        .groupBy("repo", "pr_number")
        .agg(
            F.first("author").alias("author"),
            F.first("created_at").alias("created_at"),
            F.min(F.when(response, F.struct("at", "activity_id", "actor"))).alias("response"),
            F.min(F.when(response & (F.col("event") == "reviewed"), F.col("at"))).alias("first_review_at"),
        )
    )
    return found.select(
        "repo",
        "pr_number",
        "author",
        "created_at",
        F.col("response.at").alias("first_response_at"),
        F.col("response.actor").alias("first_responder"),
        whole_hours(F.col("created_at"), F.col("response.at")).alias("response_hours"),
        "first_review_at",
        whole_hours(F.col("created_at"), F.col("first_review_at")).alias("review_hours"),
    )


def review_latency_weekly(latency: DataFrame) -> DataFrame:
    """Per repository and creation week: PRs, how many were answered and reviewed, and the lower median waits."""
    return latency.groupBy("repo", monday(F.col("created_at")).alias("week_start")).agg(
        F.count("*").alias("prs"),
        F.count("first_response_at").alias("responded"),
        lower_median("response_hours").cast("long").alias("median_response_hours"),
        F.count("first_review_at").alias("reviewed"),
        lower_median("review_hours").cast("long").alias("median_review_hours"),
    )


def closing_references(text: Column) -> Column:
    """Numbers of the issues that ``text`` says it closes, fixes or resolves."""
    found = F.regexp_extract_all(text, F.lit(CLOSING_REFERENCE), F.lit(1))
    numbers = F.transform(found, lambda n: n.try_cast("long"))
    return F.coalesce(F.array_distinct(F.filter(numbers, lambda n: n.isNotNull())), F.array().cast("array<long>"))


def pr_issue_links(raw_prs: DataFrame, activity: DataFrame, latest_issues: DataFrame) -> DataFrame:
    """Which issues each PR resolves, by its newest description and its reviews and comments.

    Numbers are extracted before any text is shuffled.  Only numbers of known
    issues of the same repository count.
    """
    keys = ["repo", "pr_number"]
    rows = curate_prs(raw_prs, extra=("updated_at", "tag", "payload")).filter(
        F.col("repo").isNotNull() & F.col("pr_number").isNotNull() & F.col("updated_at").isNotNull()
    )
    newest = newest_per_key(rows.select(*keys, "merged_at", "updated_at", "tag", "payload"), keys, [*keys, "merged_at", "payload"])
    prs = typed_rows(newest, "struct<body:string>", keep=(*keys, "merged_at")).select(
        *keys, "merged_at", closing_references(F.col("_r.body")).alias("own")
    )
    said = (
        activity.select(*keys, F.explode(closing_references(F.col("body"))).alias("linked_issue"))
        .groupBy(*keys)
        .agg(F.collect_set("linked_issue").alias("said"))
    )
    numbers = F.array_union("own", F.coalesce("said", F.array().cast("array<long>")))
    links = prs.join(said, keys, "left").select(*keys, "merged_at", F.explode(numbers).alias("linked_issue"))
    issues = latest_issues.select("repo", F.col("issue_number").alias("linked_issue"), "created_at")
    return links.join(issues, ["repo", "linked_issue"]).select(
        *keys, "linked_issue", "merged_at", whole_hours(F.col("created_at"), F.col("merged_at")).alias("lead_hours")
    )
