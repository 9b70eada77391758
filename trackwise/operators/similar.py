"""Issues of one repository whose titles say nearly the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_issues(latest_issues: DataFrame, percent: int = 80) -> DataFrame:
    """For each open issue, the earlier issue of its repository with the most similar title.

    Titles are compared as sets of lower-cased words, by shared words over all
    words, and must reach ``percent``.  Issues with the same set form one class,
    known by its first issue.  Every later issue of a class has that first issue
    as its answer, so only first issues are compared with other classes, however
    often a title repeats.

    Two different sets that are similar enough share at least two words, two of them
    among the first few of each when words are ordered from the repository's rarest
    on.  So classes meet by two such words together, which few titles share even where
    each word is common.  A pair is then checked on the whole sets.
    """
    if percent <= 50:
        raise ValueError("percent must be over 50")
    words = F.array_sort(
        F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))
    )
    titled = latest_issues.select("repo", "issue_number", "state", words.alias("words")).filter(F.size("words") > 0)
    # the set of open issues of a class isn't gathered: issues meet their class's first number by a join
    classes = titled.groupBy("repo", "words").agg(F.min(F.struct("issue_number", "state")).alias("first"))
    first = classes.select("repo", "words", F.col("first.issue_number").alias("first"), F.col("first.state").alias("state"))
    repeated = (
        titled.filter(F.col("state") == "open")
        .join(first.select("repo", "words", "first"), ["repo", "words"])
        .filter(F.col("issue_number") > F.col("first"))
        .select("repo", "issue_number", F.col("first").alias("similar_to"), F.lit(1.0).alias("similarity"))
    )

    spread = first.select("repo", "first", "state", F.explode("words").alias("word"))
    uses = spread.groupBy("repo", "word").agg(F.count("*").alias("uses"))
    ordered = (
        spread.join(uses, ["repo", "word"])
        .groupBy("repo", "first", "state")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("uses", "word"))), lambda w: w["word"]).alias("words"))
    )
    n = F.size("words")
    leading = F.slice("words", F.lit(1), n - F.floor((n * percent + 99) / 100).cast("int") + 2)
    twos = F.transform(leading, lambda word, k: F.transform(F.slice(leading, k + 2, n), lambda other: F.struct(word, other)))
    keyed = ordered.withColumn("word", F.explode(F.flatten(twos)))
    later = keyed.filter(F.col("state") == "open").alias("a")
    earlier = keyed.alias("b")
    sizes = F.size("a.words"), F.size("b.words")
    pairs = later.join(
        earlier,
        (F.col("a.repo") == F.col("b.repo"))
        & (F.col("a.word") == F.col("b.word"))
        & (F.col("b.first") < F.col("a.first"))
        & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent),
    )
    shared = F.size(F.array_intersect("a.words", "b.words"))
    scored = pairs.select(
        F.col("a.repo").alias("repo"), F.col("a.first").alias("issue_number"), F.col("b.first").alias("other"),
        shared.alias("shared"), (sizes[0] + sizes[1] - shared).alias("all"),
    ).filter(F.col("shared") * 100 >= F.col("all") * percent)
    best = F.max(F.struct((F.col("shared") / F.col("all")).alias("similarity"), (-F.col("other")).alias("other")))
    near = scored.groupBy("repo", "issue_number").agg(best.alias("best")).select(
        "repo", "issue_number", (-F.col("best.other")).alias("similar_to"), F.col("best.similarity").alias("similarity")
    )
    return repeated.unionByName(near)
