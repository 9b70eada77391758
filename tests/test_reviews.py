"""Closing references and similar titles against plain statements of their rules. Texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trackwise.operators.reviews import closing_references
from trackwise.operators.similar import similar_issues


@pytest.mark.parametrize(
    "text,numbers",
    [
        ("Fixes #12, closes: #7 and RESOLVED   #12", [12, 7]),
        ("prefixes #5 fixes#5 _fix #5 fix #5a fix #5_ éfix #5 fix #5é", []),
        ("\U0001d400fix #5", []),
        ("\U0001f600fix #5", [5]),
        ("(fix #5)\nclose\t#6 fixing #7 fix:: #8", [5]),
        ("fix #99999999999999999999", []),
        ("fix #1 fix #01", [1]),
        ("", []),
        (None, []),
    ],
)
def test_closing_references(spark, text, numbers):
    row = spark.createDataFrame([(text,)], "t string").select(closing_references(F.col("t")).alias("n")).first()
    assert row.n == numbers


def test_similar_issues_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["crash", "login", "page", "slow", "API", "Ünïcode", "7", "retry", "queue", "token", "cache", "export"]
    rows = [("o/r" if i % 3 else "o/s", i, rng.choice(["open", "closed"]),
             " ".join(rng.sample(words, rng.choice([1, 4, 5, 6, 9, 10, 11])))) for i in range(1, 500)]
    rows += [("o/r", 900 + i, "open", "Same title, again") for i in range(40)]
    rows += [("o/r", 990, "open", None), ("o/r", 991, "open", "!?"), ("o/r", 992, "open", "AGAIN: same... title title")]
    got = similar_issues(spark.createDataFrame(rows, "repo string, issue_number long, state string, title string"))
    sets = [(r, n, s, set("".join(c if c.isalnum() else " " for c in t or "").lower().split())) for r, n, s, t in rows]
    expected = {}
    for repo, n, state, a in sets:
        found = [(-len(a & b) / len(a | b), m) for r, m, _, b in sets
                 if state == "open" and r == repo and m < n and a and b and 5 * len(a & b) >= 4 * len(a | b)]
        if found:
            expected[(repo, n)] = (min(found)[1], -min(found)[0])
    assert {(r.repo, r.issue_number): (r.similar_to, r.similarity) for r in got.collect()} == expected
    assert len(expected) > 60


def test_links_need_a_known_issue(spark):
    from trackwise.operators.reviews import curate_pr_activity, pr_issue_links

    raw = "payload string, repo string, tag string"
    pr = '{"number":9,"updated_at":"%s","merged_at":"2025-01-03T00:30:00Z","body":"%s"}'
    prs = spark.createDataFrame(
        [(pr % ("2025-01-01T00:00:00Z", "fixes #3"), "o/r", "t"), (pr % ("2025-01-02T00:00:00Z", "fixes #1 #2"), "o/r", "t")], raw
    )
    said = '{"id":1,"number":9,"updated_at":"2025-01-01T00:00:00Z","body":"Closes #2, closes #1, closes #8"}'
    issues = spark.createDataFrame(
        [("o/r", n, dt.datetime(2025, 1, 2)) for n in (1, 2, 3)] + [("o/s", 8, None)], "repo string, issue_number long, created_at timestamp"
    )
    links = pr_issue_links(prs, curate_pr_activity(spark.createDataFrame([(said, "o/r", "t")], raw)), issues)
    assert sorted((r.pr_number, r.linked_issue, r.lead_hours) for r in links.collect()) == [(9, 1, 24), (9, 2, 24)]
