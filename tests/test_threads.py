"""Mentions and the threads that they form, against plain statements of their rules. Texts are made up for the test."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from trackwise.operators.groups import components
from trackwise.operators.reviews import curate_pr_activity
from trackwise.operators.threads import mentions, work_threads


@pytest.mark.parametrize(
    "text,numbers",
    [
        ("#1 #2,#3##4 (#5)\n#6", [1, 2, 3, 4, 5, 6]),
        ("a#1 7#2 _#3 é#4 #5a #6_ #7é ٣#8 #9٣", []),
        ("\U0001d400#1 \U0001f600#2", [2]),
        ("#01 #-1 # 1 #99999999999999999999 #0", [0]),
        ("#12#13 #14.5", [12, 14]),
        ("", []),
        (None, []),
    ],
)
def test_mentions(spark, text, numbers):
    assert spark.createDataFrame([(text,)], "t string").select(mentions(F.col("t")).alias("n")).first().n == numbers


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    pairs = [(repo, rng.randrange(300), rng.randrange(300)) for repo in "rs" for _ in range(170)]
    pairs += [("chain", n, n + 1) for n in range(100)] + [("star", 50, n) for n in range(100)]
    low = {(r, n): n for r, a, b in pairs if a != b for n in (a, b)}
    for _ in range(200):
        for r, a, b in pairs:
            if a != b:
                low[r, a] = low[r, b] = min(low[r, a], low[r, b])
    found = components(spark.createDataFrame(pairs, "repo string, a long, b long"), within=("repo",))
    assert sorted((r.repo, r.id, r.component_id) for r in found.collect()) == sorted((r, n, c) for (r, n), c in low.items())


def _raw(spark, records):
    return spark.createDataFrame([(json.dumps(r), "o/r", "t") for r in records], "payload string, repo string, tag string")


def test_threads_join_items_over_several_steps(spark):
    at = "2025-01-0%dT00:00:00Z"
    issues = [
        {"number": 1, "title": "x", "state": "open", "updated_at": at % 1},
        {"number": 2, "title": "like #1", "state": "closed", "updated_at": at % 2},
        {"number": 3, "title": "like #3 and #77", "state": "open", "updated_at": at % 3},
        {"number": 4, "body": "was like #3", "state": "open", "updated_at": at % 1},
        {"number": 4, "title": None, "body": None, "state": None, "updated_at": at % 4},
        {"number": 9, "state": "open", "updated_at": at % 1},
    ]
    prs = [{"number": 9, "merged_at": at % 5, "updated_at": at % 5}]
    said = [
        {"id": 1, "number": 9, "body": "see #2", "updated_at": at % 1},
        {"id": 2, "number": 3, "body": "an issue's comment on #4", "updated_at": at % 1},
    ]
    found = work_threads(_raw(spark, issues), _raw(spark, prs), curate_pr_activity(_raw(spark, said))).collect()
    assert [(r.thread, r.issues, r.open_issues, r.prs, r.merged_prs, r.last_updated_at.day) for r in found] == [(1, 3, 2, 1, 1, 5)]


def test_no_rows_give_no_threads(spark):
    nothing = _raw(spark, [{}]).limit(0)
    assert work_threads(nothing, nothing, curate_pr_activity(nothing)).collect() == []
