"""Results stay whole and exact when one repository holds most rows and a batch is loaded many times."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import compare
from trackwise.operators import backlog_sql, curate_sql, hotspots_sql, quality_sql, snapshots_sql
from trackwise.plans import reports
from trackwise.sources import tables


@pytest.fixture(scope="module")
def skewed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    raw = tables.raw_issues(spark, sf0001)
    hot_repo = raw.groupBy("repo").count().orderBy(F.desc("count"), "repo").first().repo
    hot_issue = raw.filter(F.col("repo") == hot_repo).orderBy("payload").limit(1)
    # one batch of the hot repository loaded 50 more times
    copies = (
        raw.filter(F.col("repo") == hot_repo)
        .join(hot_issue.select("tag"), "tag")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
    )
    hot = raw.filter(F.col("repo") == hot_repo)
    for _ in range(4):
        raw = raw.unionByName(hot)
    raw.unionByName(copies.select("payload", "repo", "tag")).write.parquet(f"{folder}/raw_issues.parquet")
    for name in ("raw_prs", "issue_pages", "pr_pages", "sync_runs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    total = spark.read.parquet(f"{folder}/raw_issues.parquet")
    share = total.filter(F.col("repo") == hot_repo).count() / total.count()
    assert share > 1 / 3
    return folder


CASES = [
    (reports.latest_issue_snapshot, curate_sql.LATEST_ISSUE_SNAPSHOT_SQL),
    (reports.daily_backlog, backlog_sql.DAILY_BACKLOG_SQL),
    (reports.weekly_cohort, backlog_sql.WEEKLY_COHORT_SQL),
    (reports.bug_hotspots, hotspots_sql.BUG_HOTSPOTS_SQL),
    (reports.label_usage, hotspots_sql.LABEL_USAGE_SQL),
    (reports.issue_state_changes, snapshots_sql.ISSUE_STATE_CHANGES_SQL),
    (reports.reopened_issues, snapshots_sql.REOPENED_ISSUES_SQL),
    (reports.duplicate_loads, quality_sql.DUPLICATE_LOADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_skewed_input(spark, skewed, query, sql):
    df = query(spark, skewed)
    cols, rows = compare.duckdb_rows(skewed, sql)
    problems = compare.diff(
        compare.canonical_rows(df.columns, [tuple(r) for r in df.collect()]), compare.canonical_rows(cols, rows)
    )
    assert not problems, problems
