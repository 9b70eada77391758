"""Physical plans: no pairing of issues with days, no Python outside the digest
generator, and scans that read only the columns they need."""

from __future__ import annotations

import pytest

from trackwise.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_backlog_has_no_cartesian_product(spark, sf0001):
    plan = _plan(reports.daily_backlog(spark, sf0001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
                                  and getattr(getattr(reports, n), "__module__", "") == reports.__name__
                                  and n not in ("summarize_digests", "repo_digest_summaries")])
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_digest_generator_runs_in_arrow_batches(spark, sf0001):
    assert "MapInPandas" in _plan(reports.summarize_digests(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.tag_collisions(spark, sf0001))
    assert "ReadSchema: struct<repo:string,since:date,tag:string,started_at:timestamp>" in plan


@pytest.mark.parametrize("name", ["latest_issue_snapshot", "daily_backlog", "bug_hotspots", "weekly_cohort",
                                  "duplicate_loads", "reopened_issues", "active_authors_approx"])
def test_aggregates_combine_before_the_shuffle(spark, sf0001, name):
    # map-side partial aggregation is what keeps a hot repository or a batch
    # loaded many times from reaching one reducer whole
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert "partial_" in plan
