"""The writing steps of the weekly run, and what they leave in the tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests import compare
from trackwise.operators.curate import curate_issues
from trackwise.plans import jobs, reports
from trackwise.sources import landing, pages, tables
from trackwise.sources.sinks import read_table


def _rows(df):
    return compare.as_multiset(compare.canonical_rows(df.columns, [tuple(r) for r in df.collect()]))


def test_weekly_run_reports_on_the_grown_tables(spark, sf0001, scratch):
    got = _rows(jobs.weekly_run_job(spark, sf0001))
    p, r, runs = tables.issue_pages(spark, sf0001), tables.pr_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    grown = {"raw_issues": tables.raw_issues(spark, sf0001).unionByName(pages.ingest_issues(p, runs)),
             "raw_prs": tables.raw_prs(spark, sf0001).unionByName(pages.ingest_prs(r))}
    for name, df in grown.items():
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert got == _rows(reports.repo_week_reports(spark, scratch, as_of=dt.date(2025, 7, 7)))
    assert len(got) > 5


def test_tables_stay_readable_in_the_namespace(spark, sf0001, scratch):
    raw_issues, raw_prs = tables.raw_issues(spark, sf0001), tables.raw_prs(spark, sf0001)
    jobs.refresh(spark, raw_issues, raw_prs, scratch, namespace="kept")
    cohort = jobs.aggregate_daily(spark, raw_issues, scratch, namespace="kept")
    for name in jobs.DERIVED_TABLES:
        assert _rows(spark.table(f"kept.{name}")) == _rows(read_table(spark, scratch, name))
    assert _rows(spark.table("kept.weekly_cohort")) == _rows(cohort)
    assert "issues_closed" in spark.table("kept.weekly_velocity").columns


def test_a_tag_fetched_again_without_records_loses_its_old_ones(spark, scratch):
    runs = spark.createDataFrame(
        [(1, "o/r", dt.date(2025, 1, 1), "t", dt.datetime(2025, 1, 8))],
        "run_id bigint, repo string, since date, tag string, started_at timestamp",
    )
    schema = "run_id bigint, repo string, tag string, page int, body string"
    none = spark.createDataFrame([], schema)
    left = []
    # made-up pages: a record, then a page cut short, then an empty listing
    for body in ('[{"number":1,"updated_at":"2025-01-02T00:00:00Z"}]', '[{"numb', "[]"):
        jobs.sync(spark, spark.createDataFrame([(1, "o/r", "t", 1, body)], schema), none, runs, scratch)
        left.append(landing.read_landing(spark, f"{scratch}/landing").count())
    assert left == [1, 1, 0]
    assert read_table(spark, scratch, "raw_issues").count() == 1


def test_digest_files_hold_the_reports(spark, sf0001):
    stored = {r.report_date: r.markdown for r in jobs.digest_files_job(spark, sf0001).collect()}
    history = reports.digest_history(spark, sf0001).collect()
    assert len(stored) == len(history) == 18
    for r in history:
        report = json.loads(r.json_report)
        week = (report["weekly_velocity"] or [{"opened_count": 0, "closed_in_same_week": 0}])[0]
        lines = [f"# Digest {r.as_of}", "", f"Still open: {week['opened_count']}, closed in same week: {week['closed_in_same_week']}"]
        lines += [f"- {s['repo']} | {s['label']} | {s['opened_30d']}" for s in report["bug_hotspots"] or []]
        assert stored[r.as_of] == "\n".join(lines)


def test_history_counts_before_it_repeats_dates(spark, sf0001):
    from trackwise.operators.hotspots import hotspot_history

    plan = hotspot_history(curate_issues(tables.raw_issues(spark, sf0001)), [dt.date(2025, 3, 3), dt.date(2025, 3, 10)])
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    # plans are printed from the last step to the first, so the first explode printed is the one over dates
    assert text.index("Generate explode") < text.rindex("Aggregate [repo")
