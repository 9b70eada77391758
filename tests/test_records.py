"""Payloads that are read once serve every step that needs their fields."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests import compare
from trackwise.functions import json
from trackwise.operators import curate, quality, records
from trackwise.plans import jobs
from trackwise.sources import landing

RAW = "payload string, repo string, tag string"

# Payloads made up for these tests, most of them faulty on purpose.
PAYLOADS = [
    '{"id":1,"number":7,"title":"Crash","state":"open","created_at":"2025-06-01T08:00:00Z","labels":[{"name":"bug"}],"user":{"login":"a"}}',
    '{"id":1.50,"number":1e2,"title":"[ci] slow","created_at":"2025-06-01T08:00:00+02:00","merged_at":"2025-05-01T08:00:00Z"}',
    '{"id":-0,"number":"x","title":["a"],"state":{"a":1},"user":{"login":{"b":2}},"html_url":"{u}","created_at":"null"}',
    '{"number":3,"created_at":"2025-06-02T08:00:00Z","closed_at":"2025-06-01T08:00:00Z","labels":"bug","user":"a","assignee":[1]}',
    '{"number":4,"created_at":"2025-06-02T08:00:00Z","additions":"many","repository":{"full_name":"o/moved"},"base":{"repo":5}}',
    '{"number":5,"created_at":"2025-06-02T08:00:00Z","labels":["bug",{"name":"debug"},{"name":null}]}',
    '{"number":6,"created_at":"2025-06-02T08:00:00Z"} {"number":7}',
    '{"number":8,"title":"cut', "[]", "5", "", None,
]


def _rows(df):
    return compare.as_multiset(compare.canonical_rows(df.columns, [tuple(r) for r in df.collect()]))


@pytest.mark.parametrize("read, step", [
    (records.issue_records, curate.curate_issues),
    (records.issue_records, curate.curate_issues_basic),
    (records.issue_records, lambda raw: quality.validate_raw_issues(records.suspects(raw) if "_r" in raw.columns else raw)),
    (records.pr_records, curate.curate_prs),
    (records.pr_records, lambda raw: quality.validate_raw_prs(records.suspects(raw) if "_r" in raw.columns else raw)),
])
def test_steps_give_the_same_from_read_records(spark, scratch, read, step):
    raw = spark.createDataFrame([(p, "o/r", "t") for p in PAYLOADS * 2], RAW)
    read(raw).write.parquet(f"{scratch}/records")
    assert _rows(step(spark.read.parquet(f"{scratch}/records"))) == _rows(step(raw))


def test_weekly_run_reads_each_raw_table_once(spark, scratch, monkeypatch):
    schema = "run_id bigint, repo string, tag string, page int, body string"
    runs = spark.createDataFrame(
        [(1, "o/r", dt.date(2025, 6, 1), "t", dt.datetime(2025, 6, 8))],
        "run_id bigint, repo string, since date, tag string, started_at timestamp",
    )
    # made-up pages with one record each
    page = '[{"number":1,"created_at":"2025-06-02T00:00:00Z","updated_at":"2025-06-02T00:00:00Z"}]'
    pages = spark.createDataFrame([(1, "o/r", "t", 1, page)], schema)
    parsed, whole_value = [], json.whole_value
    monkeypatch.setattr(json, "whole_value", lambda text, fields: parsed.append(fields) or whole_value(text, fields))
    jobs.weekly_run(spark, pages, pages, runs, scratch)
    assert len([fields for fields in parsed if "created_at" in fields]) == 2


def test_a_landed_tag_has_one_new_folder_for_each_repository(spark, scratch):
    rows = [("{}", f"o/{i}", "issues", "t") for i in range(5)]
    landing.write_landing(spark.createDataFrame(rows, landing.LANDING_SCHEMA), f"{scratch}/landing")
    folders = [os.path.join(at, name) for at, names, _ in os.walk(f"{scratch}/landing") for name in names]
    assert len(folders) == 2 + 5
