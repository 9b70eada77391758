"""Every reader takes the same view of unusual JSON. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from trackwise.operators.curate import curate_issues, curate_issues_basic
from trackwise.operators.quality import validate_raw_issues
from trackwise.sources import pages

RAW = "payload string, repo string, tag string"
PAGES = "run_id bigint, repo string, tag string, page int, body string"
TIME = '"created_at":"2025-01-02T03:04:05Z"'


def _raw(spark, payload):
    return spark.createDataFrame([(payload, "x/y", "t")], RAW)


@pytest.mark.parametrize(
    "payload,number,basic,reasons",
    [
        ('{"number":12,%s}' % TIME, 12, "12", None),
        ('{"number":"12",%s}' % TIME, 12, "12", None),
        ('{"number":12.0,%s}' % TIME, None, "12.0", ["bad_number"]),
        ('{"number":[12],%s}' % TIME, None, None, ["bad_number"]),
        ('{"number":7,"title":"a","title":"b",%s}' % TIME, 7, "7", None),
        ('{"number":7,%s} tail' % TIME, None, None, ["invalid_json"]),
        ('{"number":7,%s},{"number":8}' % TIME, None, None, ["invalid_json"]),
        ('[{"number":7,%s}]' % TIME, None, None, ["invalid_json"]),
        ('{"number":7,%s}]junk' % TIME, None, None, ["invalid_json"]),
        ('{"number":7,%s},{"_end":"7"}]' % TIME, None, None, ["invalid_json"]),
        ('{"number":7,"created_at":"2025-01-02T03:04:05Z\\n"}', 7, "7", ["bad_created_at"]),
        ("", None, None, ["invalid_json"]),
    ],
)
def test_curation_and_validation_agree(spark, payload, number, basic, reasons):
    raw = _raw(spark, payload)
    assert curate_issues(raw).first()["issue_number"] == number
    assert curate_issues_basic(raw).first()["number"] == basic
    assert [r.reasons for r in validate_raw_issues(raw).collect()] == ([reasons] if reasons else [])


def test_numbers_keep_their_spelling(spark):
    spelled = ["12.50", "1e2", "-0", "0", "1E+02", "12345678901234567890123.0", "0.10", "-7", '"12.50"', '"-0"']
    rest = '"title":"say \\"number\\":3.0, \\\\","body":"%s","labels":[1.0]' % ("1.50 \\n" * 3000)
    rows = [curate_issues_basic(_raw(spark, '{%s,"user":{"number":9.0},"number":%s}' % (rest, n))).first() for n in spelled]
    assert [r["number"] for r in rows] == [n.strip('"') for n in spelled]
    assert {r["title"] for r in rows} == {'say "number":3.0, \\'}


def test_a_title_may_look_like_json(spark):
    titles = ['"[x] crash"', '"{}"', '["x"]', '{"a":1}', "null"]
    rows = [curate_issues_basic(_raw(spark, '{"title":%s}' % t)).first()["title"] for t in titles]
    assert rows == ["[x] crash", "{}", None, None, None]


def test_only_whole_pages_are_read(spark):
    record = '{"number":12.0,"a":1,"a":2,"updated_at":"2025-01-02T00:00:00Z"}'
    bodies = [f"[{record}]", f"[{record}] tail", f"[{record}],[]", f"[{record},", record, "[]", '[{"pull_request":null}]', f"[{record}]] tail", f'[{record}],["1"]]']
    found = spark.createDataFrame([(1, "x/y", "t", i, b) for i, b in enumerate(bodies)], PAGES)
    runs = spark.createDataFrame(
        [(1, "x/y", dt.date(2025, 1, 1), "t", dt.datetime(2025, 1, 8))],
        "run_id bigint, repo string, since date, tag string, started_at timestamp",
    )
    assert [r.payload for r in pages.ingest_issues(found, runs).collect()] == [record]
    assert sorted(r.page for r in pages.unreadable_pages(found, "issues").collect()) == [1, 2, 3, 4, 7, 8]
