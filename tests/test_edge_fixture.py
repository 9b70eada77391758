"""Metric definitions on a hand-built fixture with known answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests import fixtures as fx
from trackwise.operators import backlog, digest, hotspots, pulls
from trackwise.operators.curate import curate_issues, curate_issues_basic, curate_prs

D = dt.date

# opened/closed/open per day 03-01..03-10, as in the fixture notes
EXPECTED_BACKLOG = {
    "acme/api": ["0/0/1", "0/0/1", "2/0/2", "1/1/3", "0/1/2", "0/1/1", "0/0/1", "0/0/1", "1/0/1", "0/1/1"],
    "acme/web": ["0/0/0", "0/1/0", "0/0/0", "0/0/0", "0/0/0", "0/0/0", "1/0/0", "0/0/1", "0/0/1", "0/0/1"],
    None: ["0/0/0", "0/0/0", "0/0/0", "0/0/0", "0/0/0", "0/0/0", "0/0/0", "1/0/0", "0/0/1", "0/0/1"],
}


@pytest.fixture(scope="module")
def issues(spark):
    return curate_issues(fx.raw_issues(spark))


@pytest.fixture(scope="module")
def prs(spark):
    return curate_prs(fx.raw_prs(spark))


def test_daily_backlog(issues):
    rows = backlog.daily_backlog(issues, fx.AS_OF, fx.START).collect()
    got = {(r.repo, r.date): f"{r.opened_today}/{r.closed_today}/{r.open_issues}" for r in rows}
    expected = {
        (repo, fx.START + dt.timedelta(days=i)): cell
        for repo, cells in EXPECTED_BACKLOG.items()
        for i, cell in enumerate(cells)
    }
    assert got == expected


def test_weekly_velocity(issues, prs):
    daily = backlog.daily_backlog(issues, fx.AS_OF, fx.START)
    got = {(r.repo, r.week_start): (r.issues_closed, r.prs_merged) for r in backlog.weekly_velocity(daily, prs).collect()}
    assert got == {
        ("acme/api", D(2025, 2, 24)): (0, 0), ("acme/api", D(2025, 3, 3)): (3, 2), ("acme/api", D(2025, 3, 10)): (1, 0),
        ("acme/web", D(2025, 2, 24)): (1, 0), ("acme/web", D(2025, 3, 3)): (0, 0), ("acme/web", D(2025, 3, 10)): (0, 0),
        (None, D(2025, 2, 24)): (0, 0), (None, D(2025, 3, 3)): (0, 0), (None, D(2025, 3, 10)): (0, 0),
    }


def test_weekly_cohort(spark):
    got = {tuple(r) for r in backlog.weekly_cohort(curate_issues_basic(fx.raw_issues(spark))).collect()}
    assert got == {(D(2025, 3, 3), 3, 2), (D(2025, 1, 6), 0, 0)}


def test_pr_cycle_times(prs):
    got = {r.pr_number: r.cycle_days for r in pulls.pr_cycle_times(prs).collect()}
    assert got == {101: 0.0, 102: 3.5, 104: 1.25, 105: 0.5}


def test_bug_hotspots(issues):
    got = {tuple(r) for r in hotspots.bug_hotspots(issues, fx.AS_OF).collect()}
    assert got == {("acme/api", "bug", 2, 2, 1), ("acme/api", "debug", 1, 1, 0), ("acme/web", "type:bug", 1, 0, None)}


def test_digest_report(spark, issues):
    weekly = backlog.weekly_cohort(curate_issues_basic(fx.raw_issues(spark)))
    report = digest.digest_report(weekly, hotspots.bug_hotspots(issues, fx.AS_OF), fx.AS_OF).collect()
    assert len(report) == 1
    assert json.loads(report[0].json_report) == {
        "weekly_velocity": [{"week_start": "2025-03-03", "opened_count": 3, "closed_in_same_week": 2}],
        "bug_hotspots": [
            {"repo": "acme/api", "label": "bug", "opened_30d": 2, "closed_30d": 2, "median_close_days": 1},
            {"repo": "acme/api", "label": "debug", "opened_30d": 1, "closed_30d": 1, "median_close_days": 0},
            {"repo": "acme/web", "label": "type:bug", "opened_30d": 1, "closed_30d": 0, "median_close_days": None},
        ],
    }


def test_empty_digest_has_null_sections(spark, issues):
    weekly = backlog.weekly_cohort(curate_issues_basic(fx.raw_issues(spark))).limit(0)
    report = digest.digest_report(weekly, hotspots.bug_hotspots(issues, fx.AS_OF).limit(0), fx.AS_OF).collect()
    assert [json.loads(r.json_report) for r in report] == [{"weekly_velocity": None, "bug_hotspots": None}]


def test_parsing_cases(spark):
    # made-up payloads with dirty values
    rows = [
        ('{"number": "x", "created_at": "2025-03-03T10:00:00+02:00", "closed_at": "null", "labels": [{"name": "x"}, {}]}',),
        ('{"number": 12.5, "created_at": "2025-03-03", "closed_at": "2025-02-30T00:00:00Z"}',),
        ('{"number": "12", "created_at": "2025-03-03T10:00:00Z"',),
    ]
    raw = spark.createDataFrame([(p, "acme/api", "t") for (p,) in rows], "payload string, repo string, tag string")
    typed = curate_issues(raw).collect()
    assert [r.issue_number for r in typed] == [None, None, None]
    assert [r.created_at for r in typed] == [None, None, None]
    assert [r.closed_at for r in typed] == [None, None, None]
    assert [r.labels for r in typed] == [["x"], [], []]
    assert [r.repo for r in typed] == ["acme/api"] * 3
    basic = curate_issues_basic(raw).collect()
    assert basic[0].number == "x" and basic[1].number == "12.5"
    assert basic[0].created_at == dt.datetime(2025, 3, 3, 8, 0)
    assert basic[2].number is None and basic[2].labels == []


def test_mistyped_fields_and_non_standard_json(spark):
    # made-up payloads: a field of the wrong type, and JSON with single quotes and NaN
    rows = [
        ('{"number": 5, "user": "someone", "labels": "bug", "title": "t"}',),
        ("{'number': 6, 'title': 't'}",),
        ('{"number": 7, "score": NaN}',),
        ('[{"number": 8}]',),
    ]
    raw = spark.createDataFrame([(p, "acme/api", "t") for (p,) in rows], "payload string, repo string, tag string")
    typed = curate_issues(raw).collect()
    assert (typed[0].issue_number, typed[0].author, typed[0].labels, typed[0].title) == (5, None, [], "t")
    assert [r.issue_number for r in typed[1:]] == [None, None, None]
    assert [r.repo for r in typed] == ["acme/api"] * 4
    prs = curate_prs(raw).collect()
    assert [r.pr_number for r in prs] == [5, None, None, None]


def test_basic_curation_keeps_only_scalars(spark):
    # made-up payload whose title is an object and whose number is a list
    raw = spark.createDataFrame(
        [('{"id": 1, "number": [3], "title": {"text": "x"}, "state": "open", "html_url": "u", '
          '"user": {"login": "dev"}, "created_at": "2025-03-03T10:00:00-05:00"}', "acme/api", "t")],
        "payload string, repo string, tag string",
    )
    row = curate_issues_basic(raw).collect()[0]
    assert (row.issue_id, row.number, row.title, row.state, row.author) == ("1", None, None, "open", "dev")
    assert row.created_at == dt.datetime(2025, 3, 3, 15, 0)
