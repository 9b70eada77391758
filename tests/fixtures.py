"""Small made-up raw rows that exercise the metric definitions' edge cases.

Report date 2025-03-10 (a Monday), calendar start 2025-03-01: the 30-day
cutoff is 2025-02-08 and the 60-day cutoff 2025-01-09.
"""

from __future__ import annotations

import datetime as dt
import json

START = dt.date(2025, 3, 1)
AS_OF = dt.date(2025, 3, 10)

# repo, number, state, created_at, closed_at, labels (None: key missing)
ISSUES = [
    ("acme/api", 1, "open", "2025-03-03T00:00:00Z", None, ["bug"]),
    ("acme/api", 2, "closed", "2025-03-03T10:00:00Z", "2025-03-05T09:00:00Z", ["bug", "feature"]),
    ("acme/api", 3, "closed", "2025-03-04T08:00:00Z", "2025-03-04T20:00:00Z", ["debug"]),
    ("acme/api", 4, "closed", "2025-03-09T23:00:00Z", "2025-03-10T01:00:00Z", ["Bug"]),
    ("acme/api", 5, "closed", "2025-01-09T00:00:00Z", "2025-02-08T00:00:00Z", ["bug"]),
    ("acme/api", 6, "closed", "2025-01-08T23:59:59Z", "2025-03-06T12:00:00Z", ["bug"]),
    ("acme/web", 7, "open", "2025-03-07T12:00:00.5Z", None, ["type:bug"]),
    ("acme/web", 8, "closed", "not-a-date", "2025-03-02T00:00:00Z", None),
    (None, 9, "open", "2025-03-08T06:00:00Z", None, []),
]

# repo, number, created_at, merged_at
PRS = [
    ("acme/api", 101, "2025-03-03T00:00:01Z", "2025-03-03T01:00:00Z"),
    ("acme/api", 102, "2025-03-01T00:00:00Z", "2025-03-04T12:30:00Z"),
    ("acme/web", 103, "2025-03-02T00:00:00Z", None),
    ("acme/docs", 104, "2025-03-04T00:00:00Z", "2025-03-05T06:00:00Z"),
    (None, 105, "2025-03-06T00:00:00Z", "2025-03-06T12:00:00Z"),
]


def issue_payload(repo, number, state, created, closed, labels) -> str:
    record = {"id": 9000 + number, "number": number, "title": f"issue {number}", "state": state,
              "user": {"login": "dev"}, "created_at": created, "updated_at": created, "closed_at": closed,
              "html_url": f"https://tracker.example.test/{repo}/issues/{number}"}
    if labels is not None:
        record["labels"] = [{"name": n, "color": "ffffff"} for n in labels]
    if repo is not None:
        record["repository"] = {"full_name": repo}
    return json.dumps(record)


def pr_payload(repo, number, created, merged) -> str:
    record = {"id": 8000 + number, "number": number, "title": f"pr {number}",
              "state": "closed" if merged else "open", "user": {"login": "dev"},
              "created_at": created, "updated_at": merged or created, "merged_at": merged, "closed_at": merged}
    if repo is not None:
        record["base"] = {"ref": "main", "repo": {"full_name": repo}}
    return json.dumps(record)


def raw_issues(spark):
    rows = [(issue_payload(*r), r[0], "2025-03-10") for r in ISSUES]
    return spark.createDataFrame(rows, "payload string, repo string, tag string")


def raw_prs(spark):
    rows = [(pr_payload(*r), r[0], "2025-03-10") for r in PRS]
    return spark.createDataFrame(rows, "payload string, repo string, tag string")
