"""Payloads cut short at any place give no fields."""

from __future__ import annotations

from trackwise.operators.curate import curate_issues, curate_prs

# Made up for the test.
ISSUE = (
    '{"number":7,"title":"t","state":"open","created_at":"2025-01-02T03:04:05Z","labels":[{"name":"bug"}],'
    '"user":{"login":"a"},"assignee":{"login":"b"},"repository":{"full_name":"o/r"}}'
)
PR = '{"number":7,"title":"t","state":"open","user":{"login":"a"},"additions":3,"base":{"repo":{"full_name":"o/r"}}}'


def _fields(spark, curate, text, free):
    rows = spark.createDataFrame([(text[:n], "x/y", "2025-01-01") for n in range(len(text))], "payload string, repo string, tag string")
    return [{k: v for k, v in r.asDict().items() if k not in free and v} for r in curate(rows).collect()]


def test_cut_issue_has_no_fields(spark):
    assert all(fields == {"repo": "x/y"} for fields in _fields(spark, curate_issues, ISSUE, ()))


def test_cut_pr_has_no_fields(spark):
    assert not any(_fields(spark, curate_prs, PR, ("repo",)))


def test_a_field_of_another_type_leaves_the_others(spark):
    rows = spark.createDataFrame([('{"number":7,"user":"a","title":"t"}', "x/y", "2025-01-01")], "payload string, repo string, tag string")
    row = curate_issues(rows).first()
    assert (row["issue_number"], row["title"], row["author"]) == (7, "t", None)
