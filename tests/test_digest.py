"""Digest prompts and generated summaries."""

from __future__ import annotations

import json
import os

import pytest
from trackwise.operators import digest
from trackwise.plans import reports


def test_prompt_embeds_the_report_verbatim(spark, sf0001):
    report = reports.digest_report(spark, sf0001).collect()[0].json_report
    prompts = reports.digest_prompts(spark, sf0001).collect()
    assert len(prompts) == 1
    assert prompts[0].prompt == digest.PROMPT_INSTRUCTION + report
    assert str(prompts[0].report_date) == "2025-06-30"


def test_summaries_come_from_the_callers_generator(spark, sf0001):
    prompts = reports.digest_prompts(spark, sf0001)
    texts = digest.summarize(prompts, lambda p: f"# {len(p)}").collect()
    assert [t.text for t in texts] == [f"# {len(r.prompt)}" for r in prompts.collect()]


def test_default_digest_is_markdown(spark, sf0001):
    text = reports.summarize_digests(spark, sf0001).collect()[0].text
    assert text.startswith("# Weekly engineering digest") and "## Risks" in text and "## Priorities" in text


def test_repo_reports_hold_their_own_hotspots(spark, sf0001):
    rows = reports.repo_week_reports(spark, sf0001).collect()
    assert rows
    for r in rows:
        body = json.loads(r.json_report)
        assert body["repo"] == r.repo and body["week_start"] == "2025-06-23"
        spots = body["bug_hotspots"] or []
        assert len(spots) <= 15
        assert [s["opened_30d"] for s in spots] == sorted((s["opened_30d"] for s in spots), reverse=True)


def test_history_covers_every_monday(spark, sf0001):
    rows = reports.digest_history(spark, sf0001).collect()
    assert len(rows) == 18
    latest = next(r for r in rows if str(r.as_of) == "2025-06-30")
    assert json.loads(latest.json_report) == json.loads(reports.digest_report(spark, sf0001).collect()[0].json_report)


def test_repository_digests_state_their_own_figures(spark, sf0001):
    rows = reports.repo_digest_summaries(spark, sf0001)
    weeks = {r["repo"]: json.loads(r["json_report"]) for r in reports.repo_week_reports(spark, sf0001).collect()}
    texts = {r["repo"]: r["text"] if "text" in r else r["markdown"] for r in rows.collect()}
    assert texts.keys() == weeks.keys()
    for repo, report in weeks.items():
        assert f"issues closed {report['issues_closed']}, prs merged {report['prs_merged']}" in texts[repo]


def test_finished_prompts_are_not_asked_again(spark, scratch):
    # made-up prompts and a made-up model that writes down its calls and once fails
    prompts = spark.createDataFrame([(f"p{i}", i) for i in range(6)], "prompt string, report_date int").coalesce(1)
    calls, answers = os.path.join(scratch, "calls"), "file:" + os.path.join(scratch, "answers")

    def model(prompt, fail=True):
        if prompt == "p4" and fail:
            raise ValueError("no answer")
        with open(calls, "a") as file:
            file.write(prompt + "\n")
        return f"# {prompt} é"

    with pytest.raises(Exception, match="no answer"):
        digest.summarize(prompts, model, tasks=1, answers=answers).collect()
    texts = digest.summarize(prompts, lambda p: model(p, False), tasks=1, answers=answers).collect()
    assert sorted((r["report_date"], r["text"]) for r in texts) == [(i, f"# p{i} é") for i in range(6)]
    with open(calls) as file:
        assert sorted(file.read().split()) == [f"p{i}" for i in range(6)]
