"""Streams and merges: restart without loss or repeats, order independence, idempotence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests import compare
from trackwise.operators.backlog import stream_day_counts
from trackwise.operators.curate import curate_issues
from trackwise.operators.snapshots import latest_issue_snapshot, latest_pr_snapshot
from trackwise.sources import pages, tables
from trackwise.sources.releases import released
from trackwise.streaming import ingest, state


def _same(a, b):
    problems = compare.diff(
        compare.canonical_rows(a.columns, [tuple(r) for r in a.collect()]),
        compare.canonical_rows(b.columns, [tuple(r) for r in b.select(*a.columns).collect()]),
    )
    assert not problems, problems


def test_issue_ingest_stream_restarts_without_loss(spark, sf0001, scratch):
    issue_pages, runs = tables.issue_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    inbox, recorded = os.path.join(scratch, "inbox"), os.path.join(scratch, "runs")
    runs.write.parquet(recorded)
    # pages of some repositories land first, the rest later
    first, second = issue_pages.filter(F.col("repo") < "m"), issue_pages.filter(F.col("repo") >= "m")
    first.repartition(3).write.parquet(inbox + "/a")
    ingest.await_all(ingest.ingest_issue_stream(spark, inbox + "/*", recorded, scratch))
    second.repartition(3).write.parquet(inbox + "/b")
    # a restarted stream with the same checkpoint picks up only the new files
    ingest.await_all(ingest.ingest_issue_stream(spark, inbox + "/*", recorded, scratch))
    _same(pages.ingest_issues(issue_pages, runs), ingest.ingested_issues(spark, scratch))
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine_pages_issues")).count()
    assert quarantined == pages.unreadable_pages(issue_pages, "issues").count()


def test_pages_wait_for_their_run(spark, sf0001, scratch):
    issue_pages, runs = tables.issue_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    inbox, recorded = os.path.join(scratch, "inbox"), os.path.join(scratch, "runs")
    issue_pages.repartition(2).write.parquet(inbox)
    early = runs.filter(F.col("repo") < "m")
    batches = []
    # the other runs are recorded after their pages, with no new page; at last all are recorded once more
    for new, known in ((early, early), (None, early), (runs.exceptAll(early), runs), (None, runs), (runs.limit(9), runs)):
        if new:
            new.write.mode("append").parquet(recorded)
        ingest.await_all(ingest.ingest_issue_stream(spark, inbox, recorded, scratch))
        _same(pages.ingest_issues(issue_pages, known), ingest.ingested_issues(spark, scratch))
        batches.append(len([n for n in os.listdir(os.path.join(scratch, "raw_issues")) if n.isdigit()]))
    assert batches[0] == batches[1] < batches[2] == batches[3] < batches[4]  # nothing new, no batch
    assert pages.ingest_issues(issue_pages, early).count() < pages.ingest_issues(issue_pages, runs).count()


def test_curate_stream_matches_batch(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    inbox = os.path.join(scratch, "inbox")
    raw.repartition(4).write.parquet(inbox)
    ingest.await_all([ingest.curate_issue_stream(spark, inbox, scratch)])
    _same(curate_issues(raw), spark.read.parquet(os.path.join(scratch, "issues")))


def test_latest_state_stream_with_late_rows(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    inbox = os.path.join(scratch, "inbox")
    # newest batches arrive first; older snapshots come late and must not win
    raw.filter(F.col("tag") >= "2025-04-01").repartition(2).write.parquet(inbox + "/a")
    ingest.await_all([state.latest_issue_stream(spark, inbox + "/*", scratch)])
    raw.filter(F.col("tag") < "2025-04-01").repartition(2).write.parquet(inbox + "/b")
    ingest.await_all([state.latest_issue_stream(spark, inbox + "/*", scratch)])
    _same(latest_issue_snapshot(raw), state.issue_state(spark, os.path.join(scratch, "issue_state")))


def test_daily_count_stream_counts_every_row_once(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    inbox = os.path.join(scratch, "inbox")
    raw.filter(F.col("tag") >= "2025-04-01").repartition(2).write.parquet(inbox + "/a")
    ingest.await_all([state.daily_count_stream(spark, inbox + "/*", scratch)])
    raw.filter(F.col("tag") < "2025-04-01").repartition(2).write.parquet(inbox + "/b")
    ingest.await_all([state.daily_count_stream(spark, inbox + "/*", scratch)])
    _same(stream_day_counts(curate_issues(raw)), state.daily_counts(spark, os.path.join(scratch, "daily_counts")))


def test_upsert_any_order_and_remerge_is_noop(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    path = os.path.join(scratch, "issue_state")
    state.upsert_issue_batches(raw.filter(F.col("tag") >= "2025-03-01"), path)
    state.upsert_issue_batches(raw.filter(F.col("tag") < "2025-03-01"), path)
    before = state.issue_state(spark, path)
    _same(latest_issue_snapshot(raw), before)
    # merging every batch again changes nothing
    state.upsert_issue_batches(raw, path)
    _same(latest_issue_snapshot(raw), state.issue_state(spark, path))


def test_pr_upsert_matches_latest(spark, sf0001, scratch):
    raw = tables.raw_prs(spark, sf0001)
    path = os.path.join(scratch, "pr_state")
    state.upsert_pr_batches(raw.filter(F.col("tag") < "2025-03-01"), path)
    state.upsert_pr_batches(raw, path)
    _same(latest_pr_snapshot(raw), state.pr_state(spark, path))


def test_batches_that_share_a_tag_or_grow_lose_no_rows(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    path = os.path.join(scratch, "issue_state")
    some, others = raw.filter(F.col("repo") < "m"), raw.filter(F.col("repo") >= "m")
    part = some.filter(F.xxhash64("payload") % 2 == 0)
    for merged, so_far in ((part, part), (others, part.union(others)), (some, raw)):
        state.upsert_issue_batches(merged, path)
        now = state.issue_state(spark, path)
        _same(latest_issue_snapshot(so_far), now)
        assert now.count() == now.select("repo", "issue_number").distinct().count()


def test_merged_batches_are_not_merged_again(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    path = os.path.join(scratch, "issue_state")
    state.upsert_issue_batches(raw.filter(F.col("tag") < "2025-03-01"), path)
    rows, _ = state.unmerged(raw, path)
    assert rows.agg(F.min("tag")).first()[0] >= "2025-03-01"


def test_a_merge_rewrites_only_the_part_of_a_changed_key(spark, sf0001, scratch):
    raw = tables.raw_issues(spark, sf0001)
    path = os.path.join(scratch, "issue_state")
    state.upsert_issue_batches(raw.limit(0), path)
    assert state.issue_state(spark, path).count() == 0
    state.upsert_issue_batches(raw, path)
    before = released(spark, path, "rows")
    # made up: one issue changes
    changed = '{"number":1,"title":"new","updated_at":"2030-01-01T00:00:00Z","repository":{"full_name":"x/y"}}'
    grown = raw.unionByName(spark.createDataFrame([(changed, "x/y", "2030-01-01")], raw.schema))
    state.upsert_issue_batches(grown, path)
    after = released(spark, path, "rows")
    assert len([part for part in after if after[part] != before.get(part)]) == 1 < len(after)
    _same(latest_issue_snapshot(grown), state.issue_state(spark, path))
