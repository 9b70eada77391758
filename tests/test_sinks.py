"""Landing files, raw appends and table replacement round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import compare
from trackwise.plans import jobs
from trackwise.sources import landing, pages, tables
from trackwise.sources.releases import released
from trackwise.sources.sinks import append_table, overwrite_table, read_table


def _rows(df, cols=None):
    cols = cols or df.columns
    return compare.as_multiset(compare.canonical_rows(cols, [tuple(r) for r in df.select(*cols).collect()]))


def test_landing_roundtrip_keeps_every_record(spark, sf0001, scratch):
    p, r, runs = tables.issue_pages(spark, sf0001), tables.pr_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    back = jobs.landing_roundtrip(spark, p, r, runs, os.path.join(scratch, "landing"))
    expected = pages.ingest_issues(p, runs).withColumn("kind", F.lit("issues")).unionByName(
        pages.ingest_prs(r).withColumn("kind", F.lit("prs"))
    )
    assert _rows(back, ["payload", "repo", "kind", "tag"]) == _rows(expected, ["payload", "repo", "kind", "tag"])


def test_rewriting_a_tag_replaces_only_that_file(spark, scratch):
    path = os.path.join(scratch, "landing")
    schema = "payload string, repo string, kind string, tag string"
    first = spark.createDataFrame(
        [('{"n":1}', "a/b", "issues", "t1"), ('{"n":2}', "a_b", "issues", "t1"), ('{"n":3}', "A/b", "issues", "t2")], schema
    )
    landing.write_landing(first, path)
    landing.write_landing(spark.createDataFrame([('{"n":9}', "a/b", "issues", "t1")], schema), path)
    got = {(r.repo, r.tag, r.payload) for r in landing.read_landing(spark, path).collect()}
    # repos that differ only by '/' or case keep separate files; only (a/b, t1) was replaced
    assert got == {("a/b", "t1", '{"n":9}'), ("a_b", "t1", '{"n":2}'), ("A/b", "t2", '{"n":3}')}


def test_append_keeps_repeats_and_overwrite_replaces(spark, scratch):
    batch = spark.createDataFrame([("{}", "r", "t"), ("{}", "r", "t")], "payload string, repo string, tag string")
    append_table(batch, scratch, "raw")
    append_table(batch, scratch, "raw")
    append_table(batch.limit(0), scratch, "raw")
    assert read_table(spark, scratch, "raw").count() == 4
    overwrite_table(batch, scratch, "derived")
    overwrite_table(batch, scratch, "derived")
    assert read_table(spark, scratch, "derived").count() == 2


def test_sync_appends_landed_rows(spark, sf0001, scratch):
    p, r, runs = tables.issue_pages(spark, sf0001), tables.pr_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    counts = jobs.sync(spark, p, r, runs, scratch).collect()
    raw_issues = read_table(spark, scratch, "raw_issues")
    assert sum(c.issues for c in counts) == raw_issues.count()
    assert sum(c.prs for c in counts) == read_table(spark, scratch, "raw_prs").count()
    assert _rows(raw_issues) == _rows(pages.ingest_issues(p, runs))


def test_refresh_builds_every_table(spark, sf0001, scratch):
    out = {r.table_name: r.rows for r in jobs.refresh(
        spark, tables.raw_issues(spark, sf0001), tables.raw_prs(spark, sf0001), scratch).collect()}
    assert list(out) == jobs.DERIVED_TABLES
    assert out["issues"] == out["curated_issues"] == tables.raw_issues(spark, sf0001).count()
    # a rerun replaces the tables with the same contents
    again = {r.table_name: r.rows for r in jobs.refresh(
        spark, tables.raw_issues(spark, sf0001), tables.raw_prs(spark, sf0001), scratch).collect()}
    assert again == out


def test_saved_page_files_explode_in_order(spark, scratch):
    # made-up page files: two readable pages and one cut short
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    bodies = {"p1.json": '[{"number": 1}, {"number": 2, "pull_request": null}]', "p2.json": "[]",
              "p3.json": '[{"number": 3}, {"numb'}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    files = pages.read_page_files(spark, folder)
    assert files.count() == 3
    records = pages.explode_records(files, "file").select(
        F.element_at(F.split("file", "/"), -1).alias("name"), "position", "record"
    )
    got = sorted((r.name, r.position, r.record) for r in records.collect())
    assert got == [("p1.json", 1, '{"number":1}'), ("p1.json", 2, '{"number":2,"pull_request":null}')]
    assert [r.kind for r in pages.unreadable_pages(files.withColumn("run_id", F.lit(1)).withColumn("repo", F.lit("r"))
                                                    .withColumn("tag", F.lit("t")).withColumn("page", F.lit(3)),
                                                    "issues").collect()] == ["issues"]


def test_each_page_is_loaded_once(spark, sf0001, scratch):
    p, r, runs = tables.issue_pages(spark, sf0001), tables.pr_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    some = F.col("repo") < "m"
    jobs.sync(spark, p.filter(some), r.limit(0), runs, scratch)
    jobs.sync(spark, p, r.limit(0), runs.filter(some), scratch)  # the other pages' runs aren't recorded yet
    assert _rows(read_table(spark, scratch, "raw_issues")) == _rows(pages.ingest_issues(p.filter(some), runs))
    counts = [jobs.sync(spark, p, r, runs, scratch).collect() for _ in range(2)]
    assert sorted(counts[0]) == sorted(counts[1]) and sum(c.prs for c in counts[0]) > 0
    assert _rows(read_table(spark, scratch, "raw_issues")) == _rows(pages.ingest_issues(p, runs))
    assert _rows(read_table(spark, scratch, "raw_prs")) == _rows(pages.ingest_prs(r))
    unreadable = pages.unreadable_pages(p, "issues").count() + pages.unreadable_pages(r, "prs").count()
    assert read_table(spark, scratch, "quarantine_pages").count() == unreadable


@pytest.mark.parametrize("writes", range(6))
def test_a_stopped_sync_is_made_whole_by_the_next(spark, sf0001, scratch, monkeypatch, writes):
    p, r, runs = tables.issue_pages(spark, sf0001), tables.pr_pages(spark, sf0001), tables.sync_runs(spark, sf0001)
    p, r = p.filter(F.col("repo") < "d"), r.filter(F.col("repo") < "d")
    left = [writes]

    def stopping(write):
        def step(*args):
            if not left[0]:
                raise InterruptedError
            left[0] -= 1
            return write(*args)

        return step

    with monkeypatch.context() as patch:
        for module, name in ((jobs, "write_new"), (jobs, "write_more"), (landing, "write_landing"), (jobs, "release")):
            patch.setattr(module, name, stopping(getattr(module, name)))
        with pytest.raises(InterruptedError):
            jobs.sync(spark, p, r, runs, scratch)
    assert not released(spark, scratch, "raw_issues")
    jobs.sync(spark, p, r, runs, scratch)
    assert _rows(read_table(spark, scratch, "raw_issues")) == _rows(pages.ingest_issues(p, runs))
    assert _rows(read_table(spark, scratch, "raw_prs")) == _rows(pages.ingest_prs(r))


def test_a_sync_reads_only_its_own_landing_files(spark, scratch):
    path = os.path.join(scratch, "landing")
    schema = "payload string, repo string, kind string, tag string"
    repos = ["a/b", "a b", "50%", "x=y:[z]?*^", "it's \\ #1", "é"]
    landing.write_landing(spark.createDataFrame([('{"n":%d}' % i, repo, "issues", "t") for i, repo in enumerate(repos)], schema), path)
    for i, repo in enumerate(repos):
        found = landing.read_batches(spark, path, spark.createDataFrame([("", repo, "issues", "t")], schema))
        assert [tuple(r) for r in found.collect()] == [('{"n":%d}' % i, repo, "issues", "t")]
        assert len(found.inputFiles()) == 1
    assert landing.read_batches(spark, path, spark.createDataFrame([], schema)).count() == 0


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    old = spark.range(3)
    overwrite_table(old, scratch, "derived")
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(old.select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).alias("id")), scratch, "derived")
    assert _rows(read_table(spark, scratch, "derived")) == _rows(old)
    append_table(old, scratch, "derived")
    assert read_table(spark, scratch, "derived").count() == 6
    overwrite_table(spark.range(1), scratch, "derived")
    assert read_table(spark, scratch, "derived").count() == 1
    with pytest.raises(ValueError):
        read_table(spark, scratch, "other")


def test_markdown_digests_round_trip(spark, scratch):
    import datetime as dt

    from trackwise.sources.sinks import read_markdown, write_markdown

    digests = spark.createDataFrame(
        [(dt.date(2025, 6, 30), "# Digest\n\n- one\n- two\n"), (dt.date(2025, 6, 23), "# Earlier\n")],
        "report_date date, text string",
    )
    path = os.path.join(scratch, "digests")
    write_markdown(digests, path)
    write_markdown(digests.filter("report_date = '2025-06-30'"), path)  # rewriting a date replaces only it
    got = {(r.report_date, r.text) for r in read_markdown(spark, path).collect()}
    assert got == {(dt.date(2025, 6, 30), "# Digest\n\n- one\n- two\n"), (dt.date(2025, 6, 23), "# Earlier\n")}
