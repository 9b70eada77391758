"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import compare
from trackwise.operators import people_sql
from trackwise.plans import reports
from trackwise.plans.tables import Tables

FOLDERS = [
    f for f in (os.path.join(os.environ["TEST_DATA_DIR"], n) for n in ("sf0.01", "odd")) if os.path.isdir(f)
]


def _rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_bug_hotspots_approx_median_is_a_near_median_member(spark, folder):
    t = Tables(spark, folder)
    exact = {(r.repo, r.label): r for r in reports.bug_hotspots(spark, folder).collect()}
    approx = {(r.repo, r.label): r for r in reports.bug_hotspots_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    members = defaultdict(list)
    cut = F.lit("2025-05-01").cast("timestamp")
    for r in (
        t.issues.filter(F.col("created_at") >= cut)
        .select("repo", F.explode("labels").alias("label"), "created_at", "closed_at")
        .filter(F.col("label").contains("bug") & F.col("closed_at").isNotNull())
        .select("repo", "label", F.timestamp_diff("DAY", "created_at", "closed_at").alias("d"))
        .collect()
    ):
        members[(r.repo, r.label)].append(r.d)
    for key, row in approx.items():
        assert (row.opened_30d, row.closed_30d) == (exact[key].opened_30d, exact[key].closed_30d)
        if not members[key]:
            assert row.median_close_days is None
        else:
            assert _rank_ok(members[key], row.median_close_days, 0.5)


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_pr_cycle_quantiles_within_rank_bound(spark, folder):
    t = Tables(spark, folder)
    cycles = defaultdict(list)
    merged = t.latest_prs.filter(F.col("merged_at").isNotNull() & F.col("created_at").isNotNull())
    for r in merged.select("repo", (F.timestamp_diff("HOUR", "created_at", "merged_at") / 24.0).alias("c")).collect():
        cycles[r.repo].append(r.c)
    rows = reports.pr_cycle_quantiles_approx(spark, folder).collect()
    assert {r.repo for r in rows} == set(cycles)
    for r in rows:
        assert r.merged == len(cycles[r.repo])
        assert _rank_ok(cycles[r.repo], r.p50_cycle_days, 0.5)
        assert _rank_ok(cycles[r.repo], r.p90_cycle_days, 0.9)


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_active_authors_within_five_percent(spark, folder):
    cols, exact_rows = compare.duckdb_rows(folder, people_sql.ACTIVE_AUTHORS_EXACT_SQL)
    exact = {(r[0], r[1]): r[2] for r in exact_rows}
    got = {(r.repo, r.week_start): r.active_authors for r in reports.active_authors_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] >= 1
        assert abs(got[key] - n) <= math.floor(0.05 * n + 0.5)
