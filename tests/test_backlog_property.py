"""The daily backlog equals a day-by-day brute force on random issues."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from trackwise.operators import backlog

START, AS_OF = dt.date(2025, 3, 1), dt.date(2025, 4, 15)


def _random_issues(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 15)
    rows = []
    for _ in range(n):
        repo = rng.choice(["a/x", "a/y", "b/z", None])
        created = None if rng.random() < 0.05 else base + dt.timedelta(
            days=rng.randrange(0, 110), hours=rng.choice([0, 0, 7, 13, 23]), minutes=rng.choice([0, 0, 30]))
        if rng.random() < 0.35:
            closed = None
        else:
            anchor = created or base
            closed = anchor + dt.timedelta(hours=rng.randrange(-72, 24 * 40))  # may close before creation
        rows.append((repo, created, closed))
    return rows


def _brute_force(rows):
    out = {}
    repos = {r for r, _, _ in rows}
    day = START
    while day <= AS_OF:
        midnight = dt.datetime.combine(day, dt.time())
        for repo in repos:
            mine = [(c, z) for r, c, z in rows if r == repo]
            out[(repo, day)] = (
                sum(1 for c, _ in mine if c is not None and c.date() == day),
                sum(1 for _, z in mine if z is not None and z.date() == day),
                sum(1 for c, z in mine if c is not None and c <= midnight and (z is None or z.date() > day)),
            )
        day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backlog_matches_brute_force(spark, seed):
    rows = _random_issues(seed)
    issues = spark.createDataFrame(rows, "repo string, created_at timestamp, closed_at timestamp")
    got = {
        (r.repo, r.date): (r.opened_today, r.closed_today, r.open_issues)
        for r in backlog.daily_backlog(issues, AS_OF, START).collect()
    }
    assert got == _brute_force(rows)


def test_empty_calendar_gives_no_rows(spark):
    issues = spark.createDataFrame(_random_issues(4, 20), "repo string, created_at timestamp, closed_at timestamp")
    assert backlog.daily_backlog(issues, START, AS_OF).count() == 0


def test_backlog_is_dense_and_velocity_sums_its_closings(spark, sf001):
    from trackwise.plans import reports
    from trackwise.plans.tables import REPORT_AS_OF, REPORT_START

    daily = reports.daily_backlog(spark, sf001)
    days = (REPORT_AS_OF - REPORT_START).days + 1
    repos = daily.select("repo").distinct().count()
    assert daily.count() == repos * days
    closed = daily.agg(F.sum("closed_today")).first()[0]
    assert reports.weekly_velocity(spark, sf001).agg(F.sum("issues_closed")).first()[0] == closed
