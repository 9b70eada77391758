"""The stored tables of one deployment, read lazily from a folder."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trackwise.operators.curate import curate_issues, curate_issues_basic, curate_prs
from trackwise.operators.reviews import curate_pr_activity
from trackwise.operators.snapshots import latest_issue_snapshot, latest_pr_snapshot
from trackwise.session import use_utc
from trackwise.sources import tables as stored

# Reporting period of the shipped snapshot: the backlog series starts on
# REPORT_START and reports are made as of REPORT_AS_OF, the day of the last
# loaded sync.  Every job takes both as parameters.
REPORT_START = dt.date(2025, 1, 1)
REPORT_AS_OF = dt.date(2025, 6, 30)
# The day of the sync that is fetched but not loaded yet.
NEXT_AS_OF = dt.date(2025, 7, 7)


def mondays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Monday from ``first`` to ``last`` inclusive."""
    day = first + dt.timedelta(days=(7 - first.weekday()) % 7)
    out = []
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out


# Report dates of the back-filled history: every Monday of this span.
HISTORY_FIRST = dt.date(2025, 3, 3)
HISTORY_LAST = REPORT_AS_OF


@dataclass
class Tables:
    """Raw tables in ``folder`` and the curated views every report builds on."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        use_utc(self.spark)

    @cached_property
    def raw_issues(self) -> DataFrame:
        return stored.raw_issues(self.spark, self.folder)

    @cached_property
    def raw_prs(self) -> DataFrame:
        return stored.raw_prs(self.spark, self.folder)

    @cached_property
    def raw_pr_activity(self) -> DataFrame:
        return stored.raw_pr_activity(self.spark, self.folder)

    @cached_property
    def issue_pages(self) -> DataFrame:
        return stored.issue_pages(self.spark, self.folder)

    @cached_property
    def pr_pages(self) -> DataFrame:
        return stored.pr_pages(self.spark, self.folder)

    @cached_property
    def sync_runs(self) -> DataFrame:
        return stored.sync_runs(self.spark, self.folder)

    @property
    def issues(self) -> DataFrame:
        return curate_issues(self.raw_issues)

    @property
    def issues_basic(self) -> DataFrame:
        return curate_issues_basic(self.raw_issues)

    @property
    def prs(self) -> DataFrame:
        return curate_prs(self.raw_prs)

    @property
    def pr_activity(self) -> DataFrame:
        return curate_pr_activity(self.raw_pr_activity)

    @property
    def latest_issues(self) -> DataFrame:
        return latest_issue_snapshot(self.raw_issues)

    @property
    def latest_prs(self) -> DataFrame:
        return latest_pr_snapshot(self.raw_prs)
