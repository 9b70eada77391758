"""Keyed state: the newest snapshot per issue or PR, and running daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.backlog import stream_day_counts
from trackwise.operators.curate import curate_issues, curate_prs
from trackwise.operators.snapshots import LATEST_ISSUE_COLUMNS, LATEST_PR_COLUMNS, newest_per_key
from trackwise.sources.releases import release, released, write_more, write_new, write_parts, written_table
from trackwise.sources.sinks import read_table
from trackwise.streaming.sources import raw_stream

BATCH = "merged_batch"
ISSUE_KEYS = ["repo", "issue_number"]
PR_KEYS = ["repo", "pr_number"]
STATE_PARTS = 32


def _write_parts(rows: DataFrame, path: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def merge_snapshots(rows: DataFrame, path: str, keys: list[str], columns: list[str], batches: DataFrame | None = None,
                    parts: int = STATE_PARTS) -> None:
    """Merge snapshot ``rows`` into the state table at ``path``, which has one row per key.

    The table is split by the keys' hash, and only parts that get new rows are written
    again.  ``parts`` counts for a new table: choose it so that a part stays near a
    gigabyte.  Readers change over to all new parts at once, and a stopped merge leaves
    the old ones in use.

    Merging rows again changes nothing, and rows may arrive in any order and in any
    pieces.  ``batches`` describes what was merged, for :func:`unmerged`.  One merge runs
    at a time; replaced parts stay until they are deleted by whoever keeps the table.
    """
    spark, columns = rows.sparkSession, [*columns, "payload"]
    now = released(spark, path, "rows")
    if split := [part for part in now if part]:
        parts = int(split[0].split("-of-")[1])
    part = F.concat(F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string"), F.lit(f"-of-{parts}"))
    changed = write_parts(newest_per_key(rows.select(*columns), keys, columns), path, "rows", part)
    if known := [now[new.part] for new in changed if new.part in now]:
        both = written_table(spark, path, *changed).unionByName(spark.read.parquet(*known))
        changed = write_parts(newest_per_key(both, keys, columns), path, "rows", part)
    if not now and not changed:
        changed = [write_new(rows.select(*columns).limit(0), path, "rows")]
    if batches is not None:
        changed.append(write_more(batches, path, "batches"))
    if changed:
        release(spark, path, *changed)


def current_state(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The newest row per key of everything merged so far."""
    return read_table(spark, path, "rows").select(*columns)


def unmerged(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of batches that aren't in the state yet, and what identifies these batches.

    A batch is what one repository loaded under one tag.  It counts as merged only
    if its number of rows and the sum of their hashes are as they were then, so rows
    that join a batch later are merged too.
    """
    print_ = F.sum(F.xxhash64("payload").cast("decimal(38,0)")).alias("fingerprint")
    batches = raw.groupBy("repo", "tag").agg(F.count("*").alias("n"), print_)
    if not released(raw.sparkSession, path, "batches"):
        return raw, batches
    merged = read_table(raw.sparkSession, path, "batches")
    same = [batches[c].eqNullSafe(merged[c]) for c in ("repo", "tag", "n", "fingerprint")]
    new = batches.join(merged, same, "left_anti")
    found = [raw[c].eqNullSafe(new[c]) for c in ("repo", "tag")]
    return raw.join(new, found, "left_semi"), new


def _issue_rows(raw: DataFrame) -> DataFrame:
    return curate_issues(raw, extra=("updated_at", "tag", "payload")).filter(
        F.col("repo").isNotNull() & F.col("issue_number").isNotNull() & F.col("updated_at").isNotNull()
    )


def _pr_rows(raw: DataFrame) -> DataFrame:
    return curate_prs(raw, extra=("updated_at", "tag", "payload")).filter(
        F.col("repo").isNotNull() & F.col("pr_number").isNotNull() & F.col("updated_at").isNotNull()
    )


def upsert_issue_batches(raw_issues: DataFrame, path: str) -> None:
    """Merge the raw issue batches that are new or have changed into the issue state at ``path``."""
    rows, batches = unmerged(raw_issues, path)
    merge_snapshots(_issue_rows(rows), path, ISSUE_KEYS, LATEST_ISSUE_COLUMNS, batches)


def upsert_pr_batches(raw_prs: DataFrame, path: str) -> None:
    """Merge the raw PR batches that are new or have changed into the PR state at ``path``."""
    rows, batches = unmerged(raw_prs, path)
    merge_snapshots(_pr_rows(rows), path, PR_KEYS, LATEST_PR_COLUMNS, batches)


def issue_state(spark: SparkSession, path: str) -> DataFrame:
    return current_state(spark, path, LATEST_ISSUE_COLUMNS)


def pr_state(spark: SparkSession, path: str) -> DataFrame:
    return current_state(spark, path, LATEST_PR_COLUMNS)


def latest_issue_stream(spark: SparkSession, inbox: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep the newest snapshot per issue in ``root/issue_state`` as raw rows land in ``inbox``.

    Rows of any lateness are merged, and the newest-wins rule makes arrival order
    and replays irrelevant.
    """
    state = f"{root}/issue_state"

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_snapshots(_issue_rows(batch), state, ISSUE_KEYS, LATEST_ISSUE_COLUMNS)

    return _start(raw_stream(spark, inbox), merge, f"{root}/_checkpoints/issue_state", available_now)


def daily_count_stream(spark: SparkSession, inbox: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Opened and closed issue counts per (repo, date) in ``root/daily_counts``, as raw rows land.

    Each micro-batch's counts are written to its own partition, replacing it on
    a replay; :func:`daily_counts` sums them.  No row is dropped for lateness.
    """
    path = f"{root}/daily_counts"

    def merge(batch: DataFrame, epoch: int) -> None:
        counts = stream_day_counts(curate_issues(batch)).withColumn(BATCH, F.lit(f"epoch-{epoch:012d}"))
        _write_parts(counts, path)

    return _start(raw_stream(spark, inbox), merge, f"{root}/_checkpoints/daily_counts", available_now)


def daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Opened and closed counts per (repo, date) summed over all merged batches."""
    return spark.read.parquet(path).groupBy("repo", "date").agg(
        F.sum("opened").cast("long").alias("opened"), F.sum("closed").cast("long").alias("closed")
    )


def _start(stream: DataFrame, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
