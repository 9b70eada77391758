"""Continuous ingestion of fetched pages into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackwise.operators.curate import curate_issues
from trackwise.sources import pages
from trackwise.sources.tables import PAGE_SCHEMA, RAW_SCHEMA, SYNC_RUN_SCHEMA
from trackwise.streaming.sources import page_stream, raw_stream, run_stream

PAGE_TYPES = [field.split() for field in PAGE_SCHEMA.split(", ")]


def _append(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def _quarantine(stream: DataFrame, kind: str, root: str, available_now: bool) -> StreamingQuery:
    bad = pages.unreadable_pages(stream, kind)
    return _append(bad, f"{root}/quarantine_pages_{kind}", f"{root}/_checkpoints/quarantine_{kind}", available_now)


def ingest_issue_stream(spark: SparkSession, inbox: str, runs: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append filtered issue records from pages landing in ``inbox`` to ``root/raw_issues``, in a folder per micro-batch.

    ``runs`` is where sync runs are recorded as files, and the stream follows it too.
    A page whose run isn't recorded yet goes to ``root/waiting_pages``.  It is loaded by
    the micro-batch that brings its run, so without new files nothing is read or
    written.  Unreadable pages go to ``root/quarantine_pages_issues``.  Progress lives under
    ``root/_checkpoints``.  A micro-batch repeated after a stop replaces what it wrote
    before, so no page is lost or loaded twice.
    """
    waiting, retried = f"{root}/waiting_pages", f"{root}/retried_pages"
    for path in (waiting, retried):
        spark.createDataFrame([], PAGE_SCHEMA).write.mode("ignore").parquet(f"{path}/epoch=-1")
    stream = page_stream(spark, inbox)
    follows = run_stream(spark, runs).select("run_id", *[F.lit(None).cast(t).alias(c) for c, t in PAGE_TYPES if c != "run_id"])

    def load(batch: DataFrame, epoch: int) -> None:
        known = spark.read.schema(SYNC_RUN_SCHEMA).parquet(runs).dropDuplicates(["run_id"])
        fetched = batch.where("page is not null")
        new_runs = batch.where("page is null").select("run_id").distinct()
        earlier = [spark.read.schema(f"{PAGE_SCHEMA}, epoch long").parquet(path).where(F.col("epoch") < epoch) for path in (waiting, retried)]
        ready = earlier[0].join(earlier[1], ["run_id", "page"], "left_anti").join(new_runs, "run_id", "left_semi").select(fetched.columns)
        ready.write.mode("overwrite").parquet(f"{retried}/epoch={epoch}")
        ready = spark.read.schema(PAGE_SCHEMA).parquet(f"{retried}/epoch={epoch}")
        pages.ingest_issues(fetched.unionByName(ready), known).write.mode("overwrite").parquet(f"{root}/raw_issues/{epoch}")
        fetched.join(known, "run_id", "left_anti").write.mode("overwrite").parquet(f"{waiting}/epoch={epoch}")

    writer = stream.unionByName(follows).writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", f"{root}/_checkpoints/raw_issues")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return [writer.start(), _quarantine(stream, "issues", root, available_now)]


def ingested_issues(spark: SparkSession, root: str) -> DataFrame:
    """The raw issue rows that :func:`ingest_issue_stream` has appended so far."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{root}/raw_issues/*")


def ingest_pr_stream(spark: SparkSession, inbox: str, root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append every PR record from pages landing in ``inbox`` to ``root/raw_prs``."""
    stream = page_stream(spark, inbox)
    return [
        _append(pages.ingest_prs(stream), f"{root}/raw_prs", f"{root}/_checkpoints/raw_prs", available_now),
        _quarantine(stream, "prs", root, available_now),
    ]


def curate_issue_stream(spark: SparkSession, inbox: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Curate raw issue rows appended to ``inbox`` into ``root/issues``, incrementally."""
    curated = curate_issues(raw_stream(spark, inbox))
    return _append(curated, f"{root}/issues", f"{root}/_checkpoints/issues", available_now)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every (available-now) query has processed its input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
