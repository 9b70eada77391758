"""The weekly digest: a JSON report, a summary request, and a generated Markdown text.

A report is assembled with aggregations, never on the driver: the report
week's rows and the top hotspots are unioned into one frame and collected by a
single global aggregation (bounded: one week's rows and ``top_n`` hotspots).
That aggregation always yields exactly one row, with a section set to JSON
null when it is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackwise.functions.calendar import as_date, monday
from trackwise.operators.hotspots import HOTSPOT_COLUMNS, top_hotspots, top_hotspots_per

JSON_OPTIONS = {"ignoreNullFields": "false"}

# The summary request put in front of every report.
PROMPT_INSTRUCTION = (
    "Read the weekly activity report below and reply in "
    "Markdown with a summary of 3 to 5 sentences, then 3 risks, then 3 priorities.\n"
    "Report (JSON):\n"
)


def report_week_start(as_of) -> Column:
    """The Monday week that contains the day before ``as_of``."""
    return monday(F.date_sub(as_date(as_of), 1))


def report_week(weekly: DataFrame, as_of) -> DataFrame:
    """The weekly rows the digest reports on."""
    return weekly.filter(F.col("week_start") == report_week_start(as_of))


def _none_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def _sorted_section(column: str, fields: list[str]) -> Column:
    """Collect the ``column`` structs, ordered by their first field (the week or
    the rank), keep ``fields``, and give NULL for an empty section."""
    ordered = F.sort_array(F.collect_list(column))
    return _none_if_empty(F.transform(ordered, lambda s: F.struct(*[s[f].alias(f) for f in fields])))


def digest_report(weekly: DataFrame, hotspots: DataFrame, as_of, top_n: int = 15) -> DataFrame:
    """One row: ``json_report`` with the report week's weekly rows (sorted by
    their columns) and the top ``top_n`` hotspots in rank order."""
    week_cols = weekly.columns
    week_rows = report_week(weekly, as_of).select(
        F.struct(*week_cols).alias("w"), F.lit(None).cast(f"struct<rank:int,{_ddl(hotspots)}>").alias("h")
    )
    top = top_hotspots(hotspots, top_n).select(
        F.lit(None).cast(f"struct<{_ddl(weekly)}>").alias("w"), F.struct("rank", *HOTSPOT_COLUMNS).alias("h")
    )
    report = week_rows.unionByName(top).agg(
        _sorted_section("w", week_cols).alias("weekly_velocity"),
        _sorted_section("h", HOTSPOT_COLUMNS).alias("bug_hotspots"),
    )
    return report.select(F.to_json(F.struct("weekly_velocity", "bug_hotspots"), JSON_OPTIONS).alias("json_report"))


def digest_history(weekly_cohort: DataFrame, history: DataFrame, as_of_dates: list, top_n: int = 15) -> DataFrame:
    """The digest report for every date in ``as_of_dates`` (a back-fill).

    ``history`` is ``hotspot_history`` over the same dates.  Each date's week
    rows are matched by their Monday and each date's hotspots are ranked within
    the date, then one aggregation per date builds its report.
    """
    dates = F.array(*[as_date(d) for d in sorted(set(as_of_dates))])
    date_rows = weekly_cohort.sparkSession.range(1).select(F.explode(dates).alias("as_of"))
    week_cols = weekly_cohort.columns
    weeks = date_rows.withColumn("week_start", report_week_start(F.col("as_of"))).join(
        weekly_cohort, "week_start"
    )
    week_rows = weeks.select(
        "as_of", F.struct(*week_cols).alias("w"), F.lit(None).cast(f"struct<rank:int,{_ddl(history.drop('as_of'))}>").alias("h")
    )
    tops = top_hotspots_per(history, ["as_of"], top_n).select(
        "as_of", F.lit(None).cast(f"struct<{_ddl(weekly_cohort)}>").alias("w"), F.struct("rank", *HOTSPOT_COLUMNS).alias("h")
    )
    markers = date_rows.select(
        "as_of", F.lit(None).cast(f"struct<{_ddl(weekly_cohort)}>").alias("w"),
        F.lit(None).cast(f"struct<rank:int,{_ddl(history.drop('as_of'))}>").alias("h"),
    )
    report = (
        week_rows.unionByName(tops)
        .unionByName(markers)
        .groupBy("as_of")
        .agg(
            _sorted_section("w", week_cols).alias("weekly_velocity"),
            _sorted_section("h", HOTSPOT_COLUMNS).alias("bug_hotspots"),
        )
    )
    return report.select(
        "as_of", F.to_json(F.struct("weekly_velocity", "bug_hotspots"), JSON_OPTIONS).alias("json_report")
    )


def repo_week_reports(velocity: DataFrame, hotspots: DataFrame, as_of, top_n: int = 15) -> DataFrame:
    """One JSON report per repository for the report week.

    Each report holds the repository's weekly row and its own top ``top_n``
    hotspots (most opened first, then label), or null when it has none.
    Hotspots are ranked and collected per repository before the join, so the
    join pairs each weekly row with one small array.
    """
    fields = [c for c in HOTSPOT_COLUMNS if c != "repo"]
    order = [F.col("opened_30d").desc(), F.col("label").asc_nulls_last()]
    ranked = hotspots.withColumn(
        "rank", F.row_number().over(Window.partitionBy("repo").orderBy(*order)).cast("int")
    ).filter(F.col("rank") <= top_n)
    per_repo = ranked.groupBy("repo").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", *fields))),
            lambda s: F.struct(*[s[f].alias(f) for f in fields]),
        ).alias("bug_hotspots")
    )
    week = report_week(velocity, as_of)
    joined = week.join(per_repo, week["repo"].eqNullSafe(per_repo["repo"]), "left").select(
        week["repo"], "week_start", "issues_closed", "prs_merged", "bug_hotspots"
    )
    body = F.struct("repo", "week_start", "issues_closed", "prs_merged", "bug_hotspots")
    return joined.select("repo", "week_start", F.to_json(body, JSON_OPTIONS).alias("json_report"))


def plain_digests(history: DataFrame) -> DataFrame:
    """A short Markdown ``text`` per report of ``digest_history``: the week's figures and its hotspots in order."""
    report = F.from_json(
        "json_report",
        "weekly_velocity array<struct<opened_count:long,closed_in_same_week:long>>, "
        "bug_hotspots array<struct<repo:string,label:string,opened_30d:long>>",
    )
    week = F.get("r.weekly_velocity", F.lit(0))
    figures = [F.coalesce(week[c], F.lit(0)).cast("string") for c in ("opened_count", "closed_in_same_week")]
    spots = F.transform(
        "r.bug_hotspots",
        lambda s: F.concat(
            F.lit("- "), F.coalesce(s["repo"], F.lit("")), F.lit(" | "), s["label"], F.lit(" | "), s["opened_30d"].cast("string")
        ),
    )
    head = F.array(
        F.concat(F.lit("# Digest "), F.col("as_of").cast("string")),
        F.lit(""),
        F.concat(F.lit("Still open: "), figures[0], F.lit(", closed in same week: "), figures[1]),
    )
    lines = F.concat(head, F.coalesce(spots, F.array().cast("array<string>")))
    return history.select("as_of", report.alias("r")).select(
        F.col("as_of").alias("report_date"), F.array_join(lines, "\n").alias("text")
    )


def digest_prompts(reports: DataFrame, as_of=None, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wrap each ``json_report`` in the summary request; the report text is kept verbatim."""
    date = as_date(as_of) if as_of is not None else F.col("report_date")
    return reports.select(
        *keep, date.alias("report_date"), F.concat(F.lit(PROMPT_INSTRUCTION), F.col("json_report")).alias("prompt")
    )


def summarize(prompts: DataFrame, generate: Callable[[str], str], *, keep: tuple[str, ...] = (), tasks: int = 64,
              answers: str | None = None) -> DataFrame:
    """Markdown ``text`` for every prompt row, from the caller's ``generate``.

    ``generate`` maps one prompt to one Markdown text (for example a call to a
    hosted model).  It runs in Arrow batches on the executors.  Calls are slow next to
    the rows' size, so prompts are dealt over ``tasks`` tasks.

    ``answers`` is a folder that all executors share.  Each text is stored there as
    soon as it is made, under its prompt's hash.  A task that Spark runs again, or a
    job that is started again, then calls ``generate`` only for prompts without a text.
    Use a new folder for another model.
    """
    cols = list(dict.fromkeys([*keep, "report_date", "prompt"]))
    out_cols = list(dict.fromkeys([*keep, "report_date"]))
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in prompts.select(*out_cols).schema.fields] + ["text string"]
    )

    _ship_by_value(generate)
    _ship_by_value(_stored_answers)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answer = _stored_answers(generate, answers) if answers else generate
        for pdf in batches:
            out = pdf[out_cols].copy()
            out["text"] = [answer(p) for p in pdf["prompt"]]
            yield out

    return prompts.select(*cols).repartition(tasks).mapInPandas(run, schema)


def _stored_answers(generate: Callable[[str], str], folder: str) -> Callable[[str], str]:
    """``generate`` with its texts kept as files in ``folder``, a path or an address that Arrow can open."""
    import uuid
    from hashlib import sha256

    from pyarrow.fs import FileSystem, FileType

    # Hadoop's way to write local and S3 addresses
    address = folder.removeprefix("file:") if folder.startswith("file:/") else folder.replace("s3a://", "s3://", 1)
    files, root = FileSystem.from_uri(address)

    def answer(prompt: str) -> str:
        path = f"{root}/{sha256(prompt.encode()).hexdigest()}.md"
        if files.get_file_info(path).type == FileType.NotFound:
            files.create_dir(root, recursive=True)
            part = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(part) as file:
                file.write(generate(prompt).encode())
            files.move(part, path)
        with files.open_input_stream(path) as file:
            return file.read().decode()

    return answer


def _ship_by_value(fn: Callable) -> None:
    """Send this library's own generators to the Python workers by value, so
    the default digest runs even where the package is not installed on the
    executors.  Callers' functions are pickled as usual."""
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.startswith("trackwise."):
        cloudpickle.register_pickle_by_value(module)


def _ddl(df: DataFrame) -> str:
    return ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in df.schema.fields)


def outline_digest(prompt: str) -> str:
    """A deterministic Markdown digest written from the report in a prompt.

    Used where no model is configured: it states the week's figures and lists
    the busiest hotspots as risks and priorities, so the digest job runs end
    to end without a network call.
    """
    import json

    start = prompt.find("{")
    report = json.loads(prompt[start:]) if start >= 0 else {}
    weeks = report.get("weekly_velocity") or []
    if not weeks and "issues_closed" in report:  # one repository's report has its figures at the top
        weeks = [{k: v for k, v in report.items() if not isinstance(v, list)}]
    spots = report.get("bug_hotspots") or []
    lines = ["# Weekly engineering digest", "", "## Summary", ""]
    if weeks:
        for w in weeks:
            figures = ", ".join(f"{k.replace('_', ' ')} {v}" for k, v in w.items() if k not in ("week_start", "repo"))
            who = f" for {w['repo']}" if w.get("repo") else ""
            lines.append(f"- Week of {w.get('week_start')}{who}: {figures}.")
    else:
        lines.append("- No weekly figures were recorded for the report week.")
    lines.append(f"- {len(spots)} bug hotspots were active in the last 30 days.")
    lines += ["", "## Risks", ""]
    for s in spots[:3]:
        lines.append(f"- {s.get('repo', '')} `{s['label']}`: {s['opened_30d']} opened, {s['closed_30d']} closed in 30 days.")
    if not spots:
        lines.append("- No open bug hotspots.")
    lines += ["", "## Priorities", ""]
    for s in sorted(spots, key=lambda s: (-(s["opened_30d"] - s["closed_30d"])))[:3]:
        lines.append(f"- Reduce the `{s['label']}` queue of {s.get('repo', 'the repository')}.")
    if not spots:
        lines.append("- Keep the backlog steady.")
    return "\n".join(lines) + "\n"
