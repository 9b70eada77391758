"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_issues", "raw_prs", "raw_pr_activity", "issue_pages", "pr_pages", "sync_runs"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if not os.path.exists(path):  # folders that a test writes hold only the tables it needs
            continue
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return int(value)
    return value


JSON_COLUMNS = {"payload", "record", "json_report"}


def canonical_json(value):
    """Parsed-JSON form of a text value, so key order and spacing do not matter."""
    if not isinstance(value, str):
        return value
    try:
        return json.dumps(json.loads(value), sort_keys=True)
    except ValueError:
        return value


def canonical_rows(columns, rows):
    idx = [i for i, c in enumerate(columns) if c in JSON_COLUMNS]
    out = []
    for row in rows:
        row = list(row)
        for i in idx:
            row[i] = canonical_json(row[i])
        out.append(tuple(row))
    return out


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    show = lambda c: "\n".join(repr(r) for r in list(c.elements())[:limit])
    return (
        f"spark-only {sum(only_a.values())} rows:\n{show(only_a)}\n"
        f"duckdb-only {sum(only_b.values())} rows:\n{show(only_b)}"
    )
