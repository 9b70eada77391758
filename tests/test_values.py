"""Strict time and integer parsing against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from trackwise.functions.values import integer_or_null, offset_time, utc_time

Z_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})")


def expected_time(text: str, offsets: bool):
    m = Z_TIME.fullmatch(text)
    if not m or (m.group(8) != "Z" and not offsets):
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or "0")[:6].ljust(6, "0"))
    try:
        value = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    zone = m.group(8)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def expected_integer(text: str):
    if not re.fullmatch(r"[+-]?\d+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _random_times(rng: random.Random, n: int) -> list[str]:
    out = []
    for _ in range(n):
        parts = [f"{rng.choice([1999, 2024, 2025, 2028]):04d}", f"{rng.randint(0, 13):02d}", f"{rng.randint(0, 32):02d}"]
        text = "-".join(parts) + f"T{rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
        if rng.random() < 0.3:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 9)))
        text += rng.choice(["Z", "Z", "+02:00", "-05:00", "", "z", " Z"])
        if rng.random() < 0.05:
            text = text[: rng.randint(0, len(text))]
        out.append(text)
    # made-up dirty values of the kinds seen in tracker payloads
    return out + ["not-a-date", "", "null", "2025-03-03", "2025-02-30T10:00:00Z", "2024-02-29T23:59:59.999999Z"]


def _random_integers(rng: random.Random, n: int) -> list[str]:
    pool = ["x", "12.5", "#12", "12", " 12", "+7", "-0", "007", "9223372036854775807", "9223372036854775808",
            "-9223372036854775808", "-9223372036854775809", "1e3", "", "--1"]
    return pool + [rng.choice(["", "+", "-"]) + str(rng.randint(0, 10**rng.randint(1, 22))) for _ in range(n)]


def test_time_parsing_matches_the_rules(spark):
    values = _random_times(random.Random(7), 3000)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", utc_time(F.col("s")).alias("z"), offset_time(F.col("s")).alias("o")).collect()
    for r in rows:
        assert r.z == expected_time(r.s, offsets=False), r.s
        assert r.o == expected_time(r.s, offsets=True), r.s


def test_integer_parsing_matches_the_rules(spark):
    values = _random_integers(random.Random(11), 2000)
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", integer_or_null(F.col("s")).alias("n")).collect()
    for r in rows:
        assert r.n == expected_integer(r.s), r.s


def test_a_final_line_break_is_not_part_of_a_value(spark):
    df = spark.createDataFrame([("12\n", "2025-01-02T03:04:05Z\n")], "n string, t string")
    row = df.select(integer_or_null(F.col("n")), utc_time(F.col("t")), offset_time(F.col("t"))).first()
    assert tuple(row) == (None, None, None)
