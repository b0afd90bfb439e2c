"""Time reading and whitespace handling."""

from __future__ import annotations

import datetime as dt


from relaylog.functions.text import WHITESPACE, has_text, strip_ws
from relaylog.functions.times import read_time

CASES = [
    ("2024-03-01 05:52:49.123456", dt.datetime(2024, 3, 1, 5, 52, 49, 123456)),
    ("2024-03-01T05:52:49", dt.datetime(2024, 3, 1, 5, 52, 49)),
    ("2024-03-01T05:52:49Z", dt.datetime(2024, 3, 1, 5, 52, 49)),
    ("2024-03-01T05:52:49+05:30", dt.datetime(2024, 3, 1, 0, 22, 49)),
    ("2024-03-01 05:52:49.5-02:00", dt.datetime(2024, 3, 1, 7, 52, 49, 500000)),
    ("2099-12-31 23:59:59", dt.datetime(2099, 12, 31, 23, 59, 59)),
    ("01/03/2024 10:00", None),
    ("0000-00-00 00:00:00", None),
    ("not-a-date", None),
    ("", None),
    ("2024", None),
    ("2024-03-01", None),
    ("12:30:00", None),
    ("2024-03-01 05:52:49.1234567", None),
    ("2024-02-30 00:00:00", None),
    (" 2024-03-01 05:52:49", None),
    (None, None),
]


def test_read_time_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r["t"] for r in df.select(read_time("s").alias("t")).collect()]
    assert got == [e for _, e in CASES]


def test_whitespace_matches_python():
    python_ws = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert WHITESPACE == python_ws


def test_strip_and_blank(spark):
    samples = ["  ok ", "\t ok　", " ", "   ", "", "ok", None, "​ok"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select(strip_ws("s").alias("t"), has_text("s").alias("h")).collect()
    assert [r["t"] for r in rows] == [None if s is None else s.strip() for s in samples]
    assert [r["h"] for r in rows] == [s is not None and s.strip() != "" for s in samples]
