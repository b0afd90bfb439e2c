"""Property test: the time reader agrees with a strict Python reading of ISO 8601 text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from relaylog.functions.times import read_time

_PATTERN = re.compile(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\Z", re.ASCII)


def expected(text: str | None):
    """Strict reading in Python: the pattern, a real calendar date and time, the offset applied."""
    if text is None or not _PATTERN.match(text):
        return None
    body, zone = text, None
    if text.endswith("Z"):
        body = text[:-1]
    elif text[-6] in "+-":
        body, zone = text[:-6], text[-6:]
    body = body.replace("T", " ")
    if "." in body:
        head, frac = body.split(".")
        body = f"{head}.{frac.ljust(6, '0')}"
        fmt = "%Y-%m-%d %H:%M:%S.%f"
    else:
        fmt = "%Y-%m-%d %H:%M:%S"
    try:
        value = dt.datetime.strptime(body, fmt)
    except ValueError:
        return None
    if zone:
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


moments = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2098, 12, 31))
zones = st.sampled_from(["", "Z", "+05:30", "-03:00", "+00:00", "+14:00", "-11:45"])
fractions = st.sampled_from([None, 1, 3, 6])


@st.composite
def iso_texts(draw):
    m = draw(moments)
    sep = draw(st.sampled_from([" ", "T"]))
    text = m.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    digits = draw(fractions)
    if digits:
        text += "." + f"{m.microsecond:06d}"[:digits]
    return text + draw(zones)


# Made-up near-misses: a valid text with one character replaced, dropped or added.
@st.composite
def near_misses(draw):
    text = draw(iso_texts())
    i = draw(st.integers(0, len(text) - 1))
    kind = draw(st.sampled_from(["replace", "drop", "add"]))
    ch = draw(st.sampled_from(list("0123456789-:T Z+./x")))
    if kind == "replace":
        out = text[:i] + ch + text[i + 1:]
    elif kind == "drop":
        out = text[:i] + text[i + 1:]
    else:
        out = text[:i] + ch + text[i:]
    # Year 0000 reads as a time but has no Python datetime to compare with.
    return text if out.startswith("0000") else out


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(iso_texts(), near_misses()), min_size=20, max_size=60))
def test_reader_matches_strict_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(read_time("s").alias("t")).collect()]
    assert got == [expected(t) for t in texts]
