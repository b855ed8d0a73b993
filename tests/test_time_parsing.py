"""Text-time parsing agrees with a plain Python reading of the same rule on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subsight.functions.dates import parse_time_parts, text_day

PATTERN = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def python_day(text):
    if text is None:
        return None
    try:
        return dt.datetime.strptime(text[:10], "%Y-%m-%d").date() if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]) else None
    except ValueError:
        return None


def python_parse(text):
    """(clock time as written, offset seconds) or (None, None) when unusable."""
    if text is None:
        return None, None
    m = PATTERN.match(text)
    if not m:
        return None, None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None, None
    if frac:
        base = base.replace(microsecond=int((frac[1:] + "000000")[:6]))
    off = 0
    if zone and zone != "Z":
        off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    return base, off


digits = st.integers(min_value=0, max_value=99)
times = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}"
    + ("" if sep is None else f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"),
    st.integers(min_value=1, max_value=2999), st.integers(min_value=0, max_value=13), st.integers(min_value=0, max_value=32),
    st.sampled_from([None, "T", " "]), st.integers(min_value=0, max_value=24), digits, digits,
    st.sampled_from(["", ".5", ".123", ".1234567"]), st.sampled_from(["", "Z", "-04:00", "+05:30", "+00:00"]),
)
junk = st.sampled_from(["N/A", "", "undefined", "31/12/2025", "0000-00-00T00:00:00Z", "2025-1-5", " 2025-01-05"])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(times, junk, st.none()), min_size=150, max_size=150))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    parts = parse_time_parts("v")
    rows = df.select("i", text_day("v").alias("day"), parts["event_time"].alias("t"), parts["offset_seconds"].alias("o")).collect()
    for r in sorted(rows, key=lambda r: r.i):
        v = values[r.i]
        assert r.day == python_day(v), v
        t, off = python_parse(v)
        assert r.t == t, v
        if t is not None:
            assert r.o == off, v
