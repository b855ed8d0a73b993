"""Date and time expressions over the sources' text times.

Sources store times as text: mostly ISO 8601 with ``Z``, some with a ``-04:00``
offset, some ``YYYY-MM-DD HH:MM:SS`` and some junk. Reports bucket by the clock
time *as written*: the day is the first ten characters when they form a valid
date, with no zone conversion. Only delivery-delay measures use the offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable text time: a date, optionally a time with fraction, optionally a zone.
USABLE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def text_day(col: Column | str) -> Column:
    """Date of the first ten characters when they form a valid ``YYYY-MM-DD``, else null."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def month_start(day: Column | str) -> Column:
    """First day of the day's month, as a date."""
    return F.trunc(_c(day), "month")


def month_label(day: Column | str) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(_c(day), "yyyy-MM")


def day_label(day: Column | str) -> Column:
    """``YYYY-MM-DD`` label of a date."""
    return F.date_format(_c(day), "yyyy-MM-dd")


def time_bucket(day: Column | str, grain: str) -> Column:
    """Label of a day at ``day`` or ``month`` grain (case ignored)."""
    g = grain.lower() if isinstance(grain, str) else grain
    if g == "day":
        return day_label(day)
    if g == "month":
        return month_label(day)
    raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")


def day_in_range(text: Column | str, day: Column, start, end) -> Column:
    """``start <= day <= end`` for a text time, with a raw-text range that the
    Parquet reader can push down (the first ten characters decide both)."""
    s, e = as_date(start), as_date(end)
    raw = _c(text)
    nxt = (e + dt.timedelta(days=1)).isoformat()
    return (raw >= F.lit(s.isoformat())) & (raw < F.lit(nxt)) & day.between(F.lit(s), F.lit(e))


def billing_expiry(day: Column | str, anchor_day: int = 26) -> Column:
    """First ``anchor_day`` strictly after ``day``: this month's when before it, else next month's."""
    d = _c(day)
    months = F.when(F.dayofmonth(d) >= anchor_day, F.lit(1)).otherwise(F.lit(0))
    return F.date_add(F.add_months(F.trunc(d, "month"), months), anchor_day - 1)


def previous_month_window(as_of) -> tuple[dt.date, dt.date]:
    """The last full calendar month before ``as_of``: (first day, next month's first day)."""
    a = as_date(as_of)
    end = a.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return start, end


def parse_time_parts(col: Column | str) -> dict[str, Column]:
    """Parse a usable text time into wall-clock time and zone offset.

    Returns columns ``event_time`` (timestamp_ntz, clock time as written, null when
    unusable), ``offset_seconds`` (0 for ``Z``, none or date-only) and ``zone`` (the
    ``+hh:mm`` / ``-hh:mm`` suffix or empty). One pattern check guards a plain cast,
    which keeps the written clock time and drops the suffix; the offset is read by
    position, so each row costs a single regular-expression match.
    """
    c = _c(col)
    usable = c.rlike(USABLE_TIME)
    event_time = F.when(usable, c.try_cast("timestamp_ntz"))
    tail = F.substring(c, -6, 6)
    has_zone = usable & (F.length(c) > 16) & F.substring(c, -6, 1).isin("+", "-") & (F.substring(c, -3, 1) == ":")
    zone = F.when(has_zone, tail).otherwise(F.lit(""))
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(
        has_zone, sign * (F.substring(tail, 2, 2).cast("int") * 3600 + F.substring(tail, 5, 2).cast("int") * 60)
    ).otherwise(F.lit(0))
    return {"event_time": event_time, "offset_seconds": offset, "usable": event_time.isNotNull(), "zone": zone}


def instant_from(event_time: Column, offset_seconds: Column) -> Column:
    """UTC instant of a wall-clock time written with the given offset."""
    return F.timestamp_add("SECOND", -offset_seconds, event_time)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in (fractional) seconds for timestamp_ntz values."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
