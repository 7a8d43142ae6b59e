"""Timestamp parsing and date parts, all in UTC.

A cast alone is too lenient (it accepts ``'2025'``), so the text is first checked
against the exact ISO-8601 shape the log store writes, which has an offset, so the
result does not depend on the session time zone.  The cast gives null for impossible
dates and times (``2025-02-30``, hour 24, second 60).  Parsing by a format pattern
would give the same instants, but takes many times as long, and every hit is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, time, optional 1-6 digit fraction, 'Z' or +-HH:MM.
ISO_INSTANT_SHAPE = (
    r"(?s)^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text) -> Column:
    """ISO-8601 text with ``Z`` or an offset to a UTC instant; else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_SHAPE), t.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant (the session runs in UTC)."""
    return F.to_date(_col(ts))


def staging_folder(date) -> Column:
    """``YYYY/MM/DD`` folder text of a date, zero-padded."""
    return F.date_format(_col(date), "yyyy/MM/dd")


def to_millis(ts) -> Column:
    """An instant as the wide table stores it: truncated to the millisecond."""
    return F.date_trunc("millisecond", _col(ts))


def date_parts(ts) -> list[Column]:
    """Request date, year, month and staging folder of an instant."""
    d = utc_date(ts)
    return [
        d.alias("request_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        staging_folder(d).alias("folder"),
    ]


def days_before(as_of, days: int) -> Column:
    """The date ``days`` before ``as_of`` (a date or date text)."""
    return F.date_sub(F.to_date(F.lit(str(as_of))), int(days))


def midnight(date_value) -> Column:
    """00:00 UTC of a date value given as text or ``datetime.date``."""
    return F.to_timestamp(F.lit(f"{date_value} 00:00:00"))
