"""Parsing of the feed's text-encoded times and dates.

Feed times are service-day offsets written ``H:MM:SS`` or ``HH:MM:SS``; hours
run past 24 for trips that continue after midnight, so they are never parsed
as a time of day.  Feed dates are ``yyyyMMdd`` text.  Both parsers return null
for anything that does not have the expected shape, so one bad value never
fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three colon-separated runs of decimal digits, blanks allowed around each field.
SERVICE_TIME_PATTERN = r"^\s*([0-9]+)\s*:\s*([0-9]+)\s*:\s*([0-9]+)\s*$"

# Exactly eight digits, read as yyyyMMdd.
FEED_DATE_PATTERN = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_seconds(text: Column | str) -> Column:
    """Seconds after the service day's start for a ``H:MM:SS`` text, else null.

    ``h * 3600 + m * 60 + s`` with no range check: ``25:10:00`` gives 90600 and
    ``12:60:00`` gives 46800 + 3600.  Null, blank, ``NaN``, ``24:5`` or
    ``1200`` give null.
    """
    t = _col(text)
    ok = F.when(t.rlike(SERVICE_TIME_PATTERN), F.lit(1))
    parts = F.split(t, ":")
    # Evaluated unconditionally (multiplying by 1 or null instead of a CASE),
    # so the split is shared by the three fields rather than repeated.
    h, m, s = [F.trim(F.get(parts, i)).try_cast("bigint") for i in range(3)]
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return (total * ok).try_cast("int")


def feed_date(text: Column | str) -> Column:
    """Date of an eight-digit ``yyyyMMdd`` text naming a real day, else null."""
    t = _col(text).cast("string")
    return F.when(t.rlike(FEED_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd")).cast("date")


def week_start(d: Column | str) -> Column:
    """The Monday on or after a date (the date itself when it is a Monday)."""
    return F.next_day(F.date_sub(_col(d), 1), "Mon")
