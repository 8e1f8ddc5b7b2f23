"""Time handling that never depends on the session time zone.

Fix times arrive as UTC text.  They are parsed into ``TIMESTAMP_NTZ`` and
shifted by a fixed offset with interval arithmetic.  ``date_format`` and
``timestampdiff`` are avoided on purpose: on ``TIMESTAMP_NTZ`` values Spark
routes them through the session zone, which moves results by an hour inside a
daylight-saving gap.  Elapsed time is taken from epoch seconds built from the
date and clock fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of local time from UTC, in hours (UTC+8, no daylight saving).
LOCAL_OFFSET_HOURS = 8

# Day 0 of the serial day count (fractional days since 1899-12-30).
SERIAL_EPOCH = "1899-12-30"

# Monday 1900-01-01: whole weeks are counted from this date.
WEEK_EPOCH = "1900-01-01"

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_SHAPE = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_text_shaped(date_text: Column, time_text: Column) -> Column:
    """Whether the text has exactly the ``yyyy-MM-dd`` and ``HH:mm:ss`` shape."""
    return date_text.rlike(_DATE_SHAPE) & time_text.rlike(_TIME_SHAPE)


def cast_utc_instant(date_text: Column, time_text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of already shaped date and time text; null if not a real instant."""
    return F.concat(date_text, F.lit(" "), time_text).try_cast("timestamp_ntz")


def parse_utc_instant(date_text: Column, time_text: Column) -> Column:
    """UTC instant of ``yyyy-MM-dd`` + ``HH:mm:ss`` text, or null.

    The text must have exactly that shape, untrimmed, and name a real date and
    time of day (no 24:00:01, no February 30th, no leap second).  The shape
    patterns end in ``\\z`` because ``$`` would also accept a trailing newline.
    """
    return F.when(utc_text_shaped(date_text, time_text), cast_utc_instant(date_text, time_text))


def shift_hours(ts: Column, hours: int) -> Column:
    """Move a ``TIMESTAMP_NTZ`` by a whole number of hours."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` (BIGINT)."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def local_clock_text(ts: Column) -> Column:
    """``HH:mm:ss`` text of a whole-second ``TIMESTAMP_NTZ``."""
    return F.substring(ts.cast("string"), 12, 8)


def serial_day_of(ts: Column) -> Column:
    """Fractional days since 1899-12-30 of a ``TIMESTAMP_NTZ``."""
    days = F.datediff(ts.cast("date"), F.lit(SERIAL_EPOCH).cast("date")).cast("double")
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return days + clock.cast("double") / 86400.0


def week_index(local_date: Column) -> Column:
    """Whole Monday-to-Sunday weeks since Monday 1900-01-01 (INT).

    A week that spans New Year stays whole, unlike ``weekofyear``.
    """
    return F.floor(F.datediff(local_date, F.lit(WEEK_EPOCH).cast("date")) / 7).cast("int")


def week_start(week: Column) -> Column:
    """Monday that opens the given week index."""
    return F.date_add(F.lit(WEEK_EPOCH).cast("date"), week * 7)
