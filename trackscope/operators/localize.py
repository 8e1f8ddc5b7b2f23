"""Typing and localizing raw fixes.

``valid_fixes`` keeps the rows whose UTC date and time text parse, and
``localize`` shifts them to a fixed-offset local clock.  Both are narrow
projections: no shuffle, and filters stay next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.functions.timecols import (
    LOCAL_OFFSET_HOURS,
    cast_utc_instant,
    local_clock_text,
    parse_utc_instant,
    shift_hours,
    utc_text_shaped,
)

LOCALIZED_COLUMNS = [
    "user_id", "latitude", "longitude", "all_zero", "altitude", "serial_day",
    "batch_id", "received_at", "ts_utc", "local_date", "local_time", "local_serial_day",
]


def with_utc_instant(raw: DataFrame) -> DataFrame:
    """Add ``ts_utc`` (TIMESTAMP_NTZ) parsed from ``date_text`` and ``time_text``.

    Rows whose text is not a real ``yyyy-MM-dd`` date and ``HH:mm:ss`` time get
    a null ``ts_utc``.
    """
    return raw.withColumn("ts_utc", parse_utc_instant(F.col("date_text"), F.col("time_text")))


def valid_fixes(raw: DataFrame) -> DataFrame:
    """Raw fixes with a parseable UTC time, as ``ts_utc``; repeats are kept.

    The shape test runs as its own filter so that it is evaluated once per
    row; the optimizer inlines ``ts_utc`` into the null test pushed below it.
    """
    date_text, time_text = F.col("date_text"), F.col("time_text")
    return (raw.where(utc_text_shaped(date_text, time_text))
            .withColumn("ts_utc", cast_utc_instant(date_text, time_text))
            .where(F.col("ts_utc").isNotNull()))


def localize(fixes: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add the local clock of each fix at a fixed offset from UTC.

    Adds ``local_date`` (DATE), ``local_time`` (``HH:mm:ss``) and, when the
    input has ``serial_day``, ``local_serial_day = serial_day + offset/24``.
    Fixes at or after ``24 - offset`` o'clock UTC fall on the next local date.
    Rows with a null ``ts_utc`` are dropped because they belong to no day.
    The result does not depend on the session time zone.
    """
    local_ts = shift_hours(F.col("ts_utc"), offset_hours)
    out = fixes.where(F.col("ts_utc").isNotNull()).withColumns({
        "local_date": local_ts.cast("date"),
        "local_time": local_clock_text(local_ts),
    })
    if "serial_day" in fixes.columns:
        out = out.withColumn("local_serial_day", F.col("serial_day") + offset_hours / 24)
    return out


def localized_fixes(raw: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Valid raw fixes with UTC and local time columns (see :func:`localize`)."""
    return localize(valid_fixes(raw), offset_hours)


def positioned(fixes: DataFrame) -> DataFrame:
    """Fixes whose latitude and longitude are finite numbers."""
    lat, lon = F.abs("latitude"), F.abs("longitude")
    return fixes.where((lat < float("inf")) & (lon < float("inf")))
