"""Column expressions shared by the operators (geodesy and time handling)."""

from trackscope.functions.geo import EARTH_RADIUS_KM, FEET_TO_METRES, haversine_km
from trackscope.functions.timecols import (
    LOCAL_OFFSET_HOURS,
    epoch_seconds,
    local_clock_text,
    parse_utc_instant,
    serial_day_of,
    week_index,
    week_start,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "FEET_TO_METRES",
    "LOCAL_OFFSET_HOURS",
    "epoch_seconds",
    "haversine_km",
    "local_clock_text",
    "parse_utc_instant",
    "serial_day_of",
    "week_index",
    "week_start",
]
