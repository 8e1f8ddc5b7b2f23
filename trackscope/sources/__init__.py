"""Readers and writers for the raw track tables and point files."""

from trackscope.sources.tables import (
    FIX_LINES_SCHEMA,
    GPS_FIXES_SCHEMA,
    UPLOAD_BATCHES_SCHEMA,
    read_fix_lines,
    read_gps_fixes,
    read_upload_batches,
    table_path,
)

__all__ = [
    "FIX_LINES_SCHEMA",
    "GPS_FIXES_SCHEMA",
    "UPLOAD_BATCHES_SCHEMA",
    "read_fix_lines",
    "read_gps_fixes",
    "read_upload_batches",
    "table_path",
]
