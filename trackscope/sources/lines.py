"""Parsing uploaded track-file lines into typed fixes, with a quarantine.

Each line is cleaned (one trailing carriage return and a leading byte-order
mark dropped), split on commas, unquoted and trimmed, then checked field by
field.  Everything is a built-in string or cast expression, so parsing runs
inside whole-stage code generation with no Python worker involved, and each
line is handled independently: the work spreads over input splits with no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.functions.timecols import parse_utc_instant

# Header of a point file, in field order.
HEADER = ["UserID", "Latitude", "Longitude", "AllZero", "Altitude", "Timestamp", "Date", "Time"]

PARSED_COLUMNS = ["file_name", "line_no", "user_id", "latitude", "longitude", "all_zero",
                  "altitude", "serial_day", "ts_utc"]

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith(_BOM), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def tidy_field(field: Column) -> Column:
    """A field trimmed of spaces and stripped of wrapping double quotes."""
    trimmed = F.trim(field)
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    return F.when(quoted, F.trim(trimmed.substr(F.lit(2), F.length(trimmed) - 2))) \
        .otherwise(trimmed)


def _integer(field: Column, type_name: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(type_name))


def _finite(field: Column) -> Column:
    value = F.when(field.rlike(_DECIMAL), field.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``status``.

    ``status`` is 'skip' for empty and header lines, 'good' for a good data
    line, else the first failing reason: 'field_count' (not 8 fields),
    'bad_number' (a numeric field empty, non-numeric, NaN or infinite),
    'bad_time' (not a real UTC ``yyyy-MM-dd`` date and ``HH:mm:ss`` time) or
    'out_of_range' (latitude outside [-90, 90] or longitude outside
    [-180, 180]).

    The work runs in stages (clean, split, tidy, type, classify) so that each
    value is computed once per line: the optimizer does not inline an
    expression that a later stage uses several times.
    """
    keep = ["file_name", "line_no", "line"]
    cleaned = lines.select(*keep, clean_line(F.col("line")).alias("_text"))
    split = cleaned.select(*keep, "_text", F.split("_text", ",", -1).alias("_parts"))
    tidy = split.select(
        *keep, "_text", F.size("_parts").alias("_n"),
        *[tidy_field(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(len(HEADER))])
    f = [F.col(f"_f{i}") for i in range(len(HEADER))]
    is_header = F.col("_n") == len(HEADER)
    for i, name in enumerate(HEADER):
        is_header = is_header & (F.lower(f[i]) == name.lower())
    typed = tidy.select(
        *keep, "_text", "_n", is_header.alias("_header"),
        _integer(f[0], "bigint").alias("user_id"), _finite(f[1]).alias("latitude"),
        _finite(f[2]).alias("longitude"), _integer(f[3], "int").alias("all_zero"),
        _finite(f[4]).alias("altitude"), _finite(f[5]).alias("serial_day"),
        parse_utc_instant(f[6], f[7]).alias("ts_utc"))
    numbers_ok = (F.col("user_id").isNotNull() & F.col("latitude").isNotNull()
                  & F.col("longitude").isNotNull() & F.col("all_zero").isNotNull()
                  & F.col("altitude").isNotNull() & F.col("serial_day").isNotNull())
    in_range = (F.col("latitude").between(-90.0, 90.0)
                & F.col("longitude").between(-180.0, 180.0))
    status = (F.when((F.col("_text") == "") | F.col("_header"), F.lit("skip"))
              .when(F.col("_n") != len(HEADER), F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number"))
              .when(F.col("ts_utc").isNull(), F.lit("bad_time"))
              .when(~in_range, F.lit("out_of_range"))
              .otherwise(F.lit("good")))
    return typed.select(*keep, status.alias("status"), "user_id", "latitude", "longitude",
                        "all_zero", "altitude", "serial_day", "ts_utc")
