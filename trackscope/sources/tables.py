"""Explicit schemas and readers for the raw tables.

Every read states its schema: inference costs an extra pass over the data and
guesses wrong types for the time-of-day text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GPS_FIXES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("all_zero", T.IntegerType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("serial_day", T.DoubleType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# Recordings of worn loggers: the fields of a point file, without an upload batch.
LOGGER_FIXES_SCHEMA = T.StructType(GPS_FIXES_SCHEMA.fields[:8])

UPLOAD_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("client", T.StringType()),
])

FIX_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_gps_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw fix table, one row per recorded fix, untyped time text kept."""
    return spark.read.schema(GPS_FIXES_SCHEMA).parquet(table_path(folder, "gps_fixes"))


def read_logger_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes of loggers that users wear for days on end."""
    return spark.read.schema(LOGGER_FIXES_SCHEMA).parquet(table_path(folder, "logger_fixes"))


def read_upload_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The upload manifest, one row per uploaded track file."""
    return spark.read.schema(UPLOAD_BATCHES_SCHEMA).parquet(table_path(folder, "upload_batches"))


def read_fix_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsed uploaded files, one text line per row."""
    return spark.read.schema(FIX_LINES_SCHEMA).parquet(table_path(folder, "fix_lines"))
