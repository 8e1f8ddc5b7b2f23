"""Headered comma-separated point files in the eight-column layout.

The layout is ``UserID,Latitude,Longitude,AllZero,Altitude,Timestamp,Date,Time``
with altitude in feet, ``Timestamp`` as fractional days since 1899-12-30 and
date and time as text.  Reading states the schema explicitly: inference would
cost a pass over the data and would type the time of day as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_CSV_SCHEMA = T.StructType([
    T.StructField("UserID", T.LongType()),
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("AllZero", T.IntegerType()),
    T.StructField("Altitude", T.DoubleType()),
    T.StructField("Timestamp", T.DoubleType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Time", T.StringType()),
])


def read_point_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder or file of point CSVs as raw fixes (``date_text``/``time_text`` kept as text).

    Text fields are kept exactly as written, white space included, so the
    time validity rules see what the device wrote.
    """
    df = (spark.read.schema(POINT_CSV_SCHEMA).option("header", True)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(
        F.col("UserID").alias("user_id"), F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"), F.col("AllZero").alias("all_zero"),
        F.col("Altitude").alias("altitude"), F.col("Timestamp").alias("serial_day"),
        F.col("Date").alias("date_text"), F.col("Time").alias("time_text"))


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Typed points of a point CSV folder: raw columns plus ``ts_utc``.

    Rows whose date and time text is not a real UTC instant are kept with a
    null ``ts_utc``; localizing drops them.  Nothing is deduplicated or
    range-checked.
    """
    from trackscope.operators.localize import with_utc_instant

    return with_utc_instant(read_point_csv(spark, path))


def write_point_csv(raw: DataFrame, path: str) -> None:
    """Write raw fixes as headered CSV in the eight-column layout, text kept as is.

    ``path`` must not exist yet.
    """
    (raw.select(
        F.col("user_id").alias("UserID"), F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"), F.col("all_zero").alias("AllZero"),
        F.col("altitude").alias("Altitude"), F.col("serial_day").alias("Timestamp"),
        F.col("date_text").alias("Date"), F.col("time_text").alias("Time"))
     .write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_point_csv_columns(spark: SparkSession, path: str) -> DataFrame:
    """A folder of point CSVs with the eight point-file column names."""
    return spark.read.schema(POINT_CSV_SCHEMA).option("header", True).csv(path)


def write_localized_csv(local: DataFrame, path: str) -> None:
    """Write localized fixes as headered CSV files, local values in place of UTC.

    ``Timestamp`` becomes ``local_serial_day``, ``Date`` the local date and
    ``Time`` the local clock; nulls are written as empty fields.  Every file
    starts with its own header line.  ``path`` must not exist yet.
    """
    (local.select(
        F.col("user_id").alias("UserID"), F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"), F.col("all_zero").alias("AllZero"),
        F.col("altitude").alias("Altitude"), F.col("local_serial_day").alias("Timestamp"),
        F.col("local_date").cast("string").alias("Date"), F.col("local_time").alias("Time"))
     .write.mode("errorifexists").option("header", True).csv(path))
