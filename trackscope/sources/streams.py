"""Streaming sources: landing folders that receive files as uploads arrive.

The file source lists new files by modification time, so files landed in
arrival order are read in that order; ``max_files_per_trigger`` bounds the
size of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.sources.tables import FIX_LINES_SCHEMA, GPS_FIXES_SCHEMA


def read_fix_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw fixes landing as Parquet files in ``landing``, as a streaming DataFrame."""
    return (spark.readStream.schema(GPS_FIXES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))


def read_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw track-file lines landing as Parquet files, as a streaming DataFrame."""
    return (spark.readStream.schema(FIX_LINES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
