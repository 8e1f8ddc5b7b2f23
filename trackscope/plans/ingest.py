"""Jobs that start from raw uploaded track-file lines.

Lines are classified once and written as one table partitioned by outcome:
the ``good`` partition is the typed fix table and every failing outcome is
the quarantine.  One pass over the input produces both, and the written
table cuts the lineage, so later stages never re-parse text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import movement
from trackscope.operators.localize import localize
from trackscope.plans.stores import merge_by_key, read_latest
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.lines import PARSED_COLUMNS, classify_lines
from trackscope.sources.tables import read_fix_lines
from trackscope.sources.track_folder import list_files, read_lines


REASONS = ["field_count", "bad_number", "bad_time", "out_of_range"]
OUTCOME_SCHEMA = "file_name string, ts_utc timestamp_ntz, status string"


@dataclass(frozen=True)
class IngestedLines:
    """Tables written by :func:`ingest_lines`."""

    path: str

    def fixes(self, spark: SparkSession) -> DataFrame:
        """Typed fixes of the good lines."""
        return (spark.read.parquet(self.path).where(F.col("status") == "good")
                .select(*PARSED_COLUMNS))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines that failed to parse, with the first reason."""
        return (spark.read.parquet(self.path).where(~F.col("status").isin("good", "skip"))
                .select("file_name", "line_no", "line", F.col("status").alias("reason")))

    def report(self, spark: SparkSession, files: DataFrame) -> DataFrame:
        """One row per file of ``files``: good lines, lines rejected for each reason, and the time span."""
        good = F.col("status") == "good"
        found = spark.read.schema(OUTCOME_SCHEMA).parquet(self.path).groupBy("file_name").agg(
            F.count_if(good).alias("fixes"),
            *[F.count_if(F.col("status") == reason).alias(reason) for reason in REASONS],
            F.min(F.when(good, F.col("ts_utc"))).alias("first_fix_utc"),
            F.max(F.when(good, F.col("ts_utc"))).alias("last_fix_utc"))
        return files.join(found, "file_name", "left").fillna(0, ["fixes", *REASONS])


def ingest_lines(lines: DataFrame, path: str) -> IngestedLines:
    """Classify ``lines`` and write them to ``path`` partitioned by outcome.

    Empty and header lines land in the ``skip`` partition, which neither the
    fixes nor the quarantine read; filtering them out before the write would
    make the optimizer inline every parsing stage into that filter.  ``path``
    must not exist yet: the table is written once and never replaces other
    data.
    """
    classified = classify_lines(lines)
    (classified.select(*PARSED_COLUMNS, "line", "status")
     .write.mode("errorifexists").partitionBy("status").parquet(path))
    return IngestedLines(path)


def _ingest(spark: SparkSession, folder: str, job: str) -> IngestedLines:
    return ingest_lines(read_fix_lines(spark, folder), new_run_dir(spark, job))


def ingest_fix_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every raw line, quarantine the bad ones and return the typed fixes."""
    return _ingest(spark, folder, "ingest_fix_lines").fixes(spark)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every raw line and return those that failed, with the first reason."""
    return _ingest(spark, folder, "quarantine_bad_lines").quarantine(spark)


def lines_to_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """From raw lines to kilometres per user and local date, quarantining bad lines."""
    fixes = _ingest(spark, folder, "lines_to_daily_distance").fixes(spark)
    days = movement.day_leg_summary(movement.point_legs(localize(fixes)))
    return days.select("user_id", "local_date", "distance_km")


def ingest_track_folder(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Take in all track files below ``folder`` and report per file what was taken in.

    Good lines become typed fixes and rejected ones a quarantine with file, text and
    reason; :class:`IngestedLines` of ``path`` reads both.
    """
    ingested = ingest_lines(read_lines(spark, folder), path or new_run_dir(spark, "ingest_track_folder"))
    return ingested.report(spark, list_files(spark, folder))


STORE_KEY = ["file_name", "line_no"]


def merge_parsed_lines(spark: SparkSession, lines: DataFrame, store_path: str,
                       quarantine_path: str) -> None:
    """Parse ``lines`` and upsert the good ones into the fix store at ``store_path``.

    The store is keyed by file and line number; a merge inserts new keys and replaces existing
    ones, so repeated and partial runs leave one row per good line.  Bad lines
    go to the quarantine table at ``quarantine_path``.
    """
    ingested = ingest_lines(lines, quarantine_path)
    merge_by_key(spark, ingested.fixes(spark).select(*STORE_COLUMNS), store_path, STORE_KEY)


def read_fix_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The merged fix store, one row per file and line."""
    return read_latest(spark, store_path, STORE_SCHEMA, STORE_KEY)


STORE_COLUMNS = ["file_name", "line_no", "user_id", "latitude", "longitude", "altitude",
                 "serial_day", "ts_utc"]
STORE_SCHEMA = ("file_name string, line_no int, user_id bigint, latitude double, longitude double, "
                "altitude double, serial_day double, ts_utc timestamp_ntz")


def upsert_parsed_lines(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge every parsed raw line of ``folder`` into a fix store and return the store."""
    root = new_run_dir(spark, "upsert_parsed_lines")
    store = store_path or f"{root}/store"
    merge_parsed_lines(spark, read_fix_lines(spark, folder), store, f"{root}/parsed")
    return read_fix_store(spark, store)
