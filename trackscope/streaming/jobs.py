"""Streaming jobs over fixes and raw lines as they land.

Every job takes a streaming DataFrame of raw rows (see
:mod:`trackscope.sources.streams`) and an output folder holding the query's
checkpoint and its result tables, runs every available micro-batch
(``trigger(availableNow=True)``) and returns when it is done.  Starting the
same job again on the same folder resumes from its checkpoint: Spark's offset
and commit logs decide which files are new, the state store carries counts
and trajectories across micro-batches and restarts, and every sink is either
Spark's exactly-once file sink or an idempotent merge keyed on the result's
key, so a replayed micro-batch changes nothing.

Answers that aggregate further (per user) are derived when they are read,
from the table of running user-day or user-week rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trackscope.functions.timecols import epoch_seconds, week_index
from trackscope.operators import movement
from trackscope.operators.localize import localized_fixes
from trackscope.operators.quality import classify_fixes
from trackscope.plans.stores import merge_by_key, overwrite_partitions, read_latest
from trackscope.plans.workspace import checkpoint_root, path_exists
from trackscope.sources.lines import PARSED_COLUMNS, classify_lines

LOCAL_STREAM_COLUMNS = ["user_id", "batch_id", "latitude", "longitude", "altitude", "ts_utc",
                        "local_date", "local_time", "received_at"]


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run every available micro-batch of ``writer`` and wait for it to finish."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _month(col: str = "local_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _batch_sink(fn: Callable[[SparkSession, DataFrame, int], None]):
    """foreachBatch body that materializes the micro-batch once before ``fn`` reads it.

    ``fn`` reads the micro-batch several times; a reliable checkpoint in the
    shared checkpoint folder keeps those reads from re-running the stateful
    operators, and survives the loss of an executor.
    """
    def body(batch: DataFrame, epoch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        fn(batch.sparkSession, batch.checkpoint(eager=True), epoch_id)
    return body


# Append-only streams --------------------------------------------------------

def localize_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Localize fixes as they arrive and append them to ``out/table``."""
    local = localized_fixes(fixes).select(*LOCAL_STREAM_COLUMNS)
    run_available(local.writeStream.format("parquet").option("path", f"{out}/table")
                  .outputMode("append"), f"{out}/checkpoint")


def dedupe_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Append each distinct raw fix once, when its first copy arrives.

    The seen-row set lives in the state store; with no watermark it is kept
    for good, so copies arriving any time later are still dropped.
    """
    run_available(fixes.dropDuplicates().writeStream.format("parquet")
                  .option("path", f"{out}/table").outputMode("append"), f"{out}/checkpoint")


def quarantine_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Pass usable fixes to ``out/clean`` and failing ones, with a reason, to ``out/quarantine``.

    Each micro-batch writes its own partition of both tables, so a replayed
    micro-batch overwrites its own rows.
    """
    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        classified = classify_fixes(batch).withColumn("epoch", F.lit(epoch_id))
        overwrite_partitions(classified.where(F.col("reason").isNotNull()),
                             f"{out}/quarantine", "epoch")
        overwrite_partitions(classified.where(F.col("reason").isNull()).drop("reason"),
                             f"{out}/clean", "epoch")
    run_available(fixes.writeStream.foreachBatch(_batch_sink(write)), f"{out}/checkpoint")


def ingest_lines_stream(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Parse raw lines as they arrive into ``out/parsed`` (good and quarantined lines)."""
    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        classified = (classify_lines(batch).select(*PARSED_COLUMNS, "line", "status")
                      .withColumn("epoch", F.lit(epoch_id)))
        overwrite_partitions(classified, f"{out}/parsed", "epoch", "status")
    run_available(lines.writeStream.foreachBatch(_batch_sink(write)), f"{out}/checkpoint")


DAILY_COUNTS_SCHEMA = "local_date date, fixes bigint, newest timestamp"


def watermarked_daily_counts_stream(spark: SparkSession, fixes: DataFrame, out: str,
                                    delay: str = "2 days") -> None:
    """Keep ``out/days``: fixes per local date, dropping fixes later than ``delay``
    behind the newest fix time.

    Days are event-time windows aligned to local midnight (16:00 UTC).  Spark
    judges a fix late against the watermark reached by the micro-batch before
    the one that reads it, so the source should give one arrival a micro-batch
    where counts must not depend on how arrivals are grouped.
    """
    local = localized_fixes(fixes).withColumn(
        "event_ts", F.timestamp_seconds(epoch_seconds(F.col("ts_utc"))))
    counts = (local.withWatermark("event_ts", delay)
              .groupBy(F.window("event_ts", "1 day", startTime="16 hours"))
              .agg(F.count(F.lit(1)).alias("fixes"), F.max("event_ts").alias("newest"))
              .select(F.date_from_unix_date(F.floor(
                  (F.unix_seconds("window.start") + 8 * 3600) / 86400).cast("int"))
                  .alias("local_date"), "fixes", "newest"))

    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(spark_, batch, f"{out}/days", ["local_date"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(_batch_sink(write)),
                  f"{out}/checkpoint")


def read_watermarked_daily_counts(spark: SparkSession, out: str,
                                  delay: str = "2 days") -> DataFrame:
    """Counts per local date; ``open`` while a day can still receive fixes."""
    days = read_latest(spark, f"{out}/days", DAILY_COUNTS_SCHEMA, ["local_date"])
    watermark = days.agg(F.max("newest") - F.expr(f"interval {delay}")).scalar()
    # A local day ends at 16:00 UTC of its date.
    ends = F.timestamp_seconds(F.unix_date("local_date").cast("long") * 86400 + 16 * 3600)
    return days.select("local_date", "fixes", (ends > watermark).alias("open"))


# Stateful counts --------------------------------------------------------------

USER_DAY_SCHEMA = "user_id bigint, local_date date, fixes bigint"
USER_WEEK_SCHEMA = "user_id bigint, week_index int, fixes bigint"
USER_DAY = ["user_id", "local_date"]


def _user_day_count_stream(fixes: DataFrame) -> DataFrame:
    return (localized_fixes(fixes).groupBy("user_id", "local_date")
            .agg(F.count(F.lit(1)).alias("fixes")))


def user_day_counts_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Keep ``out/user_days``: fixes per user and local date, updated as fixes arrive."""
    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(spark_, batch, f"{out}/user_days", USER_DAY)
    run_available(_user_day_count_stream(fixes).writeStream.outputMode("update")
                  .foreachBatch(_batch_sink(write)), f"{out}/checkpoint")


def read_user_day_counts(spark: SparkSession, out: str, min_points: int = 5) -> DataFrame:
    return (read_latest(spark, f"{out}/user_days", USER_DAY_SCHEMA, USER_DAY)
            .select("user_id", "local_date", "fixes", (F.col("fixes") >= min_points).alias("active")))


def active_users_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Keep the running user-day counts that the most active users are read from."""
    user_day_counts_stream(spark, fixes, out)


def read_top_active_users(spark: SparkSession, out: str, k: int = 5,
                          min_points: int = 5) -> DataFrame:
    return (read_user_day_counts(spark, out, min_points).where("active").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("active_days"))
            .orderBy(F.desc("active_days"), F.asc("user_id")).limit(k))


def busy_weeks_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Keep ``out/user_weeks``: fixes per user and local week, updated as fixes arrive."""
    weeks = (localized_fixes(fixes).withColumn("week_index", week_index(F.col("local_date")))
             .groupBy("user_id", "week_index").agg(F.count(F.lit(1)).alias("fixes")))

    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(spark_, batch, f"{out}/user_weeks", ["user_id", "week_index"])
    run_available(weeks.writeStream.outputMode("update").foreachBatch(_batch_sink(write)),
                  f"{out}/checkpoint")


def read_busy_weeks(spark: SparkSession, out: str, more_than: int = 100) -> DataFrame:
    weeks = read_latest(spark, f"{out}/user_weeks", USER_WEEK_SCHEMA, ["user_id", "week_index"])
    return (weeks.where(F.col("fixes") > more_than).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("busy_weeks")))


def southernmost_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Keep each user's smallest latitude and earliest local date there in ``out/users``."""
    best = (localized_fixes(fixes).where(F.col("latitude").isNotNull())
            .groupBy("user_id").agg(F.min(F.struct("latitude", "local_date")).alias("best"))
            .select("user_id", F.col("best.latitude").alias("min_latitude"),
                    F.col("best.local_date").alias("first_date")))

    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(spark_, batch, f"{out}/users", ["user_id"])
    run_available(best.writeStream.outputMode("update").foreachBatch(_batch_sink(write)),
                  f"{out}/checkpoint")


def read_southernmost(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/users",
                       "user_id bigint, min_latitude double, first_date date", ["user_id"])


# Trajectories -------------------------------------------------------------------

DAYS_SCHEMA = ("user_id bigint, local_date date, legs bigint, distance_km double, "
               "top_speed_kmh double, top_speed_measured_kmh double")
POINTS_SCHEMA = ("user_id bigint, local_date date, ts_utc timestamp_ntz, latitude double, "
                 "longitude double, copies bigint, local_month string, epoch bigint")


def trajectory_stream(spark: SparkSession, fixes: DataFrame, out: str) -> None:
    """Keep per user-day legs, km and top speeds in ``out/days``, re-forming a
    day's legs whenever it receives fixes.

    The trajectory state is the point table ``out/points``, partitioned by
    local month, then by micro-batch: every micro-batch adds its distinct
    fixes with copy counts (replaying it overwrites the same partitions).  The
    user-days a micro-batch touched are then rebuilt from all their points
    received so far, whatever order they arrived in; only their months are read.
    """
    local = localized_fixes(fixes).select("user_id", "local_date", "ts_utc", "latitude",
                                          "longitude")

    def write(spark_: SparkSession, batch: DataFrame, epoch_id: int) -> None:
        new_points = (movement.distinct_points(batch).withColumn("local_month", _month())
                      .withColumn("epoch", F.lit(epoch_id))
                      .sortWithinPartitions("local_date", "user_id"))
        overwrite_partitions(new_points, f"{out}/points", "local_month", "epoch")
        touched = batch.select("user_id", "local_date").distinct()
        # Distinct months of one micro-batch are bounded by the calendar.
        months = [r[0] for r in touched.select(_month()).distinct().collect()]
        if not months:
            return
        day_points = (touched_months(_read(spark_, f"{out}/points", POINTS_SCHEMA), months)
                      .where(F.col("epoch") <= epoch_id)
                      .join(touched, USER_DAY, "left_semi")
                      .groupBy("user_id", "local_date", "ts_utc", "latitude", "longitude")
                      .agg(F.sum("copies").alias("copies")))
        days = movement.day_leg_summary(movement.legs_between_points(day_points))
        merge_by_key(spark_, days, f"{out}/days", USER_DAY)
    run_available(local.writeStream.foreachBatch(_batch_sink(write)), f"{out}/checkpoint")


def touched_months(points: DataFrame, months: list[str]) -> DataFrame:
    """The points of the given months; no other month's files are opened."""
    return points.where(F.col("local_month").isin(months))


def _read_days(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/days", DAYS_SCHEMA, USER_DAY)


def read_daily_distance(spark: SparkSession, out: str) -> DataFrame:
    return _read_days(spark, out).select("user_id", "local_date", "distance_km")


def read_total_distance(spark: SparkSession, out: str) -> DataFrame:
    return _read_days(spark, out).agg(F.sum("distance_km").alias("total_km"))


def read_fastest_day(spark: SparkSession, out: str) -> DataFrame:
    best = _read_days(spark, out).groupBy("user_id").agg(F.max(F.struct(
        F.col("top_speed_kmh"), (-F.unix_date("local_date")).alias("neg_day"))).alias("best"))
    return best.select("user_id", F.date_from_unix_date(-F.col("best.neg_day")).alias("local_date"),
                       F.col("best.top_speed_kmh").alias("speed_kmh"))


def read_parsed_fixes(spark: SparkSession, out: str) -> DataFrame:
    """Typed fixes of the good lines parsed by :func:`ingest_lines_stream`."""
    return (spark.read.parquet(f"{out}/parsed").where(F.col("status") == "good")
            .select(*PARSED_COLUMNS))


def read_quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines quarantined by :func:`ingest_lines_stream`, with the first reason."""
    return (spark.read.parquet(f"{out}/parsed").where(~F.col("status").isin("good", "skip"))
            .select("file_name", "line_no", "line", F.col("status").alias("reason")))
