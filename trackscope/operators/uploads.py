"""Uploads of one user that recorded at the same time.

Two uploads overlap when the later start lies within the other upload.  Each upload
is entered into a grid of time slots about as long as itself, and each start looks
into the slots of every length that hold it, so only uploads near each other meet,
whether they last a second or years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.functions.timecols import epoch_seconds
from trackscope.plans.workspace import stage

UPLOAD = ["user_id", "batch_id"]
# Slot lengths are powers of four seconds, up to 136 years.
LENGTHS = 17


def overlapping_pairs(uploads: DataFrame) -> DataFrame:
    """Pairs of uploads (user_id, batch_id, first, last) of one user that share an instant."""
    timed = uploads.select(*UPLOAD, "first", "last", epoch_seconds(F.col("first")).alias("from_s"),
                           epoch_seconds(F.col("last")).alias("to_s"))

    def slot(second: str, length: Column) -> Column:
        return F.floor(F.col(second) / F.pow(F.lit(4), length)).cast("long")

    length = F.least(F.ceil(F.log2(F.col("to_s") - F.col("from_s") + 1) / 2), F.lit(LENGTHS - 1)).cast("int")
    entered = (timed.withColumn("length", length)
               .withColumn("slot", F.explode(F.sequence(slot("from_s", F.col("length")),
                                                        slot("to_s", F.col("length")))))
               .select("user_id", "length", "slot", F.struct("first", "batch_id", "last").alias("early")))
    looking = (timed.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(LENGTHS - 1))))
               .select("user_id", "length", slot("from_s", F.col("length")).alias("slot"),
                       F.struct("first", "batch_id", "last").alias("late")))
    met = (F.struct("early.first", "early.batch_id") < F.struct("late.first", "late.batch_id")) \
        & (F.col("late.first") <= F.col("early.last"))
    return entered.join(looking, ["user_id", "length", "slot"]).where(met).select(
        "user_id", F.least("early.batch_id", "late.batch_id").alias("batch_id"),
        F.greatest("early.batch_id", "late.batch_id").alias("other_batch_id"),
        F.col("late.first").alias("overlap_start_utc"),
        F.least("early.last", "late.last").alias("overlap_end_utc"))


def overlapping_uploads(fixes: DataFrame) -> DataFrame:
    """One row per pair of overlapping uploads, with the fixes of each within the overlap.

    An upload is one user's valid fixes of one batch and lasts from its first to its
    last.  Fixes are counted with running totals, so an upload that overlaps many
    others is not read once for each.
    """
    moments = stage(fixes.groupBy(*UPLOAD, "ts_utc").agg(F.count("*").alias("n")), "upload_moments")
    pairs = stage(overlapping_pairs(moments.groupBy(*UPLOAD).agg(
        F.min("ts_utc").alias("first"), F.max("ts_utc").alias("last"))), "overlapping_pairs")
    # Marks ask for the total before the start (0) and up to the end (2) of an overlap.
    marks = pairs.select("user_id", F.struct("batch_id", "other_batch_id").alias("pair"), F.inline(F.array(*[
        F.struct(F.col(batch).alias("batch_id"), F.col(moment).alias("ts_utc"), F.lit(place).alias("place"))
        for batch in ("batch_id", "other_batch_id")
        for moment, place in (("overlap_start_utc", 0), ("overlap_end_utc", 2))])))
    running = Window.partitionBy(*UPLOAD).orderBy("ts_utc", "place").rowsBetween(Window.unboundedPreceding, 0)
    totals = (moments.withColumn("place", F.lit(1)).unionByName(marks, allowMissingColumns=True)
              .withColumn("total", F.coalesce(F.sum("n").over(running), F.lit(0))).where("pair is not null"))
    within = F.when(F.col("place") == 2, F.col("total")).otherwise(-F.col("total"))
    first = F.col("batch_id") == F.col("pair.batch_id")
    counts = totals.groupBy("user_id", "pair").agg(F.sum(F.when(first, within)).alias("fixes"),
                                                   F.sum(F.when(~first, within)).alias("other_fixes"))
    keys = ["user_id", "batch_id", "other_batch_id"]
    return (pairs.join(counts.select("user_id", "pair.*", "fixes", "other_fixes"), keys)
            .select(*keys, "overlap_start_utc", "overlap_end_utc",
                    (epoch_seconds(F.col("overlap_end_utc")) - epoch_seconds(F.col("overlap_start_utc")))
                    .alias("overlap_s"), "fixes", "other_fixes"))
