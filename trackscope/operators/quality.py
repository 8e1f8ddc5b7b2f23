"""Data quality: quarantine, exact repeats, manifest reconciliation and lateness.

Checks against the upload manifest first aggregate the fixes per batch, with
map-side partial aggregation, and only then join the per-batch rows to the
manifest.  The join therefore moves one row per batch, never one per fix, and
needs no broadcast of a table that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.functions.timecols import epoch_seconds, parse_utc_instant
from trackscope.sources.tables import GPS_FIXES_SCHEMA

RAW_COLUMNS = [f.name for f in GPS_FIXES_SCHEMA.fields]

# Seconds from the serial-day epoch 1899-12-30 to the Unix epoch (25569 days).
SERIAL_EPOCH_OFFSET_S = 2209161600


def fix_failure_reason() -> Column:
    """First reason a raw fix is unusable for position analysis, or null.

    'bad_time': the date and time text is not a real UTC instant;
    'null_position': latitude or longitude is null; 'out_of_range': latitude
    outside [-90, 90] or longitude outside [-180, 180].  Altitude and the
    serial day are not checked.
    """
    ts = parse_utc_instant(F.col("date_text"), F.col("time_text"))
    lat, lon = F.col("latitude"), F.col("longitude")
    return (F.when(ts.isNull(), F.lit("bad_time"))
            .when(lat.isNull() | lon.isNull(), F.lit("null_position"))
            .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range")))


def classify_fixes(raw: DataFrame) -> DataFrame:
    """Raw fixes with a ``reason`` column: null for usable rows."""
    return raw.withColumn("reason", fix_failure_reason())


def quarantine_bad_fixes(raw: DataFrame) -> DataFrame:
    """Unusable raw fixes, all columns unchanged, with the first failing reason."""
    return classify_fixes(raw).where(F.col("reason").isNotNull())


def usable_fixes(raw: DataFrame) -> DataFrame:
    """Raw fixes that pass every check, unchanged."""
    return classify_fixes(raw).where(F.col("reason").isNull()).drop("reason")


def dedupe_fixes(raw: DataFrame) -> DataFrame:
    """One row per distinct raw fix over all columns; nulls compare equal.

    The distinct is a hash aggregate with a map-side partial step, so many
    copies of one row collapse inside each task before the shuffle.
    """
    return raw.select(*RAW_COLUMNS).distinct()


def batch_reconciliation(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared against landed rows for every batch in the manifest or the fixes."""
    per_batch = (raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                 .groupBy("batch_id").agg(
                     F.sum("copies").alias("received_rows"),
                     F.count(F.lit(1)).alias("distinct_rows")))
    manifest = batches.select("batch_id", "declared_rows", F.lit(True).alias("in_manifest"))
    joined = manifest.join(per_batch, "batch_id", "full")
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint")
    declared = F.col("declared_rows")
    status = (F.when(F.col("in_manifest").isNull(), F.lit("no_manifest"))
              .when(received == 0, F.lit("no_rows"))
              .when(declared.isNull(), F.lit("undeclared"))
              .when(declared == received, F.lit("match"))
              .when(declared == distinct, F.lit("repeats_only"))
              .otherwise(F.lit("mismatch")))
    return joined.select("batch_id", "declared_rows", received.alias("received_rows"),
                         distinct.alias("distinct_rows"), status.alias("status"))


def serial_time_mismatch(raw: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Fixes whose serial day and date/time text disagree by more than ``tolerance_s``."""
    ts = parse_utc_instant(F.col("date_text"), F.col("time_text"))
    text_serial = (epoch_seconds(ts) + F.lit(SERIAL_EPOCH_OFFSET_S)) / 86400.0
    checked = (raw.where(ts.isNotNull() & F.col("serial_day").isNotNull())
               .withColumn("diff_s", (F.col("serial_day") - text_serial) * 86400.0))
    return checked.where(F.abs("diff_s") > tolerance_s).select(
        "user_id", "batch_id", "date_text", "time_text", "serial_day", "diff_s")


def late_upload_report(raw: DataFrame, min_delay_h: float) -> DataFrame:
    """Batches that arrived more than ``min_delay_h`` hours after their last valid fix."""
    ts = parse_utc_instant(F.col("date_text"), F.col("time_text"))
    per_batch = raw.withColumn("ts_utc", ts).groupBy("batch_id").agg(
        F.min("user_id").alias("user_id"),
        F.max("ts_utc").alias("last_fix_utc"),
        F.min("received_at").alias("received_at"))
    delay = ((F.unix_micros("received_at") - epoch_seconds(F.col("last_fix_utc")) * 1000000)
             / 3.6e9)
    return (per_batch.where(F.col("last_fix_utc").isNotNull())
            .withColumn("delay_h", delay)
            .where(F.col("delay_h") > min_delay_h)
            .select("batch_id", "user_id", "last_fix_utc", "received_at", "delay_h"))


def client_key(client: Column) -> Column:
    """Normalised client name: trimmed, without case differences, 'unknown' when null or empty."""
    trimmed = F.regexp_replace(client, r"(?U)^\s+|\s+$", "")
    # Upper case joins letters that lower case keeps apart, such as ß and ss.  The
    # step in between also keeps Spark from reducing lower(upper(x)) to lower(x).
    upper = F.regexp_replace(F.upper(trimmed), "ẞ", "SS")
    folded = F.translate(F.lower(upper), "ς", "σ")
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("unknown")).otherwise(folded)


def client_quality_summary(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Per client software: batches, fixes, rows with bad time, rows without a position."""
    ts = parse_utc_instant(F.col("date_text"), F.col("time_text"))
    per_batch = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(ts.isNull(), True)).alias("bad_time"),
        F.count(F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), True))
        .alias("null_position"))
    manifest = batches.select("batch_id", client_key(F.col("client")).alias("client"))
    joined = manifest.join(per_batch, "batch_id", "full").withColumn(
        "client", F.coalesce(F.col("client"), F.lit("unknown")))
    return joined.groupBy("client").agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("fixes"), F.lit(0)).cast("bigint").alias("fixes"),
        F.coalesce(F.sum("bad_time"), F.lit(0)).cast("bigint").alias("bad_time"),
        F.coalesce(F.sum("null_position"), F.lit(0)).cast("bigint").alias("null_position"))


def user_upload_summary(batches: DataFrame, raw: DataFrame, local: DataFrame) -> DataFrame:
    """Per user in the manifest or the fixes: batches, fixes, local date span, last upload.

    ``raw`` gives all landed rows; ``local`` the localized valid ones.
    """
    landed = raw.groupBy("user_id", "batch_id").agg(F.count(F.lit(1)).alias("fixes"))
    dated = local.groupBy("user_id", "batch_id").agg(
        F.min("local_date").alias("first_date"), F.max("local_date").alias("last_date"))
    uploads = batches.groupBy("user_id", "batch_id").agg(F.max("uploaded_at").alias("last_upload"))
    per_batch = (landed.join(dated, ["user_id", "batch_id"], "left")
                 .join(uploads, ["user_id", "batch_id"], "full"))
    return per_batch.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("fixes"), F.lit(0)).cast("bigint").alias("fixes"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_upload").alias("last_upload"))
