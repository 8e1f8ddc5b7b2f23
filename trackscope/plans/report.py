"""The whole trajectory report: localize once, then answer all seven questions.

The localized fixes are written once and read once: that pass makes a table of
user-days, from which every answer is derived.  The answers are
written as separate tables and also returned together in one long table:

``section, position, user_id, local_date, value``

* ``localized_fixes``: one row, ``value`` = number of localized fixes;
* ``active_users``: top 5 by days with at least 5 fixes (``value`` = days);
* ``busy_weeks``: every user with a week of more than 100 fixes (``value`` = weeks);
* ``southernmost``: top 5 by smallest latitude (``value``), first date reached;
* ``altitude_spans``: top 5 by largest one-day range (``value`` = metres);
* ``farthest_day``: every user's day of greatest path (``value`` = km);
* ``total_distance``: one row, ``value`` = km over all legs;
* ``fastest_day``: every user's top leg speed (``value`` = km/h), first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.operators import activity, extremes, movement, summaries
from trackscope.operators.localize import localize, localized_fixes
from trackscope.plans.ingest import ingest_lines
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.tables import read_fix_lines, read_gps_fixes

REPORT_COLUMNS = ["section", "position", "user_id", "local_date", "value"]


def _section(df: DataFrame, section: str, value: str, date: str | None = None,
             order=None) -> DataFrame:
    if order is not None:
        # Top-5 sections hold at most five rows; a global window over them is tiny.
        position = F.row_number().over(Window.orderBy(*order))
    else:
        position = F.lit(None).cast("int")
    return df.select(
        F.lit(section).alias("section"), position.alias("position"),
        F.col("user_id").cast("bigint").alias("user_id"),
        (F.col(date) if date else F.lit(None).cast("date")).alias("local_date"),
        F.col(value).cast("double").alias("value"))


def answers_from_days(days: DataFrame) -> dict[str, DataFrame]:
    """The report's answers from :func:`~trackscope.operators.summaries.user_day_table` rows."""
    weeks = summaries.weekly_user_summary(days).where("busy")
    # A day's lowest and highest values stand for all of its fixes.
    lows = days.select("user_id", "local_date", F.col("min_latitude").alias("latitude"))
    heights = days.select("user_id", "local_date",
                          F.explode(F.array("min_alt_ft", "max_alt_ft")).alias("altitude"))
    moved = days.where("legs is not null")
    return {
        "active_users": activity.most_active(days),
        "busy_weeks": weeks.groupBy("user_id").agg(F.count("*").alias("busy_weeks")),
        "southernmost": extremes.southernmost_users(lows),
        "altitude_spans": extremes.top_altitude_spans(heights),
        "farthest_day": movement.farthest_day(moved),
        "total_distance": movement.total_distance(moved),
        "fastest_day": movement.fastest_day_of(moved),
    }


def report_from_local(spark: SparkSession, local: DataFrame, out: str) -> DataFrame:
    """Write the seven answers for ``local`` fixes under ``out`` and return them together.

    ``out`` must be a new folder; nothing already there is replaced.
    """
    local.write.mode("errorifexists").parquet(f"{out}/localized_fixes")
    summaries.user_day_table(spark.read.parquet(f"{out}/localized_fixes")).write.mode(
        "errorifexists").parquet(f"{out}/user_days")
    days = spark.read.parquet(f"{out}/user_days")
    answers = answers_from_days(days)
    for name, df in answers.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    read = {name: spark.read.parquet(f"{out}/{name}") for name in answers}
    total = read["total_distance"].select(F.lit(None).cast("bigint").alias("user_id"), "total_km")
    fix_count = days.agg(F.coalesce(F.sum("fixes"), F.lit(0)).alias("fixes")).select(
        F.lit(None).cast("bigint").alias("user_id"), "fixes")
    parts = [
        _section(fix_count, "localized_fixes", "fixes"),
        _section(read["active_users"], "active_users", "active_days",
                 order=[F.desc("active_days"), F.asc("user_id")]),
        _section(read["busy_weeks"], "busy_weeks", "busy_weeks"),
        _section(read["southernmost"], "southernmost", "min_latitude", "first_date",
                 order=[F.asc("min_latitude"), F.asc("user_id")]),
        _section(read["altitude_spans"], "altitude_spans", "max_span_m",
                 order=[F.desc_nulls_last("max_span_m"), F.asc("user_id")]),
        _section(read["farthest_day"], "farthest_day", "distance_km", "local_date"),
        _section(total, "total_distance", "total_km"),
        _section(read["fastest_day"], "fastest_day", "speed_kmh", "local_date"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def trajectory_report(spark: SparkSession, folder: str) -> DataFrame:
    """The seven answers from the raw fix table of ``folder``."""
    out = new_run_dir(spark, "trajectory_report")
    return report_from_local(spark, localized_fixes(read_gps_fixes(spark, folder)), out)


def ingest_report_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and quarantine the raw lines of ``folder``, localize, then the seven answers."""
    out = new_run_dir(spark, "ingest_report_from_lines")
    fixes = ingest_lines(read_fix_lines(spark, folder), f"{out}/parsed_lines").fixes(spark)
    return report_from_local(spark, localize(fixes), out)
