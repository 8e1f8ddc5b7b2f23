"""Jobs that write localized fixes out for other tools and later analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.plans.batch import local_fixes
from trackscope.plans.stores import overwrite_partitions
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.point_csv import read_point_csv_columns, write_localized_csv

PARTITIONED_COLUMNS = ["user_id", "latitude", "longitude", "altitude", "serial_day", "batch_id",
                       "ts_utc", "local_time", "local_date"]

PARTITIONED_SCHEMA = ("user_id bigint, latitude double, longitude double, altitude double, "
                      "serial_day double, batch_id bigint, ts_utc timestamp_ntz, "
                      "local_time string, local_date date")


def export_localized_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write localized fixes as headered CSV in the eight-column point-file layout and read them back."""
    out = path or new_run_dir(spark, "export_localized_csv")
    write_localized_csv(local_fixes(spark, folder), out)
    return read_point_csv_columns(spark, out)


def write_partitioned_fixes(local: DataFrame, path: str) -> None:
    """Write fixes into ``path`` partitioned by ``local_date``.

    Spark gathers each date's rows and splits large dates over several tasks.
    Writing again replaces only the dates present in ``local``.
    """
    spread = local.select(*PARTITIONED_COLUMNS).hint("rebalance", "local_date")
    overwrite_partitions(spread.sortWithinPartitions("local_date", "user_id", "ts_utc"),
                         path, "local_date")


def partitioned_fix_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write localized fixes partitioned by local date and read the store back."""
    out = path or new_run_dir(spark, "partitioned_fix_store")
    write_partitioned_fixes(local_fixes(spark, folder), out)
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(out).select(*PARTITIONED_COLUMNS)
