"""Keyed tables that are kept up to date by adding versions.

``merge_by_key`` writes only the rows it is given, as a new version in a
folder of its own, and never touches earlier ones.  Readers take the latest
version of each key.  A version counts once Spark has marked it complete, so a
merge that stops at any moment changes nothing and can simply run again;
merging the same rows twice leaves the same table.  Every so many versions the
whole table is written as one, and readers start from there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.plans.workspace import folders_in, made, path_exists

# Versions after which the next merge also carries over all earlier rows.
VERSIONS_BETWEEN_WHOLE_TABLES = 16
VERSION_FOLDER = re.compile(r"v(\d{9})(-whole)?")


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Version folders under ``path``, complete or not, oldest first."""
    return [name for name in folders_in(spark, path) if VERSION_FOLDER.fullmatch(name)]


def _next_number(names: list[str]) -> int:
    return int(VERSION_FOLDER.fullmatch(names[-1])[1]) + 1 if names else 0


def _current(spark: SparkSession, path: str) -> list[str]:
    """Complete versions from the last whole table on."""
    done = [name for name in _folders(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    whole = [i for i, name in enumerate(done) if name.endswith("-whole")]
    return done[whole[-1]:] if whole else done


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, keys: list[str]) -> None:
    """Insert ``updates`` into the table at ``path``, replacing rows whose key is there.

    Of updates that share a key the greatest row stays, so a key never has two rows.
    """
    current = _current(spark, path)
    number = _next_number(_folders(spark, path))
    rows, suffix = updates.withColumn("version", F.lit(number).cast("long")), ""
    if len(current) >= VERSIONS_BETWEEN_WHOLE_TABLES:
        kept = _rows(spark, path, current, None)
        rows, suffix = rows.unionByName(kept.select(*rows.columns)), "-whole"
    _latest(rows, keys).write.parquet(made(f"{path}/v{number:09d}{suffix}"))


def rewrite_without(spark: SparkSession, path: str, keys: list[str], unwanted: DataFrame) -> None:
    """Write the whole table anew, without the rows that match ``unwanted`` on its columns."""
    if current := _current(spark, path):
        rows = _latest(_rows(spark, path, current, None), keys).join(unwanted, unwanted.columns, "left_anti")
        rows.write.parquet(made(f"{path}/v{_next_number(_folders(spark, path)):09d}-whole"))


def replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders that readers no longer use."""
    return [f"{path}/{name}" for name in sorted({*_folders(spark, path)} - {*_current(spark, path)})]


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The table's rows, one per key; no rows before the first merge."""
    current = _current(spark, path)
    if not current:
        return spark.createDataFrame([], schema)
    return _latest(_rows(spark, path, current, schema), keys).drop("version")


def _rows(spark: SparkSession, path: str, names: list[str], schema: str | None) -> DataFrame:
    reader = spark.read.schema(f"{schema}, version bigint") if schema else spark.read
    return reader.parquet(*[f"{path}/{name}" for name in names])


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "version"]
    best = F.max(F.struct("version", *values)).alias("best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[f"best.{c}" for c in values], "best.version")


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
