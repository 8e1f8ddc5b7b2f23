"""Upkeep of a fix store: few large files instead of many small ones, and withdrawn users.

Nothing is changed in place.  New folders are written beside the old ones and count
once Spark has marked them complete, so readers always find each row once and a
job that stops midway can simply run again.  What has been replaced stays until
:func:`remove_replaced`, so that readers that have begun can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.plans.incremental import (
    STORE_COLUMNS,
    FixStore,
    daily_distance_merger,
    last_load,
    run_loads,
)
from trackscope.plans.stores import replaced_versions, rewrite_without
from trackscope.plans.workspace import folders_in, made, new_run_dir, remove_if_made
from trackscope.sources.tables import read_gps_fixes

FILE_BYTES = 256 << 20
DAILY_KEY = ["user_id", "local_date"]


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes below ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(folder).getLength()


def _pack(spark: SparkSession, store: FixStore, rows: DataFrame, first: int, last: int, size: int,
          file_bytes: int) -> None:
    """Write the rows of loads ``first`` to ``last`` as one folder in files of about ``file_bytes``."""
    same = [n for n in folders_in(spark, store.packed_path) if n.startswith(f"{first:09d}-{last:09d}-")]
    version = int(same[-1].split("-")[2]) + 1 if same else 0
    order = ["user_id", "local_date", "ts_utc"]  # so that a user's rows lie in few files
    (rows.repartitionByRange(-(-size // file_bytes) or 1, *order, "latitude", "longitude")
     .sortWithinPartitions(*order)
     .write.parquet(made(f"{store.packed_path}/{first:09d}-{last:09d}-{version:09d}")))


def compact(spark: SparkSession, store: FixStore, file_bytes: int = FILE_BYTES) -> None:
    """Pack the committed loads that are not packed yet into few large files.

    Small folders packed just before are packed again with them; larger ones are
    left as they are, so the work follows what is new.  Without new loads nothing
    changes.
    """
    packed, last = store.packed(spark), max(store.committed_loads(spark), default=-1)
    first = last_load(packed[-1]) + 1 if packed else 0
    if first > last:
        return
    size = sum(size_of(spark, f"{store.fixes_path}/{name}") for name in folders_in(spark, store.fixes_path)
               if name.startswith("load_id=") and first <= int(name.removeprefix("load_id=")) <= last)
    while packed and (small := size_of(spark, f"{store.packed_path}/{packed[-1]}")) < file_bytes:
        size, first = size + small, int(packed.pop().split("-")[0])
    _pack(spark, store, store.fixes(spark).where(F.col("load_id") >= first), first, last, size, file_bytes)


def replaced(spark: SparkSession, store: FixStore) -> list[str]:
    """Folders of the store that readers no longer use."""
    packed = store.packed(spark)
    covered = last_load(packed[-1]) if packed else -1
    loads = [name for name in folders_in(spark, store.fixes_path)
             if name.startswith("load_id=") and int(name.removeprefix("load_id=")) <= covered]
    return [f"{store.fixes_path}/{name}" for name in loads] + [
        f"{store.packed_path}/{name}" for name in folders_in(spark, store.packed_path) if name not in packed]


def remove_replaced(spark: SparkSession, store: FixStore, daily_path: str | None = None) -> list[str]:
    """Remove replaced folders that this process wrote; return those that others did, for you to remove."""
    folders = replaced(spark, store) + (replaced_versions(spark, daily_path) if daily_path else [])
    return [path for path in folders if not remove_if_made(spark, path)]


def erase_users(spark: SparkSession, store: FixStore, daily_path: str, user_ids: list[int],
                file_bytes: int = FILE_BYTES) -> list[str]:
    """Delete users from the store and its daily kilometres, for good.

    Their ids are noted first: from then on readers do not see them and loads skip
    them, whatever happens next.  Then every folder that holds their rows is written
    anew.  Call it again, with or without ids, to finish after a stop.  Returns the
    folders with their rows that an earlier process wrote and you have to remove.
    """
    known = store.erased_users(spark)
    new = spark.createDataFrame([(i,) for i in set(user_ids)], "user_id bigint")
    new = new if known is None else new.join(known, "user_id", "left_anti")
    if user_ids and not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(store.erased_path)
    erased = store.erased_users(spark)
    if erased is None:
        return []
    compact(spark, store, file_bytes)
    for name in store.packed(spark):
        path = f"{store.packed_path}/{name}"
        rows = store.read(spark, path)
        if not rows.join(erased, "user_id", "left_semi").isEmpty():
            first, last = (int(part) for part in name.split("-")[:2])
            _pack(spark, store, store.without_erased(spark, rows), first, last, size_of(spark, path), file_bytes)
    rewrite_without(spark, daily_path, DAILY_KEY, erased)
    return remove_replaced(spark, store, daily_path)


def compact_fix_store(spark: SparkSession, folder: str, loads: int = 6) -> DataFrame:
    """Fill a fix store in ``loads`` loads, packing it on the way and at the end, and return its fixes."""
    store, raw = FixStore(new_run_dir(spark, "compact_fix_store")), read_gps_fixes(spark, folder)
    batches_per_load = -(-raw.select("batch_id").distinct().count() // loads) or 1
    run_loads(spark, raw, store, batches_per_load, max_loads=loads // 2)
    compact(spark, store)
    run_loads(spark, raw, store, batches_per_load)
    compact(spark, store)
    remove_replaced(spark, store)
    return store.fixes(spark).select(*STORE_COLUMNS)


def fixes_without_users(spark: SparkSession, folder: str, user_ids: tuple[int, ...] = (7,)) -> DataFrame:
    """Fill a fix store and its daily kilometres, erase users from both and return the fixes left."""
    root = new_run_dir(spark, "erase_users")
    store, daily_path = FixStore(f"{root}/store"), f"{root}/daily_distance"
    raw = read_gps_fixes(spark, folder)
    run_loads(spark, raw, store, after_load=daily_distance_merger(daily_path))
    erase_users(spark, store, daily_path, list(user_ids))
    run_loads(spark, raw, store, after_load=daily_distance_merger(daily_path))
    return store.fixes(spark).select(*STORE_COLUMNS)
