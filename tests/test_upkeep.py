"""Packing a fix store and erasing users from it, with stops midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir
from trackscope.plans import batch_sql, incremental, upkeep
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.tables import read_gps_fixes

FOLDER = "sf0.001"
ALL = batch_sql.INCREMENTAL_LOCALIZED_LOAD_SQL


def fixes_of(spark, store) -> tuple:
    return spark_rows(store.fixes(spark).select(*incremental.STORE_COLUMNS))


def files_below(*folders: str) -> list[str]:
    found = []
    for folder in folders:
        for path, _, names in os.walk(folder.removeprefix("file:")):
            found += [f"{path}/{name}" for name in names if name.endswith(".parquet")]
    return found


def stop(*args, **kwargs):
    raise RuntimeError("stopped midway")


def test_packing_keeps_every_row_through_stops_and_later_loads(spark):
    raw, store = read_gps_fixes(spark, data_dir(FOLDER)), incremental.FixStore(new_run_dir(spark, "test_compact"))
    incremental.run_loads(spark, raw, store, 9, max_loads=2)
    before = fixes_of(spark, store)
    # What a stop while a packed folder is written leaves behind, made up for the test.
    half = f"{store.packed_path}/000000000-000000001-000000000"
    (store.fixes(spark).limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(half))
    assert_same_rows(fixes_of(spark, store), before)
    many = len(store.fixes(spark).inputFiles())
    upkeep.compact(spark, store)
    assert_same_rows(fixes_of(spark, store), before)
    assert len(store.fixes(spark).inputFiles()) - len(files_below(store.fixes_path)) < many
    packed = store.packed(spark)
    upkeep.compact(spark, store)
    assert store.packed(spark) == packed and len(packed) == 1
    incremental.run_loads(spark, raw, store, 9)
    upkeep.compact(spark, store, file_bytes=1)  # what is packed counts as large and stays
    assert store.packed(spark)[0] == packed[0] and len(store.packed(spark)) == 2
    assert upkeep.remove_replaced(spark, store) == [half] and files_below(store.fixes_path) == []
    assert_same_rows(fixes_of(spark, store), duckdb_rows(data_dir(FOLDER), ALL))


def test_folders_of_earlier_runs_are_left_for_the_caller(spark, monkeypatch):
    raw, store = read_gps_fixes(spark, data_dir(FOLDER)), incremental.FixStore(new_run_dir(spark, "test_left"))
    incremental.run_loads(spark, raw, store, 1000)
    monkeypatch.setattr("trackscope.plans.workspace._made", set())  # as in a new process
    upkeep.compact(spark, store)
    assert upkeep.remove_replaced(spark, store) == [f"{store.fixes_path}/load_id=0"]
    assert files_below(store.fixes_path)


@pytest.mark.parametrize("stopped_in", ["_pack", "remove_replaced"])
def test_erased_users_leave_no_rows_behind(spark, monkeypatch, stopped_in):
    raw, root = read_gps_fixes(spark, data_dir(FOLDER)), new_run_dir(spark, "test_erase")
    store, daily = incremental.FixStore(f"{root}/store"), f"{root}/daily"
    merge = incremental.daily_distance_merger(daily)
    incremental.run_loads(spark, raw, store, 10, max_loads=2, after_load=merge)
    upkeep.compact(spark, store)
    incremental.run_loads(spark, raw, store, 10, max_loads=1, after_load=merge)
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, stopped_in, stop)
        with pytest.raises(RuntimeError):
            upkeep.erase_users(spark, store, daily, [7, 123_456])
    assert store.fixes(spark).where("user_id = 7").isEmpty()
    assert upkeep.erase_users(spark, store, daily, []) == []
    held = spark.read.parquet(*files_below(f"{root}/store/fixes", f"{root}/store/packed"), *files_below(daily))
    assert held.where("user_id = 7").isEmpty() and not held.isEmpty()
    names = store.packed(spark)
    assert upkeep.erase_users(spark, store, daily, [7]) == [] and store.packed(spark) == names
    incremental.run_loads(spark, raw, store, 10, after_load=merge)
    assert_same_rows(fixes_of(spark, store),
                     duckdb_rows(data_dir(FOLDER), f"SELECT * FROM ({ALL}) WHERE user_id <> 7"))
    days = incremental.read_daily_distance(spark, daily)
    assert_same_rows(spark_rows(days), duckdb_rows(
        data_dir(FOLDER), f"SELECT * FROM ({batch_sql.DAILY_DISTANCE_SQL}) WHERE user_id <> 7"))
    assert days.agg(F.count_if(F.col("user_id") == 7)).first()[0] == 0
