"""Written tables: CSV round trip, partition overwrite, key merges and resumable loads."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir
from trackscope.plans import batch, batch_sql, incremental, ingest, ingest_sql, outputs, stores
from trackscope.plans.workspace import SHUFFLE_CLEANUP, new_run_dir, stage
from trackscope.sources.tables import read_fix_lines, read_gps_fixes

SF = "sf0.01"


def test_written_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before, setting = disk.getAllFiles().size(), spark.conf.get(SHUFFLE_CLEANUP)
    written = stage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test_stage")
    assert disk.getAllFiles().size() <= before and written.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_export_csv_round_trip(spark):
    folder = data_dir("odd")
    actual = spark_rows(outputs.export_localized_csv(spark, folder))
    assert_same_rows(actual, duckdb_rows(folder, batch_sql.EXPORT_LOCALIZED_CSV_SQL))


def test_export_csv_one_header_per_file(spark, scratch_dir):
    out = f"{scratch_dir}/csv"
    outputs.export_localized_csv(spark, data_dir("sf0.001"), out)
    texts = spark.read.text(out).withColumn("file", F.input_file_name())
    headers = texts.where(F.col("value").startswith("UserID,")).groupBy("file").count().collect()
    files = texts.select("file").distinct().count()
    assert len(headers) == files and all(r["count"] == 1 for r in headers)


def test_partitioned_store_overwrites_touched_dates_only(spark, scratch_dir):
    folder = data_dir(SF)
    out = f"{scratch_dir}/by_date"
    store = outputs.partitioned_fix_store(spark, folder, out)
    assert_same_rows(spark_rows(store), duckdb_rows(folder, batch_sql.PARTITIONED_FIX_STORE_SQL))
    one_day = store.agg(F.min("local_date")).first()[0]
    again = batch.local_fixes(spark, folder).where(F.col("local_date") == one_day)
    outputs.write_partitioned_fixes(again, out)
    assert_same_rows(spark_rows(spark.read.parquet(out).select(*outputs.PARTITIONED_COLUMNS)),
                     duckdb_rows(folder, batch_sql.PARTITIONED_FIX_STORE_SQL))
    day_dirs = spark.read.parquet(f"{out}/local_date={one_day}")
    assert day_dirs.count() == again.count()


def test_line_store_merge_partial_then_full_then_rerun(spark, scratch_dir):
    folder = data_dir("odd")
    lines = read_fix_lines(spark, folder)
    store = f"{scratch_dir}/store"
    some_files = lines.select("file_name").distinct().orderBy("file_name").limit(5)
    ingest.merge_parsed_lines(spark, lines.join(some_files, "file_name", "left_semi"), store,
                              f"{scratch_dir}/parsed1")
    ingest.merge_parsed_lines(spark, lines, store, f"{scratch_dir}/parsed2")
    expected = duckdb_rows(folder, ingest_sql.UPSERT_PARSED_LINES_SQL)
    assert_same_rows(spark_rows(ingest.read_fix_store(spark, store)), expected)
    ingest.merge_parsed_lines(spark, lines, store, f"{scratch_dir}/parsed3")
    assert_same_rows(spark_rows(ingest.read_fix_store(spark, store)), expected)


@pytest.mark.parametrize("tables", [SF, "odd"])
def test_incremental_load_stops_resumes_and_reruns(spark, tables):
    folder = data_dir(tables)
    raw = read_gps_fixes(spark, folder)
    root = new_run_dir(spark, "test_incremental")
    store = incremental.FixStore(f"{root}/store")
    daily_path = f"{root}/daily"
    merger = incremental.daily_distance_merger(daily_path)
    assert incremental.run_loads(spark, raw, store, 60, max_loads=2, after_load=merger) == 2
    assert incremental.run_loads(spark, raw, store, 60, after_load=merger) > 0
    assert incremental.run_loads(spark, raw, store, 60, after_load=merger) == 0
    expected = duckdb_rows(folder, batch_sql.INCREMENTAL_LOCALIZED_LOAD_SQL)
    assert_same_rows(spark_rows(store.fixes(spark).select(*incremental.STORE_COLUMNS)), expected)
    daily = incremental.read_daily_distance(spark, daily_path)
    assert_same_rows(spark_rows(daily), duckdb_rows(folder, batch_sql.DAILY_DISTANCE_SQL))


def test_a_backlog_of_loads_is_finished_in_few_rounds(spark):
    folder, rounds = data_dir("sf0.001"), []
    store = incremental.FixStore(new_run_dir(spark, "test_rounds"))
    done = incremental.run_loads(spark, read_gps_fixes(spark, folder), store, 3,
                                 after_load=lambda spark_, store_, loads: rounds.append(len(loads)))
    assert sum(rounds) == done and rounds[:3] == [1, 2, 4] and 2 ** (len(rounds) - 1) <= done
    assert store.committed_loads(spark) == list(range(done))
    expected = duckdb_rows(folder, batch_sql.INCREMENTAL_LOCALIZED_LOAD_SQL)
    assert_same_rows(spark_rows(store.fixes(spark).select(*incremental.STORE_COLUMNS)), expected)


def test_a_round_of_loads_reads_the_table_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(user_id):
        read.add(1)
        return True

    raw = read_gps_fixes(spark, data_dir("sf0.001"))
    store = incremental.FixStore(new_run_dir(spark, "test_reads"))
    assert incremental.run_loads(spark, raw.where(seen.asNondeterministic()("user_id")), store) == 1
    assert read.value == 2 * raw.count()  # once to plan the loads


def test_incremental_load_redoes_uncommitted_load(spark):
    folder = data_dir("sf0.001")
    raw = read_gps_fixes(spark, folder)
    store = incremental.FixStore(new_run_dir(spark, "test_crash"))
    incremental.run_loads(spark, raw, store, 30, max_loads=1)

    def crash(spark_, store_, load_id):
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        incremental.run_loads(spark, raw, store, 30, after_load=crash)
    incremental.run_loads(spark, raw, store, 30)
    expected = duckdb_rows(folder, batch_sql.INCREMENTAL_LOCALIZED_LOAD_SQL)
    assert_same_rows(spark_rows(store.fixes(spark).select(*incremental.STORE_COLUMNS)), expected)


@pytest.mark.parametrize("name,sql", [
    ("upsert_parsed_lines", ingest_sql.UPSERT_PARSED_LINES_SQL),
])
def test_registered_store_jobs(spark, name, sql):
    folder = data_dir(SF)
    assert_same_rows(spark_rows(getattr(ingest, name)(spark, folder)), duckdb_rows(folder, sql))


def test_incremental_jobs_match_batch(spark):
    folder = data_dir(SF)
    assert_same_rows(spark_rows(incremental.incremental_localized_load(spark, folder)),
                     duckdb_rows(folder, batch_sql.INCREMENTAL_LOCALIZED_LOAD_SQL))
    assert_same_rows(spark_rows(incremental.daily_distance_upsert(spark, folder, 100)),
                     duckdb_rows(folder, batch_sql.DAILY_DISTANCE_SQL))


def test_point_csv_reader_round_trip(spark, scratch_dir):
    from trackscope.sources.point_csv import read_point_csv

    raw = read_gps_fixes(spark, data_dir("odd"))
    out = f"{scratch_dir}/points"
    (raw.select(F.col("user_id").alias("UserID"), F.col("latitude").alias("Latitude"),
                F.col("longitude").alias("Longitude"), F.col("all_zero").alias("AllZero"),
                F.col("altitude").alias("Altitude"), F.col("serial_day").alias("Timestamp"),
                F.col("date_text").alias("Date"), F.col("time_text").alias("Time"))
     .write.option("header", True).option("emptyValue", "").csv(out))
    back = read_point_csv(spark, out)
    cols = ["user_id", "latitude", "longitude", "all_zero", "altitude", "serial_day"]
    assert_same_rows(spark_rows(back.select(*cols)), spark_rows(raw.select(*cols)))
    assert back.columns == [c for c in raw.columns if c not in ("batch_id", "received_at")]


KEYED = "k bigint, v string"


def _table(spark, path):
    return sorted(tuple(r) for r in stores.read_latest(spark, path, KEYED, ["k"]).collect())


def test_merge_replaces_keys_and_keeps_one_row_each(spark, scratch_dir):
    path = f"{scratch_dir}/keyed"
    assert _table(spark, path) == []
    stores.merge_by_key(spark, spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], KEYED), path, ["k"])
    stores.merge_by_key(spark, spark.createDataFrame([(1, "0")], KEYED), path, ["k"])
    assert _table(spark, path) == [(1, "0"), (2, "b")]


def test_merge_writes_only_its_rows_and_a_whole_table_now_and_then(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stores, "VERSIONS_BETWEEN_WHOLE_TABLES", 2)
    path = f"{scratch_dir}/keyed"
    for i in range(4):
        stores.merge_by_key(spark, spark.createDataFrame([(i, str(i))], KEYED), path, ["k"])
    rows = {name: spark.read.parquet(f"{path}/{name}").count() for name in stores._folders(spark, path)}
    assert rows == {"v000000000": 1, "v000000001": 1, "v000000002-whole": 3, "v000000003": 1}
    assert _table(spark, path) == [(i, str(i)) for i in range(4)]


def test_merge_stopped_during_its_commit_loses_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/keyed"
    stores.merge_by_key(spark, spark.createDataFrame([(1, "a"), (2, "a")], KEYED), path, ["k"])
    # What a stop between moving files into place and finishing leaves behind, made up for the test.
    (spark.createDataFrame([(1, "half")], KEYED).selectExpr("*", "1L as version").write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v000000001"))
    assert _table(spark, path) == [(1, "a"), (2, "a")]
    stores.merge_by_key(spark, spark.createDataFrame([(1, "b")], KEYED), path, ["k"])
    assert _table(spark, path) == [(1, "b"), (2, "a")]
