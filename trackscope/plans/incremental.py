"""Loading fixes upload batch by upload batch, in arrival order, resumably.

Batches are grouped into loads of at most ``batches_per_load`` batches in
``received_at`` order.  Three small logs next to the data make every load
happen exactly once, the same way Structured Streaming keeps its offset and
commit logs:

* ``plan/``    which batches belong to which load, written before any data;
* ``fixes/``   the localized rows, one partition per load, written with
  dynamic partition overwrite so a retried load replaces its own rows;
* ``commits/`` one row per finished load, written last.

A run plans the batches that no load holds yet, then finishes every planned
load that has no commit, oldest first.  A stop anywhere leaves either no
commit (the load is redone whole) or a commit (the load is skipped), so
nothing is lost or loaded twice, and a rerun with nothing new adds no rows.
Readers only see committed loads.

Loads that wait are finished in rounds: one at first, then twice as many each time.
A long backlog so takes few jobs, and a stop costs at most the latest round.

Two more folders serve upkeep (:mod:`trackscope.plans.upkeep`): ``packed/`` holds the
rows of many loads in few files and stands in for them once complete, and
``erased/`` the ids of withdrawn users, whom loads skip and readers never see.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.operators import movement
from trackscope.operators.localize import localized_fixes
from trackscope.operators.ranking import global_row_number
from trackscope.plans.stores import merge_by_key, overwrite_partitions, read_latest
from trackscope.plans.workspace import folders_in, made, new_run_dir, path_exists
from trackscope.sources.tables import read_gps_fixes

STORE_COLUMNS = ["user_id", "batch_id", "latitude", "longitude", "altitude", "ts_utc",
                 "local_date", "local_time"]

DEFAULT_BATCHES_PER_LOAD = 1000

PLAN_SCHEMA = ("batch_id bigint, received_at timestamp, last_received_at timestamp, "
               "load_id int")
DAILY_SCHEMA = "user_id bigint, local_date date, distance_km double"


@dataclass(frozen=True)
class FixStore:
    """A localized fix table filled load by load under ``root``."""

    root: str

    @property
    def plan_path(self) -> str:
        return f"{self.root}/plan"

    @property
    def fixes_path(self) -> str:
        return f"{self.root}/fixes"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def packed_path(self) -> str:
        return f"{self.root}/packed"

    @property
    def erased_path(self) -> str:
        return f"{self.root}/erased"

    def packed(self, spark: SparkSession) -> list[str]:
        """Complete folders of packed loads, which together cover the first loads without a gap.

        Names hold the first and last load and a version; of those that start at
        the same load, the one that reaches furthest counts, then the latest.
        """
        done = [name for name in folders_in(spark, self.packed_path)
                if path_exists(spark, f"{self.packed_path}/{name}/_SUCCESS")]
        best = {name.split("-")[0]: name for name in done}  # names are sorted
        found, start = [], 0
        while name := best.get(f"{start:09d}"):
            found.append(name)
            start = last_load(name) + 1
        return found

    def erased_users(self, spark: SparkSession) -> DataFrame | None:
        """(user_id) of withdrawn users, or None if there are none."""
        if not path_exists(spark, self.erased_path):
            return None
        return spark.read.schema("user_id bigint").parquet(self.erased_path)

    def committed_loads(self, spark: SparkSession) -> list[int]:
        """Ids of finished loads (one row per load, so small)."""
        if not path_exists(spark, self.commits_path):
            return []
        rows = (spark.read.schema("finished boolean, load_id int").parquet(self.commits_path)
                .select("load_id").distinct().collect())
        return sorted(r.load_id for r in rows)

    def planned_loads(self, spark: SparkSession) -> list[int]:
        if not path_exists(spark, self.plan_path):
            return []
        rows = self.plan(spark).select("load_id").distinct().collect()
        return sorted(r.load_id for r in rows)

    def plan(self, spark: SparkSession) -> DataFrame:
        """Batch ids of every planned load."""
        return spark.read.schema(PLAN_SCHEMA).parquet(self.plan_path)

    def fixes(self, spark: SparkSession, up_to_load: int | None = None) -> DataFrame:
        """Rows of committed loads (and of ``up_to_load`` while it is being finished)."""
        # Loads commit in order, so one number tells all that are finished.
        last = up_to_load if up_to_load is not None else max(self.committed_loads(spark), default=None)
        if last is None:
            return spark.createDataFrame([], localized_store_schema())
        packed = self.packed(spark)
        start = last_load(packed[-1]) + 1 if packed else 0
        rows = self.read(spark, self.fixes_path).where(F.col("load_id").between(start, last))
        if packed:
            rows = rows.union(self.read(spark, *[f"{self.packed_path}/{name}" for name in packed])
                              .where(F.col("load_id") <= last))
        return self.without_erased(spark, rows)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        return spark.read.schema(localized_store_schema()).parquet(*paths)

    def without_erased(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        erased = self.erased_users(spark)
        return rows if erased is None else rows.join(erased, "user_id", "left_anti").select(*rows.columns)


def last_load(name: str) -> int:
    """The last load that a folder of packed loads covers."""
    return int(name.split("-")[1])


def localized_store_schema() -> T.StructType:
    """Columns of the localized fix table, with the load partition last."""
    return T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("batch_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()), T.StructField("ts_utc", T.TimestampNTZType()),
        T.StructField("local_date", T.DateType()), T.StructField("local_time", T.StringType()),
        T.StructField("load_id", T.IntegerType())])


def plan_new_batches(spark: SparkSession, raw: DataFrame, store: FixStore,
                     batches_per_load: int) -> None:
    """Assign every batch that no load holds yet to a new load, in arrival order."""
    arrivals = raw.groupBy("batch_id").agg(F.min("received_at").alias("received_at"),
                                           F.max("received_at").alias("last_received_at"))
    planned = store.planned_loads(spark)
    if planned:
        arrivals = arrivals.join(store.plan(spark).select("batch_id"), "batch_id", "left_anti")
    first_new = (max(planned) + 1) if planned else 0
    numbered = global_row_number(arrivals, [F.asc("received_at"), F.asc("batch_id")], "n")
    plan = numbered.select(
        "batch_id", "received_at", "last_received_at",
        (F.lit(first_new) + F.floor((F.col("n") - 1) / batches_per_load)).cast("int")
        .alias("load_id"))
    overwrite_partitions(plan, store.plan_path, "load_id")


def run_loads(spark: SparkSession, raw: DataFrame, store: FixStore,
              batches_per_load: int = DEFAULT_BATCHES_PER_LOAD,
              max_loads: int | None = None,
              after_load: Callable[[SparkSession, FixStore, list[int]], None] | None = None) -> int:
    """Plan new batches and finish every uncommitted load; returns loads finished.

    ``max_loads`` stops early (as an interrupted run would); the next call
    resumes at the first unfinished load.  ``after_load`` gets the loads of a
    round after their rows are written and before they are committed, so work it
    does for them is redone if they are.
    """
    plan_new_batches(spark, raw, store, batches_per_load)
    committed = set(store.committed_loads(spark))
    todo = [k for k in store.planned_loads(spark) if k not in committed][:max_loads]
    done = 0
    while loads := todo[done:2 * done + 1]:
        planned = store.plan(spark).where(F.col("load_id").between(loads[0], loads[-1]))
        first, last = planned.agg(F.unix_micros(F.min("received_at")),
                                  F.unix_micros(F.max("last_received_at"))).first()
        # The arrival-time range is pushed into the scan, so a round only reads the
        # row groups that arrived in its window.
        window = F.col("received_at").between(F.timestamp_micros(F.lit(first)),
                                              F.timestamp_micros(F.lit(last)))
        order = ["load_id", "local_date", "user_id", "ts_utc"]
        # Rebalancing splits large loads over tasks and leaves small ones in few files.
        # Unlike ranges it needs no sample, for which Spark would scan the table again.
        local = (store.without_erased(spark, localized_fixes(raw.where(window)))
                 .join(planned.select("batch_id", "load_id"), "batch_id")
                 .select(*STORE_COLUMNS, "load_id")
                 .hint("rebalance", F.col("load_id")).sortWithinPartitions(*order))
        for load_id in loads:
            made(f"{store.fixes_path}/load_id={load_id}")
        overwrite_partitions(local, store.fixes_path, "load_id")
        if after_load is not None:
            after_load(spark, store, loads)
        commit = spark.createDataFrame([(load_id,) for load_id in loads], "load_id int")
        overwrite_partitions(commit.withColumn("finished", F.lit(True)), store.commits_path,
                             "load_id")
        done += len(loads)
    return done


def daily_distance_merger(daily_path: str) -> Callable[[SparkSession, FixStore, list[int]], None]:
    """Hook for :func:`run_loads` that keeps km per user-day up to date.

    The user-days touched by a round of loads are recomputed from all their fixes
    received so far, so a late fix re-forms the legs of an earlier day, and
    the recomputed rows replace the old ones by key.
    """
    def merge(spark: SparkSession, store: FixStore, loads: list[int]) -> None:
        fixes = store.fixes(spark, up_to_load=loads[-1])
        new_rows = fixes.where(F.col("load_id") >= loads[0])
        touched = new_rows.select("user_id", "local_date").distinct()
        # Distinct dates of a round are bounded by the calendar, not by the data.
        dates = [r.local_date for r in touched.select("local_date").distinct().collect()]
        if not dates:
            return
        day_fixes = (fixes.where(F.col("local_date").isin(dates))
                     .join(touched, ["user_id", "local_date"], "left_semi"))
        daily = (movement.day_leg_summary(movement.point_legs(day_fixes))
                 .select("user_id", "local_date", "distance_km"))
        merge_by_key(spark, daily, daily_path, ["user_id", "local_date"])
    return merge


def read_daily_distance(spark: SparkSession, daily_path: str) -> DataFrame:
    """Kilometres per user and local date as the loads so far left them."""
    return read_latest(spark, daily_path, DAILY_SCHEMA, ["user_id", "local_date"])


def incremental_localized_load(spark: SparkSession, folder: str,
                               batches_per_load: int = DEFAULT_BATCHES_PER_LOAD) -> DataFrame:
    """Load all batches of ``folder`` into a fresh localized table, load by load."""
    store = FixStore(new_run_dir(spark, "incremental_localized_load"))
    run_loads(spark, read_gps_fixes(spark, folder), store, batches_per_load)
    return store.fixes(spark).select(*STORE_COLUMNS)


def daily_distance_upsert(spark: SparkSession, folder: str,
                          batches_per_load: int = DEFAULT_BATCHES_PER_LOAD) -> DataFrame:
    """Keep km per user-day up to date while all batches of ``folder`` arrive."""
    root = new_run_dir(spark, "daily_distance_upsert")
    daily_path = f"{root}/daily_distance"
    run_loads(spark, read_gps_fixes(spark, folder), FixStore(f"{root}/store"),
              batches_per_load, after_load=daily_distance_merger(daily_path))
    return read_daily_distance(spark, daily_path)
