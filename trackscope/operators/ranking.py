"""Row numbers over a total order without funnelling every row into one task.

``row_number()`` over a window with no partition key makes Spark move the
whole input into a single partition.  ``global_row_number`` range-partitions
the rows instead, numbers them inside each range, and adds the number of rows
in all earlier ranges.  It runs one job when called: the range-tagged rows
are checkpointed so that numbering and offsets agree.  The offset table has one row per range partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.plans.workspace import checkpoint_root


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or its default parallelism if unset."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(value) if value and value.isdigit() else spark.sparkContext.defaultParallelism


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      num_partitions: int | None = None,
                      restart_by: str | None = None) -> DataFrame:
    """Add ``name``: 1..n following ``order``, which must be a total order.

    With ``restart_by``, numbering restarts at 1 for every value of that
    column, which must lead ``order`` and take few distinct values: the offset
    table then has one row per range partition and value.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    groups = [restart_by] if restart_by else []
    # Range bounds are sampled per exchange, so the tagged rows are written
    # once (a reliable checkpoint in the shared folder) and both the numbering
    # and the offsets read the same partition ids, whatever the optimizer reuses.
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    within = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*order)))
    sizes = ranged.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range", *groups,
        (F.sum("_n").over(Window.partitionBy(*groups).orderBy("_range")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    return (within.join(F.broadcast(offsets), ["_range", *groups])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))
