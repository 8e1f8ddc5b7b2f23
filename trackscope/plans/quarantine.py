"""Splitting raw fixes into a quarantine table and a table of usable rows.

Every row is classified once and written to one table partitioned by
outcome: ``pass`` holds the usable rows unchanged, the other partitions
(``bad_time``, ``null_position``, ``out_of_range``) are the quarantine.
One pass over the input writes both, and downstream jobs read the usable
partition without re-checking anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackscope.operators.quality import RAW_COLUMNS, classify_fixes
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.tables import GPS_FIXES_SCHEMA, read_gps_fixes

PASS = "pass"

OUTCOMES_SCHEMA = T.StructType([*GPS_FIXES_SCHEMA.fields, T.StructField("outcome", T.StringType())])


@dataclass(frozen=True)
class FixOutcomes:
    """The table written by :func:`split_fixes`."""

    path: str

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(OUTCOMES_SCHEMA).parquet(self.path)

    def usable(self, spark: SparkSession) -> DataFrame:
        """Rows that pass every check, all columns unchanged."""
        return self._read(spark).where(F.col("outcome") == PASS).select(*RAW_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Failing rows, all columns unchanged, with the first failing reason."""
        return (self._read(spark).where(F.col("outcome") != PASS)
                .select(*RAW_COLUMNS, F.col("outcome").alias("reason")))


def split_fixes(raw: DataFrame, path: str) -> FixOutcomes:
    """Classify ``raw`` once and write it to ``path`` partitioned by outcome.

    ``path`` must not exist yet.
    """
    classified = classify_fixes(raw).select(
        *RAW_COLUMNS, F.coalesce(F.col("reason"), F.lit(PASS)).alias("outcome"))
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return FixOutcomes(path)


def quarantine_bad_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw fixes of ``folder`` as quarantine and usable rows; return the quarantine."""
    outcomes = split_fixes(read_gps_fixes(spark, folder), new_run_dir(spark, "quarantine_bad_fixes"))
    return outcomes.quarantine(spark)
