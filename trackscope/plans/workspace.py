"""Where jobs keep the tables and logs they write.

Written tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so they survive the loss of any executor and
can be read by every node.  Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Raises when a cluster session has none: a machine-local folder would not
    be visible to the other nodes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackscope-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/trackscope/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query run here once it ends, not some time later."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back.

    It is computed once, its history is cut there, and a lost executor costs no rework.
    The shuffle files behind it are removed as soon as it is written.
    """
    path = new_run_dir(df.sparkSession, name)
    with shuffle_files_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Folders that this process has written itself, and so may remove.
_made: set[str] = set()


def made(path: str) -> str:
    """Note that this process writes the folder ``path``."""
    _made.add(path)
    return path


def remove_if_made(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process has written; any other is left alone, and False returned."""
    if path not in _made:
        return False
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    _made.discard(path)
    return True


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``, sorted; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in files.listStatus(root))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
